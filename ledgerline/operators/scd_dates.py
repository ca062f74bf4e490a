"""Date-style SCD 2 (closed ``[eff_start_dt, eff_end_dt]``, 9999-12-31 current) from change batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def apply_scd2_hash(changes: DataFrame, keys: list[str], batch: str, ingest: str,
                    within_batch_order: list[str], tracked: list[str], op: str = "op") -> DataFrame:
    """Apply change batches in ascending ``batch`` order to a date-style dimension.

    ``batch_date`` is the UTC date of a batch's earliest ``ingest``.  Per key
    only the batch's greatest change in ``within_batch_order`` counts.  An
    upsert opens ``[batch_date, 9999-12-31]`` when the key has no current row
    or its tracked values (NULL-safe, as given) differ from the current row's,
    which ends the day before.  A delete ends the current row likewise and adds
    a one-day row flagged ``is_deleted``.  A row opened and replaced on the
    same batch date is replaced, never ended before it starts.

    Every step is a window over one key's batch winners, equal to applying
    the batches one at a time.
    """
    dates = changes.groupBy(batch).agg(F.to_date(F.min(ingest)).alias("batch_date"))
    known = changes.filter(F.col(op) != "UNKNOWN")
    wb = Window.partitionBy(*keys, batch).orderBy(*[F.desc(c) for c in within_batch_order])
    win = known.withColumn("__rn", F.row_number().over(wb)).filter("__rn = 1").drop("__rn")
    win = win.join(F.broadcast(dates), batch).withColumn("__del", F.col(op) == "DELETE")
    w = Window.partitionBy(*keys).orderBy(batch)
    prev_del = F.lag("__del").over(w)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked])
    # a delete always writes its marker row; an upsert writes a version when it
    # starts a key, follows a delete, or changes a tracked value
    produces = F.col("__del") | prev_del.isNull() | prev_del | changed
    rows = win.withColumn("__produces", produces).filter("__produces")
    wr = Window.partitionBy(*keys).orderBy(batch)
    rows = rows.withColumn("__next_date", F.lead("batch_date").over(wr))
    rows = rows.filter(F.col("__next_date").isNull() | (F.col("__next_date") != F.col("batch_date")))
    end = (F.when(F.col("__del"), F.col("batch_date"))
           .when(F.col("__next_date").isNull(), F.to_date(F.lit(OPEN_END)))
           .otherwise(F.date_sub("__next_date", 1)))
    return rows.select(
        *keys, F.col("batch_date").alias("eff_start_dt"), end.alias("eff_end_dt"),
        (~F.col("__del") & F.col("__next_date").isNull()).alias("is_current"),
        F.col("__del").alias("is_deleted"), *tracked)
