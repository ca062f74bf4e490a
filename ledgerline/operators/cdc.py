"""Change-data capture, merges and slowly changing dimensions as DataFrame functions.

Plain Parquet has no MERGE, so every operator here maps (target, changes) or
a change log to the new table.  They are written as per-key windows and
aggregates: each key's changes meet in one task after a shuffle on the key,
and no step orders the whole table on one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_upper

UPSERT_OPS = ["INSERT", "UPDATE", "UPSERT"]


def normalize_op(c: str | Column) -> Column:
    """I / INSERT -> INSERT, U / UPDATE -> UPDATE, UPSERT, D / DELETE -> DELETE, else UNKNOWN.

    Case and surrounding spaces or tabs never change the result; NULL is UNKNOWN.
    """
    op = clean_upper(c)
    return (F.when(op.isin("I", "INSERT"), "INSERT").when(op.isin("U", "UPDATE"), "UPDATE")
            .when(op == "UPSERT", "UPSERT").when(op.isin("D", "DELETE"), "DELETE")
            .otherwise("UNKNOWN"))


def with_op(df: DataFrame, raw: str = "operation", name: str = "op") -> DataFrame:
    return df.withColumn(name, normalize_op(raw))


def differs(cols: list[str], left: str, right: str) -> Column:
    """Null-safe "any column differs" between two aliased sides."""
    return reduce(lambda a, b: a | b,
                  [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order_desc])
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


# ---------------------------------------------------------------- SCD 1 / merges

def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 newer: str | None = None) -> DataFrame:
    """Update matching keys from ``source`` and insert the rest.

    ``source`` must be unique per key.  With ``newer`` a match is replaced only
    when the source's ``newer`` column is strictly greater (ties keep the target).
    Written as a full outer join on the key, picking a side per row.
    """
    cols = target.columns
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("__s", F.lit(True)).alias("s")
    j = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    take_source = F.col("t.__t").isNull()
    if newer:
        take_source = take_source | (F.col("s.__s") & (F.col(f"s.{newer}") > F.col(f"t.{newer}")))
    else:
        take_source = take_source | F.col("s.__s").isNotNull()
    return j.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])


def replace_window(target: DataFrame, fresh: DataFrame, predicate: Column) -> DataFrame:
    """Replace the rows of ``target`` that meet ``predicate`` by those of ``fresh`` that do.

    Other rows of ``target`` stay, also where the predicate is NULL; running it again changes nothing.
    """
    outside = target.filter(~F.coalesce(predicate, F.lit(False)))
    return outside.unionByName(fresh.filter(predicate).select(*target.columns))


def apply_scd1(changes: DataFrame, keys: list[str], order: list[str], op: str = "op",
               delete_value: str = "DELETE") -> DataFrame:
    """Current state from a change log: per key the greatest change in ``order`` wins.

    A winning delete removes the key; a delete of an unknown key does nothing.
    Unknown operations must be filtered out by the caller.
    """
    win = latest_per_key(changes, keys, order)
    return win.filter(F.col(op) != delete_value)


def state_as_of(changes: DataFrame, keys: list[str], order: list[str], ts: str, point: str,
                op: str = "op") -> DataFrame:
    """The SCD 1 table as it stood at ``point``: changes with ``ts <= point``, then SCD 1."""
    return apply_scd1(changes.filter(F.col(ts) <= F.to_timestamp(F.lit(point))), keys, order, op)


def truncate_point(changes: DataFrame, seq: str, op: str = "op", truncate_value: str = "TRUNCATE") -> DataFrame:
    """One row: the greatest sequence of a truncate event (NULL if there is none)."""
    return changes.filter(F.col(op) == truncate_value).agg(F.max(seq).alias("__cut"))


def after_truncate(changes: DataFrame, seq: str, op: str = "op", truncate_value: str = "TRUNCATE") -> DataFrame:
    """Drop every change at or before the last truncate event, and the event itself.

    The cut is a one-row aggregate broadcast to every partition.
    """
    cut = truncate_point(changes, seq, op, truncate_value)
    kept = changes.crossJoin(F.broadcast(cut)).filter(
        F.col("__cut").isNull() | (F.col(seq) > F.col("__cut"))).drop("__cut")
    return kept.filter(F.col(op) != truncate_value)


# ---------------------------------------------------------------- incremental runs

def incremental_batch(log: DataFrame, control: DataFrame | None, batch: str,
                      mark_col: str = "high_water_mark") -> tuple[DataFrame, DataFrame]:
    """Changes above the stored high-water mark (all of them when no mark is stored yet).

    Returns the changes to apply and the control row to append: the new mark
    (the greatest batch read, or the old mark when nothing was read) and the
    row count.  The mark is read first, so the filter on ``batch`` reaches the scan of the log.
    """
    mark = None if control is None else control.agg(F.max(mark_col).cast("bigint")).first()[0]
    new = log if mark is None else log.filter(F.col(batch) > mark)
    ctl = new.agg(F.coalesce(F.max(batch).cast("bigint"), F.lit(mark).cast("bigint")).alias(mark_col),
                  F.count(F.lit(1)).alias("rows_read"))
    return new, ctl


def merge_run(target: DataFrame | None, changes: DataFrame, keys: list[str], order: list[str],
              op: str = "op") -> DataFrame:
    """One incremental SCD 1 run: the run's best change per key wins over the target's applied change.

    The target keeps the applied change's ordering columns and ``__deleted``
    tombstones, so a later change below an applied one is ignored.
    """
    known = changes.filter(F.col(op) != "UNKNOWN").withColumn("__deleted", F.col(op) == "DELETE")
    best = latest_per_key(known, keys, order).drop(op)
    if target is None:
        return best
    cols = target.columns
    both = target.select(*cols).unionByName(best.select(*cols))
    return latest_per_key(both, keys, order)


def merge_outcomes(changes: DataFrame, keys: list[str], batch: str, order: list[str],
                   compare: list[str], op: str = "op") -> DataFrame:
    """Per batch of an incremental SCD 1 merge: rows read and keys inserted/updated/deleted/unchanged.

    Batches apply in ascending ``batch``; within and across batches the
    greatest change in ``order`` wins per key.  The state before and after
    each batch is a running maximum over the key's batches, so no batch is
    replayed on the driver.
    """
    rows_read = changes.groupBy(batch).agg(F.count(F.lit(1)).alias("source_rows"),
                                           F.count_distinct(*keys).alias("keys"))
    known = changes.filter(F.col(op) != "UNKNOWN")
    payload = F.struct(*[F.col(c) for c in order], (F.col(op) == "DELETE").alias("__del"),
                       *[F.col(c) for c in compare])
    per_batch = known.groupBy(*keys, batch).agg(F.max(payload).alias("__best"))
    touched = changes.select(*keys, batch).distinct()
    per_batch = touched.join(per_batch, [*keys, batch], "left")
    w = Window.partitionBy(*keys).orderBy(batch)
    per_batch = (per_batch
                 .withColumn("__after", F.max("__best").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("__before", F.max("__best").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    before_present = F.col("__before").isNotNull() & ~F.col("__before.__del")
    after_present = F.col("__after").isNotNull() & ~F.col("__after.__del")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"__before.{c}").eqNullSafe(F.col(f"__after.{c}")) for c in [*order[:1], *compare]])
    outcome = (F.when(~before_present & after_present, "inserted")
               .when(before_present & ~after_present, "deleted")
               .when(before_present & after_present & ~same, "updated")
               .otherwise("unchanged"))
    counts = per_batch.withColumn("__o", outcome).groupBy(batch).agg(
        *[F.count_if(F.col("__o") == o).alias(o) for o in ["inserted", "updated", "deleted", "unchanged"]])
    return rows_read.join(counts, batch, "left")


# ---------------------------------------------------------------- guarded merge

def guarded_batch_winners(batch_changes: DataFrame, keys: list[str], ts: str, ingest: str,
                          op: str = "op") -> DataFrame:
    """Per key the batch's winning change: greatest ``ts``, a delete first on equal ``ts``, then ingest."""
    w = Window.partitionBy(*keys).orderBy(F.desc(ts), F.desc(F.col(op) == "DELETE"), F.desc(ingest))
    return batch_changes.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def apply_cdc_guarded(target: DataFrame, batch_changes: DataFrame, keys: list[str], ts: str,
                      ingest: str, values: list[str], op: str = "op") -> DataFrame:
    """Apply one change batch to a target that keeps tombstones (``__deleted``).

    An upsert applies when the key is new or its ``ts`` is strictly newer; a
    delete applies when its ``ts`` is equal or newer, leaving a tombstone with
    that ``ts`` so an older change arriving later cannot revive the key.
    Replaying a batch changes nothing.
    """
    win = guarded_batch_winners(batch_changes.filter(F.col(op) != "UNKNOWN"), keys, ts, ingest, op)
    src = win.select(*keys, *values, ts, (F.col(op) == "DELETE").alias("__deleted")).alias("s")
    tgt = target.alias("t")
    j = tgt.join(src, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    t_ts, s_ts = F.col(f"t.{ts}"), F.col(f"s.{ts}")
    applies = F.col("s.__deleted").isNotNull() & (
        F.col("t.__deleted").isNull()
        | (~F.col("s.__deleted") & (s_ts > t_ts))
        | (F.col("s.__deleted") & (s_ts >= t_ts)))
    cols = [*keys, *values, ts, "__deleted"]
    return j.select(*[F.when(applies, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])


def guarded_merge_log(changes: DataFrame, keys: list[str], batch: str, ts: str, ingest: str,
                      values: list[str], op: str = "op") -> DataFrame:
    """The guarded merge of every batch in ascending order, computed in one pass.

    A change applies iff it is newer than every earlier batch winner of its key
    (strictly for upserts, or equal for deletes); the target's remembered
    time is the running maximum of the winners' times.  Returns the table with
    tombstones (``__deleted``), equal to applying ``apply_cdc_guarded`` batch by batch.
    """
    known = changes.filter(F.col(op) != "UNKNOWN")
    win = guarded_batch_winners(known, [*keys, batch], ts, ingest, op)
    w = Window.partitionBy(*keys).orderBy(batch)
    prev = F.max(ts).over(w.rowsBetween(Window.unboundedPreceding, -1))
    is_del = F.col(op) == "DELETE"
    applied = (win.withColumn("__prev", prev)
               .filter(F.col("__prev").isNull() | (~is_del & (F.col(ts) > F.col("__prev")))
                       | (is_del & (F.col(ts) >= F.col("__prev")))))
    last = latest_per_key(applied, keys, [batch])
    return last.select(*keys, *values, ts, is_del.alias("__deleted"))


# ---------------------------------------------------------------- SCD 2, timestamp style

def scd2_events(changes: DataFrame, keys: list[str], order: list[str], values: list[str],
                op: str = "op") -> DataFrame:
    """Ordered, filled change events per key.

    Keeps upserts and deletes; a NULL in an upsert keeps the previous upsert's
    value, restarting after each delete.  Adds ``__del``, ``__next_ts`` (the
    time of the key's next event) and the filled values.
    """
    ev = changes.filter(F.col(op) != "UNKNOWN").withColumn("__del", F.col(op) == "DELETE")
    # Fix one position per event first, so every later window sees the same
    # order even where the ordering columns tie.
    ev = ev.withColumn("__pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    w = Window.partitionBy(*keys).orderBy("__pos")
    ev = ev.withColumn("__grp", F.sum(F.col("__del").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wf = Window.partitionBy(*keys, "__grp").orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    # a delete's own values never carry into the versions opened after it
    filled = {c: F.when(F.col("__del"), F.lit(None))
              .otherwise(F.last(F.when(~F.col("__del"), F.col(c)), ignorenulls=True).over(wf))
              for c in values}
    return ev.withColumns(filled).withColumn("__next_ts", F.lead(order[0]).over(w))


def apply_scd2(changes: DataFrame, keys: list[str], order: list[str], values: list[str],
               op: str = "op", start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """Timestamp-style history ``[start, end)`` from events in any arrival order.

    Each upsert opens a version ending at the key's next event (NULL if none);
    a delete closes and opens nothing; zero-length versions are dropped.
    """
    ev = scd2_events(changes, keys, order, values, op)
    out = ev.filter(~F.col("__del")).select(*keys, *values, F.col(order[0]).alias(start),
                                            F.col("__next_ts").alias(end))
    return out.filter(F.col(end).isNull() | (F.col(start) != F.col(end)))


def scd2_track_columns(changes: DataFrame, keys: list[str], order: list[str], values: list[str],
                       tracked: list[str], op: str = "op", start: str = "__START_AT",
                       end: str = "__END_AT") -> DataFrame:
    """History where only ``tracked`` columns open versions; others update in place.

    A version opens at an upsert with no open version (first event or after a
    delete) or whose filled tracked values differ from the previous upsert's;
    it ends where the next version opens or the key is deleted.  Other columns
    show the filled values after the version's last event.
    """
    ev = scd2_events(changes, keys, order, values, op)
    w = Window.partitionBy(*keys).orderBy("__pos")
    prev_del = F.lag(F.col("__del")).over(w)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(F.col(c)).over(w)) for c in tracked])
    opens = ~F.col("__del") & (prev_del.isNull() | prev_del | changed)
    ev = ev.withColumn("__open", opens)
    ev = ev.withColumn("__ver", F.sum(F.col("__open").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ups = ev.filter(~F.col("__del"))
    pos = F.col("__pos")
    out = ups.groupBy(*keys, "__ver").agg(
        F.min(order[0]).alias(start),
        F.max_by(F.struct(*[F.col(c) for c in values], F.col("__next_ts").alias("__end")), pos).alias("__last"))
    out = out.select(*keys, *[F.col(f"__last.{c}").alias(c) for c in values], start,
                     F.col("__last.__end").alias(end))
    return out.filter(F.col(end).isNull() | (F.col(start) != F.col(end)))


def history_slice(history: DataFrame, at: str | Column, start: str = "__START_AT",
                  end: str = "__END_AT") -> DataFrame:
    """Versions valid at ``at``: ``start <= at < end`` (NULL end open)."""
    point = F.to_timestamp(F.lit(at)) if isinstance(at, str) else at
    return history.filter((F.col(start) <= point) & (F.col(end).isNull() | (F.col(end) > point)))


def current_rows(history: DataFrame, end: str = "__END_AT") -> DataFrame:
    return history.filter(F.col(end).isNull())


def period_snapshots(history: DataFrame, instants: DataFrame, instant: str,
                     start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """State of every key at each instant: a range join against a broadcast instant list."""
    cond = (F.col(start) <= F.col(instant)) & (F.col(end).isNull() | (F.col(instant) < F.col(end)))
    return history.join(F.broadcast(instants), cond, "inner")


def deleted_entities(history: DataFrame, keys: list[str], start: str = "__START_AT",
                     end: str = "__END_AT") -> DataFrame:
    """Keys whose history has no current version, with version count and span."""
    return (history.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("versions"), F.count_if(F.col(end).isNull()).alias("__cur"),
                 F.min(start).alias("first_start"), F.max(end).alias("last_end"))
            .filter(F.col("__cur") == 0).drop("__cur"))


def history_audit(history: DataFrame, keys: list[str], start: str = "__START_AT",
                  end: str = "__END_AT") -> DataFrame:
    """Versions, current versions and overlapping version pairs per key, with a status.

    Overlapping pairs are counted by a sweep over start and end events per key
    (ends before starts at equal times, since intervals are half-open), so no
    pairs of versions are ever formed.
    """
    live = history.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
    starts = live.select(*keys, F.col(start).alias("__t"), F.lit(1).alias("__kind"))
    ends = live.filter(F.col(end).isNotNull()).select(*keys, F.col(end).alias("__t"), F.lit(0).alias("__kind"))
    ev = starts.unionByName(ends)
    w = Window.partitionBy(*keys).orderBy("__t", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("__open", F.sum(F.when(F.col("__kind") == 1, 1).otherwise(-1)).over(w))
    overlaps = ev.filter(F.col("__kind") == 1).groupBy(*keys).agg(F.sum(F.col("__open") - 1).alias("overlaps"))
    counts = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"),
                                        F.count_if(F.col(end).isNull()).alias("current_versions"))
    out = counts.join(overlaps, keys, "left").fillna({"overlaps": 0})
    return out.withColumn("status", F.when((F.col("current_versions") > 1) | (F.col("overlaps") > 0), "ERROR")
                          .otherwise("OK"))


def change_feed(before: DataFrame, after: DataFrame, keys: list[str], compare: list[str],
                out_cols: list[str]) -> DataFrame:
    """Row-level change feed between two snapshots (insert, delete, update pre/post images)."""
    b = before.withColumn("__b", F.lit(True)).alias("b")
    a = after.withColumn("__a", F.lit(True)).alias("a")
    j = b.join(a, [F.col(f"b.{k}") == F.col(f"a.{k}") for k in keys], "full_outer")
    key_cols = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys]

    def image(side: str, kind: str) -> Column:
        return F.struct(F.lit(kind).alias("_change_type"), *[F.col(f"{side}.{c}").alias(c) for c in out_cols])

    changed = differs(compare, "b", "a")
    rows = (F.when(F.col("b.__b").isNull(), F.array(image("a", "insert")))
            .when(F.col("a.__a").isNull(), F.array(image("b", "delete")))
            .when(changed, F.array(image("b", "update_preimage"), image("a", "update_postimage")))
            .otherwise(F.array()))
    return j.select(*key_cols, F.inline(rows))
