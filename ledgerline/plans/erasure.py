"""Right-to-erasure runs: remove deleted customers from every table, but keep financial records for seven years."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cdc import latest_per_key
from ..operators.cleanse import conform
from ..operators.joins import maybe_broadcast
from ..sources.tables import table
from .customers import MERGE_ORDER, customer_changes
from .silver import AS_OF

#: Table to its customer column.
CUSTOMER_TABLES = {"bank_customers": "customer_id", "interactions": "customer_id", "app_events": "user_id", "card_txns": "customer_id"}
RETENTION_DAYS = 2555


def erased_customers(changes: DataFrame, legal_holds: Collection[int] = ()) -> DataFrame:
    """Ids whose last change is a delete, without those under a legal hold."""
    last = latest_per_key(changes.filter("op <> 'UNKNOWN'"), ["customer_id"], MERGE_ORDER)
    gone = last.filter("op = 'DELETE' and customer_id is not null").select("customer_id")
    return gone.filter(~F.col("customer_id").isin(list(legal_holds))) if legal_holds else gone


def _erasable(name: str, as_of: str) -> F.Column:
    """Card transactions only once their retention has ended; rows of other tables always."""
    if name != "card_txns":
        return F.lit(True)
    return F.coalesce(F.datediff(F.to_date(F.lit(as_of)), F.to_date("txn_ts")) > RETENTION_DAYS, F.lit(False))


def customer_erasure(spark: SparkSession, base: str, legal_holds: Collection[int] = (), as_of: str = AS_OF) -> DataFrame:
    """Per erased customer the rows removed from each table, and the card transactions that must stay."""
    rows = [table(spark, base, name).select(F.col(key).alias("customer_id"), F.lit(name).alias("name"), _erasable(name, as_of).alias("goes"))
            for name, key in CUSTOMER_TABLES.items()]

    def count(name: str, goes: bool = True) -> F.Column:
        return F.count_if((F.col("name") == name) & (F.col("goes") == goes))

    counts = {"profile_rows": count("bank_customers"), "interaction_rows": count("interactions"), "app_event_rows": count("app_events"),
              "card_rows_erased": count("card_txns"), "card_rows_retained": count("card_txns", False)}
    found = reduce(DataFrame.unionAll, rows).groupBy("customer_id").agg(*[c.alias(n) for n, c in counts.items()])
    out = erased_customers(customer_changes(spark, base), legal_holds).join(found, "customer_id", "left").fillna(0, list(counts))
    return conform(out, "customer_id bigint, " + ", ".join(f"{n} bigint" for n in counts))


def erase_customers(spark: SparkSession, base: str, target: str, legal_holds: Collection[int] = (), as_of: str = AS_OF) -> dict[str, str]:
    """Write the customer tables without the erased rows to ``<target>/<table>.parquet``, and the counts to ``erasure_report``."""
    from .refresh import write_layers

    gone = maybe_broadcast(erased_customers(customer_changes(spark, base), legal_holds).withColumnRenamed("customer_id", "__gone"))
    kept = {f"{name}.parquet": table(spark, base, name).join(gone, (F.col(key) == F.col("__gone")) & _erasable(name, as_of), "left_anti")
            for name, key in CUSTOMER_TABLES.items()}
    return write_layers(kept | {"erasure_report": customer_erasure(spark, base, legal_holds, as_of)}, target)
