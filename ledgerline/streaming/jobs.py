"""Structured Streaming jobs over landed files: bronze append, cleanse, upserts, dedup and CDC history.

Every job reads new files once (file source with a checkpoint), runs to
completion with ``availableNow`` or on a processing-time interval, and keeps
its state in checkpointed folders so a restart resumes without loss or
duplicates.  Micro-batch merges use ``foreachBatch`` with the same batch
operators as the batch jobs, so stream and batch results are equal.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from ..functions.codes import HIGH_RISK_MCC, amount_bucket
from ..functions.text import clean_upper
from ..operators import cdc
from ..operators.cleanse import dedup_latest
from ..operators.privacy import mask_pii
from ..operators.quality import Rule, quarantine
from ..session import checkpoint_root, scratch_path, use_utc
from . import dedup
from .tables import BatchLog, BucketedTable, VersionedTable


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file source can watch: folders as they are, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


#: Batches whose row counts a run can report; Spark itself keeps 100.
PROGRESS_KEPT = 100_000


def stream_files(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                 max_files: int | None = None, lineage: bool = True) -> DataFrame:
    """Pick up each new file under ``path`` once; optionally add file lineage columns."""
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(PROGRESS_KEPT))
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.load(stream_path(spark, path))
    if lineage:
        df = df.withColumns({"_stream_file": F.col("_metadata.file_path"),
                             "_stream_file_modified": F.col("_metadata.file_modification_time")})
    return df


def _trigger(writer, interval: str | None):
    return writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)


def run(query: StreamingQuery, interval: str | None = None, timeout: int | None = None) -> list[dict]:
    """Wait for an availableNow query (or ``timeout`` seconds of an interval query); rows per batch."""
    if interval and timeout:
        query.awaitTermination(timeout)
        query.stop()
    else:
        query.awaitTermination()
    return [{"batchId": p["batchId"], "numInputRows": p["numInputRows"]} for p in query.recentProgress]


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and outputs; reuse it to resume after a restart."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        return cls(scratch_path(spark, name))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)


# ---------------------------------------------------------------- bronze append

def card_bronze_append(spark: SparkSession, source: str, run_dir: StreamRun,
                       interval: str | None = None, max_files: int | None = None) -> list[dict]:
    """Append landed card files into a bronze table partitioned by UTC ingest date, exactly once.

    The checkpoint says which files are done, and a batch that runs again replaces its own
    earlier attempt.  A day gets one file per batch, and several only if it is large.
    Returns rows per micro-batch; :func:`card_bronze_table` reads the table.
    """
    bronze = BatchLog(run_dir.path("bronze"))
    stream = stream_files(spark, source, max_files=max_files, lineage=False).withColumn("ingestion_date", F.to_date("_ingest_ts"))
    writer = (stream.writeStream.option("checkpointLocation", run_dir.path("checkpoint"))
              .foreachBatch(lambda df, bid: bronze.write(df, bid, partition_by=["ingestion_date"])))
    return run(_trigger(writer, interval).start(), interval)


def card_bronze_table(spark: SparkSession, run_dir: StreamRun) -> DataFrame | None:
    return BatchLog(run_dir.path("bronze")).read(spark)


def card_bronze_stream_append(spark: SparkSession, base: str) -> DataFrame:
    from ..sources.tables import table_path

    run_dir = StreamRun.fresh(spark, "card_bronze")
    card_bronze_append(spark, table_path(base, "card_txns"), run_dir)
    return card_bronze_table(spark, run_dir).select(
        "transaction_id", "account_id", "txn_ts", "amount", "_ingest_ts", "_source_file", "ingestion_date")


# ---------------------------------------------------------------- stateless cleanse

def mcc_lookup(merchants: DataFrame) -> DataFrame:
    """Per merchant code, the category of the lowest merchant id holding it."""
    return (dedup_latest(merchants.select("mcc_code", "merchant_id", "category"), ["mcc_code"], ["merchant_id"])
            .select(F.col("mcc_code").alias("__mcc"), F.col("category").alias("__cat")))


def cleanse_card_rows(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Expectations, casts and code mapping for each raw card row on its own (stream or batch)."""
    out = rows.filter(F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull())
    out = out.withColumn("txn_type", clean_upper("txn_type")).filter(
        F.col("txn_type").isin("DEBIT", "CREDIT", "REFUND", "REVERSAL"))
    out = out.join(F.broadcast(lookup), F.col("mcc_code") == F.col("__mcc"), "left")
    return out.select(
        "transaction_id", "account_id", "txn_ts", F.col("amount").cast("decimal(18,2)").alias("amount"),
        "txn_type", F.upper("currency").alias("currency"), "mcc_code",
        F.coalesce(F.col("__cat"), F.concat(F.lit("Other ("), F.coalesce("mcc_code", F.lit("")), F.lit(")")))
        .alias("mcc_category"), "_ingest_ts")


def txn_stream_cleanse(spark: SparkSession, base: str) -> DataFrame:
    from ..sources.tables import table, table_path

    run_dir = StreamRun.fresh(spark, "card_cleanse")
    lookup = mcc_lookup(table(spark, base, "merchants"))
    stream = stream_files(spark, table_path(base, "card_txns"), lineage=False)
    q = (cleanse_card_rows(stream, lookup).writeStream.format("parquet")
         .option("checkpointLocation", run_dir.path("checkpoint")).option("path", run_dir.path("silver"))
         .trigger(availableNow=True).start())
    run(q)
    return spark.read.parquet(run_dir.path("silver"))


def drop_counts(rows: DataFrame) -> DataFrame:
    """How many rows each cleanse expectation drops (the first failing rule counts); works on a stream too."""
    t = clean_upper("txn_type")
    reason = (F.when(F.col("transaction_id").isNull(), "transaction_id_present")
              .when(F.col("account_id").isNull(), "account_id_present")
              .when(~t.isin("DEBIT", "CREDIT", "REFUND", "REVERSAL") | t.isNull(), "valid_txn_type"))
    return (rows.withColumn("rule", reason).filter(F.col("rule").isNotNull()).groupBy("rule")
            .agg(F.count(F.lit(1)).alias("dropped_rows")))


def txn_cleanse_drop_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows dropped by each cleanse expectation over the whole raw card feed."""
    from ..sources.tables import table

    return drop_counts(table(spark, base, "card_txns"))


# ---------------------------------------------------------------- card silver upsert

CARD_SILVER_COLUMNS = ["transaction_id", "account_id", "customer_id", "card_number_masked", "cardholder_token",
                       "txn_ts", "amount", "mcc_code", "txn_status", "amount_bucket", "is_high_risk_mcc",
                       "risk_score_raw", "event_date", "event_hour", "merchant_id", "card_network",
                       "is_online", "is_international", "velocity_flag", "_ingest_ts"]


def card_rules(codes: DataFrame) -> tuple[list[Rule], DataFrame]:
    rules = [Rule("transaction_id_present", F.col("transaction_id").isNotNull()),
             Rule("amount_nonzero", F.col("amount") != 0),
             Rule("card_16_digits", F.col("card_number").rlike(r"^[0-9]{16}\z")),
             Rule("known_mcc", F.col("__known"))]
    known = codes.select(F.col("mcc_code").alias("__mcc")).distinct().withColumn("__known", F.lit(True))
    return rules, known


def score_card_rows(valid: DataFrame) -> DataFrame:
    """Mask card data, bucket and score each valid card row (masking happens before any write)."""
    a = F.abs("amount")
    risky_mcc = F.col("mcc_code").isin(HIGH_RISK_MCC)

    def pts(flag, n):
        return F.when(F.coalesce(flag, F.lit(False)), n).otherwise(0)

    scored = valid.withColumns({
        "amount_bucket": amount_bucket(a), "is_high_risk_mcc": risky_mcc,
        "risk_score_raw": (pts(F.col("velocity_flag"), 30) + pts(a > 400, 25) + pts(risky_mcc, 20)
                           + pts(F.col("is_international"), 15) + pts(F.col("is_online"), 10)).cast("int"),
        "event_date": F.to_date("txn_ts"), "event_hour": F.hour("txn_ts")})
    return mask_pii(scored)


def upsert_newer(target: BucketedTable, fresh: DataFrame, batch_id: int, newer: str) -> None:
    """Insert rows of ``fresh`` (one for each key), replacing a stored one only if ``newer`` is strictly later."""
    target.update(fresh, batch_id, lambda stored, new: new if stored is None else cdc.merge_upsert(stored, new, target.keys, newer=newer))


def card_silver_target(run_dir: StreamRun) -> BucketedTable:
    return BucketedTable(run_dir.path("silver"), ["transaction_id"])


def card_silver_batch(batch: DataFrame, batch_id: int, codes: DataFrame, silver: BucketedTable,
                      quarantined: BatchLog) -> None:
    """One micro-batch: validate, quarantine every failing copy, mask, score, upsert by transaction_id."""
    if batch.isEmpty():
        return
    rules, known = card_rules(codes)
    rows = batch.join(F.broadcast(known), F.col("mcc_code") == F.col("__mcc"), "left").drop("__mcc")
    valid, bad = quarantine(rows, rules)
    quarantined.write(bad.drop("__known"), batch_id)
    fresh = dedup_latest(score_card_rows(valid.drop("__known")), ["transaction_id"], [F.desc("_ingest_ts")]) \
        .select(*CARD_SILVER_COLUMNS)
    upsert_newer(silver, fresh, batch_id, "_ingest_ts")


def card_stream_silver_run(spark: SparkSession, source: str, codes: DataFrame, run_dir: StreamRun,
                           max_files: int | None = None) -> list[dict]:
    silver = card_silver_target(run_dir)
    quarantined = BatchLog(run_dir.path("quarantine"))
    stream = stream_files(spark, source, max_files=max_files, lineage=False)
    q = (stream.writeStream.option("checkpointLocation", run_dir.path("checkpoint"))
         .foreachBatch(lambda df, bid: card_silver_batch(df, bid, codes, silver, quarantined))
         .trigger(availableNow=True).start())
    return run(q)


def card_silver_table(spark: SparkSession, base: str) -> DataFrame:
    """The silver card table after streaming every landed card row (with its lineage columns)."""
    from ..sources.tables import table, table_path

    run_dir = StreamRun.fresh(spark, "card_silver")
    card_stream_silver_run(spark, table_path(base, "card_txns"), table(spark, base, "merchants"), run_dir)
    out = card_silver_target(run_dir).read(spark)
    if out is None:                       # nothing landed: an empty table with the silver schema
        from ..plans.card_gold import card_silver
        out = card_silver(spark, base).limit(0)
    return out


def card_stream_silver(spark: SparkSession, base: str) -> DataFrame:
    return card_silver_table(spark, base).select(*CARD_SILVER_COLUMNS[:14])


# ---------------------------------------------------------------- payments upsert

PAYMENT_COLUMNS = ["txn_id", "account_id", "merchant_id", "event_ts", "amount", "currency", "status", "ingest_ts"]


def payments_target(run_dir: StreamRun) -> BucketedTable:
    return BucketedTable(run_dir.path("payments_latest"), ["txn_id"])


def payments_upsert_batch(batch: DataFrame, batch_id: int, target: BucketedTable) -> None:
    """One micro-batch: latest row per txn_id, replacing a stored row only for a strictly later ingest."""
    upsert_newer(target, dedup_latest(batch.select(*PAYMENT_COLUMNS), ["txn_id"], [F.desc("ingest_ts")]), batch_id, "ingest_ts")


def payments_stream_upsert_run(spark: SparkSession, source: str, run_dir: StreamRun,
                               max_files: int | None = None) -> list[dict]:
    target = payments_target(run_dir)
    stream = stream_files(spark, source, max_files=max_files, lineage=False)
    q = (stream.writeStream.option("checkpointLocation", run_dir.path("checkpoint"))
         .foreachBatch(lambda df, bid: payments_upsert_batch(df, bid, target))
         .trigger(availableNow=True).start())
    return run(q)


def payments_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    from ..sources.tables import table_path

    run_dir = StreamRun.fresh(spark, "payments_upsert")
    payments_stream_upsert_run(spark, table_path(base, "payments"), run_dir)
    out = payments_target(run_dir).read(spark)
    if out is None:
        from ..plans.silver import payments_latest
        out = payments_latest(spark, base).select(*PAYMENT_COLUMNS).limit(0)
    return out


# ---------------------------------------------------------------- dedup of re-sent events

APP_EVENT_COLUMNS = ["event_id", "user_id", "event_type", "event_ts", "ingest_ts"]


def app_event_stream_dedup_run(spark: SparkSession, source: str, run_dir: StreamRun,
                               max_files: int | None = None) -> list[dict]:
    """Append each app event once: the first to arrive, however much later a copy comes."""
    written, seen = BatchLog(run_dir.path("events")), VersionedTable(run_dir.path("seen"))
    stream = stream_files(spark, source, max_files=max_files, lineage=False).select(*APP_EVENT_COLUMNS)
    q = (stream.writeStream.option("checkpointLocation", run_dir.path("checkpoint"))
         .foreachBatch(lambda df, bid: dedup.append_new(df, bid, written, seen, "event_id", "event_ts", "ingest_ts"))
         .trigger(availableNow=True).start())
    return run(q)


def app_events_written(spark: SparkSession, run_dir: StreamRun) -> DataFrame:
    return BatchLog(run_dir.path("events")).read(spark).select(*APP_EVENT_COLUMNS)


def app_event_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    from ..sources.tables import table_path

    run_dir = StreamRun.fresh(spark, "app_event_dedup")
    app_event_stream_dedup_run(spark, table_path(base, "app_events"), run_dir)
    return app_events_written(spark, run_dir)


# ---------------------------------------------------------------- CDC current state

def customers_target(run_dir: StreamRun) -> BucketedTable:
    return BucketedTable(run_dir.path("customers"), ["customer_id"])


def merge_batch(batch: DataFrame, batch_id: int, target: BucketedTable, order: list[str]) -> None:
    """One micro-batch of an SCD 1 merge: the batch's best change per key against the applied one."""
    target.update(batch, batch_id, lambda stored, changes: cdc.merge_run(stored, cdc.with_op(changes), target.keys, order))


def customer_merge_stream_run(spark: SparkSession, source: str, run_dir: StreamRun,
                              max_files: int | None = None) -> list[dict]:
    """Maintain the SCD 1 customer table from the change-log stream, out-of-order safe.

    The target keeps each key's applied change and a tombstone for deletes,
    so a change arriving after a newer one is ignored and replays change nothing.
    """
    from ..plans.customers import MERGE_ORDER

    target = customers_target(run_dir)
    stream = stream_files(spark, source, max_files=max_files, lineage=False)
    q = (stream.writeStream.option("checkpointLocation", run_dir.path("checkpoint"))
         .foreachBatch(lambda df, bid: merge_batch(df, bid, target, MERGE_ORDER))
         .trigger(availableNow=True).start())
    return run(q)


# ---------------------------------------------------------------- CDC history

#: Keeps microseconds, so that an event comes back from the state as it went in.
EVENT_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class KeptEvents(StatefulProcessor):
    """Keeps each key's distinct events as text, and returns all of them when a new one arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getListState("events", "event string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        known = dict.fromkeys(e for (e,) in self.events.get())
        new = [e for e in dict.fromkeys(e for part in rows for e in part["event"]) if e not in known]
        if new:
            self.events.appendList([(e,) for e in new])
            yield pd.DataFrame({"event": [*known, *new]})


def all_events_of_touched_keys(stream: DataFrame, keys: list[str]) -> DataFrame:
    """For each key that a micro-batch has news of, its whole event log so far, copies removed.

    The log lives in Spark's keyed state, so a batch costs work for its own keys only and a restart resumes from it.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass",
                                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    packed = stream.select(*[F.col(k).alias(f"key_{k}") for k in keys], F.to_json(F.struct(*stream.columns), EVENT_FORMAT).alias("event"))
    kept = packed.groupBy(*[f"key_{k}" for k in keys]).transformWithStateInPandas(KeptEvents(), "event string", "Append", "None")
    return kept.select(F.from_json("event", stream.schema, EVENT_FORMAT).alias("e")).select("e.*")


def history_batch(events: DataFrame, batch_id: int, histories: BatchLog, keys: list[str], order: list[str], values: list[str]) -> None:
    """Append the rebuilt history of the keys whose events these are; a key without versions leaves one empty row."""
    checkpoint_root(events.sparkSession)
    events = events.checkpoint()           # the keyed state is read once
    rebuilt = cdc.apply_scd2(cdc.with_op(events), keys, order, values)
    histories.write(events.select(*keys).distinct().join(rebuilt, keys, "left"), batch_id)


def current_history(spark: SparkSession, run_dir: StreamRun, keys: list[str]) -> DataFrame | None:
    """Each key's history as its newest batch left it."""
    log = BatchLog(run_dir.path("history")).read(spark, batch="__batch")
    if log is None:
        return None
    newest = log.groupBy(*keys).agg(F.max("__batch").alias("__batch"))
    return log.join(newest, [*keys, "__batch"], "left_semi").filter(F.col("__START_AT").isNotNull()).drop("__batch")


def customer_history_stream_run(spark: SparkSession, source: str, run_dir: StreamRun,
                                max_files: int | None = None) -> list[dict]:
    from ..plans.customers import ATTRIBUTES, EVENT_ORDER

    histories = BatchLog(run_dir.path("history"))
    events = all_events_of_touched_keys(stream_files(spark, source, max_files=max_files, lineage=False), ["customer_id"])
    q = (events.writeStream.option("checkpointLocation", run_dir.path("checkpoint"))
         .foreachBatch(lambda df, bid: history_batch(df, bid, histories, ["customer_id"], EVENT_ORDER, ATTRIBUTES))
         .trigger(availableNow=True).start())
    return run(q)


def customer_history_stream(spark: SparkSession, base: str) -> DataFrame:
    from ..sources.tables import table_path

    run_dir = StreamRun.fresh(spark, "customer_history")
    customer_history_stream_run(spark, table_path(base, "customer_cdc"), run_dir)
    out = current_history(spark, run_dir, ["customer_id"])
    if out is None:
        from ..plans.customers import customer_history
        out = customer_history(spark, base).limit(0)
    return out
