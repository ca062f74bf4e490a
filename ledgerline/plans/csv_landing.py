"""Land CSV transaction files: numbered raw records, a quarantine of malformed ones, and deduplicated silver rows."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import conform
from ..session import use_utc
from ..sources.files import add_ingest_metadata, append_unread_files, read_current, read_source, rescue_malformed, write_table
from .landing import RESCUE_RULES

#: Columns of the files in order; older files end before the last one.
CSV_COLUMNS = ["transaction_id", "account_id", "customer_id", "txn_date", "txn_ts", "amount", "txn_type", "merchant_name", "mcc_code", "status", "channel"]


def number_records(rows: DataFrame, file_col: str = "source_file", name: str = "line_number") -> DataFrame:
    """Add each record's position in its file, where the header is 1.

    Must follow the scan directly, and the scan must read a file in one piece, as multi-line CSV scans do.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, line = None, 1
        for batch in batches:
            lines = []
            for file in batch.column(batch.schema.names.index(file_col)).to_pylist():
                line = line + 1 if file == current else 2
                current = file
                lines.append(line)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lines, pa.int64())], names=[*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(number, f"{fields}, `{name}` bigint")


def append_new_files(spark: SparkSession, source: str, target: str) -> str:
    """Append the records of files not loaded yet to ``<target>/bronze`` and return its path.

    The stream's progress in ``target`` records the loaded files, so they are not even opened again.
    ``source_file`` is the path below ``source``.
    """
    use_utc(spark)
    bronze = os.path.join(target, "bronze")
    files = (spark.readStream.schema(", ".join(f"{c} string" for c in CSV_COLUMNS))
             # files may arrive long after newer ones, so none is ever too old
             .options(header=True, multiLine=True, quote='"', escape='"', recursiveFileLookup=True, maxFileAge="36500d").csv(source))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = source.rstrip("/")
    rows = files.select("*", F.substr(path, F.instr(path, F.lit(root)) + F.lit(len(root))).alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("_file_modified"))
    stream = number_records(rows).withColumn("_ingest_ts", F.current_timestamp()).writeStream.format("parquet")
    stream.option("checkpointLocation", os.path.join(target, "bronze_progress")).trigger(availableNow=True).start(bronze).awaitTermination()
    return bronze


def record_outcomes(bronze: DataFrame) -> DataFrame:
    """Type the raw records and say where each goes.

    ``outcome`` is ``quarantine`` for a malformed value; ``dropped`` without an account, an amount or a known type;
    ``silver`` for the record of a transaction from the latest file; and ``superseded`` for its other records.
    """
    rows = rescue_malformed(bronze.withColumn("raw", F.struct(*CSV_COLUMNS)), RESCUE_RULES)
    usable = F.coalesce((F.col("account_id") != "") & F.col("amount").isNotNull() & F.col("txn_type").isin("DEBIT", "CREDIT"), F.lit(False))
    rows = rows.withColumn("outcome", F.when(F.col("quarantined"), "quarantine").when(~usable, "dropped"))
    # a grouped maximum joined back by record, so that a transaction id with very many records isn't sorted in one task
    latest = rows.filter("outcome is null").groupBy("transaction_id").agg(F.max(F.struct("_file_modified", "source_file", "line_number")).alias("last"))
    latest = latest.select("last.source_file", "last.line_number", F.lit("silver").alias("__chosen"))
    return rows.join(latest, ["source_file", "line_number"], "left").withColumn(
        "outcome", F.coalesce("outcome", "__chosen", F.lit("superseded"))).drop("__chosen", "quarantined")


def land_csv_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load new CSV files below ``source`` and rebuild the tables under ``target``; returns every record with its outcome.

    ``bronze`` holds raw records with file, line number and ingest time, ``records`` all typed records with their
    outcome, ``quarantine`` the raw values of malformed ones, and ``silver`` one row per transaction.
    """
    bronze = append_new_files(spark, source, target)
    write_table(record_outcomes(spark.read.parquet(bronze)), os.path.join(target, "records"), "overwrite")
    records = read_current(spark, os.path.join(target, "records"))
    lineage = ["source_file", "line_number", "_file_modified", "_ingest_ts"]
    write_table(records.filter("outcome = 'quarantine'").select("raw.*", "_rescued_data", *lineage), os.path.join(target, "quarantine"), "overwrite")
    write_table(records.filter("outcome = 'silver'").select(*CSV_COLUMNS, *lineage), os.path.join(target, "silver"), "overwrite")
    return conform(records, "source_file string, line_number bigint, transaction_id string, txn_date date, txn_ts timestamp, "
                            "amount decimal(15,2), outcome string")


def bulk_load_csv(spark: SparkSession, source: str, target: str, batch: str, force: bool = False) -> DataFrame:
    """Append the CSV files below ``source`` that ``target`` doesn't hold to its raw table, with file, batch and ingest time.

    Returns one row for each loaded file: its rows, the first and last ``txn_ts`` and when it was loaded.
    """
    use_utc(spark)
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    options = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}

    def read(paths: list[str]) -> DataFrame:
        return add_ingest_metadata(read_source(spark, paths, "csv", schema, options), "core_banking", batch, files=True)

    rows = append_unread_files(spark, source, target, read, force)
    return rows.groupBy("_file_path", "_batch_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("txn_ts").alias("first_txn_ts"), F.max("txn_ts").alias("last_txn_ts"),
        F.max("_ingest_ts").alias("loaded_ts"))
