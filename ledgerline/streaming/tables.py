"""Versioned and bucketed Parquet targets for micro-batch merges.

A merge must not overwrite the path it reads, so each micro-batch writes the
new state of the target into its own folder ``v=<batch>-<attempt>`` and later
batches read the newest complete folder.  A replayed batch writes a new
attempt folder; nothing is ever deleted, so a failed attempt can only leave
an incomplete folder, which readers skip (no ``_SUCCESS`` marker).
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)-([0-9a-f]+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), status.getPath().toString(), status.getModificationTime()))
    found.sort(key=lambda x: (x[0], x[2]))
    return [(v, p) for v, p, _ in found]


class VersionedTable:
    """A table whose every micro-batch state is a new folder under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def latest_path(self, spark: SparkSession, before: int | None = None) -> str | None:
        versions = [(v, p) for v, p in _complete_versions(spark, self.root) if before is None or v < before]
        return versions[-1][1] if versions else None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        path = self.latest_path(spark, before)
        return spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path


class BucketedTable:
    """A table in key buckets, of which a micro-batch rewrites only those that its keys fall into.

    Each batch writes its buckets into a new folder and then a small list that names the current folder of
    every bucket. Readers take the newest list, so a batch is seen whole or not at all; a batch that runs
    again starts from the list of the batch before it. ``buckets`` is fixed when the table is made.
    """

    _LIST = re.compile(r"^(\d+)-[0-9a-f]+\.json$")

    def __init__(self, root: str, keys: list[str], buckets: int = 64):
        self.root, self.keys, self.buckets = root.rstrip("/"), keys, buckets

    def _current(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        fs, path, jvm = _fs(spark, f"{self.root}/current")
        if not fs.exists(path):
            return {}
        lists = [(int(m.group(1)), s.getModificationTime(), s.getPath()) for s in fs.listStatus(path)
                 if (m := self._LIST.match(s.getPath().getName())) and (before is None or int(m.group(1)) < before)]
        if not lists:
            return {}
        source = fs.open(max(lists, key=lambda x: x[:2])[2])
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
        return {int(b): f for b, f in json.loads(text).items()}

    def read(self, spark: SparkSession, before: int | None = None, only: list[int] | None = None) -> DataFrame | None:
        """The table as of the newest batch (``before`` a given one), or only some of its buckets; None if empty."""
        folders = [f for b, f in sorted(self._current(spark, before).items()) if only is None or b in only]
        return spark.read.parquet(*[f"{self.root}/{f}" for f in folders]) if folders else None

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of ``changes`` by ``merge(their rows so far, changes)``; returns those buckets."""
        spark = changes.sparkSession
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        if not touched:
            return []
        merged = merge(self.read(spark, batch_id, touched), changes).withColumn("__bucket", bucket)
        folder = f"v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        # few large files for each bucket, and no large bucket in a single task
        merged.hint("rebalance", F.col("__bucket")).write.mode("errorifexists").partitionBy("__bucket").parquet(f"{self.root}/{folder}")
        fs, path, jvm = _fs(spark, f"{self.root}/{folder}")
        written = {s.getPath().getName() for s in fs.listStatus(path)}
        current = {b: f for b, f in self._current(spark, batch_id).items() if b not in touched}
        current |= {b: f"{folder}/__bucket={b}" for b in touched if f"__bucket={b}" in written}
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}.json"
        unfinished = jvm.org.apache.hadoop.fs.Path(f"{self.root}/current/_{name}")
        out = fs.create(unfinished)
        out.write(bytearray(json.dumps(current).encode()))
        out.close()
        fs.rename(unfinished, jvm.org.apache.hadoop.fs.Path(f"{self.root}/current/{name}"))
        return touched


class BatchLog:
    """Append-only folders, one per micro-batch attempt; readers take the newest complete attempt per batch."""

    _NAME = re.compile(r"^b=(\d+)-([0-9a-f]+)$")

    def __init__(self, root: str):
        self.root = root

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Write one attempt."""
        path = f"{self.root}/b={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)

    def paths(self, spark: SparkSession, before: int | None = None) -> list[str]:
        fs, root, jvm = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        best: dict[int, tuple[int, str]] = {}
        for st in fs.listStatus(root):
            m = self._NAME.match(st.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                b = int(m.group(1))
                if (before is None or b < before) and (b not in best or st.getModificationTime() >= best[b][0]):
                    best[b] = (st.getModificationTime(), st.getPath().toString())
        return [best[b][1] for b in sorted(best)]

    def read(self, spark: SparkSession, schema: StructType | None = None, before: int | None = None, batch: str | None = None) -> DataFrame | None:
        """All batches (``before`` a given one); with ``batch`` a column of that name has each row's batch number."""
        paths = self.paths(spark, before)
        if not paths:
            return None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        # the attempt folders are named b=<batch>-<id>; reading from the log root keeps
        # partition discovery consistent across attempts, and that name column is dropped
        df = reader.option("basePath", self.root).parquet(*paths)
        if batch:
            df = df.withColumn(batch, F.regexp_extract(F.col("_metadata.file_path"), r"/b=(\d+)-[0-9a-f]+/", 1).cast("long"))
        return df.drop("b") if "b" in df.columns else df
