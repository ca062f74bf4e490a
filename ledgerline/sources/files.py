"""File sources and sinks: typed reads, ingest metadata, idempotent loads, rescue, schema evolution."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.rows import ordered_row_numbers


def read_source(spark: SparkSession, path: str | list[str], fmt: str = "parquet", schema: str | StructType | None = None,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Batch scan of Parquet, CSV (header, date format, null token) or JSON files, or a table name."""
    if fmt == "table":
        return spark.table(path)
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_with_hints(spark: SparkSession, path: str, fmt: str, hints: Mapping[str, str],
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Read files with some column types pinned and the rest inferred.

    The inferred schema is overlaid with the hinted types and the files are
    read once more with that fixed schema, so pinned columns (codes with
    leading zeros, money) are never guessed.
    """
    inferred = spark.read.format(fmt).options(**(options or {})).option("inferSchema", "true").load(path).schema
    fields = []
    for f in inferred.fields:
        if f.name in hints:
            fields.append(StructField(f.name, StructType.fromDDL(f"x {hints[f.name]}").fields[0].dataType, True))
        else:
            fields.append(f)
    return spark.read.format(fmt).options(**(options or {})).schema(StructType(fields)).load(path)


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files read as text with a header and a fixed all-string schema, with file lineage."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = spark.read.option("header", "true").schema(schema).csv(path)
    return df.withColumns({"_file_path": F.col("_metadata.file_path"),
                           "_file_modified": F.col("_metadata.file_modification_time")})


def add_ingest_metadata(df: DataFrame, source: str, batch_id: int | str | None = None,
                        as_of: Column | None = None, files: bool = False) -> DataFrame:
    """Stamp ingest time, batch and source system; for file scans add path, name and modification time."""
    cols = {"_ingest_ts": as_of if as_of is not None else F.current_timestamp(),
            "_source_system": F.lit(source),
            "_batch_id": F.lit(batch_id).cast("string")}
    if files:
        cols.update({"_file_path": F.col("_metadata.file_path"), "_file_name": F.col("_metadata.file_name"),
                     "_file_modified": F.col("_metadata.file_modification_time")})
    return df.withColumns(cols)


def write_table(df: DataFrame, target: str, mode: str = "error", partition_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write files in mode append, ignore, error or overwrite, optionally partitioned; returns the path.

    ``overwrite`` never deletes what is there: it writes a new version folder
    under ``target`` (``read_current`` reads the newest complete one), so a
    reader of the old version is never cut off and a failed write leaves the
    previous version current.
    """
    if mode == "overwrite":
        from ..streaming.tables import VersionedTable

        return VersionedTable(target).write(df, int(time.time() * 1000), partition_by)
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)
    return target


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest complete version written by ``write_table(..., mode="overwrite")``."""
    from ..streaming.tables import VersionedTable

    return VersionedTable(target).read(spark)


def load_new_files(rows: DataFrame, target: DataFrame | None, path_col: str = "_file_path",
                   force: bool = False) -> DataFrame:
    """Rows of every file whose path the target does not hold yet (all files with ``force``).

    The check is an anti join on the file path against the distinct paths
    already loaded, so re-running a load appends nothing.
    """
    if target is None or force:
        return rows
    loaded = target.select(path_col).distinct()
    return rows.join(loaded, path_col, "left_anti")


def append_unread_files(spark: SparkSession, source: str, target: str, read: Callable[[list[str]], DataFrame],
                        force: bool = False) -> DataFrame:
    """Append the files below ``source`` that ``target`` hasn't loaded yet, and return all its rows.

    ``read`` gets the paths of the new files only, so no loaded file is opened again; with ``force`` it gets all.
    ``<target>/files`` lists the loaded files and is written last. A load that fails before that is
    repeated by the next one, whose rows replace what it left. A file that changes under the same path isn't read again.
    """
    from ..streaming.tables import BatchLog

    rows, listed = BatchLog(f"{target}/rows"), BatchLog(f"{target}/files")
    # without its content column this source lists files and opens none
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).select("path", "length", "modificationTime")
    loaded, number = listed.read(spark, batch="load"), 0
    if loaded is not None:
        number = loaded.agg(F.max("load")).first()[0] + 1
        found = found if force else found.join(loaded.select("path"), "path", "left_anti")
    # reading a set of files takes their paths to the driver in any case
    paths = [r[0] for r in found.select("path").orderBy("path").toLocalIterator()]
    if paths:
        new = spark.createDataFrame([(p,) for p in paths], "path string")
        rows.write(read([re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]), number)
        listed.write(found.join(new, "path", "left_semi"), number)
    return rows.read(spark, before=number + bool(paths))


def rescue_malformed(df: DataFrame, rules: Mapping[str, tuple[str, str, str | None]],
                     rescue_col: str = "_rescued_data") -> DataFrame:
    """Type text columns against a schema; keep unparsable raw text in a rescue map.

    ``rules`` maps column -> (type, full-match pattern, datetime format or None).
    Empty text is NULL and not malformed.  Text that does not parse gives a
    NULL value and an entry ``column -> raw text``; the map is NULL when
    nothing failed, and ``quarantined`` says whether it is set.
    """
    typed = {}
    failures = []
    for name, (dtype, pattern, fmt) in rules.items():
        raw = F.col(name)
        present = raw.isNotNull() & (raw != "")
        if fmt:
            parsed = F.try_to_timestamp(raw, F.lit(fmt))
            parsed = parsed.cast(dtype) if dtype == "date" else parsed
        else:
            parsed = raw.try_cast(dtype)
        value = F.when(present & raw.rlike(pattern), parsed)
        typed[name] = value
        failures.append(F.when(present & value.isNull(), F.struct(F.lit(name).alias("k"), raw.alias("v"))))
    entries = F.filter(F.array(*failures), lambda x: x.isNotNull())
    rescued = F.when(F.size(entries) > 0, F.map_from_entries(entries))
    out = df.withColumn(rescue_col, rescued).withColumns(typed)
    return out.withColumn("quarantined", F.col(rescue_col).isNotNull())


def evolve_schema(target: DataFrame, batch: DataFrame, mode: str = "addNewColumns",
                  rescue_col: str = "_rescued_data") -> DataFrame:
    """Append ``batch`` to ``target`` under a schema-evolution mode.

    ``addNewColumns`` widens the target (earlier rows read NULL);
    ``failOnNewColumns`` raises on any new column; ``rescue`` keeps the target
    schema and packs new columns into a string map.
    """
    new = [c for c in batch.columns if c not in target.columns]
    if not new or mode == "addNewColumns":
        return target.unionByName(batch, allowMissingColumns=True)
    if mode == "failOnNewColumns":
        raise ValueError(f"new columns in batch: {new}")
    if mode == "rescue":
        packed = F.map_from_entries(F.filter(F.array(*[
            F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")))
            for c in new]), lambda x: x.isNotNull()))
        b = batch.withColumn(rescue_col, F.when(F.size(packed) > 0, packed)).drop(*new)
        t = target if rescue_col in target.columns else target.withColumn(
            rescue_col, F.lit(None).cast("map<string,string>"))
        return t.unionByName(b, allowMissingColumns=True)
    raise ValueError(mode)


def evolve_schema_report(rows: DataFrame, file_col: str, order_col: str, base_columns: list[str],
                         optional_columns: list[str]) -> DataFrame:
    """Per file in load order: load number, rows and target column count under add-new-columns.

    A file carries an optional column if any of its rows has a value there.
    The first file carrying a column adds it to the target for itself and
    every later file.  Files are numbered with distributed row numbers.
    """
    files = rows.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("row_count"), F.max(order_col).alias("__order"),
        *[F.bool_or(F.col(c).isNotNull()).alias(f"__has_{c}") for c in optional_columns])
    numbered = ordered_row_numbers(files, ["__order", file_col], "load_no")
    firsts = numbered.agg(*[F.min(F.when(F.col(f"__has_{c}"), F.col("load_no"))).alias(f"__first_{c}")
                            for c in optional_columns])
    out = numbered.crossJoin(F.broadcast(firsts))
    added = sum((F.when(F.col("load_no") >= F.col(f"__first_{c}"), 1).otherwise(0) for c in optional_columns),
                F.lit(0))
    return out.select(file_col, F.col("load_no").cast("int").alias("load_no"), "row_count",
                      (F.lit(len(base_columns)) + added).cast("int").alias("target_columns"))


def parse_json_feed(df: DataFrame, body: str, fields: Mapping[str, str], keep: list[str],
                    ok_col: str = "parsed_ok") -> DataFrame:
    """Typed fields from a JSON message body; works the same on batch and streaming frames.

    A body that is not a JSON object gives NULL in every field and
    ``parsed_ok`` false; JSON null or a missing key gives NULL; extra keys are
    ignored.  Values are read as text and cast safely, so a wrong type is NULL.
    """
    v = F.try_parse_json(F.col(body))
    obj_ok = F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    cols = {name: F.when(obj_ok, F.try_variant_get(v, f"$.{name}", dtype)) for name, dtype in fields.items()}
    return df.select(*keep, *[c.alias(n) for n, c in cols.items()], obj_ok.alias(ok_col))


#: Size of a data file that scans read well.
FILE_BYTES = 256 * 1024 * 1024
#: Most bytes of rows that one task sorts into a file. Parquet may pack them many times tighter.
SORTED_BYTES = 512 * 1024 * 1024


def row_bytes(df: DataFrame) -> int:
    """About how many bytes the rows take unpacked: their text and binary values, and eight bytes for each column."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return df.agg(F.sum(sum(texts, F.lit(8 * len(df.columns)).cast("long")))).first()[0] or 0


def hilbert(x: Column, y: Column, bits: int) -> Column:
    """The place of a cell on a Hilbert curve over ``2**bits`` x ``2**bits`` cells; neighbours on the curve are neighbours in both."""
    top = (1 << bits) - 1

    def step(at: Column, side: Column) -> Column:
        right, up = at["x"].bitwiseAND(side) > 0, at["y"].bitwiseAND(side) > 0
        quarter = F.when(right & up, 2).when(right, 3).when(up, 1).otherwise(0)
        # the lower quarters are turned, so that the curve enters and leaves them at the right corner
        turned_x = F.when(up, at["x"]).when(right, top - at["y"]).otherwise(at["y"])
        turned_y = F.when(up, at["y"]).when(right, top - at["x"]).otherwise(at["x"])
        return F.struct((at["d"] + quarter * side * side).cast("long").alias("d"), turned_x.cast("long").alias("x"), turned_y.cast("long").alias("y"))

    start = F.struct(F.lit(0).cast("long").alias("d"), x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.array(*[F.lit(1 << b).cast("long") for b in reversed(range(bits))]), start, step, lambda at: at["d"])


def write_clustered(df: DataFrame, path: str, cols: list[str], num_files: int | None = None,
                    along: tuple[str, str] | None = None, bits: int = 6) -> str:
    """Rewrite as files of up to ``FILE_BYTES``, range-partitioned and sorted by ``cols`` so scans skip data.

    Each file is sorted by one task, so one of ``SORTED_BYTES`` unpacked rows is full as well.

    With ``along`` rows follow a Hilbert curve over two columns (numbers or times) instead, so a filter on either
    one skips most files. Each is first ranked into ``2**bits`` groups of equal size, so skewed values spread as well.
    """
    from ..operators.joins import estimated_bytes

    n = num_files or max(1, -(-(estimated_bytes(df) or 0) // FILE_BYTES), -(-row_bytes(df) // SORTED_BYTES))
    out, order = df, cols
    if along:
        kinds = dict(df.dtypes)
        numbers = [F.unix_micros(c) if kinds[c].startswith("timestamp") else F.col(c).cast("double") for c in along]
        shares = [i / (1 << bits) for i in range(1, 1 << bits)]
        limits = df.agg(*[F.percentile_approx(v, shares).alias(f"__limits{i}") for i, v in enumerate(numbers)])

        def rank(limits: str, value: Column) -> Column:
            return F.when(value.isNull(), 0).otherwise(F.size(F.filter(limits, lambda limit: limit < value)))

        place = hilbert(*[rank(f"__limits{i}", v) for i, v in enumerate(numbers)], bits)
        out = out.crossJoin(F.broadcast(limits)).withColumn("__place", place).drop("__limits0", "__limits1")
        order = ["__place", *along]
    out = out.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("__place")
    out.write.mode("errorifexists").parquet(path)
    return path


def file_profile(spark: SparkSession, path: str) -> DataFrame:
    """File count, bytes and rows per file of a Parquet dataset (from ``_metadata``)."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
