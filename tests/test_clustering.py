"""Clustered files let a filter on either column skip most of them; all rows are made up for the test."""

import os

from pyspark.sql import functions as F

from ledgerline.sources.files import hilbert, write_clustered


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    path = [(r.x, r.y) for r in cells.withColumn("d", hilbert(F.col("x"), F.col("y"), 3)).orderBy("d").collect()]
    assert len(set(path)) == 64
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(path, path[1:]))


def test_filters_on_either_column_skip_files(spark, tmp_path):
    # a third of the rows share one account; amounts are very uneven
    rows = spark.range(40_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id") % 100_000).alias("account"),
                                      F.pow(F.lit(1.0005), F.pmod(F.hash("id"), F.lit(20_000))).alias("amount"),
                                      F.when(F.col("id") % 101 != 0, F.col("id")).alias("id"))
    path = write_clustered(rows, str(tmp_path / "files"), ["account"], num_files=64, along=("account", "amount"))
    back = spark.read.parquet(path)
    assert back.count() == 40_000 and back.columns == rows.columns
    spans = back.groupBy(F.col("_metadata.file_path")).agg(*[f(c).alias(f"{n}_{c}") for c in ("account", "amount") for n, f in (("lo", F.min), ("hi", F.max))]).collect()
    assert len(spans) > 40
    for column, values in (("account", (50_000, -50_000)), ("amount", (1.5, 5.0, 500.0))):
        for value in values:
            read = sum(s[f"lo_{column}"] <= value <= s[f"hi_{column}"] for s in spans)
            assert read <= len(spans) / 3


def test_small_tables_are_one_file(spark, tmp_path):
    write_clustered(spark.range(1000), str(tmp_path / "small"), ["id"])
    assert sum(f.endswith(".parquet") for f in os.listdir(tmp_path / "small")) == 1


def test_rows_that_pack_well_still_go_to_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerline.sources.files.SORTED_BYTES", 250_000)
    rows = spark.range(4000).select("id", F.repeat(F.lit("x"), 234).alias("text"))
    write_clustered(rows, str(tmp_path / "packed"), ["id"])
    per_file = [r["count"] for r in spark.read.parquet(str(tmp_path / "packed")).groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(per_file) == 4 and sum(per_file) == 4000 and max(per_file) < 2000
