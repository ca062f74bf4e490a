"""Readers, writers and payload parsing: hinted CSV reads, file lineage, JSON on batch and stream, SQL functions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.operators.privacy import register_sql_functions
from ledgerline.sources.files import (add_ingest_metadata, append_unread_files, file_profile, read_current, read_source,
                                      read_text_csv, read_with_hints, write_table)
from ledgerline.sources.tables import table
from ledgerline.streaming.tables import BatchLog


def write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_hints_keep_leading_zeros_and_money(spark, tmp_path):
    folder = str(tmp_path / "csv")
    # made-up landing lines for the test
    write_csv(folder, "a.csv", "txn_id,mcc_code,amount,txn_date\nT1,0742,10.50,2024-01-05\nT2,5411,-3.25,2024-01-06\n")
    df = read_with_hints(spark, folder, "csv", {"mcc_code": "string", "amount": "decimal(15,2)"}, {"header": "true"})
    types = dict(df.dtypes)
    assert types["mcc_code"] == "string" and types["amount"] == "decimal(15,2)"
    assert [r["mcc_code"] for r in df.orderBy("txn_id").collect()] == ["0742", "5411"]
    text = read_text_csv(spark, folder, ["txn_id", "mcc_code", "amount", "txn_date"])
    assert dict(text.dtypes)["amount"] == "string" and text.filter(F.col("_file_path").endswith("a.csv")).count() == 2


def test_ingest_metadata_and_file_profile(spark, tmp_path):
    folder = str(tmp_path / "csv")
    write_csv(folder, "a.csv", "id\n1\n2\n")
    write_csv(folder, "b.csv", "id\n3\n")
    df = add_ingest_metadata(read_source(spark, folder, "csv", "id int", {"header": "true"}), "core_banking", 7,
                             F.lit(dt.datetime(2025, 7, 1)).cast("timestamp"), files=True)
    names = sorted(r["_file_name"] for r in df.select("_file_name").distinct().collect())
    assert names == ["a.csv", "b.csv"] and df.filter(F.col("_batch_id") != "7").count() == 0
    out = str(tmp_path / "pq")
    write_table(df.drop("_file_path", "_file_name", "_file_modified"), out, mode="error")
    prof = {os.path.basename(r["file_path"]): r["rows"] for r in file_profile(spark, out).collect()}
    assert sum(prof.values()) == 3


def test_overwrite_writes_a_new_version(spark, tmp_path):
    target = str(tmp_path / "t")
    write_table(spark.range(3), target, mode="overwrite")
    write_table(spark.range(5), target, mode="overwrite")
    assert read_current(spark, target).count() == 5
    assert len([d for d in os.listdir(target) if d.startswith("v=")]) == 2


def test_sql_functions_are_callable(spark):
    register_sql_functions(spark)
    # made-up e-mail, card number and name for the test
    row = spark.sql("SELECT mask_email('ab@x.org') AS e, mask_card('4111111111111111') AS c, "
                    "name_token(' Ana ') AS t, name_token('ana') AS u").first()
    assert row["e"] == "ab***@x.org" and row["c"] == "****-****-****-1111" and row["t"] == row["u"]


def test_loaded_files_are_not_opened_again(spark, tmp_path):
    source, target = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    opened = []

    def read(paths):
        opened.append(len(paths))
        return spark.read.schema("a string").csv(paths)

    load = lambda **options: sorted(r.a for r in append_unread_files(spark, str(source), target, read, **options).collect())
    (source / "one [1] {x}*.csv").write_text("1\n2\n")
    assert load() == ["1", "2"]
    (source / "one [1] {x}*.csv").write_text("9\n9\n")  # stays unread
    (source / "two 20%.csv").write_text("3\n")
    assert load() == ["1", "2", "3"]
    assert load() == ["1", "2", "3"]
    # rows of a load that never got to the list of files give way to the next load
    BatchLog(f"{target}/rows").write(spark.createDataFrame([("lost",)], "a string"), 2)
    assert load() == ["1", "2", "3"]
    (source / "three.csv").write_text("4\n")
    assert load() == ["1", "2", "3", "4"]
    assert load(force=True) == sorted(["1", "2", "3", "4", "9", "9", "3", "4"])
    assert opened == [1, 1, 1, 3]
