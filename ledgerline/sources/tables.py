"""Named tables of the bank's lakehouse, stored as one Parquet dataset each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` (``<base>/<name>.parquet``).

    Only a plan is built: filters and projections applied later are pushed
    into the Parquet scan by Catalyst.
    """
    use_utc(spark)
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")
