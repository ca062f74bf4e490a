"""Incremental customer merge runs with a stored high-water mark and control table.

Each run reads the change batches above the stored mark, merges them into
the SCD 1 target and appends the new mark with the rows read.  Target and
control table are versioned folders under a root, so re-running a finished
batch reads nothing new and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc
from ..streaming.tables import VersionedTable
from .customers import MERGE_ORDER


class IncrementalCustomerMerge:
    """SCD 1 customer target kept under ``root`` with a control table of marks."""

    def __init__(self, root: str):
        self.target = VersionedTable(f"{root}/target")
        self.control = VersionedTable(f"{root}/control")

    def run(self, spark: SparkSession, log: DataFrame, run_no: int) -> DataFrame:
        """Apply every change above the stored mark; returns the control row written."""
        control = self.control.read(spark)
        changes, ctl = cdc.incremental_batch(log, control, "_batch_id")
        target = self.target.read(spark)
        merged = cdc.merge_run(target, changes, ["customer_id"], MERGE_ORDER)
        self.target.write(merged, run_no)
        history = ctl if control is None else control.unionByName(ctl)
        self.control.write(history, run_no)
        return ctl

    def current(self, spark: SparkSession) -> DataFrame:
        """Present customers: the applied change of every key whose last change is not a delete."""
        return self.target.read(spark).filter(~F.col("__deleted")).drop("__deleted")
