"""ledgerline: bronze, silver and gold data pipelines for a retail bank, on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
Structured Streaming jobs (``streaming``) and ready-made jobs over the bank's
raw tables (``plans``).  Every job is one lazy Spark plan: Catalyst prunes
columns, pushes filters into the Parquet scans and picks the join strategy.
"""

__version__ = "0.1.0"
