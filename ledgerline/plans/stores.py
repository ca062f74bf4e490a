"""Sales marts of a retailer: sales per store, category and day, reconciled with the lines they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.quality import layer_counts
from ..operators.rows import union_all

SALE_COLUMNS = ["store_id", "country", "region", "category", "sale_date", "quantity", "amount"]


def _number(c: str) -> Column:
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def silver_sales(sales: DataFrame) -> DataFrame:
    """Sales with an amount above 0 (``SALE_COLUMNS``), missing countries, regions and categories named ``Unknown``."""
    names = {c: F.coalesce(c, F.lit("Unknown")) for c in ("country", "region", "category")}
    kept = sales.filter((F.col("amount") > 0) & ~F.isnan("amount"))
    return kept.withColumns({**names, "quantity": _number("quantity"), "sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")})


def sales_by(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Number of sales, units, revenue and mean value for each group of silver sales."""
    out = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("txn_count"), F.sum("quantity").alias("total_units"), F.sum("amount").alias("total_revenue"))
    return out.withColumn("avg_sale_value", F.col("total_revenue") / F.col("txn_count"))


def store_months(silver: DataFrame) -> DataFrame:
    return sales_by(silver, ["store_id", "country", "region", "sale_year", "sale_month"])


def revenue_check(layers: dict[str, tuple[DataFrame, str]], tolerance: float = 1e-6) -> DataFrame:
    """Revenue of each layer (a DataFrame and its revenue column), and whether it equals that of the first one."""
    rows = union_all([df.agg(F.coalesce(F.sum(_number(c)), F.lit(0.0)).alias("revenue")).withColumn("layer", F.lit(n)) for n, (df, c) in layers.items()])
    first = rows.filter(F.col("layer") == next(iter(layers))).select(F.col("revenue").alias("__first"))
    same = F.abs(F.col("revenue") - F.col("__first")) <= tolerance * F.greatest(F.abs("__first"), F.lit(1.0))
    return rows.crossJoin(F.broadcast(first)).select("layer", "revenue", same.alias("equal"))


def write_store_layers(lines: DataFrame, sales: DataFrame, target: str) -> dict[str, str]:
    """Write silver sales, their marts per store, category and day, row counts and the revenue check under ``target``.

    ``lines`` are the raw sales, copies included; ``sales`` has each of them once.
    """
    from .refresh import write_layers

    silver = silver_sales(sales)
    marts = {"gold_store_months": store_months(silver), "gold_category_months": sales_by(silver, ["category", "sale_year", "sale_month"]),
             "gold_daily_revenue": sales_by(silver, ["sale_date"])}
    copies = lines.agg(F.count(F.lit(1)).alias("lines")).crossJoin(sales.agg(F.count(F.lit(1)).alias("sales")))
    counts = layer_counts({"raw": lines, "sales": sales, "silver": silver, **marts}, {})
    positive = sales.filter((F.col("amount") > 0) & ~F.isnan("amount"))
    revenue = revenue_check({"raw": (positive, "amount"), "silver": (silver, "amount"), **{n: (m, "total_revenue") for n, m in marts.items()}})
    return write_layers({"silver_sales": silver, **marts, "layer_counts": counts, "revenue_check": revenue,
                         "copies_dropped": copies.select("lines", "sales", (F.col("lines") - F.col("sales")).alias("copies"))}, target)
