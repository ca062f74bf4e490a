"""Retail, media and portfolio marts over the order, line-item, part and event tables.

The tables stand in for the retail and streaming domains: an order is a
basket, a line item an order line, a part a product, a supplier a holding
account; ``events`` of type view are viewing sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import conform, dedup_latest
from ..operators.joins import enrich, join_aggregates, star_join
from ..sources.tables import table
from .silver import AS_OF

RETAIL_AS_OF = "2001-08-02"
MEDIA_AS_OF = "2024-01-31"


def _line_total() -> F.Column:
    return F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))


def retail_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    orders = table(spark, base, "orders").select("o_orderkey", "o_orderdate")
    parts = table(spark, base, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_type").alias("category"))
    lines = table(spark, base, "lineitem").select("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice",
                                                  "l_discount")
    df = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).join(parts, "l_partkey")
    out = df.groupBy("category", F.trunc(F.to_date("o_orderdate"), "month").alias("month")).agg(
        F.count_distinct("o_orderkey").alias("orders"), F.sum("l_quantity").alias("units"),
        F.sum(_line_total()).alias("revenue"), (100.0 * F.avg("l_discount")).alias("avg_discount_pct"))
    out = out.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
    return conform(out, "category string, month date, orders bigint, units double, revenue double, "
                        "avg_order_value double, avg_discount_pct double")


def retail_basket_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per month: orders, mean basket (lines and units per order) and the share of returned lines.

    Lines are aggregated per order first, so the month roll-up averages
    baskets, not lines.
    """
    orders = table(spark, base, "orders").select("o_orderkey", "o_orderdate")
    lines = table(spark, base, "lineitem").groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("l_quantity").alias("__units"),
        F.count_if(F.col("l_returnflag") == "R").alias("__returned"))
    df = orders.join(lines, F.col("o_orderkey") == F.col("l_orderkey"))
    out = df.groupBy(F.trunc(F.to_date("o_orderdate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("__lines").alias("avg_lines_per_order"),
        F.avg("__units").alias("avg_units_per_order"),
        (F.sum("__returned") / F.sum("__lines")).alias("return_rate"))
    return conform(out, "month date, orders bigint, avg_lines_per_order double, avg_units_per_order double, "
                        "return_rate double")


def retail_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    orders = table(spark, base, "orders").select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority")
    lines = table(spark, base, "lineitem").select("l_orderkey", "l_quantity", "l_extendedprice", "l_discount")
    df = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    out = df.groupBy(F.to_date("o_orderdate").alias("order_date"), F.col("o_orderpriority").alias("channel")).agg(
        F.count_distinct("o_orderkey").alias("orders"), F.count_distinct("o_custkey").alias("customers"),
        F.sum(_line_total()).alias("revenue"), F.sum("l_quantity").alias("units"))
    out = out.withColumn("revenue_per_order", F.col("revenue") / F.col("orders"))
    return conform(out, "order_date date, channel string, orders bigint, customers bigint, revenue double, "
                        "revenue_per_order double, units double")


def product_performance(spark: SparkSession, base: str, cost_share: float = 0.6) -> DataFrame:
    parts = table(spark, base, "part").select(F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name"),
                                              F.col("p_type").alias("category"), "p_retailprice")
    lines = table(spark, base, "lineitem").select(F.col("l_partkey").alias("product_id"), "l_orderkey", "l_quantity",
                                                  "l_extendedprice", "l_discount")
    # Aggregate the lines per product first, then join the product attributes.
    per = lines.groupBy("product_id").agg(
        F.count_distinct("l_orderkey").alias("orders"), F.sum("l_quantity").alias("units"),
        F.sum(_line_total()).alias("revenue"))
    out = per.join(parts, "product_id")
    out = out.withColumn("margin", F.col("revenue") - F.col("units") * F.lit(cost_share) * F.col("p_retailprice"))
    out = out.withColumn("margin_pct", F.when(F.col("revenue") == 0, F.lit(None))
                         .otherwise(100.0 * F.col("margin") / F.col("revenue")))
    return conform(out, "product_id bigint, product_name string, category string, orders bigint, units double, "
                        "revenue double, margin double, margin_pct double")


def customer_ltv(spark: SparkSession, base: str, as_of: str = RETAIL_AS_OF) -> DataFrame:
    cust = table(spark, base, "customer").select(F.col("c_custkey").alias("customer_id"))
    orders = table(spark, base, "orders").select(F.col("o_custkey").alias("customer_id"), "o_orderkey", "o_orderdate")
    lines = table(spark, base, "lineitem").groupBy("l_orderkey").agg(F.sum(_line_total()).alias("__order_total"))
    per_order = orders.join(lines, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    per_cust = per_order.groupBy("customer_id").agg(
        F.count_distinct("o_orderkey").alias("orders"), F.sum("__order_total").alias("total_spend"),
        F.to_date(F.min("o_orderdate")).alias("first_order"), F.to_date(F.max("o_orderdate")).alias("last_order"))
    out = cust.join(per_cust, "customer_id", "left").fillna({"orders": 0})
    out = out.withColumns({
        "avg_order_value": F.when((F.col("orders") > 0) & (F.col("total_spend") != 0),
                                  F.col("total_spend") / F.col("orders")),
        "recency_days": F.datediff(F.to_date(F.lit(as_of)), F.col("last_order"))})
    return conform(out, "customer_id bigint, orders bigint, total_spend double, avg_order_value double, "
                        "first_order date, last_order date, recency_days int")


def regional_sales(spark: SparkSession, base: str) -> DataFrame:
    orders = table(spark, base, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    cust = table(spark, base, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    nation = table(spark, base, "nation").select(F.col("n_nationkey").alias("c_nationkey"), "n_regionkey")
    region = table(spark, base, "region").select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("region"))
    lines = table(spark, base, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    df = star_join(orders, [(cust, "o_custkey"), (nation, "c_nationkey"), (region, "n_regionkey")])
    df = df.join(lines, F.col("l_orderkey") == F.col("o_orderkey"))
    out = df.groupBy("region", F.to_date("o_orderdate").alias("order_date")).agg(
        F.count_distinct("o_orderkey").alias("orders"), F.count_distinct("o_custkey").alias("active_customers"),
        F.sum(_line_total()).alias("revenue"), F.avg(_line_total()).alias("avg_line_value"))
    return conform(out, "region string, order_date date, orders bigint, active_customers bigint, "
                        "revenue double, avg_line_value double")


def portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per holding account: market value, cost, unrealized P&L and return, in exact decimals."""
    d = "decimal(38,10)"
    prices = table(spark, base, "part").select(F.col("p_partkey").alias("l_partkey"),
                                               F.col("p_retailprice").cast(d).alias("price"))
    pos = table(spark, base, "lineitem").select(F.col("l_suppkey").alias("account_id"), "l_partkey",
                                                F.col("l_quantity").cast(d).alias("quantity"),
                                                F.col("l_extendedprice").cast(d).alias("cost_basis"))
    df = enrich(pos, prices, "l_partkey", "inner")
    out = df.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum((F.col("quantity") * F.col("price")).cast(d)).cast(d).alias("market_value"),
        F.sum("cost_basis").cast(d).alias("cost"))
    out = out.withColumn("unrealized_pnl", (F.col("market_value") - F.col("cost")).cast(d))
    out = out.withColumn("return_pct", F.when(F.col("cost") == 0, F.lit(None)).otherwise(
        (F.col("unrealized_pnl") * F.lit(100) / F.col("cost")).cast("decimal(38,6)")))
    return conform(out, "account_id bigint, positions bigint, market_value decimal(38,10), cost decimal(38,10), "
                        "unrealized_pnl decimal(38,10), return_pct decimal(38,6)")


# ---------------------------------------------------------------- media

def viewing_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in viewing sessions: view events with content, minutes, completion and buffering."""
    ev = table(spark, base, "events").filter(F.col("event_type") == "view")
    return ev.select(
        F.col("user_id").alias("subscriber_id"), "event_id",
        F.pmod(F.col("event_id"), F.lit(50)).alias("content_id"),
        (F.col("value") / 10.0).alias("watch_minutes"),
        (F.pmod(F.col("event_id"), F.lit(3)) == 0).alias("completed"),
        F.pmod(F.col("event_id"), F.lit(5)).alias("buffering_events"),
        F.to_date("ts").alias("view_date"), "ts")


def _viewing_measures() -> list[F.Column]:
    return [F.count(F.lit(1)).alias("views"), F.count_distinct("subscriber_id").alias("viewers"),
            F.sum("watch_minutes").alias("watch_minutes"),
            (100.0 * F.count_if(F.col("completed")) / F.count(F.lit(1))).alias("completion_pct"),
            F.avg("buffering_events").alias("avg_buffering")]


def media_daily_streaming(spark: SparkSession, base: str) -> DataFrame:
    out = viewing_sessions(spark, base).groupBy("view_date").agg(*_viewing_measures())
    return conform(out, "view_date date, views bigint, viewers bigint, watch_minutes double, "
                        "completion_pct double, avg_buffering double")


def content_popularity(spark: SparkSession, base: str) -> DataFrame:
    out = viewing_sessions(spark, base).groupBy("content_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("subscriber_id").alias("viewers"),
        F.sum("watch_minutes").alias("watch_minutes"), F.avg("watch_minutes").alias("avg_minutes"),
        (100.0 * F.count_if(F.col("completed")) / F.count(F.lit(1))).alias("completion_pct"))
    return conform(out, "content_id bigint, views bigint, viewers bigint, watch_minutes double, "
                        "avg_minutes double, completion_pct double")


def _plan(c: F.Column) -> F.Column:
    m = F.pmod(c, F.lit(3))
    return F.when(m == 0, "basic").when(m == 1, "standard").otherwise("premium")


def plan_engagement(spark: SparkSession, base: str) -> DataFrame:
    s = viewing_sessions(spark, base)
    q = F.pmod(F.col("event_id"), F.lit(3))
    s = s.withColumns({"plan": _plan(F.col("subscriber_id")),
                       "quality": F.when(q == 0, "SD").when(q == 1, "HD").otherwise("UHD")})
    out = s.groupBy("plan", "quality").agg(*_viewing_measures())
    return conform(out, "plan string, quality string, views bigint, viewers bigint, watch_minutes double, "
                        "completion_pct double, avg_buffering double")


def subscription_kpis(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per subscriber: watch minutes from session start and end, mean watched share, percent of
    sessions watched to 90 percent, monthly recurring revenue and whether the subscriber has churned.

    A session without an end, or that ends before it starts, has no minutes.  Revenue counts the
    subscriptions open at ``as_of``; a subscriber has churned when all of them ended before.
    """
    sessions = dedup_latest(table(spark, base, "viewing_sessions"), ["session_id"], [F.desc("ingest_ts")])
    minutes = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 60e6
    watched = sessions.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.when(minutes >= 0, minutes)).alias("watch_minutes"),
        F.avg("watch_pct").cast("double").alias("avg_watched_share"),
        (100 * F.avg((F.col("watch_pct") >= 0.9).cast("int"))).alias("completion_pct"))
    day = F.to_date(F.lit(as_of))
    ended = F.coalesce(F.col("end_date") < day, F.lit(False))
    paying = ~ended & (F.col("start_date") <= day)
    subscribers = table(spark, base, "subscriptions").groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.coalesce(F.sum(F.when(paying, F.col("mrr"))), F.lit(0)).alias("mrr"),
        F.bool_and(ended).alias("churned"))
    return join_aggregates(subscribers, watched, "subscriber_id", fill={"sessions": 0, "watch_minutes": 0.0})
