"""Viewing marts of a streaming service, from playback sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.cleanse import dedup_latest

COMPLETE = 0.9


def watched_sessions(sessions: DataFrame) -> DataFrame:
    """The newest record of each session that ended after it began, with ``view_date`` (UTC) and ``minutes``."""
    newest = dedup_latest(sessions, ["session_id"], [F.desc("ingest_ts")])
    return newest.filter(F.col("end_ts") > F.col("start_ts")).withColumns({
        "view_date": F.to_date("start_ts"), "minutes": (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 60e6})


def _viewing() -> list[Column]:
    complete = F.count_if(F.col("watch_pct") >= COMPLETE)
    return [F.count(F.lit(1)).alias("view_count"), F.count_distinct("subscriber_id").alias("unique_viewers"),
            F.avg("minutes").alias("avg_watch_min"), (100.0 * complete / F.count(F.lit(1))).alias("completion_pct")]


def viewing_by(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Views, viewers, mean minutes and percent watched to the end, for each group of watched sessions."""
    return sessions.groupBy(*keys).agg(*_viewing())


def with_plan(sessions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each session once, with the ``plan_id`` held on its date; sessions without a subscription are left out.

    Of several subscriptions that cover the date the one that began last counts, then the highest id.
    """
    plans = subscriptions.select(F.col("subscriber_id").alias("__subscriber"), "plan_id", "subscription_id", "start_date", "end_date")
    covers = ((F.col("subscriber_id") == F.col("__subscriber")) & (F.col("start_date") <= F.col("view_date"))
              & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("view_date"))))
    held = sessions.select("subscriber_id", "view_date").distinct().join(plans, covers).groupBy("subscriber_id", "view_date").agg(
        F.max_by("plan_id", F.struct("start_date", "subscription_id")).alias("plan_id"))
    return sessions.join(held, ["subscriber_id", "view_date"])


def plan_viewing(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Active subscribers, total and mean minutes of each group of watched sessions."""
    return sessions.groupBy(*keys).agg(F.count_distinct("subscriber_id").alias("active_subscribers"),
                                       F.sum("minutes").alias("total_watch_minutes"), F.avg("minutes").alias("avg_watch_minutes"))


def write_media_layers(sessions: DataFrame, target: str) -> dict[str, str]:
    """Write watched sessions, daily viewing per genre and country, and viewing per title under ``target``."""
    from .refresh import write_layers

    watched = watched_sessions(sessions)
    return write_layers({"silver_sessions": watched, "gold_daily_viewing": viewing_by(watched, ["view_date", "genre", "country"]),
                         "gold_title_popularity": viewing_by(watched, ["content_id"])}, target)
