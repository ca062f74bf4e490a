"""Re-sent events are dropped whenever they arrive; all events are made up for the test."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.streaming import jobs
from ledgerline.streaming.dedup import filter_segments, may_contain

T0 = datetime(2025, 5, 1, 23, 58)


def event(key, minutes, arrives, kind="app_open"):
    return key, 1, kind, T0 + timedelta(minutes=minutes), T0 + timedelta(minutes=arrives)


SCHEMA = "event_id string, user_id long, event_type string, event_ts timestamp, ingest_ts timestamp"


def test_copies_are_dropped_however_late_and_late_events_kept(spark, tmp_path):
    landing = str(tmp_path / "landing")
    run = jobs.StreamRun(str(tmp_path / "run"))
    files = [
        [event("a", 0, 1), event("a", 0, 2), event("b", 5, 6), event(None, 0, 1)],
        [event("a", 0, 300), event("c", -9000, 301), event("b", 5, 302)],       # copies hours late; a new event from last week
        [event("a", 4, 900), event("d", 900, 901), event("c", -9000, 902)],     # the same id on the next day
        [event("a", 2000, 2001), event("e", 2000, 2001)],
        [event("b", 5, 3000)],                                                  # nothing new
    ]
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.app_event_stream_dedup_run(spark, landing, run)                    # a restart each time
    got = sorted((r.event_id, r.event_ts, r.ingest_ts) for r in jobs.app_events_written(spark, run).collect())
    kept = [event("a", 0, 1), event("b", 5, 6), event("c", -9000, 301), event("d", 900, 901), event("e", 2000, 2001)]
    assert got == [(e[0], e[3], e[4]) for e in kept]
    sizes = [sum(len(r.bytes) for r in jobs.VersionedTable(run.path("seen")).read(spark, before=n).collect()) for n in (1, 5)]
    assert sizes[1] <= 5 * 3 * 4096 and sizes[0] <= sizes[1]


def test_one_file_per_batch_equals_one_batch(spark, sf0001, tmp_path):
    from ledgerline.sources.tables import table
    from tests.test_streaming import land, move_in

    events = table(spark, sf0001, "app_events")
    move_in(land(events, str(tmp_path / "staged"), 5, "ingest_ts"), str(tmp_path / "landing"))
    run = jobs.StreamRun(str(tmp_path / "run"))
    jobs.app_event_stream_dedup_run(spark, str(tmp_path / "landing"), run, max_files=1)
    got = jobs.app_events_written(spark, run)
    want = events.filter("event_id is not null").groupBy("event_id").agg(F.min("ingest_ts").alias("ingest_ts"))
    assert got.count() == want.count() == got.join(want, ["event_id", "ingest_ts"]).count()


def test_filter_never_misses_an_id(spark):
    ids = spark.range(3000).select(F.concat(F.lit("e"), "id").alias("k"))
    segments = filter_segments(ids.filter("k < 'e2'"), "k", bits=1 << 20)
    rows = may_contain(ids, segments, "k", bits=1 << 20)
    assert rows.filter("k < 'e2' and not seen").count() == 0
    assert rows.filter("k >= 'e2' and seen").count() < 30
