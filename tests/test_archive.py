"""Summaries of account histories: archives, and chunks of busy accounts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SCALE, ScaleConfig
from riskloom.operators.history import assign_chunks, plan_chunks
from riskloom.plans.archive import SUMMARY, archived_until, extend_archive, score_live
from riskloom.plans.scoring import risk_scores
from riskloom.sources.store import new_folder, read_published
from riskloom.sources.tables import load_warehouse

from .helpers import assert_same_rows

LIVE = "event_timestamp >= timestamp_ntz'2026-04-01'"


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return load_warehouse(spark, small_dir)


@pytest.mark.parametrize("chunk_rows", [2_000_000, 60])
def test_live_scores_do_not_need_archived_events(spark, wh, chunk_rows):
    scale, months = ScaleConfig(chunk_rows=chunk_rows), [datetime(2026, m, 1) for m in (2, 3, 4)]
    by_month, at_once = new_folder(spark, "archive"), new_folder(spark, "archive")
    for until in [*months, months[0]]:
        extend_archive(spark, by_month, wh, until, scale=scale)
    extend_archive(spark, at_once, wh, months[-1], scale=scale)
    assert archived_until(spark, by_month) == months[-1]
    summaries = [read_published(spark, root, SUMMARY).orderBy("user_id", "kind", "key").collect() for root in (by_month, at_once)]
    assert summaries[0] == summaries[1]

    live = wh.with_fact(wh.login_events.where(LIVE))
    want = risk_scores(wh).where(LIVE)
    assert_same_rows(score_live(spark, by_month, live, scale=scale).toPandas(), want.toPandas())


def test_a_burst_splits_evenly(spark):
    """Nine tenths of the account's events fall into one hour, most of them into one minute."""
    times = [datetime(2026, 1, 1 + i % 28, 12, i % 60) for i in range(400)]
    times += [datetime(2026, 2, 1, 9, i % 60 if i % 4 == 0 else 30) for i in range(3_600)]
    rows = [(1, t, i) for i, t in enumerate(times)] + [(2, times[0], 5_000), (None, times[0], 5_001)]
    events = spark.createDataFrame(rows, "user_id long, event_timestamp timestamp_ntz, event_id long")
    cuts, _ = plan_chunks(events, ScaleConfig(chunk_rows=200))
    chunks = assign_chunks(events, cuts).orderBy("event_timestamp", "event_id").where("user_id = 1").collect()
    sizes = [sum(r["chunk"] == c for r in chunks) for c in range(21)]
    assert len({r["chunk"] for r in chunks}) >= 20 and max(sizes) <= 400
    assert [r["chunk"] for r in chunks] == sorted(r["chunk"] for r in chunks)
    assert {r["chunk"] for r in assign_chunks(events, cuts).where("user_id is null or user_id = 2").collect()} == {0}


def test_no_task_gets_millions_of_events(spark):
    """Half of the events belong to one account."""
    events = spark.range(2_500_000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5_000).alias("user_id"),
        F.timestamp_seconds(F.col("id") + 1_767_225_600).cast("timestamp_ntz").alias("event_timestamp"),
        F.col("id").alias("event_id"),
    )
    cuts, parts = plan_chunks(events, DEFAULT_SCALE)
    placed = assign_chunks(events, cuts).repartition(parts, "user_id", "chunk")
    sizes = placed.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 2_500_000 and sizes[1] <= 800_000
