"""Backtests against plain versions, and against scoring every account with its incidents."""

from collections import defaultdict
from datetime import datetime

import pytest

from riskloom.operators.backtest import COMPROMISE, detection_report, planted_fact
from riskloom.plans import jobs
from riskloom.plans.scoring import risk_scores
from riskloom.schemas import INCIDENT_EVENTS, INCIDENT_PLANS, LOGIN_EVENTS
from riskloom.sources.tables import load_side_table, load_warehouse

from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    wh = load_warehouse(spark, small_dir)
    return wh, *(load_side_table(spark, small_dir, name) for name in ("incident_plans", "incident_events"))


def test_new_ids_follow_silenced_events(spark):
    day = datetime(2026, 1, 1)
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 1, day, "success", None, None), (9, 2, 1, 1, 1, day.replace(month=3), "success", None, None)], LOGIN_EVENTS
    )
    plans = spark.createDataFrame([(1, "dormant_reactivation", 2, day.replace(month=2), day)], INCIDENT_PLANS)
    events = spark.createDataFrame([(i, 1, 2, 1, 1, 1, day.replace(month=6), "success", None) for i in (5, 3)], INCIDENT_EVENTS)
    planted = planted_fact(fact, plans, events).collect()
    assert sorted((r["event_id"], r["incident_id"]) for r in planted) == [(1, None), (10, 1), (11, 1)]


def test_silence_and_unfamiliar_locations(spark, small_dir, tables):
    wh, plans, _ = tables
    events = {r["event_id"]: r for r in wh.login_events.collect()}.values()
    silence, used = {}, defaultdict(set)
    for p in plans.where("silence_from is not null").collect():
        silence[p["user_id"]] = min(p["silence_from"], silence.get(p["user_id"], p["silence_from"]))
    kept = {e["event_id"] for e in events if e["event_timestamp"] <= silence.get(e["user_id"], datetime.max)}
    assert {r["event_id"] for r in jobs.silenced_accounts(spark, small_dir).collect()} == kept and len(kept) < len(events)

    for e in events:
        used[e["user_id"]].add(e["location_id"])
    places = {r["location_id"] for r in wh.geo_locations.collect()}
    targets = {r["user_id"] for r in plans.where(f"kind = '{COMPROMISE}'").collect()}
    got = [tuple(r) for r in jobs.unfamiliar_locations(spark, small_dir).collect()]
    assert sorted(got) == sorted((u, x) for u in targets for x in places - used[u]) and got


def test_reports_equal_scoring_every_account(spark, small_dir, tables):
    wh, plans, events = tables
    planted = planted_fact(wh.login_events, plans, events)
    want = detection_report(risk_scores(wh.with_fact(planted.drop("incident_id"))), planted, plans).toPandas()
    got = jobs.detection_report(spark, small_dir).toPandas()
    assert_same_rows(got, want)
    assert len(got)

    best = got.groupby("incident_id").agg(n=("event_id", "size"), top=("composite_score", "max"), queued=("in_queue", "any"))
    rows = jobs.incident_backtest(spark, small_dir).collect()
    assert sorted(r["incident_id"] for r in rows) == sorted(r["incident_id"] for r in plans.collect())
    for r in rows:
        known = r["incident_id"] in best.index
        n, top, queued = best.loc[r["incident_id"]] if known else (0, None, False)
        assert (r["events"], r["max_score"], r["in_queue"]) == (n, top, queued)
