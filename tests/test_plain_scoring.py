"""Scores and reports against a plain loop over each account's events."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from riskloom.config import ScaleConfig
from riskloom.plans import jobs
from riskloom.plans.scoring import risk_scores
from riskloom.sources.tables import load_side_table, load_warehouse

from .helpers import assert_same_rows
from .plain_scoring import SCORE_FIELDS, plain_scores


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return load_warehouse(spark, small_dir)


@pytest.fixture(scope="module")
def plain(wh):
    return plain_scores(wh)


def frame(rows, columns):
    return pd.DataFrame([tuple(r[c] for c in columns) for r in rows], columns=list(columns), dtype=object)


@pytest.mark.parametrize("chunk_rows", [2_000_000, 50])
def test_scores(wh, plain, chunk_rows):
    got = risk_scores(wh, scale=ScaleConfig(chunk_rows=chunk_rows)).select(*SCORE_FIELDS).toPandas()
    assert_same_rows(got, frame(plain, SCORE_FIELDS))


def test_reports_count_the_scored_events(spark, small_dir, plain):
    tiers = {r["risk_tier"]: r["events"] for r in jobs.tier_counts(spark, small_dir).collect()}
    assert {t: n for t, n in tiers.items() if n} == Counter(r["risk_tier"] for r in plain)
    by_user = defaultdict(list)
    for r in plain:
        by_user[r["user_id"]].append(r)
    want = [
        {
            "user_id": u,
            "events": len(rows),
            "max_score": max(r["composite_score"] for r in rows),
            "mean_score": sum(r["composite_score"] for r in rows) / len(rows),
            "critical_events": sum(r["risk_tier"] == "CRITICAL" for r in rows),
            "last_event_at": max(r["event_timestamp"] for r in rows),
        }
        for u, rows in by_user.items()
    ]
    assert_same_rows(jobs.user_risk_profile(spark, small_dir).toPandas(), frame(want, want[0]))


def test_device_inventory(spark, small_dir, plain):
    used = defaultdict(list)
    for r in plain:
        used[r["user_id"], r["device_id"]].append(r)
    want = [
        {
            "user_id": u,
            "device_id": d,
            "first_used_at": min(r["event_timestamp"] for r in rows),
            "last_used_at": max(r["event_timestamp"] for r in rows),
            "events": len(rows),
            "failures": sum(r["login_status"] == "failure" for r in rows),
        }
        for (u, d), rows in used.items()
    ]
    assert_same_rows(jobs.user_device_inventory(spark, small_dir).toPandas(), frame(want, want[0]))


def test_timeline_is_one_accounts_scores_in_order(spark, small_dir, plain):
    got = jobs.user_timeline(spark, small_dir)
    assert got.columns == risk_scores(load_warehouse(spark, small_dir)).columns
    want = sorted((r["event_timestamp"], r["event_id"]) for r in plain if r["user_id"] == 1)
    assert [r["event_id"] for r in got.collect()] == [i for _, i in want]


def test_vpn_exits_clear_legs_even_after_delisting(spark, small_dir, wh):
    nodes = load_side_table(spark, small_dir, "vpn_exit_nodes").collect()
    want = plain_scores(wh, frozenset(r["ip_address"].strip(" ") for r in nodes))
    columns = ("event_id", "impossible_travel_flag", "pts_impossible_travel", "composite_score", "risk_tier")
    assert_same_rows(jobs.vpn_aware_travel(spark, small_dir).toPandas(), frame(want, columns))
