"""Reports over the scores against plain counting of the same events."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from riskloom.config import ScaleConfig
from riskloom.operators.reports import late_arrivals
from riskloom.operators.rules import RULE_COLUMNS
from riskloom.plans import jobs
from riskloom.sources.tables import load_side_table, load_warehouse

from .plain_scoring import plain_scores


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return load_warehouse(spark, small_dir)


@pytest.fixture(scope="module")
def plain(wh):
    return plain_scores(wh)


@pytest.fixture
def run(spark, small_dir):
    return lambda job: [tuple(r) for r in job(spark, small_dir).collect()]


def grouped(rows, key):
    found = defaultdict(list)
    for r in rows:
        found[key(r)].append(r)
    return found


def day(r):
    return r["event_timestamp"].date()


def is_high(r):
    return r["risk_tier"] in ("HIGH", "CRITICAL")


def test_counts_by_rule_day_and_score(run, plain):
    fired = {c: (sum(r[c] > 0 for r in plain), sum(r[c] for r in plain)) for c in RULE_COLUMNS}
    assert {r[0]: r[1:] for r in run(jobs.rule_fire_counts)} == fired
    assert dict(run(jobs.score_distribution)) == Counter(r["composite_score"] for r in plain)
    want = {}
    for date, rows in grouped(plain, day).items():
        tiers = Counter(r["risk_tier"] for r in rows)
        want[date] = (len(rows), *(tiers[t] for t in ("LOW", "MEDIUM", "HIGH", "CRITICAL")), max(r["composite_score"] for r in rows))
    assert {r[0]: r[1:] for r in run(jobs.daily_risk_summary)} == want


def test_daily_queue(run, plain):
    want = set()
    for date, rows in grouped(plain, day).items():
        scores = [r["composite_score"] for r in rows]
        for r in sorted(rows, key=lambda r: (-r["composite_score"], r["event_id"]))[:20]:
            want.add((date, 1 + sum(s > r["composite_score"] for s in scores), r["event_id"], r["composite_score"], r["risk_tier"]))
    assert {r[:5] for r in run(jobs.daily_priority_queue_job)} == want


def test_failures(run, plain):
    failures = [r for r in plain if r["login_status"] == "failure"]
    bursts = {
        key: (len(rows), min(r["event_timestamp"] for r in rows), max(r["event_timestamp"] for r in rows), len({r["device_id"] for r in rows}))
        for key, rows in grouped(failures, lambda r: (r["user_id"], day(r))).items()
        if len(rows) >= 5
    }
    assert bursts and {r[:2]: r[2:] for r in run(jobs.failure_bursts)} == bursts
    accounts = [(u, len(rows), len(set(map(day, rows)))) for u, rows in grouped(failures, lambda r: r["user_id"]).items()]
    assert run(jobs.top_failing_accounts) == sorted(accounts, key=lambda a: (-a[1], a[0]))[:20]


def test_dormancy_routes_and_exposure(run, wh, plain):
    dormant = {
        r["event_id"]: (r["user_id"], r["login_status"], r["event_timestamp"], r["previous_at"])
        for r in plain if (r["days_since_last_login"] or 0) >= 60
    }
    assert {r[0]: r[1:5] for r in run(jobs.dormant_reactivations)} == dormant
    cities = {r["location_id"]: r["city"] for r in wh.geo_locations.collect()}
    routes = grouped([r for r in plain if r["impossible_travel_flag"]], lambda r: (r["prev_city"], cities[r["location_id"]]))
    got = {r[:2]: r[2:] for r in run(jobs.impossible_travel_routes)}
    assert got.keys() == routes.keys()
    for key, rows in routes.items():
        assert got[key][:2] == (len(rows), len({r["user_id"] for r in rows}))
        assert got[key][2] == pytest.approx(max(r["distance_km"] / r["hours_since_prev"] for r in rows))
    exposure = {
        app: (len(rows), sum(map(is_high, rows)), len({r["user_id"] for r in rows if is_high(r)}))
        for app, rows in grouped(plain, lambda r: r["application_id"]).items()
    }
    assert {r[0]: r[3:] for r in run(jobs.application_exposure)} == exposure


def test_calendar_successes_and_baseline(run, plain):
    calendar = {r["event_id"]: (r["event_timestamp"].hour, r["event_timestamp"].isoweekday() % 7) for r in plain}
    assert {r[0]: r[1:] for r in run(jobs.login_calendar)} == calendar
    successes = {r["event_id"]: (r["user_id"], r["event_timestamp"], r["location_id"]) for r in plain if r["login_status"] == "success"}
    assert {r[0]: r[1:4] for r in run(jobs.successful_logins)} == successes
    baseline = {
        key: (
            *(sorted({r[c] for r in rows}) for c in ("device_id", "location_id")),
            sorted({r["event_timestamp"].hour for r in rows}), len(rows), sum(r["login_status"] == "failure" for r in rows),
        )
        for key, rows in grouped(plain, lambda r: (r["user_id"], day(r))).items()
    }
    assert {r[:2]: r[2:] for r in run(jobs.daily_user_baseline)} == baseline


def test_stored_scores_and_periods(run, plain):
    scores = {r["event_id"]: r["composite_score"] for r in plain}
    assert {r[0]: r[9] for r in run(jobs.scored_events_store)} == scores
    march = {r["event_id"] for r in plain if datetime(2026, 3, 1) <= r["event_timestamp"] < datetime(2026, 4, 1)}
    assert {r[0]: r[9] for r in run(jobs.scores_for_period)} == {i: scores[i] for i in march}


def test_allowed_places_clear_travel(run, spark, small_dir, wh):
    allowed = frozenset((r["user_id"], r["location_id"]) for r in load_side_table(spark, small_dir, "location_allowlist").collect())
    columns = ("impossible_travel_flag", "pts_impossible_travel", "composite_score", "risk_tier")
    want = {r["event_id"]: tuple(r[c] for c in columns) for r in plain_scores(wh, allowed=allowed)}
    assert {r[0]: r[1:] for r in run(jobs.allowlisted_travel)} == want


def test_verdicts(run, spark, small_dir, wh, plain):
    known = {r["event_id"] for r in wh.login_events.select("event_id").collect()}
    latest = {}
    for v in load_side_table(spark, small_dir, "analyst_verdicts").collect():
        best = latest.get(v["event_id"])
        if v["event_id"] in known and (best is None or (v["decided_at"], v["verdict_id"]) > (best["decided_at"], best["verdict_id"])):
            latest[v["event_id"]] = v
    clean = {i: (v["verdict"] or "").strip(" ").lower() for i, v in latest.items()}
    clean = {i: c if c in ("true_positive", "false_positive", "benign") else None for i, c in clean.items()}
    assert {r[0]: (r[1], r[3]) for r in run(jobs.latest_verdicts)} == {i: (v["verdict_id"], clean[i]) for i, v in latest.items()}
    reviewed = [(r, clean[r["event_id"]]) for r in plain if clean.get(r["event_id"])]
    want = {}
    for c in RULE_COLUMNS:
        hits = [verdict == "true_positive" for r, verdict in reviewed if r[c] > 0]
        want[c] = (len(hits), sum(hits), sum(hits) / len(hits) if hits else None)
    assert {r[0]: r[1:4] for r in run(jobs.rule_precision_from_verdicts)} == want


@pytest.mark.parametrize("chunk_rows", [2_000_000, 30])
def test_late_arrivals(wh, chunk_rows):
    events = {r["event_id"]: r for r in wh.login_events.where("user_id is not null").collect()}.values()
    want = {}
    for user, rows in grouped(events, lambda r: r["user_id"]).items():
        late, first, tied = [], datetime.max, []
        for r in sorted(rows, key=lambda r: r["event_timestamp"], reverse=True):
            if tied and tied[0]["event_timestamp"] > r["event_timestamp"]:
                first, tied = min([first, *(t["received_at"] for t in tied)]), []
            tied.append(r)
            if first < r["received_at"]:
                late.append(r["event_timestamp"])
        if late:
            want[user] = (len(late), min(late))
    assert {r[0]: tuple(r)[1:] for r in late_arrivals(wh.login_events, ScaleConfig(chunk_rows=chunk_rows)).collect()} == want
