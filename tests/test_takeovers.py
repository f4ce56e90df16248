"""Account takeovers against a plain loop over each user's events on each device."""

from collections import defaultdict
from datetime import timedelta

from riskloom.operators.backtest import planted_fact
from riskloom.operators.enrich import enrich
from riskloom.plans.scoring import risk_scores
from riskloom.plans.takeovers import account_takeovers
from riskloom.sources.tables import load_side_table, load_warehouse


def plain_takeovers(events: list) -> dict[int, tuple]:
    used, found = defaultdict(list), {}
    for e in sorted(events, key=lambda e: (e["event_timestamp"], e["event_id"])):
        used[e["user_id"], e["device_id"]].append(e)
    for own in used.values():
        entry = next((i for i, e in enumerate(own) if e["login_status"] == "success"), None)
        if entry is None:
            continue
        e, at = own[entry], own[entry]["event_timestamp"]
        failures = [
            x["event_timestamp"] for x in own[:entry]
            if x["login_status"] == "failure" and x["event_timestamp"] >= at - timedelta(hours=72)
        ]
        if len(failures) >= 5:
            pivots = [
                (x["event_id"], x["app_name"]) for x in own[entry + 1 :]
                if x["login_status"] == "success" and x["sensitivity_level"] == "high" and x["event_timestamp"] <= at + timedelta(minutes=60)
            ]
            pivot = pivots[0] if pivots else (None, None)
            found[e["event_id"]] = (e["user_id"], e["device_id"], e["location_id"], at, len(failures), failures[0], *pivot)
    return found


def test_takeovers(spark, data_dir):
    wh = load_warehouse(spark, f"{data_dir}/sf0.01")
    plans, events = (load_side_table(spark, f"{data_dir}/sf0.01", name) for name in ("incident_plans", "incident_events"))
    wh = wh.with_fact(planted_fact(wh.login_events, plans, events).drop("incident_id"))
    want = plain_takeovers(enrich(wh).collect())
    assert want and any(w[-1] for w in want.values())
    got = {r["event_id"]: tuple(r)[1:] for r in account_takeovers(wh).collect()}
    assert {i: row[:-1] for i, row in got.items()} == want
    scores = {r[0]: r[1] for r in risk_scores(wh).select("event_id", "composite_score").collect()}
    assert all(row[-1] == scores[i] for i, row in got.items())
