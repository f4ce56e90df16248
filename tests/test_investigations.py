"""Investigation reports against plain loops over the events."""

from collections import defaultdict
from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from riskloom.operators.investigations import investigation_cases
from riskloom.operators.rules import RULE_COLUMNS
from riskloom.plans import jobs
from riskloom.plans.scoring import scored_events
from riskloom.sources.tables import load_warehouse

from .helpers import assert_same_rows


def frame(rows, like):
    return pd.DataFrame(rows, columns=like.columns, dtype=object)


def test_cases_end_after_a_quiet_day(spark, small_dir):
    cases = defaultdict(list)
    # Every login counts as high-risk here, so that cases span several days.
    scored = scored_events(load_warehouse(spark, small_dir)).withColumn("risk_tier", F.lit("HIGH"))
    for r in sorted(scored.collect(), key=lambda r: (r["user_id"], r["event_timestamp"], r["event_id"])):
        own = cases[r["user_id"]]
        if not own or r["event_timestamp"] - own[-1][-1]["event_timestamp"] > timedelta(hours=24):
            own.append([])
        own[-1].append(r)
    want = [
        (
            user, number, case[0]["event_timestamp"], case[-1]["event_timestamp"], len(case),
            max(r["composite_score"] for r in case),
            len({r["device_id"] for r in case} - {None}), len({r["location_id"] for r in case} - {None}),
            sorted(c for c in RULE_COLUMNS if any(r[c] > 0 for r in case)),
        )
        for user, own in cases.items()
        for number, case in enumerate(own, 1)
    ]
    got = investigation_cases(scored).toPandas()
    assert any(w[4] > 1 for w in want)
    assert_same_rows(got, frame(want, got))


def test_every_score_as_alert_threshold(spark, small_dir):
    scores = {r["event_id"]: r["composite_score"] for r in jobs.composite_scores(spark, small_dir).collect()}
    verdicts = {r["event_id"]: r["verdict_clean"] for r in jobs.latest_verdicts(spark, small_dir).collect()}
    known = [(s, verdicts[e]) for e, s in scores.items() if verdicts.get(e)]
    everything = sum(v == "true_positive" for _, v in known)
    want = []
    for t in set(scores.values()):
        seen = [v for s, v in known if s >= t]
        real = seen.count("true_positive")
        want.append(
            (t, sum(s >= t for s in scores.values()), len(seen), real, real / len(seen) if seen else None, real / everything)
        )
    got = jobs.alert_threshold_report(spark, small_dir).toPandas()
    assert_same_rows(got, frame(want, got))


def test_addresses_that_try_several_accounts(spark, small_dir):
    events = {r["event_id"]: r for r in load_warehouse(spark, small_dir).login_events.collect()}.values()
    days = defaultdict(lambda: defaultdict(list))
    for r in events:
        address = (r["ip_address"] or "").strip(" ").lower()
        if address and r["user_id"] is not None:
            days[address, r["event_timestamp"].date()][r["user_id"]].append(r)
    want = []
    for (address, day), users in days.items():
        failed = {u: [r["event_timestamp"] for r in rs if r["login_status"] == "failure"] for u, rs in users.items()}
        failed = {u: ts for u, ts in failed.items() if ts}
        if len(failed) > 1:
            times = sorted(t for ts in failed.values() for t in ts)
            entered = sum(
                any(r["login_status"] == "success" and r["event_timestamp"] > min(ts) for r in users[u]) for u, ts in failed.items()
            )
            want.append((address, day, len(times), len(failed), times[0], times[-1], entered))
    got = jobs.password_spraying(spark, small_dir).toPandas()
    assert_same_rows(got, frame(want, got))
