"""Physical plan shape: one shuffle for scoring, no Python, top-k without a global sort."""

import os
import re

import pytest

from riskloom.config import ScaleConfig
from riskloom.operators.enrich import enrich
from riskloom.operators.history import with_history
from riskloom.plans.scoring import risk_scores, score_history
from riskloom.plans.warehouse import write_fact_layout
from riskloom.sources.store import new_folder
from riskloom.sources.tables import load_warehouse

from .helpers import rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line or "Exchange SinglePartition" in line]


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return load_warehouse(spark, small_dir)


def test_scoring_has_one_shuffle_and_no_python(wh):
    plan = plan_of(risk_scores(wh))
    assert len(shuffles(plan)) == 1, plan
    assert "hashpartitioning(user_id" in shuffles(plan)[0]
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)


def test_split_accounts_still_shuffle_the_fact_once(wh):
    df = risk_scores(wh, scale=ScaleConfig(chunk_rows=25))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The rows themselves move once, on (user_id, chunk); the other exchanges
    # carry partial aggregates of the split accounts' chunks.
    fact_shuffles = [s for s in shuffles(plan) if "REPARTITION_BY_NUM" in s]
    assert len(fact_shuffles) == 1, plan
    assert re.search(r"hashpartitioning\(user_id#\d+L, chunk#\d+L", fact_shuffles[0])


def test_bucketed_layout_scores_without_a_shuffle(spark, wh):
    stored = write_fact_layout(spark, wh.login_events, new_folder(spark, "layout-test"), buckets=4)
    events = enrich(wh.with_fact(stored), dedupe=False)
    scored = score_history(with_history(events, prepartitioned=True))
    plan = plan_of(scored)
    assert not [s for s in shuffles(plan) if "user_id" in s], plan
    plain = score_history(with_history(enrich(wh, dedupe=False)))
    cols = ["event_id", "composite_score", "days_since_last_login", "failures_same_day"]
    assert rows(scored.select(*cols).toPandas()) == rows(plain.select(*cols).toPandas())
    assert os.path.isdir(stored.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0])


def test_period_scores_push_the_end_bound_to_the_scan(wh):
    from riskloom.plans.scoring import period_scores

    plan = plan_of(period_scores(wh, "2026-03-01 00:00:00", "2026-04-01 00:00:00"))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(event_timestamp", plan), plan
