"""Scoring planted incidents without scoring every account twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.operators.backtest import largest_id, planted_fact, touched_accounts
from riskloom.operators.queue import top_events
from riskloom.plans.scoring import risk_scores
from riskloom.sources.store import new_folder
from riskloom.sources.tables import Warehouse


def backtest_scores(
    wh: Warehouse,
    plans: DataFrame,
    incident_events: DataFrame,
    k: int = 20,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
) -> tuple[DataFrame, DataFrame]:
    """Scores that decide a backtest, and the planted events of the accounts that it changes.

    An account's scores depend only on its own events. Accounts with incidents are scored with
    them; of all others, one pass keeps only the ``k`` highest scores, which is all that a queue
    of ``k`` can hold. The scores are stored, so reports on them do not score again.
    """
    spark = wh.login_events.sparkSession
    touched = touched_accounts(plans, incident_events)
    own, others = (wh.login_events.join(touched, "user_id", how) for how in ("left_semi", "left_anti"))
    planted = planted_fact(own, plans, incident_events, scale, largest_id(wh.login_events))
    scores = risk_scores(wh.with_fact(planted.drop("incident_id")), rules, scale)
    highest = top_events(risk_scores(wh.with_fact(others), rules, scale), k)
    path = new_folder(spark, "backtest-scores")
    scores.unionByName(highest).write.parquet(path)
    return spark.read.schema(scores.schema).parquet(path), planted
