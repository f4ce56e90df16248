"""Account takeovers with the score that each one got."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.operators.enrich import enrich
from riskloom.operators.takeovers import find_takeovers
from riskloom.plans.scoring import score_enriched
from riskloom.sources.store import new_folder
from riskloom.sources.tables import Warehouse


def account_takeovers(wh: Warehouse, rules: RuleConfig = DEFAULT_RULES, scale: ScaleConfig = DEFAULT_SCALE) -> DataFrame:
    """All takeovers (see ``operators.takeovers``) with their ``composite_score``.

    Scores depend only on an account's own events, so only accounts with a takeover are scored.
    """
    spark = wh.login_events.sparkSession
    found = find_takeovers(enrich(wh, scale), rules)
    path = new_folder(spark, "takeovers")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    accounts = enrich(wh, scale, dedupe=False).join(found.select("user_id").distinct(), "user_id", "left_semi")
    return found.join(score_enriched(accounts, rules, scale).select("event_id", "composite_score"), "event_id")
