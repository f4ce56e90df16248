"""End-to-end scoring plans: enriched events to ``risk_scores`` and the queue.

The plan is: broadcast (size-checked) dimension joins, one shuffle on
``(user_id, chunk)`` for every history feature and the travel legs, then row-wise
rules and a projection. Nothing leaves the JVM.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.operators.enrich import enrich
from riskloom.operators.history import with_history
from riskloom.operators.queue import priority_queue
from riskloom.operators.reports import scores_for_period
from riskloom.operators.rules import score_columns, score_rules, with_composite_score, with_risk_tier
from riskloom.operators.travel import with_travel
from riskloom.sources.tables import Warehouse


def scored_events(
    wh: Warehouse,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
) -> DataFrame:
    """Every enriched event with all history, travel and rule columns (ids included).

    Chunk sizes are planned from the raw fact's two key columns, which skips
    the dimension joins in that planning pass.
    """
    events = enrich(wh, scale, dedupe=False)
    history = with_history(events, rules, scale, sizing=wh.login_events)
    return score_history(history, rules)


def score_enriched(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
) -> DataFrame:
    """Score enriched events (copies of an event allowed) with all working columns kept."""
    return score_history(with_history(events, rules, scale), rules)


def score_history(history: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Travel legs, rule points, composite score and tier on top of history features."""
    return with_risk_tier(with_composite_score(score_rules(with_travel(history, rules), rules)), rules)


def risk_scores(
    wh: Warehouse,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
) -> DataFrame:
    """One scored row per enriched event, in the published 27-column layout."""
    return score_columns(scored_events(wh, rules, scale))


def priority_queue_of(
    wh: Warehouse,
    k: int = 20,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
) -> DataFrame:
    """The k riskiest events, ranked and explained."""
    return priority_queue(risk_scores(wh, rules, scale), k)


def period_scores(
    wh: Warehouse,
    start: str,
    end: str,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
) -> DataFrame:
    """risk_scores rows with ``start <= event_timestamp < end``, judged on full history.

    History before ``start`` is needed, so the input is not cut there. Every
    feature looks back in time except same-day failures, which never cross
    midnight; events from the first midnight at or after ``end`` on cannot
    change a row inside the period. That bound is applied to the fact before
    scoring, so the scan can skip later data.
    """
    end_ts = datetime.fromisoformat(end)
    cutoff = end_ts if end_ts.time() == time(0) else datetime.combine(end_ts.date() + timedelta(days=1), time(0))
    ts = F.col("event_timestamp")
    bounded = wh.with_fact(wh.login_events.where(ts < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")))
    return scores_for_period(risk_scores(bounded, rules, scale), start, end)
