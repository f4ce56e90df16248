"""Scoring after old events have left the live fact.

An archive's events are folded into a stored summary per account (``operators.summary``),
stretch by stretch and oldest first. Live events are then scored from that summary, exactly
as if the archived events were still there. The summary grows with the accounts and with the
devices and locations they use, not with their events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.operators.enrich import enrich
from riskloom.operators.history import with_history
from riskloom.operators.rules import score_columns
from riskloom.operators.summary import TS, merge_summaries, summarize
from riskloom.plans.scoring import score_history
from riskloom.sources.store import current_version, publish, read_published
from riskloom.sources.tables import Warehouse

SUMMARY, EXTENT = "history_summary", "extent"


def archived_until(spark: SparkSession, root: str) -> datetime | None:
    """The time before which all events are in the summary, or None when there is none yet."""
    if current_version(spark, root) is None:
        return None
    return read_published(spark, root, EXTENT).first()["until"]


def extend_archive(
    spark: SparkSession, root: str, wh: Warehouse, until: datetime, rules: RuleConfig = DEFAULT_RULES, scale: ScaleConfig = DEFAULT_SCALE
) -> None:
    """Fold all events before ``until``, a midnight, that are not yet archived into the summary.

    Repeating a call changes nothing. Once a stretch is archived, events that arrive late for
    it are ignored: their time is before the summary's extent.
    """
    if until.time() != datetime.min.time():
        raise ValueError("an archive ends at midnight, since failures count by the day")
    known = archived_until(spark, root)
    if known is not None and known >= until:
        return
    stretch = wh.login_events.where(F.col(TS) < F.lit(until))
    earlier = None
    if known is not None:
        stretch = stretch.where(F.col(TS) >= F.lit(known))
        earlier = read_published(spark, root, SUMMARY)
    summary = merge_summaries(earlier, summarize(enrich(wh.with_fact(stretch), scale, dedupe=False), rules))
    extent = spark.createDataFrame([(until,)], "until timestamp_ntz")
    publish({SUMMARY: summary, EXTENT: extent}, root)


def score_live(
    spark: SparkSession, root: str, live: Warehouse, rules: RuleConfig = DEFAULT_RULES, scale: ScaleConfig = DEFAULT_SCALE
) -> DataFrame:
    """Published scores of the live events, with the archived ones known by their summary only."""
    known = archived_until(spark, root)
    earlier = None if known is None else read_published(spark, root, SUMMARY)
    if known is not None:
        live = live.with_fact(live.login_events.where(F.col(TS) >= F.lit(known)))
    events = enrich(live, scale, dedupe=False)
    return score_columns(score_history(with_history(events, rules, scale, sizing=live.login_events, earlier=earlier), rules))
