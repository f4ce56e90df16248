"""Detection backtests: plant labelled incidents into real traffic and score them.

An incident plan names a target account and a kind; its labelled events are
appended to the fact with fresh ids. Dormancy targets are first silenced after
their ``silence_from`` so the planted reactivation follows a real gap. Scoring
the combined fact shows whether each incident would have reached the queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.operators.enrich import broadcast_if_small, distinct_events
from riskloom.operators.numbering import dense_numbers
from riskloom.operators.queue import reasons_column, top_events
from riskloom.operators.rules import tier_of
from riskloom.schemas import LOGIN_EVENTS

COMPROMISE = "credential_compromise"


def silence_accounts(fact: DataFrame, plans: DataFrame, scale: ScaleConfig = DEFAULT_SCALE) -> DataFrame:
    """Drop each silenced target's events strictly after its earliest ``silence_from``."""
    cutoffs = (
        plans.where(F.col("silence_from").isNotNull())
        .groupBy("user_id")
        .agg(F.min("silence_from").alias("_cutoff"))
    )
    cutoffs = broadcast_if_small(cutoffs, scale.broadcast_max_rows)
    joined = fact.join(cutoffs, "user_id", "left")
    keep = F.col("_cutoff").isNull() | (F.col("event_timestamp") <= F.col("_cutoff"))
    return joined.where(keep).select(*fact.columns)


def largest_id(fact: DataFrame) -> int:
    """The largest event_id, 0 for an empty fact."""
    return fact.select(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]


def overlay_incidents(fact: DataFrame, incident_events: DataFrame, last_id: int | None = None) -> DataFrame:
    """Append incident events with ids ``M+1, M+2, ...`` in ``incident_event_id`` order.

    ``M`` is ``last_id``, by default the largest event_id of ``fact``. New events carry their plan's
    ``incident_id`` and a NULL ``received_at``; original events get a NULL
    ``incident_id``.
    """
    last_id = largest_id(fact) if last_id is None else last_id
    numbered = dense_numbers(incident_events, [F.col("incident_event_id").asc()], "event_id", start=last_id + 1)
    planted = numbered.select(
        *[
            F.lit(None).cast(f.dataType).alias(f.name) if f.name == "received_at" else F.col(f.name)
            for f in LOGIN_EVENTS.fields
        ],
        "incident_id",
    )
    original = fact.select(*[f.name for f in LOGIN_EVENTS.fields], F.lit(None).cast("long").alias("incident_id"))
    return original.unionByName(planted)


def unfamiliar_locations(fact: DataFrame, locations: DataFrame, plans: DataFrame) -> DataFrame:
    """For each compromise target, every known location it never logged in from.

    The catalogue of location ids is one scalar subquery (a sorted array);
    each target subtracts the set of locations it used and explodes the rest.
    """
    targets = plans.where(F.col("kind") == COMPROMISE).select("user_id").distinct()
    used = (
        fact.join(targets, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.collect_set("location_id").alias("used"))
    )
    catalogue = locations.select(F.array_sort(F.collect_set("location_id"))).scalar()
    per_target = targets.join(used, "user_id", "left").select(
        "user_id", F.array_except(catalogue, F.coalesce("used", F.array().cast("array<bigint>"))).alias("free")
    )
    return per_target.select("user_id", F.explode("free").alias("location_id"))


def planted_fact(
    fact: DataFrame,
    plans: DataFrame,
    incident_events: DataFrame,
    scale: ScaleConfig = DEFAULT_SCALE,
    last_id: int | None = None,
) -> DataFrame:
    """The backtest input: distinct events, silenced targets, incidents appended.

    New ids start after the largest id of the whole fact, silenced events included, or after
    ``last_id`` where ``fact`` is only a part of it.
    """
    last_id = largest_id(fact) if last_id is None else last_id
    return overlay_incidents(silence_accounts(distinct_events(fact), plans, scale), incident_events, last_id)


def touched_accounts(plans: DataFrame, incident_events: DataFrame) -> DataFrame:
    """The accounts whose history a backtest changes: by planted events or by silence."""
    silenced = plans.where(F.col("silence_from").isNotNull()).select("user_id")
    return incident_events.select("user_id").unionByName(silenced).distinct()


def detection_report(
    scored: DataFrame,
    planted: DataFrame,
    plans: DataFrame,
    k: int = 20,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
) -> DataFrame:
    """Per planted event that survived enrichment: score, tier, queue membership, reasons."""
    labels = planted.where(F.col("incident_id").isNotNull()).select("event_id", "incident_id")
    labels = labels.join(broadcast_if_small(plans.select("incident_id", "kind"), scale.broadcast_max_rows), "incident_id", "left")
    queued = F.broadcast(top_events(scored, k).select("event_id", F.lit(True).alias("_queued")))
    hits = scored.join(broadcast_if_small(labels, scale.broadcast_max_rows), "event_id").join(queued, "event_id", "left")
    return hits.select(
        "event_id",
        "incident_id",
        "kind",
        "composite_score",
        "risk_tier",
        F.coalesce("_queued", F.lit(False)).alias("in_queue"),
        reasons_column().alias("reasons"),
    )


def incident_backtest(report: DataFrame, plans: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per plan: surviving planted events, best score and tier, and whether any was queued."""
    per_incident = report.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("composite_score").alias("max_score"),
        F.max(F.col("in_queue").cast("int")).alias("_queued"),
    )
    return plans.select("incident_id", "kind", "user_id").join(per_incident, "incident_id", "left").select(
        "incident_id",
        "kind",
        "user_id",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.col("max_score").cast("int").alias("max_score"),
        F.when(F.col("max_score").isNotNull(), tier_of(F.col("max_score"), rules)).alias("max_tier"),
        F.coalesce(F.col("_queued") == 1, F.lit(False)).alias("in_queue"),
    )
