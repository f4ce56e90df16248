"""Analyst reports over scored events.

All of them are grouped aggregations with map-side partial aggregation, or
top-k cuts that Spark executes as per-partition limits, so none moves all rows
of a busy key or day into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.functions.columns import event_date, is_status, micros_between
from riskloom.operators.history import assign_chunks, plan_chunks
from riskloom.operators.rules import RULE_COLUMNS, TIERS, composite, rules_for, tier_of
from riskloom.operators.travel import impossible_condition


def tier_counts(scores: DataFrame) -> DataFrame:
    """Events and total score per tier; all four tiers appear, empty ones with zeros."""
    spark: SparkSession = scores.sparkSession
    tiers = spark.createDataFrame([(t,) for t in TIERS], "risk_tier string")
    agg = scores.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("events"), F.sum("composite_score").cast("long").alias("score_sum")
    )
    return tiers.join(agg, "risk_tier", "left").select(
        "risk_tier",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("score_sum", F.lit(0)).cast("long").alias("score_sum"),
    )


def _unpivot_rules(wide: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Turn one row of ``<rule>__<metric>`` columns into one row per rule."""
    structs = [
        F.struct(F.lit(rule).alias("rule"), *[F.col(f"{rule}__{m}").alias(m) for m in metrics])
        for rule in RULE_COLUMNS
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def rule_fire_counts(scores: DataFrame) -> DataFrame:
    """Per rule: how many rows it fired on and the points it added, in one pass."""
    aggs = []
    for c in RULE_COLUMNS:
        aggs.append(F.count_if(F.col(c) > 0).cast("long").alias(f"{c}__fired"))
        aggs.append(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"{c}__points"))
    return _unpivot_rules(scores.agg(*aggs), ("fired", "points"))


def daily_risk_summary(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy(event_date().alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            *[F.count_if(F.col("risk_tier") == t).cast("long").alias(t.lower()) for t in TIERS],
            F.max("composite_score").alias("max_score"),
        )
        .select("event_date", "events", "low", "medium", "high", "critical", "max_score")
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    return scores.groupBy("composite_score").agg(F.count(F.lit(1)).alias("events"))


def failure_bursts(enriched: DataFrame, rules: RuleConfig) -> DataFrame:
    """User-days with at least ``burst_failures`` failed attempts."""
    failures = enriched.where(is_status(rules.failure_status))
    return (
        failures.groupBy("user_id", event_date().alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("event_timestamp").alias("first_failure_at"),
            F.max("event_timestamp").alias("last_failure_at"),
            F.count_distinct("device_id").alias("devices"),
        )
        .where(F.col("failures") >= rules.burst_failures)
    )


def dormant_reactivations(history: DataFrame, rules: RuleConfig) -> DataFrame:
    return history.where(F.col("days_since_last_login") >= rules.dormant_days).select(
        "event_id",
        "user_id",
        "login_status",
        "event_timestamp",
        F.col("prev_event_ts").alias("previous_event_at"),
        "days_since_last_login",
    )


def impossible_travel_routes(travel: DataFrame) -> DataFrame:
    """Flagged legs grouped by (origin city, destination city)."""
    flagged = travel.where(F.col("impossible_travel_flag"))
    return flagged.groupBy("prev_city", "city").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("user_id").alias("users"),
        F.max(F.col("distance_km") / F.col("hours_since_prev")).alias("max_kmh"),
    )


def application_exposure(scored: DataFrame) -> DataFrame:
    high = F.col("risk_tier").isin("HIGH", "CRITICAL")
    return scored.groupBy("application_id", "app_name", "sensitivity_level").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(high).cast("long").alias("high_or_critical"),
        F.count_distinct(F.when(high, F.col("user_id"))).alias("flagged_users"),
    )


def top_failing_accounts(enriched: DataFrame, rules: RuleConfig, k: int = 20) -> DataFrame:
    failures = enriched.where(is_status(rules.failure_status))
    per_user = failures.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct(event_date()).alias("failure_days"),
    )
    return per_user.orderBy(F.desc("failures"), F.asc("user_id")).limit(k)


def rule_config_diff(travel: DataFrame, default: RuleConfig, alternative: RuleConfig) -> DataFrame:
    """Events whose score or tier differs between two rule configurations.

    The history features and travel legs do not depend on thresholds, so both
    scorings come from one pass over the same rows; no join is needed.
    """

    def score_with(cfg: RuleConfig):
        flag = F.when(
            is_status(cfg.success_status), F.when(impossible_condition(cfg), True).otherwise(False)
        )
        pts = []
        for r in rules_for(cfg):
            cond = r.condition
            if r.column == "pts_impossible_travel":
                cond = F.coalesce(flag, F.lit(False))
            pts.append(F.when(cond, F.lit(r.points)).otherwise(F.lit(0)))
        total = pts[0]
        for p in pts[1:]:
            total = total + p
        return total.cast("int")

    both = travel.select(
        "event_id",
        score_with(default).alias("old_score"),
        score_with(alternative).alias("new_score"),
    )
    both = both.withColumn("old_tier", tier_of(F.col("old_score"), default)).withColumn(
        "new_tier", tier_of(F.col("new_score"), alternative)
    )
    changed = (F.col("old_score") != F.col("new_score")) | (F.col("old_tier") != F.col("new_tier"))
    return both.where(changed).select("event_id", "old_score", "new_score", "old_tier", "new_tier")


def user_device_inventory(enriched: DataFrame, rules: RuleConfig) -> DataFrame:
    """Every device each account used: first and last use, events and failures."""
    return enriched.groupBy("user_id", "device_id").agg(
        F.min("event_timestamp").alias("first_used_at"),
        F.max("event_timestamp").alias("last_used_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_status(rules.failure_status)).cast("long").alias("failures"),
    )


def user_risk_profile(scored: DataFrame) -> DataFrame:
    """Each account's risk over its whole history."""
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("composite_score").alias("max_score"),
        F.avg("composite_score").alias("mean_score"),
        F.count_if(F.col("risk_tier") == "CRITICAL").cast("long").alias("critical_events"),
        F.max("event_timestamp").alias("last_event_at"),
    )


def daily_user_baseline(enriched: DataFrame, rules: RuleConfig) -> DataFrame:
    """Per user and date: sorted distinct devices, locations and hours, events and failures.

    ``collect_set`` keeps only distinct values in its partial aggregates, so a
    busy account's day shuffles a few small sets, not its rows.
    """
    return enriched.groupBy("user_id", event_date().alias("event_date")).agg(
        F.array_sort(F.collect_set("device_id")).alias("devices"),
        F.array_sort(F.collect_set("location_id")).alias("locations"),
        F.array_sort(F.collect_set(F.hour("event_timestamp"))).alias("login_hours"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_status(rules.failure_status)).cast("long").alias("failures"),
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50/p90/p99 of the score from mergeable quantile sketches (rank error 1/accuracy)."""
    q = F.percentile_approx("composite_score", [0.5, 0.9, 0.99], accuracy)
    return (
        scores.groupBy(event_date().alias("event_date"))
        .agg(q.alias("q"))
        .select(
            "event_date",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_daily_active_users(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct accounts per day from HyperLogLog++ sketches (relative error about ``rsd``)."""
    return enriched.groupBy(event_date().alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users")
    )


def scores_for_period(scores: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose timestamp lies in ``[start, end)``.

    The filter sits above the history windows, so every row is still judged
    against the account's full history; Catalyst does not push a timestamp
    filter below a window partitioned by user.
    """
    ts = F.col("event_timestamp")
    return scores.where(
        (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    )


def late_arrivals(fact: DataFrame, scale: ScaleConfig = DEFAULT_SCALE) -> DataFrame:
    """Accounts with events that arrived after a later event of the same account.

    An event is late when some event of the same user with a strictly later
    timestamp has a strictly earlier ``received_at``: a suffix minimum of
    arrivals over time. Histories are cut into the same chunks as scoring, only
    with ties in time kept together, so a busy account is spread over many tasks; each chunk takes the suffix
    minimum of its own rows and the minimum arrival of all later chunks.
    """
    events = fact.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "event_timestamp", "received_at")
    hot, parts = plan_chunks(events, scale)
    chunked = (
        assign_chunks(events, hot, split_ties=False)
        .repartition(parts, "user_id", "chunk")
        .dropDuplicates(["user_id", "chunk", "event_id"])
        .withColumn("ts_micros", micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "event_timestamp"))
    )
    later_in_chunk = (
        Window.partitionBy("user_id", "chunk")
        .orderBy(F.desc("ts_micros"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    per_chunk = chunked.groupBy("user_id", "chunk").agg(F.min("received_at").alias("chunk_first_arrival"))
    later_chunks = Window.partitionBy("user_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        "user_id", "chunk", F.min("chunk_first_arrival").over(later_chunks).alias("later_chunks_first_arrival")
    )
    bounded = chunked.withColumn("later_first_arrival", F.min("received_at").over(later_in_chunk)).join(
        carry, ["user_id", "chunk"], "left"
    )
    late = bounded.where(
        (F.col("later_first_arrival") < F.col("received_at"))
        | (F.col("later_chunks_first_arrival") < F.col("received_at"))
    )
    return late.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.min("event_timestamp").alias("earliest_late_event_at"),
    )


__all__ = [
    "tier_counts",
    "rule_fire_counts",
    "daily_risk_summary",
    "score_distribution",
    "failure_bursts",
    "dormant_reactivations",
    "impossible_travel_routes",
    "application_exposure",
    "top_failing_accounts",
    "rule_config_diff",
    "user_device_inventory",
    "user_risk_profile",
    "daily_user_baseline",
    "approx_score_quantiles",
    "approx_daily_active_users",
    "scores_for_period",
    "late_arrivals",
    "composite",
]
