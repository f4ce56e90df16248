"""Reports that direct an investigation: cases, alert thresholds and password spraying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import RuleConfig
from riskloom.functions.columns import event_date, is_status, micros_between
from riskloom.operators.enrich import distinct_events
from riskloom.operators.feedback import TRUE_POSITIVE
from riskloom.operators.rules import RULE_COLUMNS

CASE_TIERS = ("HIGH", "CRITICAL")


def investigation_cases(scored: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Group each account's high-risk logins into cases that end with ``gap_hours`` of quiet.

    ``gap_hours`` must be at least 24. Logins of one calendar day then always share a case,
    so they are summed up per account and day first, and only days are put in order. A busy
    account's window therefore grows with the calendar, not with its logins.
    """
    if gap_hours < 24:
        raise ValueError("a case needs a gap of at least 24 hours")
    days = scored.where(F.col("risk_tier").isin(*CASE_TIERS)).groupBy("user_id", event_date().alias("day")).agg(
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.max("composite_score").alias("top"),
        F.collect_set("device_id").alias("device_ids"),
        F.collect_set("location_id").alias("location_ids"),
        *[F.max(c).alias(c) for c in RULE_COLUMNS],
    )
    in_order = Window.partitionBy("user_id").orderBy("day")
    quiet = micros_between(F.lag("last").over(in_order), "first")
    starts = F.coalesce(quiet > gap_hours * 3_600_000_000, F.lit(True))
    numbered = days.withColumn("starts", starts.cast("long")).withColumn("case_number", F.sum("starts").over(in_order))
    fired = F.array(*[F.when(F.max(c) > 0, F.lit(c)) for c in sorted(RULE_COLUMNS)])
    return numbered.groupBy("user_id", "case_number").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("n").alias("events"),
        F.max("top").alias("max_score"),
        F.size(F.array_distinct(F.flatten(F.collect_list("device_ids")))).cast("long").alias("devices"),
        F.size(F.array_distinct(F.flatten(F.collect_list("location_ids")))).cast("long").alias("locations"),
        F.array_compact(fired).alias("rules"),
    )


def alert_thresholds(scores: DataFrame, latest: DataFrame) -> DataFrame:
    """For every score as an alert threshold: logins flagged, and how many reviewed ones were real.

    Logins are counted per score before the running totals, which then cover one row per
    distinct score.
    """
    reviewed = latest.where(F.col("verdict_clean").isNotNull()).select("event_id", "verdict_clean")
    per_score = scores.select("event_id", "composite_score").join(reviewed, "event_id", "left").groupBy("composite_score").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("verdict_clean").alias("n_reviewed"),
        F.count_if(F.col("verdict_clean") == TRUE_POSITIVE).alias("n_true"),
    )
    at_or_above = Window.orderBy(F.desc("composite_score"))
    totals = per_score.select(
        F.col("composite_score").alias("threshold"),
        F.sum("n").over(at_or_above).alias("flagged"),
        F.sum("n_reviewed").over(at_or_above).alias("reviewed"),
        F.sum("n_true").over(at_or_above).alias("true_positives"),
        F.sum("n_true").over(Window.partitionBy()).alias("all_true"),
    )
    return totals.select(
        "threshold",
        "flagged",
        "reviewed",
        "true_positives",
        (F.col("true_positives") / F.nullif("reviewed", F.lit(0))).alias("precision"),
        (F.col("true_positives") / F.nullif("all_true", F.lit(0))).alias("recall"),
    )


def password_spraying(fact: DataFrame, rules: RuleConfig, least_accounts: int = 2) -> DataFrame:
    """Addresses that fail against several accounts on one day, and how many of those they then entered.

    Addresses are compared without outer spaces and in lower case. Accounts that the user
    table lacks count too, since attackers guess names.
    """
    address = F.lower(F.trim("ip_address"))
    events = distinct_events(fact).where(F.col("user_id").isNotNull()).withColumn("ip_address", address)
    ts = F.col("event_timestamp")
    failed = F.when(is_status(rules.failure_status), ts)
    accounts = (
        events.where("ip_address <> ''")
        .groupBy("ip_address", event_date().alias("event_date"), "user_id")
        .agg(
            F.count(failed).alias("n"),
            F.min(failed).alias("first"),
            F.max(failed).alias("last"),
            F.max(F.when(is_status(rules.success_status), ts)).alias("entered"),
        )
        .where("n > 0")
    )
    return (
        accounts.groupBy("ip_address", "event_date")
        .agg(
            F.sum("n").alias("failures"),
            F.count(F.lit(1)).alias("accounts"),
            F.min("first").alias("first_failure_at"),
            F.max("last").alias("last_failure_at"),
            F.count_if(F.col("entered") > F.col("first")).alias("breached_accounts"),
        )
        .where(F.col("accounts") >= least_accounts)
    )
