"""The eight scoring rules, the composite score and the risk tier.

Each rule is a ``(column name, points, condition)`` triple; a rule scores its
points when the condition is true and 0 otherwise, so a NULL condition scores 0.
"Has history" means ``days_since_last_login`` is not NULL, i.e. the event is not
the user's first: the cold-start guard for the novelty rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.columns import is_status, login_hour


@dataclass(frozen=True)
class Rule:
    column: str
    points: int
    condition: Column


RULE_COLUMNS = (
    "pts_failed_login",
    "pts_new_device",
    "pts_unusual_location",
    "pts_after_hours",
    "pts_many_failures",
    "pts_sensitive_app_risky_context",
    "pts_dormant_reactivation",
    "pts_impossible_travel",
)

TIERS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def rules_for(cfg: RuleConfig = DEFAULT_RULES) -> list[Rule]:
    """The eight rules in their fixed order."""
    days = F.col("days_since_last_login")
    has_history = days.isNotNull()
    new_device = ~F.col("device_seen_before")
    new_location = ~F.col("location_seen_before")
    hour = login_hour()
    return [
        Rule("pts_failed_login", cfg.failed_login_points, is_status(cfg.failure_status)),
        Rule("pts_new_device", cfg.new_device_points, new_device & has_history),
        Rule("pts_unusual_location", cfg.unusual_location_points, new_location & has_history),
        Rule(
            "pts_after_hours",
            cfg.after_hours_points,
            (hour < cfg.day_start_hour) | (hour >= cfg.day_end_hour),
        ),
        Rule("pts_many_failures", cfg.many_failures_points, F.col("failures_same_day") >= cfg.burst_failures),
        Rule(
            "pts_sensitive_app_risky_context",
            cfg.sensitive_app_points,
            is_status(cfg.high_sensitivity, "sensitivity_level")
            & has_history
            & (new_device | new_location | (days >= cfg.dormant_days)),
        ),
        Rule("pts_dormant_reactivation", cfg.dormant_points, days >= cfg.dormant_days),
        Rule(
            "pts_impossible_travel",
            cfg.impossible_travel_points,
            F.coalesce(F.col("impossible_travel_flag"), F.lit(False)),
        ),
    ]


def score_rules(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add the eight ``pts_*`` columns."""
    return df.withColumns(
        {
            r.column: F.when(r.condition, F.lit(r.points)).otherwise(F.lit(0)).cast("int")
            for r in rules_for(cfg)
        }
    )


def composite(cols=RULE_COLUMNS) -> Column:
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total.cast("int")


def tier_of(score: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """CRITICAL / HIGH / MEDIUM / LOW by the tier floors."""
    return (
        F.when(score >= cfg.critical_floor, F.lit("CRITICAL"))
        .when(score >= cfg.high_floor, F.lit("HIGH"))
        .when(score >= cfg.medium_floor, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def with_composite_score(df: DataFrame) -> DataFrame:
    """Uncapped sum of the eight rule points."""
    return df.withColumn("composite_score", composite())


def with_risk_tier(df: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    return df.withColumn("risk_tier", tier_of(F.col("composite_score"), cfg))


SCORE_COLUMNS = (
    "event_id",
    "username",
    "device_fingerprint",
    "city",
    "country",
    "app_name",
    "sensitivity_level",
    "event_timestamp",
    "login_status",
    "composite_score",
    "risk_tier",
    *RULE_COLUMNS,
    "device_seen_before",
    "location_seen_before",
    "days_since_last_login",
    "failures_same_day",
    "impossible_travel_flag",
    "distance_km",
    "hours_since_prev",
    "prev_city",
)


def score_columns(df: DataFrame) -> DataFrame:
    """Project the scored columns in their published order."""
    return df.select(*SCORE_COLUMNS)
