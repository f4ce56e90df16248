"""Analyst feedback: latest verdicts, per-rule precision and weight adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.operators.rules import RULE_COLUMNS, rules_for

# The three verdict labels after trimming and lower-casing.
TRUE_POSITIVE = "true_positive"
FALSE_POSITIVE = "false_positive"
BENIGN = "benign"
VERDICT_LABELS = (TRUE_POSITIVE, FALSE_POSITIVE, BENIGN)


def clean_verdict(c: str = "verdict"):
    v = F.lower(F.trim(F.col(c)))
    return F.when(v.isin(*VERDICT_LABELS), v)


def latest_verdicts(verdicts: DataFrame, fact: DataFrame) -> DataFrame:
    """The latest decision per reviewed event that exists in the fact.

    Latest means the greatest ``decided_at``, ties to the larger ``verdict_id``;
    a max over a struct picks it with partial aggregation, no window needed.
    Exact repeated rows cannot change a maximum.
    """
    known = fact.select("event_id").where(F.col("event_id").isNotNull())
    reviewed = verdicts.join(known, "event_id", "left_semi")
    best = reviewed.groupBy("event_id").agg(
        F.max(F.struct("decided_at", "verdict_id", "verdict", "analyst")).alias("v")
    )
    return best.select(
        "event_id",
        F.col("v.verdict_id").alias("verdict_id"),
        F.col("v.verdict").alias("verdict"),
        clean_verdict("v.verdict").alias("verdict_clean"),
        F.col("v.decided_at").alias("decided_at"),
        F.col("v.analyst").alias("analyst"),
    )


def rule_precision(latest: DataFrame, scores: DataFrame) -> DataFrame:
    """Per rule: reviewed events where it fired, true positives among them, precision.

    One aggregation over the joined rows, unpivoted to eight rows, so every rule
    appears even when nothing was reviewed.
    """
    joined = latest.where(F.col("verdict_clean").isNotNull()).select("event_id", "verdict_clean").join(
        scores.select("event_id", *RULE_COLUMNS), "event_id"
    )
    tp = F.col("verdict_clean") == TRUE_POSITIVE
    aggs = []
    for c in RULE_COLUMNS:
        aggs.append(F.count_if(F.col(c) > 0).alias(f"{c}__reviewed"))
        aggs.append(F.count_if((F.col(c) > 0) & tp).alias(f"{c}__tp"))
    wide = joined.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("rule"),
                    F.col(f"{c}__reviewed").cast("long").alias("reviewed"),
                    F.col(f"{c}__tp").cast("long").alias("true_positives"),
                )
                for c in RULE_COLUMNS
            ]
        )
    )
    out = wide.select(rows.alias("r")).select("r.*")
    return out.withColumn(
        "precision",
        F.when(F.col("reviewed") > 0, F.col("true_positives").cast("double") / F.col("reviewed")),
    )


def weight_adjustment(
    precision: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    prior_reviews: float = 2.0,
    min_factor: float = 0.5,
    max_factor: float = 1.5,
) -> DataFrame:
    """Suggest new rule weights from analyst verdicts.

    Precision is smoothed towards 1/2 with ``prior_reviews`` pseudo-reviews
    (half true, half false), so a rule with few reviews barely moves. The weight
    is scaled by ``2 * smoothed precision`` and the factor is clamped to
    ``[min_factor, max_factor]``: a rule that is right every time can grow by
    half, one that is always wrong can shrink to half.
    """
    spark = precision.sparkSession
    weights = spark.createDataFrame([(r.column, r.points) for r in rules_for(rules)], "rule string, points int")
    smoothed = (F.col("true_positives") + F.lit(prior_reviews / 2)) / (F.col("reviewed") + F.lit(prior_reviews))
    factor = F.least(F.greatest(smoothed * 2, F.lit(min_factor)), F.lit(max_factor))
    return weights.join(precision, "rule", "left").select(
        "rule",
        "points",
        F.coalesce("reviewed", F.lit(0)).cast("long").alias("reviewed"),
        F.coalesce("true_positives", F.lit(0)).cast("long").alias("true_positives"),
        smoothed.alias("smoothed_precision"),
        F.round(F.col("points") * factor).cast("int").alias("adjusted_points"),
    )
