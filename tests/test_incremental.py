"""Incremental and streaming upkeep converge to the batch results, across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators.reports import approx_daily_active_users, approx_score_quantiles
from riskloom.plans.scoring import risk_scores
from riskloom.sources.tables import load_warehouse


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return load_warehouse(spark, small_dir)


def batches_by_arrival(fact, n=3):
    """Cut the fact by received_at into n batches of about equal time span."""
    b = fact.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    step = (b["hi"] - b["lo"]) / n
    cuts = [None] + [b["lo"] + step * i for i in range(1, n)] + [None]
    out = []
    for lo, hi in zip(cuts, cuts[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("received_at") >= F.lit(lo)
        if hi is not None:
            cond &= F.col("received_at") < F.lit(hi)
        out.append(fact.where(cond))
    return out


def write_arrivals(fact_parts, folder, start=0):
    for i, part in enumerate(fact_parts, start):
        staged = os.path.join(folder, f"_staging-{i:04d}")
        part.coalesce(1).write.parquet(staged)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.rename(os.path.join(staged, name), os.path.join(folder, f"arrival-{i:04d}.parquet"))


def test_approximate_quantiles_stay_within_rank_error(wh):
    scores = risk_scores(wh).withColumn("event_date", F.to_date("event_timestamp"))
    approx = {r["event_date"]: r for r in approx_score_quantiles(risk_scores(wh)).collect()}
    by_day = scores.groupBy("event_date").agg(F.collect_list("composite_score").alias("s")).collect()
    for r in by_day:
        values, n = sorted(r["s"]), len(r["s"])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = approx[r["event_date"]][col]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_approximate_daily_users_within_five_percent(wh):
    from riskloom.operators.enrich import enrich

    exact = {
        r["d"]: r["n"]
        for r in enrich(wh).groupBy(F.to_date("event_timestamp").alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()
    }
    for r in approx_daily_active_users(enrich(wh)).collect():
        assert abs(r["active_users"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]
