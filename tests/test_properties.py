"""Laws of the scoring: independence from layout, settings and other users."""

import pytest
from pyspark.sql import functions as F

from riskloom.config import ScaleConfig
from riskloom.operators.rules import RULE_COLUMNS
from riskloom.plans.scoring import risk_scores, scored_events
from riskloom.sources.tables import load_warehouse

from .helpers import rows


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return load_warehouse(spark, small_dir)


@pytest.fixture(scope="module")
def baseline(wh):
    return rows(risk_scores(wh).toPandas())


def test_chunked_accounts_give_the_same_scores(wh, baseline):
    # Accounts with more than 25 events are split into time chunks.
    assert rows(risk_scores(wh, scale=ScaleConfig(chunk_rows=25)).toPandas()) == baseline


def test_row_order_and_partitioning_do_not_matter(wh, baseline):
    shuffled = wh.with_fact(wh.login_events.orderBy(F.rand(7)).repartition(5))
    assert rows(risk_scores(shuffled).toPandas()) == baseline


def test_shuffle_partitions_do_not_matter(spark, wh, baseline):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows(risk_scores(wh).toPandas()) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_session_time_zone_does_not_matter(spark, wh, baseline):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(risk_scores(wh).toPandas()) == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_one_user_never_changes_another(wh):
    full = scored_events(wh).where(F.col("user_id") != 1).select("event_id", *RULE_COLUMNS)
    without = scored_events(wh.with_fact(wh.login_events.where(F.coalesce(F.col("user_id") != 1, F.lit(True)))))
    without = without.where(F.col("user_id") != 1).select("event_id", *RULE_COLUMNS)
    assert rows(full.toPandas()) == rows(without.toPandas())


def test_score_is_the_sum_of_its_parts(wh):
    df = risk_scores(wh)
    total = sum((F.col(c) for c in RULE_COLUMNS[1:]), F.col(RULE_COLUMNS[0]))
    bad = df.where((F.col("composite_score") != total) | (F.col("composite_score") > 145) | (F.col("composite_score") < 0))
    assert bad.count() == 0


def test_replays_are_scored_once(wh, baseline):
    doubled = wh.with_fact(wh.login_events.unionByName(wh.login_events))
    assert rows(risk_scores(doubled).toPandas()) == baseline
