"""Scores, queue and reasons on the hand-built edge warehouse."""

import pytest

from riskloom.config import ScaleConfig
from riskloom.operators.rules import SCORE_COLUMNS
from riskloom.plans.scoring import risk_scores, scored_events

from .edge_fixture import EVENTS, edge_warehouse

# Splitting every account into many small chunks must not change any score.
SCALES = [ScaleConfig(), ScaleConfig(chunk_rows=2), ScaleConfig(chunk_rows=1, broadcast_max_rows=0)]


@pytest.fixture(scope="module")
def wh(spark):
    return edge_warehouse(spark)


@pytest.mark.parametrize("scale", SCALES, ids=["plain", "chunked", "chunked-shuffle-joins"])
def test_expected_scores(wh, scale):
    got = {r["event_id"]: r["composite_score"] for r in risk_scores(wh, scale=scale).collect()}
    want = {e[0]: e[7] for e in EVENTS if e[7] is not None}
    assert got == want


def test_output_schema(wh):
    df = risk_scores(wh)
    assert tuple(df.columns) == SCORE_COLUMNS
    types = dict(df.dtypes)
    assert types["event_id"] == "bigint"
    assert types["event_timestamp"] == "timestamp_ntz"
    assert types["composite_score"] == "int"
    assert types["failures_same_day"] == "bigint"
    assert types["days_since_last_login"] == "double"


def test_travel_columns(wh):
    rows = {r["event_id"]: r for r in scored_events(wh).collect()}
    # A failure gets NULL travel columns; the first success a false flag.
    assert rows[16]["impossible_travel_flag"] is None and rows[16]["distance_km"] is None
    assert rows[15]["impossible_travel_flag"] is False and rows[15]["distance_km"] is None
    # The leg of 17 starts at 15, skipping the failure.
    assert rows[17]["prev_city"] == "Alpha" and round(rows[17]["hours_since_prev"], 4) == 0.25
    # Zero elapsed time is not flagged and raises no error.
    assert rows[18]["impossible_travel_flag"] is False
    # NULL coordinates give a NULL distance and the lookup stops there.
    assert rows[20]["distance_km"] is None and rows[21]["distance_km"] is None
    # A tie with the user's first event has gap 0, not NULL.
    assert rows[28]["days_since_last_login"] == 0.0
    assert rows[27]["days_since_last_login"] is None
    # Replays do not double the day's failures.
    assert rows[9]["failures_same_day"] == 5
