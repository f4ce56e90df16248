"""Random small warehouses: Spark scoring against a plain loop over the same rows."""

from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.config import ScaleConfig
from riskloom.plans.scoring import risk_scores
from riskloom.schemas import APP_USERS, APPLICATIONS, GEO_LOCATIONS, LOGIN_EVENTS, USER_DEVICES
from riskloom.sources.tables import Warehouse

from .helpers import assert_same_rows
from .plain_scoring import SCORE_FIELDS, plain_scores

BASE = datetime(2026, 3, 1, 0, 0)
# Made-up statuses, including dirty variants that no rule matches.
STATUSES = ["success", "success", "success", "failure", "failure", "FAILURE", "locked", "Success"]
LOCATIONS = [
    (1, "North", "A", Decimal("10.5"), Decimal("20.25")),
    (2, "South", "A", Decimal("-33.9"), Decimal("151.2")),
    (3, "East", "B", Decimal("51.5"), Decimal("-0.12")),
    (4, "Null Island", None, None, None),
]

event = st.tuples(
    st.integers(1, 4),  # user (5 is unknown)
    st.integers(1, 3),  # device
    st.one_of(st.integers(1, 4), st.none()),  # location, sometimes NULL
    st.integers(1, 2),  # application
    st.integers(0, 60 * 24 * 90),  # minute offset: ties and long gaps happen
    st.sampled_from(STATUSES),
)


def build(spark, events, replay_first):
    rows = []
    for i, (u, d, loc, app, minute, status) in enumerate(events, start=1):
        ts = BASE + timedelta(minutes=minute)
        rows.append((i, u, d, loc, app, ts, status, None, ts))
    if replay_first and rows:
        rows.append(rows[0])
    users = [(u, f"user{u}", None, None, None, None) for u in range(1, 4)]
    devices = [(d, f"dev{d}", None, None, None) for d in range(1, 4)]
    apps = [(1, "ledger", "low"), (2, "vault", "high")]
    return Warehouse(
        login_events=spark.createDataFrame(rows, LOGIN_EVENTS),
        app_users=spark.createDataFrame(users, APP_USERS),
        user_devices=spark.createDataFrame(devices, USER_DEVICES),
        geo_locations=spark.createDataFrame(LOCATIONS, GEO_LOCATIONS),
        applications=spark.createDataFrame(apps, APPLICATIONS),
    )


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=40), replay_first=st.booleans())
def test_random_warehouse_matches_a_plain_loop(spark, events, replay_first):
    wh = build(spark, events, replay_first)
    plain = plain_scores(wh)
    want = pd.DataFrame([[r[c] for c in SCORE_FIELDS] for r in plain], columns=list(SCORE_FIELDS), dtype=object)
    assert_same_rows(risk_scores(wh).select(*SCORE_FIELDS).toPandas(), want)
    assert_same_rows(risk_scores(wh, scale=ScaleConfig(chunk_rows=3)).select(*SCORE_FIELDS).toPandas(), want)
