"""A hand-built warehouse that pins down every rule boundary.

All names, devices, places and addresses are made up for the tests. Each
event's expected composite score is listed with it; None means the event is
dropped by enrichment.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from riskloom.schemas import APP_USERS, APPLICATIONS, GEO_LOCATIONS, LOGIN_EVENTS, USER_DEVICES
from riskloom.sources.tables import Warehouse


def ts(s: str) -> datetime:
    return datetime.strptime(f"2026-{s}", "%Y-%m-%d %H:%M")


# (event_id, user, device, location, app, time, status, expected score)
EVENTS = [
    (1, 1, 1, 1, 2, "01-05 05:59", "success", 10),
    (2, 1, 1, 1, 1, "01-05 06:00", "success", 0),
    (3, 1, 1, 1, 1, "01-05 21:59", "success", 0),
    (4, 1, 1, 1, 1, "01-05 22:00", "success", 10),
    (5, 1, 2, 1, 2, "01-06 12:00", "success", 35),
    (6, 2, 1, 1, 1, "01-05 09:00", "success", 0),
    (7, 2, 1, 1, 1, "01-07 06:30", "success", 30),
    (8, 2, 2, 2, 1, "01-07 07:17", "failure", 85),
    (9, 2, 2, 2, 1, "01-07 08:00", "failure", 40),
    (10, 2, 2, 2, 1, "01-07 09:00", "failure", 40),
    (11, 2, 2, 2, 1, "01-07 10:00", "failure", 40),
    (12, 2, 2, 2, 1, "01-07 11:00", "failure", 40),
    (13, 2, 2, 2, 1, "01-09 03:00", "success", 10),
    (14, 2, 2, 2, 2, "01-09 03:10", "success", 10),
    (15, 3, 1, 1, 1, "01-05 14:00", "success", 0),
    (16, 3, 1, 1, 1, "01-05 14:05", "failure", 10),
    (17, 3, 1, 2, 1, "01-05 14:15", "success", 65),
    (18, 3, 1, 1, 1, "01-05 14:15", "success", 0),
    (19, 3, 1, 3, 1, "01-05 14:20", "success", 25),
    (20, 3, 1, 5, 1, "01-05 14:25", "success", 25),
    (21, 3, 1, 2, 1, "01-05 14:30", "success", 0),
    (22, 4, 1, 1, 1, "01-01 12:00", "success", 0),
    (23, 4, 1, 1, 2, "03-02 11:59", "success", 0),
    (24, 4, 1, 1, 2, "05-01 11:59", "success", 50),
    (25, 4, 2, 2, 2, "07-30 23:00", "failure", 115),
    (26, 4, 2, 2, 2, "07-31 12:00", "success", 0),
    (27, 5, 1, 1, 1, "01-05 10:00", "success", 0),
    (28, 5, 1, 1, 1, "01-05 10:00", "success", 45),
    (29, 5, 2, None, 1, "01-06 10:00", "success", None),
    (30, 5, 2, 1, 1, "01-07 10:00", "success", 20),
    (31, 5, 1, 6, 1, "01-08 10:00", "success", 25),
    (32, 5, 1, 1, 1, "01-08 11:00", "success", 40),
    (33, 6, 1, 1, 1, "01-05 10:00", "success", 0),
    (34, 6, 1, 4, 1, "01-05 10:22", "success", 65),
    (35, 6, 1, 1, 1, "01-05 10:45", "success", 0),
    (36, 6, 1, 2, 2, "01-05 11:00", "success", 80),
    (37, 6, 1, 2, 1, "01-06 10:00", "failure", 10),
    (38, 6, 1, 2, 1, "01-06 11:00", "failure", 10),
    (39, 6, 1, 2, 1, "01-06 12:00", "failure", 10),
    (40, 6, 1, 2, 1, "01-06 13:00", "failure", 10),
    (41, 6, 1, 2, 1, "01-06 15:00", "locked", 0),
    # Odd rows: an unknown device, and upper-case / padded statuses that match no rule.
    (42, 1, 99, 1, 1, "01-06 13:00", "success", None),
    (43, 6, 1, 2, 1, "01-06 16:00", "FAILURE", 0),
    (44, 6, 1, 2, 1, "01-06 17:00", "failure ", 0),
]
# Replayed deliveries: exact copies that must not count twice.
REPLAYED = (9, 1, 25)

EXPECTED_QUEUE = [
    (25, 1), (8, 2), (36, 3), (17, 4), (34, 4), (24, 6), (28, 7), (9, 8), (10, 8), (11, 8),
    (12, 8), (32, 8), (5, 13), (7, 14), (19, 15), (20, 15), (31, 15), (30, 18), (1, 19), (4, 19),
]

EXPECTED_REASONS = {
    8: "Failed login attempt, New device never used by this user, Location never used by this user, "
    "Five or more failures same day",
    17: "Location never used by this user, Impossible travel: 10008 km from Alpha in 0.3 hours",
    24: "Sensitive app accessed in risky context, Dormant account reactivated after 60 days",
    2: "",
    32: "",
}

LOCATIONS = [
    (1, "Alpha", "Xland", Decimal("0"), Decimal("0")),
    (2, "Bravo", "Xland", Decimal("0"), Decimal("90")),
    (3, "Charlie", "Xland", Decimal("0"), Decimal("2")),
    (4, "Delta", "Xland", Decimal("0"), Decimal("3")),
    (5, "Echo", "Xland", None, None),
    (6, None, "Xland", Decimal("0"), Decimal("-90")),
]


def edge_warehouse(spark: SparkSession) -> Warehouse:
    fact_rows = []
    for e in EVENTS:
        row = (e[0], e[1], e[2], e[3], e[4], ts(e[5]), e[6], "198.51.100.7", ts(e[5]))
        fact_rows.append(row)
        if e[0] in REPLAYED:
            fact_rows.append(row)
    users = [(u, f"user{u}", None, None, None, None) for u in range(1, 7)]
    devices = [(d, f"device-{d}", None, None, None) for d in (1, 2)]
    apps = [(1, "ledger", "low"), (2, "vault", "high")]
    return Warehouse(
        login_events=spark.createDataFrame(fact_rows, LOGIN_EVENTS),
        app_users=spark.createDataFrame(users, APP_USERS),
        user_devices=spark.createDataFrame(devices, USER_DEVICES),
        geo_locations=spark.createDataFrame(LOCATIONS, GEO_LOCATIONS),
        applications=spark.createDataFrame(apps, APPLICATIONS),
    )
