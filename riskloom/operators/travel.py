"""Travel analysis: legs between a user's consecutive successful logins.

A leg runs from the user's previous success (found by ``history.with_history``)
to the current success. Its great-circle length and elapsed hours give a speed;
a leg faster than an airliner over a real distance is impossible travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.columns import haversine_km, hours_between, is_status


def with_leg_distance(df: DataFrame) -> DataFrame:
    """``distance_km`` from the previous success; NULL if any coordinate is NULL."""
    return df.withColumn("distance_km", haversine_km("prev_lat", "prev_lon", "latitude", "longitude"))


def with_leg_hours(df: DataFrame) -> DataFrame:
    """``hours_since_prev``: elapsed hours since the previous success."""
    return df.withColumn("hours_since_prev", hours_between("prev_ts", "event_timestamp"))


def impossible_condition(rules: RuleConfig = DEFAULT_RULES, km: str = "distance_km", hours: str = "hours_since_prev"):
    """Speed above the limit, distance above the minimum, and time elapsed."""
    h = F.col(hours)
    d = F.col(km)
    return (h > 0) & (F.try_divide(d, h) > F.lit(rules.max_speed_kmh)) & (d > F.lit(rules.min_distance_km))


def flag_impossible_travel(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """``impossible_travel_flag``: true/false on successes, NULL on every other status.

    The first success, zero elapsed time and a NULL distance all give false.
    """
    flag = F.when(impossible_condition(rules), F.lit(True)).otherwise(F.lit(False))
    return df.withColumn(
        "impossible_travel_flag", F.when(is_status(rules.success_status), flag).otherwise(F.lit(None))
    )


def with_travel(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Add the travel columns to history rows (which carry ``prev_*`` on successes only)."""
    legs = df.withColumns(
        {
            "distance_km": haversine_km("prev_lat", "prev_lon", "latitude", "longitude"),
            "hours_since_prev": hours_between("prev_ts", "event_timestamp"),
        }
    )
    return flag_impossible_travel(legs, rules)


def attach_travel(events: DataFrame, legs: DataFrame) -> DataFrame:
    """Left-join travel columns onto all events by ``event_id``.

    The scoring pipeline gets the same rows without a join, because the history
    shuffle already carries the previous success on every success row; this
    join form serves callers that hold legs computed elsewhere.
    """
    cols = ["event_id", "impossible_travel_flag", "distance_km", "hours_since_prev", "prev_city"]
    return events.join(legs.select(*cols), "event_id", "left")
