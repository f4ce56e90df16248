"""Enrichment: attach the four dimensions to each login event.

This is the base every history, travel and rule operator reads. Inner joins
drop events with a NULL or unknown reference, so such events leave no history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.functions.columns import day_of_week, is_status, location_label, login_hour
from riskloom.sources.tables import Warehouse

ENRICHED_COLUMNS = (
    "event_id",
    "user_id",
    "username",
    "device_id",
    "device_fingerprint",
    "location_id",
    "city",
    "country",
    "latitude",
    "longitude",
    "application_id",
    "app_name",
    "sensitivity_level",
    "event_timestamp",
    "login_status",
)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so Spark plans a shuffle join (with adaptive skew splitting).
    """
    return broadcast_small({"t": df}, max_rows)["t"]


def broadcast_small(tables: dict[str, DataFrame], max_rows: int) -> dict[str, DataFrame]:
    """Size-check several tables in one job; mark those with at most ``max_rows`` rows for broadcast.

    Each table contributes the count of at most ``max_rows + 1`` of its rows,
    so the check never reads more than that from any of them.
    """
    names = list(tables)
    probes = [
        tables[n].limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, n in enumerate(names)
    ]
    probe = probes[0]
    for p in probes[1:]:
        probe = probe.unionByName(p)
    sizes = {names[r["i"]]: r["n"] for r in probe.collect()}
    return {n: (F.broadcast(df) if sizes[n] <= max_rows else df) for n, df in tables.items()}


def distinct_events(fact: DataFrame) -> DataFrame:
    """One row per event_id: a replayed delivery is an exact copy of its original."""
    return fact.dropDuplicates(["event_id"])


def enrich(
    wh: Warehouse,
    scale: ScaleConfig = DEFAULT_SCALE,
    dedupe: bool = True,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Inner-join the fact to its four dimensions and keep the enriched columns.

    With ``dedupe=False`` replayed copies are kept; scoring removes them later
    inside its own per-user shuffle, where the copies already meet, instead of
    paying for a separate shuffle on ``event_id``. ``extra`` names more fact
    columns to keep (for example ``ip_address``).
    """
    fact = wh.login_events.select(
        "event_id", "user_id", "device_id", "location_id", "application_id", "event_timestamp", "login_status",
        *extra,
    )
    if dedupe:
        fact = distinct_events(fact)
    # No hints: Spark broadcasts a dimension only when its size estimate is
    # under the broadcast threshold, and adaptive execution re-checks the real
    # size at runtime; larger dimensions are shuffle-joined, with skewed keys
    # split by adaptive skew-join handling.
    dims = {
        "user_id": wh.app_users.select("user_id", "username"),
        "device_id": wh.user_devices.select("device_id", "device_fingerprint"),
        "location_id": wh.geo_locations.select("location_id", "city", "country", "latitude", "longitude"),
        "application_id": wh.applications.select("application_id", "app_name", "sensitivity_level"),
    }
    joined = fact
    for key, dim in dims.items():
        joined = joined.join(dim, key, "inner")
    return joined.select(*ENRICHED_COLUMNS, *extra)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``login_hour`` (0-23) and ``day_of_week`` (Sunday = 0) on the stored clock."""
    return df.withColumn("login_hour", login_hour()).withColumn("day_of_week", day_of_week())


def successful(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Keep events whose status is exactly the success value."""
    return df.where(is_status(rules.success_status))


def with_location_label(df: DataFrame) -> DataFrame:
    return df.withColumn("location", location_label())
