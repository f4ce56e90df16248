"""Data-quality checks that stand in for the warehouse's load-time constraints.

Spark's readers do not enforce primary keys, uniqueness, NOT NULL, foreign
keys or column lengths, so each constraint is an aggregation that counts its
violations. Every check returns ``(table_name, check_name, column_name,
violations)`` rows, with zero rows included, and only counts reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SCALE, ScaleConfig
from riskloom.operators.enrich import broadcast_small
from riskloom.schemas import (
    COORDINATE_COLUMNS,
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    UNIQUE_COLUMNS,
)
from riskloom.sources.tables import Warehouse

AUDIT_SCHEMA = "table_name string, check_name string, column_name string, violations bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row(table: str, check: str, column: str, violations: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
    ]


def _repeated_rows(df: DataFrame, table: str, column: str, check: str, nulls_violate: bool) -> DataFrame:
    """Rows whose value occurs more than once (each such row counted); optionally NULLs too."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    key = F.col(column)
    bad = (key.isNotNull() & (F.col("n") > 1)) | (F.lit(nulls_violate) & key.isNull())
    return counts.agg(*_row(table, check, column, F.sum(F.when(bad, F.col("n")).otherwise(0))))


def check_primary_keys(wh: Warehouse) -> DataFrame:
    """NULL ids plus rows whose id occurs more than once, per table."""
    tables = wh.as_dict()
    return _union(
        [_repeated_rows(tables[t], t, k, "primary_key", nulls_violate=True) for t, k in PRIMARY_KEYS.items()]
    )


def check_unique(wh: Warehouse) -> DataFrame:
    """Rows whose non-NULL value repeats, compared exactly (case and padding matter)."""
    tables = wh.as_dict()
    return _union([_repeated_rows(tables[t], t, c, "unique", nulls_violate=False) for t, c in UNIQUE_COLUMNS])


def _count_violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Count every (check, column, condition) of a table in one scan.

    The counts form one row, which is then unfolded. Selecting each count on its own
    instead would give every check a pruned aggregation, and a scan, of its own.
    """
    counted = df.agg(F.array(*[F.count_if(condition) for _, _, condition in checks]).alias("counts"))
    named = [
        F.struct(*_row(table, check, column, F.col("counts")[i])) for i, (check, column, _) in enumerate(checks)
    ]
    return counted.select(F.explode(F.array(*named)).alias("r")).select("r.*")


def _tables_with(checks_of) -> dict[str, list[tuple[str, str, Column]]]:
    return {t: checks for t in PRIMARY_KEYS if (checks := checks_of(t))}


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULLs in required columns; empty strings are values. One aggregation per table."""
    tables = wh.as_dict()
    return _union([_count_violations(tables[t], t, c) for t, c in _tables_with(_not_null_checks).items()])


def _known_key_flags(fact: DataFrame, wh: Warehouse, scale: ScaleConfig) -> DataFrame:
    """The fact with ``<fk>_known`` flags from left joins to each dimension's key set."""
    tables = wh.as_dict()
    key_sets = {
        fk: tables[dim].select(F.col(key).alias(fk)).where(F.col(fk).isNotNull()).distinct().withColumn(
            f"{fk}_known", F.lit(True)
        )
        for fk, (dim, key) in FOREIGN_KEYS.items()
    }
    # One size probe for all four key sets; each is broadcast only if it is provably small.
    out = fact
    for fk, keys in broadcast_small(key_sets, scale.broadcast_max_rows).items():
        out = out.join(keys, fk, "left")
    return out


def check_foreign_keys(wh: Warehouse, scale: ScaleConfig = DEFAULT_SCALE) -> DataFrame:
    """Fact rows whose non-NULL reference has no dimension row; one pass over the fact."""
    flagged = _known_key_flags(wh.login_events.select(*FOREIGN_KEYS), wh, scale)
    return _count_violations(flagged, "login_events", _foreign_key_checks("login_events"))


def fits_decimal_9_6(c: Column) -> Column:
    """True when a value has at most three integer digits and six decimals."""
    v = c.cast("string").try_cast("decimal(38,18)")
    return v.isNotNull() & (F.abs(v) < 1000) & (v == F.round(v, 6))


def check_bounds(wh: Warehouse) -> DataFrame:
    """Over-long strings (Unicode code points, untrimmed) and coordinates that overflow (9,6)."""
    tables = wh.as_dict()
    return _union([_count_violations(tables[t], t, c) for t, c in _tables_with(_bounds_checks).items()])


def _not_null_checks(table: str) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for t, c in REQUIRED_COLUMNS if t == table]


def _foreign_key_checks(table: str) -> list[tuple[str, str, Column]]:
    if table != "login_events":
        return []
    return [("foreign_key", fk, F.col(fk).isNotNull() & F.col(f"{fk}_known").isNull()) for fk in FOREIGN_KEYS]


def _bounds_checks(table: str) -> list[tuple[str, str, Column]]:
    return [("bounds", c, F.char_length(F.col(c)) > n) for t, c, n in LENGTH_LIMITS if t == table] + [
        ("bounds", c, F.col(c).isNotNull() & ~fits_decimal_9_6(F.col(c))) for t, c in COORDINATE_COLUMNS if t == table
    ]


def _row_checks(table: str) -> list[tuple[str, str, Column]]:
    """(check, column, violation condition) of every row-level check of a table."""
    return _not_null_checks(table) + _foreign_key_checks(table) + _bounds_checks(table)


def constraint_audit(wh: Warehouse, scale: ScaleConfig = DEFAULT_SCALE) -> DataFrame:
    """Every constraint check, with one aggregation per table for all row-level checks.

    Key checks group by the key column alone, so only that column is
    shuffled (after map-side counting). All row-level checks of a table (NOT
    NULL, foreign keys, lengths, coordinates) are one global aggregation over a
    single scan, which shuffles one partial row per task.
    """
    frames = [check_primary_keys(wh), check_unique(wh)]
    for table, checks in _tables_with(_row_checks).items():
        df = wh.as_dict()[table]
        if table == "login_events":
            df = _known_key_flags(df, wh, scale)
        frames.append(_count_violations(df, table, checks))
    return _union(frames)


def row_counts(wh: Warehouse) -> DataFrame:
    """Rows per warehouse table, repeated rows counted each time."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, df in wh.as_dict().items()
        ]
    )


# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = (
    "null_timestamp",
    "null_status",
    "unknown_user",
    "unknown_device",
    "unknown_location",
    "unknown_application",
    "status_too_long",
    "ip_too_long",
)
STATUS_MAX_CHARS = 20
IP_MAX_CHARS = 45


def quarantine_events(wh: Warehouse, scale: ScaleConfig = DEFAULT_SCALE) -> DataFrame:
    """One row per distinct event_id with its copy count and the first failing check.

    Copies of an event are identical, so any one of them stands for the event.
    Returns the event's columns plus ``copies`` and ``reason`` (NULL = loadable).
    """
    fact = wh.login_events
    cols = fact.columns
    per_event = fact.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in cols if c != "event_id"],
    )
    flagged = _known_key_flags(per_event, wh, scale)

    def unknown(fk: str) -> Column:
        return F.col(fk).isNotNull() & F.col(f"{fk}_known").isNull()

    tests = [
        F.col("event_timestamp").isNull(),
        F.col("login_status").isNull(),
        unknown("user_id"),
        unknown("device_id"),
        unknown("location_id"),
        unknown("application_id"),
        F.char_length("login_status") > STATUS_MAX_CHARS,
        F.char_length("ip_address") > IP_MAX_CHARS,
    ]
    reason = F.lit(None).cast("string")
    for name, test in reversed(list(zip(QUARANTINE_REASONS, tests))):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return flagged.select(*cols, "copies", reason.alias("reason"))
