"""Sources, sinks, stored tables and data-quality checks."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.config import ScaleConfig
from riskloom.operators.quality import check_bounds, check_foreign_keys, check_not_null, check_primary_keys, check_unique
from riskloom.plans.warehouse import bucket_count, refresh, write_fact_layout
from riskloom.schemas import APP_USERS, APPLICATIONS, GEO_LOCATIONS, LOGIN_EVENTS, USER_DEVICES
from riskloom.sources.store import current_version, new_folder, publish, read_published
from riskloom.sources.tables import Warehouse

from .helpers import rows

T0 = datetime(2026, 1, 5, 9, 30, 15, 987654)


def odd_fact(spark):
    # Made-up events for the tests: the strings exercise quoting, padding and non-ASCII text.
    data = [
        (1, 1, 1, 1, 1, T0, "success", "10.0.0.1", T0),
        (2, 1, 1, 1, 1, T0, 'fail, "quoted"', " 10.0.0.2 ", T0),
        (3, None, 2, None, 1, T0, "Erfolg-ä€", None, T0),
        (4, 2, 9, 1, 7, T0, "success", "x" * 50, T0),
        (4, 2, 9, 1, 7, T0, "success", "x" * 50, T0),
        (5, 2, 1, 1, 1, T0, "multi\nline", "", T0),
    ]
    return spark.createDataFrame(data, LOGIN_EVENTS)


def seeded_warehouse(spark):
    # Made-up dimension rows with one violation of each kind.
    users = [(1, "ann", None, None, None, None), (1, "Ann ", None, None, None, None), (2, "ann", None, None, None, None),
             (3, None, None, None, None, None), (None, "bob", "x" * 101, None, None, None)]
    devices = [(1, "d1", None, None, None), (2, "d1", None, None, None)]
    locations = [(1, "A", "B", Decimal("1.5"), Decimal("2.5"))]
    apps = [(1, "app", "high"), (2, "other", "h" * 21)]
    return Warehouse(
        login_events=odd_fact(spark),
        app_users=spark.createDataFrame(users, APP_USERS),
        user_devices=spark.createDataFrame(devices, USER_DEVICES),
        geo_locations=spark.createDataFrame(locations, GEO_LOCATIONS),
        applications=spark.createDataFrame(apps, APPLICATIONS),
    )


def counts(df):
    return {(r["table_name"], r["column_name"]): r["violations"] for r in df.collect()}


def test_audits_find_seeded_violations(spark):
    wh = seeded_warehouse(spark)
    pk = counts(check_primary_keys(wh))
    assert pk[("app_users", "user_id")] == 3 and pk[("login_events", "event_id")] == 2
    assert pk[("geo_locations", "location_id")] == 0
    uq = counts(check_unique(wh))
    assert uq[("app_users", "username")] == 2 and uq[("user_devices", "device_fingerprint")] == 2
    nn = counts(check_not_null(wh))
    assert nn[("app_users", "username")] == 1 and nn[("login_events", "login_status")] == 0
    fk = counts(check_foreign_keys(wh))
    assert fk[("login_events", "device_id")] == 2 and fk[("login_events", "application_id")] == 2
    assert fk[("login_events", "user_id")] == 0
    bd = counts(check_bounds(wh))
    assert bd[("app_users", "full_name")] == 1 and bd[("login_events", "ip_address")] == 2
    assert bd[("applications", "sensitivity_level")] == 1 and bd[("geo_locations", "latitude")] == 0


def clean_warehouse(spark):
    # Made-up rows without any violation.
    event = (1, 1, 1, 1, 1, T0, "success", "10.0.0.1", T0)
    return Warehouse(
        login_events=spark.createDataFrame([event], LOGIN_EVENTS),
        app_users=spark.createDataFrame([(1, "ann", None, None, None, None)], APP_USERS),
        user_devices=spark.createDataFrame([(1, "d1", None, None, None)], USER_DEVICES),
        geo_locations=spark.createDataFrame([(1, "A", "B", Decimal("1.5"), Decimal("2.5"))], GEO_LOCATIONS),
        applications=spark.createDataFrame([(1, "app", "high")], APPLICATIONS),
    )


def test_refresh_publishes_all_tables_or_none(spark):
    root = new_folder(spark, "refresh-test")
    for _ in range(2):
        report = refresh(spark, clean_warehouse(spark), root).collect()
        assert sorted(report) == [
            (t, 1, 0, True) for t in ("app_users", "applications", "geo_locations", "login_events", "user_devices")
        ]
    version = current_version(spark, root)
    report = {r["table_name"]: r for r in refresh(spark, seeded_warehouse(spark), root).collect()}
    assert len(report) == 5 and not any(r["published"] for r in report.values())
    assert report["geo_locations"]["violations"] == 0 and report["app_users"]["violations"] == 3 + 2 + 1 + 1
    assert current_version(spark, root) == version
    assert read_published(spark, root, "login_events").count() == 1


def test_fact_layout_sorts_every_bucket_as_a_whole(spark, small_dir):
    from riskloom.sources.tables import load_warehouse

    table = write_fact_layout(spark, load_warehouse(spark, small_dir).login_events, new_folder(spark, "layout"), 4)
    files = {}
    for r in table.select("user_id", "event_timestamp", F.input_file_name().alias("f")).collect():
        files.setdefault(r["f"], []).append((r["user_id"] is not None, r["user_id"] or 0, r["event_timestamp"]))
    assert len(files) == 4
    assert all(found == sorted(found) for found in files.values())


@pytest.mark.parametrize("busy", [7, None])
def test_fact_layout_spreads_a_busy_account_over_files(spark, busy):
    """One account, or no account, holds most events, nearly all within one minute."""
    start = datetime(2026, 1, 1)
    data = [(i, busy if i % 10 else i, start + timedelta(seconds=i % 50)) for i in range(1, 5_001)]
    fact = spark.createDataFrame(data + data[:100], "event_id bigint, user_id bigint, event_timestamp timestamp_ntz")
    scale = ScaleConfig(chunk_rows=400, rows_per_partition=400)
    table = write_fact_layout(spark, fact, new_folder(spark, "layout"), scale=scale)
    assert table.columns == fact.columns
    files = {}
    for r in table.select("*", F.input_file_name().alias("f")).collect():
        files.setdefault(r["f"], []).append((r["event_id"], r["user_id"], r["event_timestamp"]))
    assert sorted(r[0] for rows in files.values() for r in rows) == list(range(1, 5_001))
    assert {r for rows in files.values() for r in rows} == set(data)
    order = [[(u is not None, u or 0, t) for _, u, t in rows] for rows in files.values()]
    assert all(keys == sorted(keys) for keys in order)
    assert max(map(len, files.values())) <= 800 and sum(any(r[1] == busy for r in rows) for rows in files.values()) >= 6


def test_bucket_count_follows_the_rows():
    scale = ScaleConfig(rows_per_partition=1_000)
    assert [bucket_count(n, scale) for n in (0, 8_000, 8_001, 10**12)] == [8, 8, 16, 1 << 16]


def test_audit_scans_the_fact_once_for_row_checks_and_once_for_keys(spark, small_dir):
    from riskloom.operators.quality import constraint_audit
    from riskloom.sources.tables import load_warehouse

    plan = constraint_audit(load_warehouse(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("login_events.parquet") == 2


def test_publish_is_all_or_nothing(spark):
    root = new_folder(spark, "publish-test")
    ok = spark.range(3)
    publish({"a": ok}, root)
    first = current_version(spark, root)
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")).select(
        F.assert_true(F.col("id").isNull() & F.lit(False)).alias("boom")
    )
    with pytest.raises(Exception):
        publish({"a": ok, "b": failing}, root)
    assert current_version(spark, root) == first
    assert read_published(spark, root, "a").count() == 3
