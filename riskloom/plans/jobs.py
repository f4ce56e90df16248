"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Tables are read from ``<folder>/<name>.parquet`` with their fixed schemas.
Every job returns a DataFrame; jobs that store tables write them under the
session's shared work folder (``spark.checkpoint.dir``) and return the stored
table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE
from riskloom.functions.columns import event_date, location_label
from riskloom.operators import backtest, feedback, investigations, quality, reports, travel_exceptions
from riskloom.operators.enrich import enrich, successful, with_calendar
from riskloom.operators.history import with_history
from riskloom.operators.numbering import renumber_events
from riskloom.operators.queue import daily_priority_queue, priority_queue, reasons_column, top_events, with_priority_rank
from riskloom.operators.rules import SCORE_COLUMNS
from riskloom.operators.travel import with_travel
from riskloom.plans.backtests import backtest_scores
from riskloom.plans.scoring import period_scores, risk_scores, score_enriched, score_history, scored_events
from riskloom.plans.views import register_views
from riskloom.plans.warehouse import refresh, write_fact_layout
from riskloom.schemas import LOGIN_EVENTS
from riskloom.sources import interchange
from riskloom.sources.store import new_folder, publish, read_published, table_root
from riskloom.sources.tables import Warehouse, load_side_table, load_warehouse

RULES = DEFAULT_RULES
SCALE = DEFAULT_SCALE
QUEUE_SIZE = 20
# The shared kiosk account the investigation timeline follows.
KIOSK_USER_ID = 1
# The reporting month of the period query.
PERIOD_START, PERIOD_END = "2026-03-01 00:00:00", "2026-04-01 00:00:00"
# The alternative thresholds compared against the defaults.
ALTERNATIVE_RULES = DEFAULT_RULES.with_overrides(
    dormant_days=30.0, burst_failures=4, max_speed_kmh=800.0, min_distance_km=200.0, day_start_hour=7, day_end_hour=21
)


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return load_warehouse(spark, folder)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return with_history(enrich(wh, SCALE, dedupe=False), RULES, SCALE, sizing=wh.login_events)


def _travel(spark: SparkSession, folder: str) -> DataFrame:
    return with_travel(_history(spark, folder), RULES)


# --- enrichment and calendar -------------------------------------------------


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(_wh(spark, folder), SCALE)


def login_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return with_calendar(enriched_events(spark, folder)).select("event_id", "login_hour", "day_of_week")


def successful_logins(spark: SparkSession, folder: str) -> DataFrame:
    return successful(enriched_events(spark, folder), RULES).select(
        "event_id", "user_id", "event_timestamp", "location_id", "city", "latitude", "longitude"
    )


def location_labels(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_events(spark, folder).select("event_id", location_label().alias("location"))


# --- history and travel --------------------------------------------------------


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("event_id", "user_id", "device_id", "device_seen_before")


def location_history(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("event_id", "user_id", "location_id", "location_seen_before")


def login_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("event_id", "user_id", "days_since_last_login")


def daily_failures(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).select("event_id", "user_id", "failures_same_day")


def previous_success(spark: SparkSession, folder: str) -> DataFrame:
    return successful(_history(spark, folder), RULES).select(
        "event_id", "prev_ts", "prev_location_id", "prev_lat", "prev_lon", "prev_city"
    )


def travel_legs(spark: SparkSession, folder: str) -> DataFrame:
    return successful(_travel(spark, folder), RULES).select("event_id", "distance_km", "hours_since_prev")


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    return successful(_travel(spark, folder), RULES).select(
        "event_id", "impossible_travel_flag", "distance_km", "hours_since_prev", "prev_city"
    )


def travel_attached(spark: SparkSession, folder: str) -> DataFrame:
    return _travel(spark, folder).select(
        "event_id", "impossible_travel_flag", "distance_km", "hours_since_prev", "prev_city"
    )


# --- rules, scores and the queue ----------------------------------------------


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return scored_events(_wh(spark, folder), RULES, SCALE)


def _rule(column: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _scored(spark, folder).select("event_id", column)

    job.__name__ = column.replace("pts_", "rule_")
    job.__doc__ = f"Per enriched event, the points of ``{column}``."
    return job


rule_failed_login = _rule("pts_failed_login")
rule_new_device = _rule("pts_new_device")
rule_unusual_location = _rule("pts_unusual_location")
rule_after_hours = _rule("pts_after_hours")
rule_many_failures = _rule("pts_many_failures")
rule_sensitive_app = _rule("pts_sensitive_app_risky_context")
rule_dormant_reactivation = _rule("pts_dormant_reactivation")
rule_impossible_travel = _rule("pts_impossible_travel")


def composite_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("event_id", "composite_score")


def risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder).select("event_id", "composite_score", "risk_tier")


def risk_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return risk_scores(_wh(spark, folder), RULES, SCALE)


def priority_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    return priority_queue(risk_scores_job(spark, folder), QUEUE_SIZE)


def top_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_events(risk_scores_job(spark, folder), QUEUE_SIZE).select("event_id", "composite_score")


def priority_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return with_priority_rank(top_events(risk_scores_job(spark, folder), QUEUE_SIZE)).select(
        "event_id", "composite_score", "priority_rank"
    )


def risk_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return risk_scores_job(spark, folder).select("event_id", reasons_column().alias("reasons"))


def risk_views_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Register the two views, then answer ``SELECT * FROM priority_queue``."""
    register_views(spark, folder, QUEUE_SIZE)
    return spark.sql("SELECT * FROM priority_queue")


def daily_priority_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_priority_queue(risk_scores_job(spark, folder), QUEUE_SIZE)


def scores_for_period(spark: SparkSession, folder: str) -> DataFrame:
    return period_scores(_wh(spark, folder), PERIOD_START, PERIOD_END, RULES, SCALE)


def user_timeline(spark: SparkSession, folder: str, user_id: int = KIOSK_USER_ID) -> DataFrame:
    """One account's scored history, oldest first.

    Scores depend only on the account's own events, so the account filter is
    applied before scoring and reaches the Parquet scan.
    """
    events = enrich(_wh(spark, folder), SCALE, dedupe=False).where(F.col("user_id") == user_id)
    scored = score_enriched(events, RULES, SCALE)
    return scored.select(*SCORE_COLUMNS).orderBy("event_timestamp", "event_id")


# --- reports ---------------------------------------------------------------------


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tier_counts(risk_scores_job(spark, folder))


def rule_fire_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_fire_counts(risk_scores_job(spark, folder))


def daily_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_risk_summary(risk_scores_job(spark, folder))


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_distribution(risk_scores_job(spark, folder))


def failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failure_bursts(enriched_events(spark, folder), RULES)


def dormant_reactivations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dormant_reactivations(_history(spark, folder), RULES)


def impossible_travel_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.impossible_travel_routes(successful(_travel(spark, folder), RULES))


def application_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.application_exposure(_scored(spark, folder))


def rule_config_diff(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_config_diff(_travel(spark, folder), RULES, ALTERNATIVE_RULES)


def top_failing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_failing_accounts(enriched_events(spark, folder), RULES, QUEUE_SIZE)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrivals(_wh(spark, folder).login_events, SCALE)


def user_device_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_device_inventory(enriched_events(spark, folder), RULES)


def user_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_risk_profile(_scored(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_score_quantiles(risk_scores_job(spark, folder))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_daily_active_users(enriched_events(spark, folder))


# --- travel exceptions and analyst feedback --------------------------------------


def allowlisted_travel(spark: SparkSession, folder: str) -> DataFrame:
    allow = load_side_table(spark, folder, "location_allowlist")
    return travel_exceptions.allowlisted_travel(_scored(spark, folder), allow, RULES, SCALE)


def vpn_aware_travel(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    events = enrich(wh, SCALE, dedupe=False, extra=("ip_address",))
    history = with_history(events, RULES, SCALE, success_extra=("ip_address",), sizing=wh.login_events)
    scored = score_history(history, RULES)
    exits = load_side_table(spark, folder, "vpn_exit_nodes")
    return travel_exceptions.vpn_aware_travel(scored, exits, RULES, SCALE)


def latest_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    verdicts = load_side_table(spark, folder, "analyst_verdicts")
    return feedback.latest_verdicts(verdicts, _wh(spark, folder).login_events)


def rule_precision_from_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.rule_precision(latest_verdicts(spark, folder), risk_scores_job(spark, folder))


def verdict_weight_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.weight_adjustment(rule_precision_from_verdicts(spark, folder), RULES)


# --- investigations -----------------------------------------------------------------


def investigation_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's high-risk logins as cases, one per attack."""
    return investigations.investigation_cases(_scored(spark, folder))


def alert_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every possible alert threshold would flag, with precision and recall on reviewed logins."""
    return investigations.alert_thresholds(risk_scores_job(spark, folder), latest_verdicts(spark, folder))


def password_spraying(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that fail against several accounts on one day."""
    return investigations.password_spraying(_wh(spark, folder).login_events, RULES)


# --- data quality ------------------------------------------------------------------


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(_wh(spark, folder))


def unique_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_wh(spark, folder))


def not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, folder))


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_wh(spark, folder), SCALE)


def bounds_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_bounds(_wh(spark, folder))


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_audit(_wh(spark, folder), SCALE)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_counts(_wh(spark, folder))


def fact_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the fact into loadable and quarantined events, store both, report each event."""
    checked = quality.quarantine_events(_wh(spark, folder), SCALE)
    root = table_root(spark, "fact-quarantine", folder)
    cols = [f.name for f in LOGIN_EVENTS.fields]
    publish(
        {
            "loadable": checked.where(F.col("reason").isNull()).select(*cols),
            "quarantined": checked.where(F.col("reason").isNotNull()).select(*cols, "reason"),
            "summary": checked.select("event_id", "copies", "reason"),
        },
        root,
    )
    return read_published(spark, root, "summary")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the five tables, publish them together or not at all, and report on each."""
    return refresh(spark, _wh(spark, folder), table_root(spark, "warehouse", folder))


# --- stored tables ----------------------------------------------------------------


def scored_events_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store risk_scores partitioned by event date and read the table back."""
    scores = risk_scores_job(spark, folder).withColumn("event_date", event_date())
    root = table_root(spark, "scored-events", folder)
    publish({"risk_scores": scores}, root, {"risk_scores": ["event_date"]})
    return read_published(spark, root, "risk_scores", scores.schema)


def daily_user_baseline(spark: SparkSession, folder: str) -> DataFrame:
    baseline = reports.daily_user_baseline(enriched_events(spark, folder), RULES)
    root = table_root(spark, "daily-baseline", folder)
    publish({"daily_user_baseline": baseline}, root, {"daily_user_baseline": ["event_date"]})
    stored = read_published(spark, root, "daily_user_baseline", baseline.schema)
    return stored.select("user_id", "event_date", "devices", "locations", "login_hours", "events", "failures")


def fact_layout_write(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Store the distinct fact bucketed by user and sorted by (user, time) within buckets."""
    return write_fact_layout(spark, _wh(spark, folder).login_events, new_folder(spark, "fact-layout"), buckets)


def event_renumbering(spark: SparkSession, folder: str) -> DataFrame:
    """Number distinct events 1..N by (user_id nulls last, event_timestamp, event_id)."""
    return renumber_events(_wh(spark, folder).login_events)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    fact = _wh(spark, folder).login_events
    path = new_folder(spark, "csv-export")
    interchange.export_csv(fact, path, "login_events")
    return interchange.import_csv(spark, path, "login_events")


def jdbc_round_trip(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Copy the warehouse into an embedded database and read the fact back by id ranges."""
    wh = _wh(spark, folder)
    url = interchange.embedded_database_url(os.path.basename(new_folder(spark, "jdbc")).replace("-", "_"))
    fact_cols = [f.name for f in LOGIN_EVENTS.fields][:8]
    tables = {name: df for name, df in wh.as_dict().items() if name != "login_events"}
    tables["login_events"] = wh.login_events.select(*fact_cols)
    interchange.write_jdbc(tables, url)
    bounds = wh.login_events.agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).first()
    back = interchange.read_jdbc_by_ranges(
        spark, url, "login_events", "event_id", bounds["lo"] or 0, (bounds["hi"] or 0) + 1, partitions
    )
    return back.select(*fact_cols)


# --- backtests ----------------------------------------------------------------------


def _plans(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_side_table(spark, folder, "incident_plans"), load_side_table(spark, folder, "incident_events")


def silenced_accounts(spark: SparkSession, folder: str) -> DataFrame:
    plans, _ = _plans(spark, folder)
    fact = _wh(spark, folder).login_events.dropDuplicates(["event_id"])
    return backtest.silence_accounts(fact, plans, SCALE).select("event_id", "user_id", "event_timestamp")


def incident_overlay(spark: SparkSession, folder: str) -> DataFrame:
    _, events = _plans(spark, folder)
    fact = _wh(spark, folder).login_events.dropDuplicates(["event_id"])
    return backtest.overlay_incidents(fact, events)


def unfamiliar_locations(spark: SparkSession, folder: str) -> DataFrame:
    plans, _ = _plans(spark, folder)
    wh = _wh(spark, folder)
    return backtest.unfamiliar_locations(wh.login_events, wh.geo_locations, plans)


def _detection(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    plans, events = _plans(spark, folder)
    scores, planted = backtest_scores(_wh(spark, folder), plans, events, QUEUE_SIZE, RULES, SCALE)
    return backtest.detection_report(scores, planted, plans, QUEUE_SIZE, RULES, SCALE), plans


def detection_report(spark: SparkSession, folder: str) -> DataFrame:
    report, _ = _detection(spark, folder)
    return report


def incident_backtest(spark: SparkSession, folder: str) -> DataFrame:
    report, plans = _detection(spark, folder)
    return backtest.incident_backtest(report, plans, RULES)


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The investigation queue: which 20 logins to look at first."""
    return priority_queue_job(spark, folder)
