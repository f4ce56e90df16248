"""Accounts entered from a device that had only failed before.

The score looks at one login at a time, so a success after many failures rates low: the
device and the place are no longer new. This operator follows the order of events instead:
failures on a device, the first success there, and then a sensitive application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.columns import event_date, is_status

TS = "event_timestamp"


def find_takeovers(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    least_failures: int = 5,
    failure_hours: int = 72,
    pivot_minutes: int = 60,
) -> DataFrame:
    """The first success of a user on a device, if enough failures there came shortly before.

    ``events`` are distinct enriched events. Returns one row per takeover: its ids and time,
    the ``failures`` of the ``failure_hours`` before it, the first of them, and the first
    success in a highly sensitive application on that device in the ``pivot_minutes`` after it.

    The first success per user and device is a plain minimum. Only the days around it are
    then read again, joined by user, device and day, so the history of a busy account is
    neither sorted nor gathered in one task.
    """
    pair = ["user_id", "device_id"]
    failed, succeeded = is_status(rules.failure_status), is_status(rules.success_status)
    at = F.struct(TS, "event_id")
    firsts = events.groupBy(*pair).agg(
        F.min(F.when(succeeded, F.struct(TS, "event_id", "location_id"))).alias("entry"),
        F.min(F.when(failed, at)).alias("first_failure"),
        F.count_if(failed).alias("all_failures"),
    )
    entered = firsts.where((F.col("all_failures") >= least_failures) & (F.col(f"first_failure.{TS}") <= F.col(f"entry.{TS}")))
    from_time = F.col(f"entry.{TS}") - F.make_dt_interval(hours=F.lit(failure_hours))
    to_time = F.col(f"entry.{TS}") + F.make_dt_interval(mins=F.lit(pivot_minutes))
    windows = entered.select(*pair, "entry", from_time.alias("from_time"), to_time.alias("to_time"))
    days = windows.withColumn("day", F.explode(F.sequence(F.to_date("from_time"), F.to_date("to_time"))))

    sensitive = succeeded & is_status(rules.high_sensitivity, "sensitivity_level")
    nearby = events.where(failed | sensitive).withColumn("day", event_date()).join(days, [*pair, "day"])
    entry = F.struct(F.col(f"entry.{TS}").alias(TS), F.col("entry.event_id").alias("event_id"))
    before = failed & (at < entry) & (F.col(TS) >= F.col("from_time"))
    after = sensitive & (at > entry) & (F.col(TS) <= F.col("to_time"))
    found = nearby.groupBy(*pair, "entry").agg(
        F.count_if(before).alias("failures"),
        F.min(F.when(before, F.col(TS))).alias("first_failure_at"),
        F.min(F.when(after, F.struct(TS, "event_id", "app_name"))).alias("pivot"),
    )
    return found.where(F.col("failures") >= least_failures).select(
        F.col("entry.event_id").alias("event_id"),
        *pair,
        F.col("entry.location_id").alias("location_id"),
        F.col(f"entry.{TS}").alias("taken_over_at"),
        "failures",
        "first_failure_at",
        F.col("pivot.event_id").alias("pivot_event_id"),
        F.col("pivot.app_name").alias("pivot_app_name"),
    )
