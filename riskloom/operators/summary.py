"""What one stretch of an account's history passes on to the next.

Scores compare a login with the account's earlier ones, but little of that history matters:
when the account was last active, where it last succeeded, when it first used each device
and location, and how often it failed on the day that the next stretch may go on with. A
summary holds just that, as one row per account and thing remembered:

* ``kind`` 'account': ``last_event`` and ``last_success``;
* ``kind`` 'device' or 'location', with the id as ``key``: ``first_at``, the first use;
* ``kind`` 'day', with the days since 1970 as ``key``: ``failures``.

Summaries of consecutive stretches merge into the summary of the whole. The same rows serve
two purposes: they carry history between the chunks of a busy account, and they stand for
events that were archived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.columns import event_date, is_status

TS = "event_timestamp"
SUCCESS_FIELDS = ("event_timestamp", "event_id", "location_id", "latitude", "longitude", "city")
KEYS = ("user_id", "kind", "key")


def success_struct(extra: tuple[str, ...] = ()) -> Column:
    """What a later success needs to know of this one."""
    return F.struct(*SUCCESS_FIELDS, *extra)


def summarize(
    events: DataFrame, rules: RuleConfig = DEFAULT_RULES, by: tuple[str, ...] = (), extra: tuple[str, ...] = ()
) -> DataFrame:
    """The summary of each account's enriched events, or of each of its stretches named by ``by``.

    Copies of an event count once. One aggregation finds all parts; only failures are
    shuffled one by one, because copies of them must meet.
    """

    def part(kind: str, key: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.cast("long").alias("key"))

    parts = F.array(
        part("account", F.lit(0)),
        part("device", F.col("device_id")),
        part("location", F.col("location_id")),
        part("day", F.unix_date(event_date())),
    )
    of_account, of_day = F.col("part.kind") == "account", F.col("part.kind") == "day"
    succeeded, failed = is_status(rules.success_status), is_status(rules.failure_status)
    return (
        events.withColumn("part", F.explode(parts))
        .groupBy("user_id", *by, F.col("part.kind").alias("kind"), F.col("part.key").alias("key"))
        .agg(
            F.min(TS).alias("first_at"),
            F.max(F.when(of_account, F.struct(TS, "event_id"))).alias("last_event"),
            F.max(F.when(of_account & succeeded, success_struct(extra))).alias("last_success"),
            F.count_distinct(F.when(of_day & failed, F.col("event_id"))).alias("failures"),
        )
    )


def merge_summaries(earlier: DataFrame | None, later: DataFrame) -> DataFrame:
    """The summary of two consecutive stretches; of the days, only each account's last one is kept."""
    both = later if earlier is None else earlier.unionByName(later)
    merged = both.groupBy(*KEYS).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_event").alias("last_event"),
        F.max("last_success").alias("last_success"),
        F.sum("failures").alias("failures"),
    )
    is_day = F.col("kind") == "day"
    last_day = F.max(F.when(is_day, F.col("key"))).over(Window.partitionBy("user_id"))
    return merged.withColumn("last_day", last_day).where(~is_day | (F.col("key") == F.col("last_day"))).drop("last_day")


def carried_over(stretches: DataFrame) -> DataFrame:
    """For every stretch of an account, what all stretches before it know of the things it meets.

    ``stretches`` are summaries numbered by ``chunk``. Failures are those of the same day in
    all other stretches, earlier or later.
    """
    things = Window.partitionBy(*KEYS)
    before = things.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return stretches.select(
        "chunk",
        *KEYS,
        F.min("first_at").over(before).alias("first_at"),
        F.max("last_event").over(before).alias("last_event"),
        F.max("last_success").over(before).alias("last_success"),
        (F.sum("failures").over(things) - F.col("failures")).alias("failures"),
    ).where("first_at is not null or failures > 0")


def as_context(summary: DataFrame) -> DataFrame:
    """Summary rows in the columns of history rows, so that window functions over a chunk see them.

    They have no date unless they count failures, and so come before all events of the chunk.
    """
    kind, key = F.col("kind"), F.col("key")
    return summary.select(
        "user_id",
        "chunk",
        kind.alias("context"),
        F.when(kind.isin("device", "location"), F.col("first_at")).alias(TS),
        F.when(kind == "device", key).alias("device_id"),
        F.when(kind == "location", key).alias("location_id"),
        F.when(kind == "day", F.date_from_unix_date(key.cast("int"))).alias("event_date"),
        F.col(f"last_event.{TS}").alias("active_at"),
        F.col("last_success").alias("success_point"),
        F.when(kind == "day", F.col("failures")).alias("failure_weight"),
    )
