"""Per-user history features, computed in one shuffle that also splits busy accounts.

Every feature compares an event with the same user's other events:

* ``device_seen_before`` / ``location_seen_before``: the user has an event on this
  device / location with a strictly earlier timestamp (any status).
* ``days_since_last_login``: time since the previous event in history order
  (``event_timestamp``, then ``event_id``); NULL on the user's first event.
* ``failures_same_day``: the user's failures over the whole calendar day.
* ``prev_*``: on a success, the time and place of the user's previous success.

The plain way is a set of windows partitioned by ``user_id``. That puts a whole
account in one task, and a shared account may hold a large share of all rows.
Here each user's history is cut into chunks of about equal numbers of events
instead: an account with more than ``ScaleConfig.chunk_rows`` events gets several
chunks, every other account exactly one. Rows are shuffled once on
``(user_id, chunk)``.

What a chunk needs from the others travels as a handful of *context rows*
unioned into the chunk before the shuffle. They are summaries of the other chunks
(see ``operators.summary``), so their number depends on the chunks and on the
devices and locations used, not on the number of events. The window expressions
then produce exact results on every real row, and the context rows are dropped.
Archived events take part in the same way: their summary is one more, earliest
chunk.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, DEFAULT_SCALE, RuleConfig, ScaleConfig
from riskloom.functions.columns import days_between, event_date, is_status
from riskloom.operators.summary import TS, as_context, carried_over, success_struct, summarize
from riskloom.sources.store import new_folder

#: Events sampled for each chunk to find where it ends; chunks differ in size by about a tenth.
SAMPLES_PER_CHUNK = 100
#: No account is cut more often; beyond that its chunks grow.
MOST_CUTS = 1_000
CUTS_SCHEMA = "user_id bigint, cuts array<struct<event_timestamp: timestamp_ntz, event_id: bigint>>"


def plan_chunks(df: DataFrame, scale: ScaleConfig) -> tuple[DataFrame | None, int]:
    """Find where to cut the accounts that need splitting, and size the shuffle.

    ``df`` has ``user_id``, ``event_timestamp`` and ``event_id``. One aggregation counts
    events per account; only if an account is too large does a second pass read a sample.
    Every hundredth sampled event of an account, in history order, begins a new chunk, so
    chunks get about equally many events however these are spread over time, and events
    tied in time are split by ``event_id``. The sample decides only where chunks end.
    Returns the stored cuts, or None when no account is split, and the number of
    partitions to use for the history shuffle.
    """
    spark: SparkSession = df.sparkSession
    df = df.where(F.col("user_id").isNotNull())
    counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("rows"), F.max("n").alias("most")).first()
    default_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(default_parts, math.ceil((totals["rows"] or 0) / max(scale.rows_per_partition, 1)))
    if (totals["most"] or 0) <= scale.chunk_rows:
        return None, parts
    sampled = df.where(F.pmod(F.xxhash64("event_id"), F.lit(scale.chunk_rows)) < SAMPLES_PER_CHUNK)
    by_user = Window.partitionBy("user_id")
    step = F.greatest(F.lit(min(SAMPLES_PER_CHUNK, scale.chunk_rows)), F.ceil(F.count(F.lit(1)).over(by_user) / MOST_CUTS))
    numbered = sampled.select(
        "user_id", F.struct(TS, "event_id").alias("cut"), F.row_number().over(by_user.orderBy(TS, "event_id")).alias("i"), step.alias("step")
    )
    cuts = numbered.where("i % step = 0").groupBy("user_id").agg(F.array_sort(F.collect_set("cut")).alias("cuts"))
    path = new_folder(spark, "split-accounts")
    cuts.write.parquet(path)
    return spark.read.schema(CUTS_SCHEMA).parquet(path), parts


def _cuts_up_to(event: Column) -> Column:
    """How many of the row's sorted ``cuts`` are at or before the event, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(MOST_CUTS.bit_length()))])
    passed = lambda at, step: F.coalesce(F.get("cuts", at + step - 1) <= event, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(passed(at, step), at + step).otherwise(at))


def assign_chunks(df: DataFrame, cuts: DataFrame | None, split_ties: bool = True) -> DataFrame:
    """Add ``chunk``: 0 for ordinary accounts, the number of a stretch of history for split ones.

    Chunks follow history order, and copies of an event share a chunk. Events tied in time
    may fall into two chunks unless ``split_ties`` is off.
    """
    if cuts is None:
        return df.withColumn("chunk", F.lit(0).cast("long"))
    event_id = F.col("event_id") if split_ties else F.lit(-(2**63)).cast("long")
    chunk = F.when(F.col("cuts").isNull(), 0).otherwise(_cuts_up_to(F.struct(TS, event_id.alias("event_id")))).cast("long")
    return df.join(cuts, "user_id", "left").withColumn("chunk", chunk).drop("cuts")


def _context_rows(
    chunked: DataFrame, cuts: DataFrame | None, rules: RuleConfig, extra: tuple[str, ...], earlier: DataFrame | None
) -> DataFrame | None:
    """What every chunk needs to know of the others and of archived events."""
    if cuts is None:
        return None if earlier is None else as_context(earlier.withColumn("chunk", F.lit(0).cast("long")))
    split = cuts.select("user_id")
    stretches = summarize(chunked.join(split, "user_id", "left_semi"), rules, ("chunk",), extra)
    if earlier is None:
        return as_context(carried_over(stretches))
    archived = earlier.join(split, "user_id", "left_semi").withColumn("chunk", F.lit(-1).cast("long"))
    others = earlier.join(split, "user_id", "left_anti").withColumn("chunk", F.lit(0).cast("long"))
    carried = carried_over(stretches.unionByName(archived)).where("chunk >= 0")
    return as_context(carried.unionByName(others))


def with_history(
    events: DataFrame,
    rules: RuleConfig = DEFAULT_RULES,
    scale: ScaleConfig = DEFAULT_SCALE,
    success_extra: tuple[str, ...] = (),
    prepartitioned: bool = False,
    sizing: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add every per-user history feature to enriched events.

    ``events`` are enriched events; exact copies of an event (same event_id)
    may still be present and are kept once. Returns one row per event with
    ``device_seen_before``, ``location_seen_before``, ``days_since_last_login``,
    ``failures_same_day`` and, on successes, ``prev_ts``, ``prev_location_id``,
    ``prev_lat``, ``prev_lon`` and ``prev_city`` (NULL on other statuses).
    ``success_extra`` names more columns to carry from the previous success as
    ``prev_<name>``. ``prepartitioned`` says the input is already hash-partitioned
    by ``user_id`` (a table bucketed by user): when no account needs splitting,
    the shuffle is then skipped. ``sizing`` is an optional cheaper source of
    ``(user_id, event_timestamp, event_id)`` covering at least these events (such as
    the raw fact) from which chunks are planned; any such source gives exact results.
    ``earlier`` is a summary (``operators.summary``) of events before these that are
    no longer at hand; its successes must carry ``success_extra`` too.
    """
    cuts, parts = plan_chunks((sizing if sizing is not None else events).select("user_id", TS, "event_id"), scale)
    chunked = assign_chunks(events, cuts)

    ok = is_status(rules.success_status)
    real = chunked.withColumns(
        {
            "context": F.lit(None).cast("string"),
            "event_date": event_date(),
            "active_at": F.col(TS),
            "success_point": F.when(ok, success_struct(success_extra)),
            "failure_weight": F.when(is_status(rules.failure_status), 1).otherwise(0).cast("long"),
        }
    )
    context = _context_rows(chunked, cuts, rules, success_extra, earlier)
    rows = real if context is None else real.unionByName(context, allowMissingColumns=True)
    # The one shuffle. Copies of an event land in the same partition and are removed there.
    if cuts is not None:
        rows = rows.repartition(parts, "user_id", "chunk")
    elif context is not None or not prepartitioned:
        rows = rows.repartition(parts, "user_id")
    # Copies of an event are identical rows, so a hash distinct removes them
    # without sorting; context rows are distinct by construction.
    rows = rows.distinct()

    # History order is (event_timestamp, event_id). The date is a function of
    # the timestamp, so ordering by (event_date, event_timestamp, event_id) is
    # the same order, and it lets the per-day window reuse this window's sort.
    # Context rows that carry values for the lag and the previous success have
    # no date and sort first.
    ordered = Window.partitionBy("user_id", "chunk").orderBy("event_date", TS, "event_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    per_day = Window.partitionBy("user_id", "chunk", "event_date")
    per_device = Window.partitionBy("user_id", "chunk", "device_id")
    per_location = Window.partitionBy("user_id", "chunk", "location_id")

    featured = rows.select(
        "*",
        F.last("active_at", ignorenulls=True).over(before).alias("prev_event_ts"),
        F.last("success_point", ignorenulls=True).over(before).alias("prev_success"),
        F.sum("failure_weight").over(per_day).alias("failures_same_day"),
        F.min(TS).over(per_device).alias("device_first_ts"),
        F.min(TS).over(per_location).alias("location_first_ts"),
    ).where(F.col("context").isNull())

    prev = F.col("prev_success")
    return featured.select(
        *[c for c in events.columns],
        (F.col("device_first_ts") < F.col(TS)).alias("device_seen_before"),
        (F.col("location_first_ts") < F.col(TS)).alias("location_seen_before"),
        days_between("prev_event_ts", TS).alias("days_since_last_login"),
        F.col("prev_event_ts"),
        F.col("failures_same_day").cast("long").alias("failures_same_day"),
        F.when(ok, prev.getField("event_timestamp")).alias("prev_ts"),
        F.when(ok, prev.getField("location_id")).alias("prev_location_id"),
        F.when(ok, prev.getField("latitude")).alias("prev_lat"),
        F.when(ok, prev.getField("longitude")).alias("prev_lon"),
        F.when(ok, prev.getField("city")).alias("prev_city"),
        *[F.when(ok, prev.getField(c)).alias(f"prev_{c}") for c in success_extra],
    )
