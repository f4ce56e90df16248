"""Dense numbering of rows in a global order, without a single-partition window.

A window ordered over the whole table would sort every row in one task. Here rows are
dealt into range partitions, which follow the global order and hold about equally many rows
however these are distributed, and are sorted inside them. A row's number is then its place
in its partition plus the rows of all partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.store import new_folder

#: Spark's increasing row ids hold the partition above this bit and the place in it below.
PARTITION_BIT = 33


def dense_numbers(df: DataFrame, order: list[Column], name: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in the given order.

    ``order`` must leave no ties, or the tied rows' numbers are arbitrary. The sorted rows are
    stored once, so that a lost task cannot deal them differently. ``partitions`` defaults to
    Spark's number of shuffle partitions.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(*([] if partitions is None else [partitions]), *order)
    placed = dealt.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    path = new_folder(spark, "numbered")
    placed.write.parquet(path)

    stored = spark.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright("_place", PARTITION_BIT))
    # One row per partition goes through this window and the broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))
    numbered = stored.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + place + F.lit(start).cast("long")).drop("_part", "_place", "_offset")


def renumber_events(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number distinct events 1..N by (user_id nulls last, event_timestamp, event_id)."""
    events = fact.select("event_id", "user_id", "event_timestamp").dropDuplicates(["event_id"])
    order = [F.col("user_id").asc_nulls_last(), F.col("event_timestamp").asc(), F.col("event_id").asc()]
    return dense_numbers(events, order, "new_event_id", partitions=partitions)
