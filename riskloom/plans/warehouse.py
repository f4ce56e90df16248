"""Warehouse loads: a validated full refresh, and the per-user fact layout."""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SCALE, ScaleConfig
from riskloom.operators.enrich import distinct_events
from riskloom.operators.history import assign_chunks, plan_chunks
from riskloom.operators.quality import constraint_audit, row_counts
from riskloom.schemas import WAREHOUSE_TABLES, stored_schema
from riskloom.sources.deliveries import read_delivery
from riskloom.sources.store import current_version, publish, read_published
from riskloom.sources.tables import Warehouse

LEAST_BUCKETS = 8
#: Spark refuses tables of more than 100,000 buckets.
MOST_BUCKETS = 1 << 16


def refresh(spark: SparkSession, wh: Warehouse, root: str, scale: ScaleConfig = DEFAULT_SCALE) -> DataFrame:
    """Validate the warehouse and publish all five tables as one new version, or none.

    Any violation of any constraint stops the load: nothing is written, and the
    previous version stays readable. Returns one row per table with its input
    rows, its violations over all checks, and whether the version was published.
    """
    audit = constraint_audit(wh, scale).groupBy("table_name").agg(F.sum("violations").alias("violations"))
    report = row_counts(wh).join(audit, "table_name", "left").collect()
    published = not any(r["violations"] for r in report)
    if published:
        publish({name: _as_stored(df, name) for name, df in wh.as_dict().items()}, root)
    return spark.createDataFrame(
        [(r["table_name"], r["rows"], r["violations"] or 0, published) for r in report],
        "table_name string, rows bigint, violations bigint, published boolean",
    )


def _as_stored(df: DataFrame, name: str) -> DataFrame:
    """The columns that the warehouse keeps of a table, with their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored_schema(name).fields])


def refresh_from_csv(
    spark: SparkSession, folder: str, root: str, load_time: str, scale: ScaleConfig = DEFAULT_SCALE
) -> DataFrame:
    """Refresh the warehouse from a delivery: one folder of headed CSV files per table.

    Returns one row per table: ``file_rows``, the ``violations`` found in them, whether the
    delivery was ``published``, and the ``warehouse_rows`` that readers find afterwards. A
    refused delivery changes nothing.
    """
    tables = {name: read_delivery(spark, os.path.join(folder, name), name, load_time) for name in WAREHOUSE_TABLES}
    report = refresh(spark, Warehouse(**tables), root, scale)
    stored = current_version(spark, root) is not None
    rows = {name: read_published(spark, root, name).count() if stored else 0 for name in WAREHOUSE_TABLES}
    counts = spark.createDataFrame(list(rows.items()), "table_name string, warehouse_rows bigint")
    return report.join(F.broadcast(counts), "table_name").select(
        "table_name", F.col("rows").alias("file_rows"), "violations", "published", "warehouse_rows"
    )


def bucket_count(rows: int, scale: ScaleConfig) -> int:
    """A power of two that gives buckets of about ``rows_per_partition`` rows.

    Tables whose bucket counts divide each other can still be joined by user without a shuffle.
    """
    wanted = max(LEAST_BUCKETS, rows / max(scale.rows_per_partition, 1))
    return min(MOST_BUCKETS, 1 << math.ceil(math.log2(wanted)))


def write_fact_layout(
    spark: SparkSession, fact: DataFrame, path: str, buckets: int | None = None, scale: ScaleConfig = DEFAULT_SCALE
) -> DataFrame:
    """Store the distinct fact bucketed by ``user_id``, sorted by user and time in each file.

    The number of buckets follows from the number of rows unless it is given. A bucket is one
    file, written by one task, but for accounts with more than ``scale.chunk_rows`` events: their
    history is cut into stretches of about that many, written by tasks of their own, so a
    busy account neither holds up the load nor makes one huge file. Events without a user
    are treated as one account.

    Reading the table back gives a scan already hash-partitioned by user, so
    scoring it with ``with_history(..., prepartitioned=True)`` needs no shuffle
    when no account has to be split.
    """
    buckets = buckets or bucket_count(fact.count(), scale)
    # Events without a user share a key with account 0 here; that only decides who writes them.
    owner = F.coalesce("user_id", F.lit(0)).alias("user_id")
    cuts, _ = plan_chunks(fact.select(owner, "event_timestamp", "event_id"), scale)
    rows = distinct_events(fact).select(F.struct(*fact.columns).alias("event"), owner, "event_timestamp", "event_id")
    rows = assign_chunks(rows, cuts).withColumn("bucket", F.pmod(F.hash("event.user_id"), F.lit(buckets)))
    stretches = 0 if cuts is None else cuts.agg(F.sum(F.size("cuts"))).first()[0] or 0
    name = f"login_events_by_user_{uuid.uuid4().hex[:12]}"
    (
        rows.repartition(buckets + stretches, "bucket", "chunk")
        .select("event.*")
        .write.format("parquet")
        .bucketBy(buckets, "user_id")
        .sortBy("user_id", "event_timestamp")
        # Stretches of one account that meet in a task still get files of their own.
        .option("maxRecordsPerFile", 2 * max(scale.chunk_rows, scale.rows_per_partition))
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)
