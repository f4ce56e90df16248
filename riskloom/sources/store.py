"""Stored tables on the cluster's shared file system.

Outputs live under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. A local session
without that setting gets a fresh temporary folder, which is only valid
because every task runs on this machine.

``publish`` writes a set of tables as a new version and only then records the
version in an append-only manifest. Readers take the newest recorded version,
so a failed write never changes what they see, and a rerun replaces the
content atomically from their point of view.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_published"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when set. Only a local-mode session may fall
    back to a new temporary folder, which is then also set as its checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    folder = tempfile.mkdtemp(prefix="riskloom-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work dir."""
    return os.path.join(shared_work_dir(spark), f"{purpose}-{time.time_ns()}-{uuid.uuid4().hex[:8]}")


def table_root(spark: SparkSession, purpose: str, source: str) -> str:
    """A stable folder for a stored table derived from ``source``.

    Rerunning a job on the same source publishes a new version under the same
    root, which replaces what readers see; older versions stay readable by
    anyone still holding them.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_work_dir(spark), f"{purpose}-{digest}")


def new_version() -> str:
    """Version names sort in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    tables: dict[str, DataFrame],
    root: str,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write every table into a new version folder, then record the version.

    Nothing is recorded if any write fails, so readers keep the previous version.
    """
    version = new_version()
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        cols = (partition_by or {}).get(name)
        if cols:
            # Rebalance before a partitioned write: few, evenly sized files per partition.
            writer = df.hint("rebalance", *cols).write.mode("errorifexists").partitionBy(*cols)
        else:
            writer = df.write.mode("errorifexists")
        writer.parquet(os.path.join(root, f"v={version}", name))
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(os.path.join(root, MANIFEST))
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version, or None when nothing was published."""
    try:
        manifest = spark.read.schema("version string").parquet(os.path.join(root, MANIFEST))
        row = manifest.agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    return row["v"] if row else None


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one table of the newest published version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(root, f"v={version}", name))
