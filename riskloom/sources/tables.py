"""Reading the warehouse tables with their fixed schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its fixed schema.

    Parquet is read with the schema applied, so a file whose column types differ
    fails instead of being coerced. CSV must carry a header that matches the
    schema's column names, and any malformed row fails the read.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    raise ValueError(f"unsupported format: {fmt}")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """The star schema: the login fact and its four dimensions."""

    login_events: DataFrame
    app_users: DataFrame
    user_devices: DataFrame
    geo_locations: DataFrame
    applications: DataFrame

    def with_fact(self, fact: DataFrame) -> "Warehouse":
        return replace(self, login_events=fact)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Read the five warehouse tables stored as ``<folder>/<name>.parquet``."""
    return Warehouse(
        **{
            name: read_table(spark, table_path(folder, name), name)
            for name in ("login_events", "app_users", "user_devices", "geo_locations", "applications")
        }
    )


def load_side_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one side input (verdicts, allow-list, VPN exits, incidents)."""
    return read_table(spark, table_path(folder, name), name)
