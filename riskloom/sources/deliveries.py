"""Reading delivered CSV files whose columns come in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import COORDINATE_COLUMNS, stored_schema
from riskloom.sources.interchange import DEFAULTED_COLUMNS, apply_defaults


def read_delivery(spark: SparkSession, path: str, name: str, load_time: str) -> DataFrame:
    """One warehouse table from UTF-8 CSV files with headers, matched by column name.

    Columns may stand in any order, and columns the table lacks are ignored. An omitted
    creation or first-seen column gets ``load_time``; any other missing column, a file whose
    header differs from the others, and a value of the wrong type fail the read. Empty
    strings are null, and other text is unchanged. Coordinates keep all their digits, so that
    those that do not fit the table can be counted before anything is stored.

    A quoted value may hold line breaks, so each file is read by one task: deliver large
    tables as several files.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8", "mode": "FAILFAST"}
    found = spark.read.options(**options).csv(path).columns
    fields = {f.name: f for f in stored_schema(name).fields}
    missing = set(fields) - set(found) - {DEFAULTED_COLUMNS.get(name)}
    if missing:
        raise ValueError(f"{name}: the delivery lacks {sorted(missing)}")
    header = ", ".join(f"`{c}` string" for c in found)
    text = spark.read.options(**options, enforceSchema=False).schema(header).csv(path)

    def typed(column: str):
        value = F.nullif(F.col(column), F.lit(""))
        return value if (name, column) in COORDINATE_COLUMNS else value.cast(fields[column].dataType)

    return apply_defaults(text.select(*[typed(c).alias(c) for c in fields if c in found]), name, load_time)
