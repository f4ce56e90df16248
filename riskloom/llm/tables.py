"""Reading the corpus tables and cutting lineage through shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.store import new_folder

#: Columns of the documents table.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later jobs read the files instead of computing ``df`` again, and the files
    survive the loss of executors.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most_rows`` rows, else as it is.

    For stored tables of a few short columns, which are quick to count.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def row_key() -> F.Column:
    """A key that names a document by its id and text, so null and repeated ids do no harm."""
    return F.xxhash64("doc_id", "text")


def plainly_named(df: DataFrame, *needed: str) -> DataFrame:
    """``df`` with all columns but the ``needed`` ones named by their place.

    Columns that are then added clash with none of them; ``toDF(*df.columns)`` gives the names back.
    """
    return df.toDF(*[c if c.lower() in needed else f"_column{i}" for i, c in enumerate(df.columns)])
