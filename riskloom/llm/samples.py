"""Training inside tasks: on a bounded sample in one task, or on all rows in many."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")

#: Numbers of a model that travel in one row.
PIECE = 1 << 14


def fold(column: str, folds: int) -> F.Column:
    """A row's fold: CRC-32 of the column as text, modulo ``folds``; null counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, label: str, rows: int, seed: int = 5) -> DataFrame:
    """About ``rows`` whole texts with their labels, as evenly over the labels as they allow.

    Takes the rows of every label whose seeded hash of ``doc_id`` lies in the lowest part of
    the range that holds the wanted number, never more than ``2 * rows`` altogether. Rows without a
    ``doc_id``, text or label are left out. Returns ``text, label, order``; sorted by ``order`` and
    ``text``, the sample is reproducible.
    """
    known = docs.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy(F.col(label).alias("label")).count().collect()
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = F.lit(False)
    for value, count in counts:
        share = min(1.0, rows / len(counts) / count)
        highest = min(2**63 - 1, int(2**64 * share) - 2**63)
        chosen = chosen | ((F.col(label) == F.lit(value)) & (order <= F.lit(highest)))
    return known.where(chosen).select("text", F.col(label).alias("label"), order.alias("order")).limit(2 * rows)


def whole_texts(batches: Iterator[pa.RecordBatch], size: int) -> tuple[pa.Array, np.ndarray]:
    """The texts and labels of ``batches`` up to ``size`` bytes in all; a text that no longer fits is left out whole."""
    texts, labels = [pa.array([], pa.large_string())], []
    for batch in batches:
        column = batch.column("text").cast(pa.large_string())
        fits = np.zeros(len(column), dtype=bool)
        for i, length in enumerate(pc.binary_length(column).to_pylist()):
            if length <= size:
                fits[i] = True
                size -= length
        texts.append(column.filter(pa.array(fits)))
        labels += batch.column("label").filter(pa.array(fits)).to_pylist()
    return pa.concat_arrays(texts), np.array(labels)


def fitted(sample: DataFrame, size: int, fit: Callable[[pa.Array, np.ndarray], Model]) -> Model:
    """What ``fit`` makes of a sample's texts and labels, ``size`` bytes of text at most.

    The training runs in one task, so only the finished model reaches the driver, and a lost
    executor means that the task runs again elsewhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.dumps(fit(*whole_texts(batches, size)))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    ordered = sample.repartition(1).sortWithinPartitions("order", "text")
    found = ordered.mapInArrow(run, "model binary").collect()
    # Spark runs no task for a sample that it knows to be empty.
    return pickle.loads(found[0]["model"]) if found else fit(*whole_texts(iter(()), size))


def averaged(data: DataFrame, start: np.ndarray, learn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The numbers of a model, ``start``, after every partition of ``data`` has trained it once.

    ``learn`` turns a partition's batches into new numbers. Each number moves by its mean change over
    the partitions that changed it, so a word that only one of them holds is learned in full.
    """
    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = learn(batches) - start
        task = TaskContext.get().partitionId()
        for i in range(0, len(moved), PIECE):
            columns = [pa.array([i], pa.int32()), pa.array([task], pa.int32()), pa.array([moved[i : i + PIECE].tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["first", "task", "change"])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((first.as_py(), own.as_py()) for b in batches for first, own in zip(b.column("first"), b.column("change")))
        for first, group in groupby(rows, lambda row: row[0]):
            total = times = 0
            for _, own in group:
                own = np.frombuffer(own, np.float32)
                total, times = total + own.astype(np.float64), times + (own != 0)
            moved = (total / np.maximum(times, 1)).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), pa.array([moved], pa.binary())], names=["first", "change"])

    changes = data.mapInArrow(change, "first int, task int, change binary").repartition("first")
    out = start.copy()
    for row in changes.sortWithinPartitions("first", "task").select("first", "change").mapInArrow(mean, "first int, change binary").collect():
        own = np.frombuffer(row["change"], np.float32)
        out[row["first"] : row["first"] + len(own)] += own
    return out
