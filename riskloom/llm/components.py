"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Add the lowest ``b`` of every ``a``; summed up before rows of a node meet."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    ``edges`` has two columns of the same orderable type, ``a`` and ``b``; their
    direction does not matter, and loops and rows with nulls are ignored. Returns
    ``node, component``, one row per node; an empty table gives an empty result.

    Every round hangs each node's larger neighbours, then its smaller ones, under
    the smallest node it sees, so trees flatten in a number of rounds that grows
    with the logarithm of the graph's diameter. Rounds end when nothing changes.
    """
    edges = (
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    edges = stored(edges, purpose)
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        smaller = _with_lowest(larger)
        edges = (
            smaller.where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smaller.select("a", F.col("low").alias("b")))
            .distinct()
        )
        edges = stored(edges, purpose)
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
