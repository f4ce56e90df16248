"""Mixing sources to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import plainly_named, read_corpus_table

WEIGHTS = (5.0, 2.0, 1.0)
CELLS = 1024


def word_count(text: str) -> F.Column:
    """Number of runs of characters other than space and the controls 09 to 0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Share the total size over the sources by weight, none above ``max_repeats`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``. Weights go to the
    sources in code-point order, null last, and repeat. What a source cannot take is
    shared among the others by weight, until no source is above its limit. The level at
    which that ends follows from running sums over the sources in the order in which
    they fill up, so no loop is needed.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (
        sizes.withColumn("weight", F.get(table, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
    )
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    marked = weighted.withColumn("full", F.col("full_at") <= level)
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return marked.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * rest / open_weight).alias("target")
    )


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = 3.0, seed: int = 11
) -> DataFrame:
    """Decide how much of every document a mixture takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are kept, and
    ``size, source_size, target, taken`` are added (replacing columns of those names).
    Sizes count words. Each source is repeated as often as it fits into its target
    whole; the remainder is one more, partial pass over its documents in a seeded order,
    which stops inside the document that reaches the target. So a source's ``taken``
    add up to its target, rounded, and reruns agree.

    Null and empty texts have size 0 and nothing is taken from them. Rows with a null
    source form a source. Equal rows are interchangeable. An empty table gives an empty result.
    """
    added = ("size", "source_size", "target", "taken")
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in added]
    docs = docs.select(*kept)
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    docs = docs.withColumns(
        {
            "size": word_count("text"),
            "_order": order,
            "_cell": F.pmod(order, F.lit(CELLS)).cast("int"),
            "_part": F.pmod(F.shiftright(order, 10), F.lit(CELLS)).cast("int"),
        }
    )
    parts = docs.groupBy("source", "_cell", "_part").agg(F.sum("size").alias("held"))
    cells = parts.groupBy("source", "_cell").agg(F.sum("held").alias("held"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("held").alias("source_size")), weights, max_repeats)

    # Where a document begins in its source's seeded order: sums over cells, parts of a cell, and documents of a part.
    def begins(window: Window, size: str) -> F.Column:
        return F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    cells = cells.select(
        F.col("source").alias("_s"), F.col("_cell").alias("_c"),
        begins(Window.partitionBy("source").orderBy("_cell"), "held").alias("_cell_begin"),
    )
    parts = parts.select(
        F.col("source").alias("_ps"), F.col("_cell").alias("_pc"), F.col("_part").alias("_pp"),
        begins(Window.partitionBy("source", "_cell").orderBy("_part"), "held").alias("_part_begin"),
    )
    places = parts.join(cells, F.col("_ps").eqNullSafe(F.col("_s")) & (F.col("_pc") == F.col("_c"))).select(
        "_ps", "_pc", "_pp", (F.col("_part_begin") + F.col("_cell_begin")).alias("_begin")
    )
    places = places.join(targets, F.col("_ps").eqNullSafe(F.col("source"))).drop("source")
    inside = begins(Window.partitionBy("source", "_cell", "_part").orderBy("_order", "doc_id"), "size")
    placed = docs.withColumn("_inside", inside).join(
        places,
        F.col("source").eqNullSafe(F.col("_ps")) & (F.col("_cell") == F.col("_pc")) & (F.col("_part") == F.col("_pp")),
    )
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_begin") - F.col("_inside")))
    return placed.withColumn("taken", (whole * F.col("size") + partial).cast("long")).select(
        *kept, "size", "source_size", "target", "taken"
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weight takes."""
    docs = read_corpus_table(spark, folder, "documents")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``, whatever their names: one row per repetition of a document.

    Documents stay whole: the one in which a source's partial pass ends comes along if at
    least half of it is taken. Documents without words have nothing to take and drop out.
    """
    times = F.round(F.col("taken") / F.nullif(F.col("size"), F.lit(0))).cast("int")
    named = plainly_named(docs, "doc_id", "text", "source")
    mixed = mix(named, **options).withColumn("_times", F.coalesce(times, F.lit(0)))
    copies = F.explode(F.when(F.col("_times") > 0, F.sequence(F.lit(1), F.col("_times"))).otherwise(F.array()))
    return mixed.withColumn("_copy", copies).select(*named.columns).toDF(*docs.columns)
