"""Benchmark decontamination: short test items found inside long documents.

The search is by containment, the share of an item's five-word shingles that a document
holds, which does not suffer from the document being long. Each item is represented by
MinHash values, and each value is the hash of an actual shingle. A document that holds
most of an item holds each of these with that probability, so looking up the document's
shingles among them finds candidates. Items are partitioned by size: those of a small size
class are represented by all their shingles, larger ones by a fixed number of minima, and
an item is only looked for in documents of a size that can hold it. Candidates are
verified by counting the item's shingles in the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import plainly_named, read_corpus_table, row_key, sized, stored

SHINGLE_WORDS = 5
PERCENT = 80
#: Items with up to this many shingles are represented by all of them.
SMALL_ITEM = 16
#: MinHash values of larger items: at 80 % containment, all are missed once in 390,000 times.
MINIMA = 8


def with_shingles(df: DataFrame, name: str) -> DataFrame:
    """Replace ``text`` by the hashes of its runs of five words, in order, as column ``name``.

    Words are letters and digits in lower case. The words' hashes are a column of their own in
    between, so that they are computed once for a text and not once for every run.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]++"), lambda w: w != "")
    hashed = df.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    # Runs cut short by the end of the text are left out.
    begins = F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (SHINGLE_WORDS - 1), F.lit(0)))
    run = F.transform(begins, lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, SHINGLE_WORDS)]))
    return hashed.withColumn(name, run).drop("text", "_hashes")


def item_shingles(items: DataFrame) -> DataFrame:
    """Distinct shingles of every item with the item's size, and whether they represent the item."""
    rows = with_shingles(items.select("item_id", "text"), "runs").select("item_id", F.array_distinct("runs").alias("all"))
    rows = rows.withColumn("size", F.size("all"))

    def lowest(seed: int) -> F.Column:
        ranked = F.transform("all", lambda s: F.struct(F.xxhash64(s, F.lit(seed)), s.alias("shingle")))
        return F.array_min(ranked)["shingle"]

    chosen = F.when(F.col("size") <= SMALL_ITEM, F.col("all")).otherwise(F.array(*[lowest(seed) for seed in range(MINIMA)]))
    return rows.withColumn("chosen", chosen).select(
        "item_id", "size", F.explode_outer("all").alias("shingle"), F.array_contains("chosen", F.col("shingle")).alias("chosen")
    )


def find_contamination(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Documents that hold at least ``percent`` % of the shingles of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored. Returns one row per contaminated document and item: ``doc_id, row_key, item_id,
    item_shingles, shared``, where ``row_key`` also tells documents without an id apart. Null and
    empty texts, and items of fewer than five words, match nothing. Repeated rows count once.
    """
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    known = stored(item_shingles(items), "benchmark-shingles")
    # explode_outer: for explode, Spark adds a filter on the array that computes all of it once more per element.
    hashed = with_shingles(docs.select("row_key", "text"), "found")
    looked_up = sized(known.where("chosen").select("item_id", "size", "shingle"))
    candidates = (
        hashed.select("row_key", F.coalesce(F.size("found"), F.lit(0)).alias("n"), F.explode_outer("found").alias("shingle"))
        .join(looked_up, "shingle")
        .where(100 * F.col("n") >= percent * F.col("size"))
        .select("row_key", "item_id")
        .distinct()
    )
    candidates = stored(candidates, "contamination-candidates")
    suspects = sized(candidates.select("row_key").distinct())
    return (
        with_shingles(docs.join(suspects, "row_key", "left_semi"), "found")
        .select("doc_id", "row_key", F.explode_outer("found").alias("shingle"))
        .join(sized(known.select("item_id", "size", "shingle")), "shingle")
        .join(sized(candidates), ["row_key", "item_id"], "left_semi")
        .groupBy("doc_id", "row_key", "item_id", F.col("size").alias("item_shingles"))
        .agg(F.count_distinct("shingle").alias("shared"))
        .where(100 * F.col("shared") >= percent * F.col("item_shingles"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark table: ``doc_id, item_id, item_shingles, shared``."""
    docs, items = read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark")
    return find_contamination(docs, items).select("doc_id", "item_id", "item_shingles", "shared")


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the columns of ``docs``, whatever their names."""
    found = stored(find_contamination(docs, items).select("row_key").distinct(), "contaminated")
    named = plainly_named(docs, "doc_id", "text")
    return named.withColumn("row_key", row_key()).join(sized(found), "row_key", "left_anti").select(*named.columns).toDF(*docs.columns)
