"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document's set of word shingles gets a MinHash signature. The signature is
written out in several seeded orders, one per tree of the forest, and each tree is
one sorted run over the corpus. Documents next to each other in a run that agree
on a long enough prefix are candidates; where many documents share a prefix, a
longer one is asked for. Candidates form loose groups, and inside each group the
links are decided on the full shingle sets, so the signature never decides one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import textarrays
from riskloom.llm.components import connected_components
from riskloom.llm.tables import read_corpus_table, stored

TREES = 32
MINHASHES = 128
MISS_RATE = 1e-4
CROWDED = 64
UNIT_SHINGLES = 400_000

_seeds = np.random.default_rng(7)
_FACTORS = _seeds.integers(1, 2**62, MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.stack([_seeds.permutation(MINHASHES)[:15] for _ in range(TREES)])

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_high long, set_low long, runs array<long>, tails array<long>"


def prefix_length(percent: int) -> int:
    """The longest prefix, up to 7 hashes, that misses a link at the threshold at most once in 10,000."""
    for depth in range(7, 1, -1):
        if (1 - (percent / 100) ** depth) ** TREES <= MISS_RATE:
            return depth
    return 1


def _signatures(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One byte of every MinHash value, per text with shingles: shape (texts, MINHASHES)."""
    starts = textarrays.segment_starts(counts)
    hashes = keys << np.uint64(16)
    out = np.empty((len(counts), MINHASHES), dtype=np.uint8)
    for i, factor in enumerate(_FACTORS):
        lowest = np.minimum.reduceat((hashes * factor) >> np.uint64(16), starts)
        out[:, i] = textarrays.mix(lowest) & np.uint64(255)
    return out


def _packed(values: np.ndarray) -> np.ndarray:
    """Up to 8 byte columns as one signed 64-bit number that sorts as the bytes do."""
    wide = np.zeros((*values.shape[:-1], 8), dtype=np.uint8)
    wide[..., : values.shape[-1]] = values
    wide[..., 0] ^= 128
    return wide.view(">i8")[..., 0].astype(np.int64)


def _sketcher(size: int, depth: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textarrays.slices(batch.column("text")):
                keys, counts = _shingles(part, size)
                full = counts > 0
                digest = textarrays.mix(keys << np.uint64(16))
                high = textarrays.segment_sums(digest, counts).view(np.int64)
                low = textarrays.segment_sums(textarrays.mix(digest + np.uint64(1)), counts).view(np.int64)
                runs = np.zeros((len(part), TREES), dtype=np.int64)
                tails = np.zeros((len(part), TREES), dtype=np.int64)
                if full.any():
                    orders = _signatures(keys, counts[full])[:, _ORDERS]
                    tree = np.broadcast_to(np.arange(TREES, dtype=np.uint8)[None, :, None], (*orders.shape[:2], 1))
                    runs[full] = _packed(np.concatenate((tree, orders[..., :depth]), axis=2))
                    tails[full] = _packed(orders[..., depth : depth + 8])
                offsets = pa.array(np.concatenate(([0], np.cumsum(full * TREES))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(part)).cast(pa.int64()),
                        pa.array(counts.astype(np.int64)),
                        pa.array(high, mask=~full),
                        pa.array(low, mask=~full),
                        pa.ListArray.from_arrays(offsets, pa.array(runs[full].ravel())),
                        pa.ListArray.from_arrays(offsets, pa.array(tails[full].ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_high", "set_low", "runs", "tails"],
                )

    return sketch


def _shingles(part: textarrays.TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text, sorted, and their number per text."""
    part = part.lowered()
    start, end = part.words()
    words = part.span_hashes(part.hash_sums(), start, end)
    keys = textarrays.shingle_keys(words, np.bincount(part.text_of(start), minlength=len(part)), size)
    counts = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(part))
    return keys & np.uint64(0xFFFFFFFFFFFF), counts


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours of a sorted run that share a long enough prefix.

    Rows at either end of the partition are also given with their prefix, so that
    a prefix shared across two partitions can be joined up afterwards.
    """
    previous, ends = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, run, tail = (batch.column(c).to_numpy() for c in ("doc_id", "run", "tail"))
        if previous is None:
            ends.append((doc[0], run[0]))
        else:
            doc, run, tail = (np.concatenate(([x], y)) for x, y in zip(previous, (doc, run, tail)))
        previous = doc[-1], run[-1], tail[-1]
        change = np.flatnonzero(run[1:] != run[:-1]) + 1
        length = np.diff(np.concatenate(([0], change, [len(run)])))
        crowded = np.repeat(length > CROWDED, length)[1:]
        same = (run[1:] == run[:-1]) & (~crowded | (tail[1:] >> 56 == tail[:-1] >> 56)) & (doc[1:] != doc[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[1:][same]), pa.array(doc[:-1][same]), pa.nulls(int(same.sum()), pa.int64())], names=["a", "b", "run"]
        )
    if previous is not None:
        ends.append(previous[:2])
        doc, run = (pa.array(np.array(x)) for x in zip(*ends))
        yield pa.RecordBatch.from_arrays([doc, doc, run], names=["a", "b", "run"])


def _candidate_links(sketches: DataFrame) -> DataFrame:
    """Pairs of documents, linear in the number of documents, that hold every candidate group together."""
    rows = sketches.select("doc_id", F.explode(F.arrays_zip("runs", "tails")).alias("t")).select(
        "doc_id", F.col("t.runs").alias("run"), F.col("t.tails").alias("tail")
    )
    found = stored(
        rows.repartitionByRange("run", "tail", "doc_id")
        .sortWithinPartitions("run", "tail", "doc_id")
        .mapInArrow(_neighbours, "a long, b long, run long"),
        "forest-links",
    )
    ends = found.where("run is not null")
    across = ends.join(ends.groupBy("run").agg(F.min("a").alias("first")), "run").select("a", F.col("first").alias("b"))
    return found.where("run is null").select("a", "b").unionByName(across)


def linked_sets(keys: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index of the first set of its component under the similarity threshold.

    Walks each component from one set to all unvisited ones it links to. Sets that
    were reached are not compared again, so a large group of close copies costs few passes.
    """
    ids = np.unique(keys, return_inverse=True)[1]
    found = np.full(len(counts), -1)
    starts = textarrays.segment_starts(counts)
    left = np.arange(len(counts))
    left_ids, left_counts = ids, counts
    marked = np.zeros(ids.max() + 1 if len(ids) else 1, dtype=np.int64)
    for seed in range(len(counts)):
        if found[seed] >= 0:
            continue
        found[seed] = seed
        queue = [seed]
        while queue:
            at = queue.pop()
            open_ = found[left] < 0
            if not open_.any():
                break
            if open_.sum() < 0.7 * len(left):
                left_ids = left_ids[np.repeat(open_, left_counts)]
                left, left_counts = left[open_], left_counts[open_]
                open_ = np.ones(len(left), dtype=bool)
            own = ids[starts[at] : starts[at] + counts[at]]
            marked[own] = 1
            shared = np.add.reduceat(marked[left_ids], textarrays.segment_starts(left_counts))
            marked[own] = 0
            near = left[open_ & (100 * shared >= percent * (left_counts + counts[at] - shared))]
            found[near] = seed
            queue.extend(near.tolist())
    return found


def _confirmer(size: int, percent: int):
    def confirm(group: pa.Table) -> pa.Table:
        doc = group.column("doc_id").to_numpy()
        keys, counts = [], []
        for part in textarrays.slices(group.column("text")):
            k, c = _shingles(part, size)
            keys.append(k)
            counts.append(c)
        counts = np.concatenate(counts)
        full = counts > 0
        root = linked_sets(np.concatenate(keys), counts[full], percent)
        own = doc[full]
        return pa.table({"a": own, "b": own[root]})

    return confirm


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A to Z count
    as lower case, and words are runs of characters other than white space. Returns
    one row per input row with ``doc_id, n_shingles, component_id, kept``:
    ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept`` is
    true for the document that has it.

    Null and empty texts have no shingles and are linked with nothing. A text with
    fewer words than a shingle is one shingle. Rows with equal ``doc_id`` count as one
    document. Rows without a ``doc_id`` are never linked: their component is null and
    they are kept. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    depth = prefix_length(percent)
    sketches = stored(docs.mapInArrow(_sketcher(shingle_words, depth), SKETCH_SCHEMA), "forest-sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")

    # Documents with equal sets are one class, which its smallest doc_id stands for.
    classes = usable.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("first_id"))
    first = usable.join(classes, ["set_high", "set_low"]).where("doc_id = first_id")
    loose = connected_components(_candidate_links(first), "forest-groups")

    loose = loose.withColumnRenamed("node", "doc_id")
    sizes = loose.join(first.select("doc_id", "n_shingles"), "doc_id")
    parts = sizes.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(UNIT_SHINGLES)).cast("int").alias("parts")
    )
    # A group too large for one task is cut into parts, and every two parts meet in one task.
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("own"))
    members = (
        loose.join(parts, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("parts") < 3, F.array(F.lit(-1))).otherwise(others)))
        .select(
            "doc_id",
            "component",
            F.when(F.col("other") < 0, 0).otherwise(F.least("own", "other")).alias("i"),
            F.when(F.col("other") < 0, 0).otherwise(F.greatest("own", "other")).alias("j"),
        )
    )
    links = (
        members.join(docs, "doc_id")
        .groupBy("component", "i", "j")
        .applyInArrow(_confirmer(shingle_words, percent), "a long, b long")
    )
    components = connected_components(links, "near-duplicate-links")

    ids = sketches.join(classes, ["set_high", "set_low"], "left").select("doc_id", "n_shingles", "first_id")
    # One document can carry several texts: its own links and those of its classes' documents all count.
    joined = ids.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose distinct three-word shingles are at least 85 % the same."""
    return near_duplicates(read_corpus_table(spark, folder, "documents"), shingle_words=3, percent=85)


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stand for their group of near duplicates, with the columns of ``docs``.

    Repeated rows of one ``doc_id`` all stay or all go.
    """
    gone = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
