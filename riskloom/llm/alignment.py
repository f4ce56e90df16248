"""How the tokens of two tokenizers correspond, counted over a corpus.

Two tokens of one text are linked where their byte ranges overlap. An inverted index keeps,
for every pair of linked token ids, which documents have it: per block of documents a
compressed bitmap of the documents, and further bitmaps (multiplicity planes) for the
binary digits of how much more than once each document has the pair. Blocks never overlap,
so the union of a pair's bitmaps is their sequence: popcounts add up to its documents, and
popcounts weighted by plane to its links. The same postings then carry each pair's count
back to the documents that have it.

The first tokenizer is a byte-level one of the ``tokenizers`` library, the second one a
``sentencepiece`` model with byte fallback. Neither has tokens that run across a space
after another character, so texts are cut there and each distinct piece is aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.tables import read_corpus_table, sized, stored

#: Documents in a block, and the characters of text after which a block ends early.
BLOCK_DOCUMENTS = 4_096
BLOCK_CHARACTERS = 2_000_000
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
#: Pieces of the current and of the previous generation that a worker remembers.
CACHED_PIECES = 200_000
LONGEST_CACHED = 100
#: Blocks whose sums a task holds at a time.
OPEN_BLOCKS = 64

#: A space that follows white space, or ends the text, belongs to the piece before it.
_JOINED_SPACE = re.compile(r"\s |\s\Z|\A\s")
#: How byte-level tokenizers split texts before they merge bytes.
_BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)


class Piece(NamedTuple):
    """The alignment of one piece of text.

    ``sizes`` counts tokens of both kinds, groups and links. ``groups`` has every group
    followed by a semicolon, and ``links`` an int64 ``a << 32 | b`` per link.
    """

    sizes: list[int]
    groups: str
    links: bytes


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_level_vocabulary(config: dict) -> dict[bytes, int]:
    """The bytes of every ordinary token, for byte-level tokenizers whose ids follow the order of their merges."""
    letters, model, split = _byte_letters(), config["model"], config.get("pre_tokenizer") or {}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    usual = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    in_order = [model["vocab"][m] for m in merged] == list(range(256, 256 + len(merged)))
    if not (usual and in_order and letters.keys() <= model["vocab"].keys()) or config.get("normalizer"):
        raise ValueError("not a plain byte-level tokenizer")
    return {bytes(map(letters.__getitem__, t)): model["vocab"][t] for t in [*letters, *merged]}


class Aligner:
    """Aligns pieces of text with a leading space, and remembers the frequent ones."""

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=second)
        vocabulary = _byte_level_vocabulary(json.loads(self.first.to_str()))
        # The same vocabulary in a library that is several times as fast, but fails on very long runs of spaces.
        self.quick = tiktoken.Encoding("first", pat_str=_BYTE_LEVEL_PIECES, mergeable_ranks=vocabulary, special_tokens={})
        self.second_bytes = [self._second_bytes(i) for i in range(self.second.get_piece_size())]
        if any(re.search(r"\S ", t.decode(errors="replace")) for t in [*vocabulary, *self.second_bytes]):
            raise ValueError("a tokenizer has tokens that run across a space")
        self.first_sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.first_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        #: Every id as text, followed by a comma, a bar or a semicolon.
        self.written = [f"{i}{end}" for i in range(max(len(self.first_sizes), len(self.second_sizes))) for end in ",|;"]
        self.recent: dict[str, Piece | None] = {}
        self.older: dict[str, Piece | None] = {}

    def first_ids(self, pieces: list[str]) -> list[int]:
        """The first tokenizer's ids of all pieces in a row, each with its leading space."""
        if max(map(len, pieces)) <= LONGEST_CACHED:
            return self.quick.encode_ordinary(" " + " ".join(pieces))
        return list(chain(*[e.ids for e in self.first.encode_batch([f" {p}" for p in pieces], add_special_tokens=False)]))

    def _second_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, pieces: set[str]) -> dict[str, Piece | None]:
        """The alignment of each piece; None where a tokenizer does not give the text's bytes back."""
        found, new = {}, []
        for piece in pieces:
            if piece in self.recent:
                found[piece] = self.recent[piece]
            elif piece in self.older:
                found[piece] = self.recent[piece] = self.older[piece]
            else:
                new.append(piece)
        long = [p for p in new if len(p) > LONGEST_CACHED]
        if long:
            new = [p for p in new if len(p) <= LONGEST_CACHED]
            found |= zip(long, self._aligned(long))
        if new:
            learnt = dict(zip(new, self._aligned(new)))
            found |= learnt
            self.recent |= learnt
        if len(self.recent) > CACHED_PIECES:
            self.older, self.recent = self.recent, {}
        return found

    def _aligned(self, pieces: list[str]) -> list[Piece | None]:
        """Align many pieces at once, laid end to end."""
        data = [f" {p}".encode() for p in pieces]
        seconds = self.second.encode(pieces, num_threads=1)
        if b"".join(map(self.second_bytes.__getitem__, chain(*seconds))) != b"".join(data):
            kept = [b"".join(map(self.second_bytes.__getitem__, b)) == d for b, d in zip(seconds, data)]
            rest = iter(self._aligned([p for p, k in zip(pieces, kept) if k]) if any(kept) else [])
            return [next(rest) if k else None for k in kept]

        a, b = np.array(self.first_ids(pieces), dtype=np.int64), np.fromiter(chain(*seconds), dtype=np.int64)
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        # Between two neighbouring token ends of any kind lies the overlap of one pair: a link.
        marks = np.zeros(b_ends[-1] + 1, dtype=np.int8)
        marks[a_ends] = 1
        marks[b_ends] += 2
        ends, shared = np.flatnonzero(marks), np.flatnonzero(marks == 3)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        a_after, b_after = np.searchsorted(a_ends, shared) + 1, np.searchsorted(b_ends, shared) + 1

        # Written groups: the ids of the first kind, then those of the second, each with its separator.
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        written = np.zeros(len(a) + len(b), dtype=np.int64)
        closes_a, closes_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        closes_a[a_after - 1] = closes_b[b_after - 1] = 1
        written[np.arange(len(a)) + np.concatenate(([0], b_after))[a_group]] = 3 * a + closes_a
        written[np.arange(len(b)) + a_after[b_group]] = 3 * b + 2 * closes_b
        texts = list(map(self.written.__getitem__, written.tolist()))

        stops = np.cumsum(list(map(len, data)))
        counts = [np.searchsorted(e, stops, side="right") for e in (a_ends, b_ends, shared, ends)]
        sizes = np.diff(np.stack(counts, axis=1), axis=0, prepend=0).tolist()
        text_stops, link_stops, link_data = (counts[0] + counts[1]).tolist(), (counts[3] * 8).tolist(), links.tobytes()
        return [
            Piece(size, "".join(texts[t:text_stop]), link_data[k:link_stop])
            for size, t, text_stop, k, link_stop in zip(sizes, [0, *text_stops], text_stops, [0, *link_stops], link_stops)
        ]


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of two tokenizer files, loaded once per Python worker."""
    return Aligner(first, second)


def cut(text: str) -> list[str]:
    """The pieces of a text, each without the space before it."""
    return [p[1:] for p in _CUT.split(f" {text}")] if _JOINED_SPACE.search(text) else text.split(" ")


def bitmaps(rows: np.ndarray, slots: np.ndarray, n_rows: int) -> pa.Array:
    """A compressed bitmap for each of ``n_rows`` rows, from pairs of row and slot sorted by both.

    A bitmap with few bits lists its slots in two bytes each; one with ``BITMAP_BYTES`` or
    more is stored plainly, which its length tells.
    """
    counts = np.bincount(rows, minlength=n_rows)
    is_list = 2 * counts < BITMAP_BYTES
    offsets = np.concatenate(([0], np.cumsum(np.where(is_list, 2 * counts, BITMAP_BYTES))))
    data = np.zeros(offsets[-1], dtype=np.uint8)
    listed = is_list[rows]
    rank = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    at = (offsets[rows] + 2 * rank)[listed]
    data[at], data[at + 1] = slots[listed] & 255, slots[listed] >> 8
    rows, slots = rows[~listed], slots[~listed]
    np.add.at(data, offsets[rows] + (slots >> 3), (1 << (slots & 7)).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), n_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _contents(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column without nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, dtype=np.uint8)


def bits_set(column: pa.Array) -> np.ndarray:
    """The number of bits set in each bitmap."""
    offsets, data = _contents(column)
    sizes = np.diff(offsets)
    counts = sizes // 2
    full = np.flatnonzero(sizes == BITMAP_BYTES)
    if len(full):
        counts[full] = np.bitwise_count(data[offsets[full][:, None] + np.arange(BITMAP_BYTES)]).sum(axis=1)
    return counts


def members(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`bitmaps`: pairs of row and slot, in no certain order."""
    offsets, data = _contents(column)
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes == BITMAP_BYTES)
    counts = np.where(sizes == BITMAP_BYTES, 0, sizes // 2)
    rows = np.repeat(np.arange(len(sizes)), counts)
    at = offsets[rows] + 2 * (np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows])
    slots = data[at] + data[at + 1].astype(np.int64) * 256
    bits = np.unpackbits(data[offsets[full][:, None] + np.arange(BITMAP_BYTES)], axis=1, bitorder="little")
    full_rows, full_slots = np.nonzero(bits)
    return np.concatenate((rows, full[full_rows])), np.concatenate((slots, full_slots))


INDEX_SCHEMA = (
    "block long, a int, b int, plane int, documents binary, "
    "slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)
_INDEX = pa.schema(
    [("block", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("documents", pa.binary())]
    + [("slot", pa.int32()), ("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string())]
)


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in _INDEX], schema=_INDEX)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts in runs of at most a block."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(i.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if len(ids) == BLOCK_DOCUMENTS or size >= BLOCK_CHARACTERS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


def _index_block(block: int, ids: list, texts: list[str], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """One row per document, then the postings of all pairs in the block."""
    pieces = [cut(t) if t else [] for t in texts]
    known = aligner.align(set().union(*pieces))
    lost = {w for w, found in known.items() if not found}
    if lost:
        pieces = [p if lost.isdisjoint(p) else [] for p in pieces]
    words = [w for w in known if w not in lost]
    number = dict(zip(words, range(len(words))))
    sizes = np.array([known[w].sizes for w in words], dtype=np.int64).reshape(-1, 4)
    hashes, keys, totals = [], [], np.zeros((len(texts), 4), dtype=np.int64)
    for slot, own in enumerate(pieces):
        at = np.fromiter(map(number.__getitem__, own), dtype=np.int64, count=len(own))
        totals[slot] = sizes[at].sum(axis=0)
        keys.append(at * BLOCK_DOCUMENTS + slot)
        hashes.append(hashlib.sha256("".join([known[w].groups for w in own])[:-1].encode()).hexdigest() if own else "")
    yield _batch(
        block=pa.array(np.full(len(ids), block)),
        slot=pa.array(np.arange(len(ids), dtype=np.int32)),
        doc_id=pa.array(ids, pa.int64()),
        **{c: pa.array(totals[:, i]) for i, c in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
        groups_sha256=pa.array(hashes, pa.string()),
    )
    # How often each document has each piece, then each link of each piece.
    used, times = _summed(np.concatenate(keys), np.ones(sum(map(len, keys)), dtype=np.int64))
    links = np.frombuffer(b"".join([known[w].links for w in words]), dtype=np.int64)
    pairs, pair = np.unique(links, return_inverse=True)
    if not len(used):
        return
    word, slot = used // BLOCK_DOCUMENTS, used % BLOCK_DOCUMENTS
    count = sizes[word, 3]
    first = (np.cumsum(sizes[:, 3]) - sizes[:, 3])[word]
    at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    used, times = _summed(pair[at] * BLOCK_DOCUMENTS + np.repeat(slot, count), np.repeat(times, count))
    row, slot = used // BLOCK_DOCUMENTS, used % BLOCK_DOCUMENTS
    more = times - 1
    for plane in range(int(more.max()).bit_length() + 1):
        has = np.ones(len(row), dtype=bool) if plane == 0 else (more >> (plane - 1) & 1).astype(bool)
        present, short = np.unique(row[has], return_inverse=True)
        yield _batch(
            block=pa.array(np.full(len(present), block)),
            a=pa.array((pairs[present] >> 32).astype(np.int32)),
            b=pa.array((pairs[present] & 0xFFFFFFFF).astype(np.int32)),
            plane=pa.array(np.full(len(present), plane, dtype=np.int32)),
            documents=bitmaps(short, slot[has], len(present)),
        )


def pair_index(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align every text and store the inverted index, with one more row per document.

    Rows with ``a`` and ``b`` are postings: ``documents`` is the bitmap of a block's documents
    that have the pair (plane 0), or in whose further occurrences the binary digit
    ``plane - 1`` is set. The other rows describe the documents at the ``slot`` of a block.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for ids, texts in _blocks(batches):
            yield from _index_block(block, ids, texts, aligner(first, second))
            block += 1

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX_SCHEMA), "pair-index")


#: Links that a bit of a plane stands for.
_WEIGHT = "shiftleft(1L, greatest(plane, 1) - 1)"


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, n_docs, n_links, is_best``: every linked pair of ids with its documents and links.

    ``is_best`` marks the pairs with the most links of their ``b``, ties included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("a", "b", "plane")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(bits_set(batch.column("documents")))], names=["a", "b", "plane", "n"]
            )

    postings = index.where("a is not null").select("a", "b", "plane", "documents")
    counted = postings.mapInArrow(count, "a int, b int, plane int, n long")
    pairs = counted.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("n_docs"), F.sum(F.col("n") * F.expr(_WEIGHT)).alias("n_links")
    )
    # One id has at most as many partners as the other vocabulary has ids.
    most = F.max("n_links").over(Window.partitionBy("b"))
    return pairs.withColumn("is_best", F.col("n_links") == most)


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of the pairs that each document has, for the blocks of a task."""
    sums: dict[int, np.ndarray] = {}

    def done() -> Iterator[pa.RecordBatch]:
        for block, (n_best, count_sum) in sums.items():
            slot = np.flatnonzero(count_sum)
            columns = [np.full(len(slot), block), slot.astype(np.int32), n_best[slot], count_sum[slot]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["block", "slot", "n_best", "count_sum"])
        sums.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        blocks, weight, n_links = (batch.column(c).to_numpy() for c in ("block", "weight", "n_links"))
        best = batch.column("is_best").to_numpy(zero_copy_only=False)
        rows, slots = members(batch.column("documents"))
        names, which = np.unique(blocks, return_inverse=True)
        for i, name in enumerate(names.tolist()):
            own = which[rows] == i if len(names) > 1 else slice(None)
            row, slot = rows[own], slots[own]
            if name not in sums and len(sums) == OPEN_BLOCKS:
                yield from done()
            total = sums.setdefault(name, np.zeros((2, BLOCK_DOCUMENTS), dtype=np.int64))
            np.add.at(total[0], slot, (weight * best)[row])
            np.add.at(total[1], slot, (weight * n_links)[row])
    yield from done()


def align_tokenizers(docs: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers in all texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated or null
    ids are kept apart. ``first`` and ``second`` are files that every executor can read. Both
    tokenizers read a space and the text. Returns two tables, empty for an empty table:

    * per document ``doc_id``, its tokens ``n_a`` and ``n_b``, the ``n_groups`` into which
      common token ends cut them, its ``n_links``, ``n_best`` (those whose pair is the most
      frequent one of its second id), ``count_sum`` (the pairs' counts over all links) and
      ``groups_sha256``. Null and empty texts, and texts whose bytes a tokenizer does not
      give back, have no tokens: zeros and an empty string;
    * per pair of ids what :func:`pair_counts` returns.
    """
    index = pair_index(docs, first, second)
    pairs = stored(pair_counts(index), "pair-counts")
    postings = index.where("a is not null").select("block", "a", "b", "documents", F.expr(_WEIGHT).alias("weight"))
    scored = postings.join(sized(pairs.select("a", "b", "n_links", "is_best")), ["a", "b"])
    sums = scored.select("block", "documents", "weight", "n_links", "is_best").mapInArrow(
        _document_sums, "block long, slot int, n_best long, count_sum long"
    )
    sums = sums.groupBy("block", "slot").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    own = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    documents = index.where("a is null").select("block", "slot", *own, "groups_sha256").join(sums, ["block", "slot"], "left")
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return documents.select(*own, *totals, "groups_sha256"), pairs


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The documents table under a byte-level and a sentence-piece tokenizer, one row per document.

    ``tokenizers`` is the folder of the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    documents, _ = align_tokenizers(read_corpus_table(spark, folder, "documents"), *files)
    return documents
