"""Quality rules for documents: text statistics, and lines that a host repeats."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import textarrays
from riskloom.llm.tables import read_corpus_table, sized, stored

#: A line in a larger share of one host's different documents is the host's, not the document's; in percent.
MOST_SHARE = 10
#: In fewer documents than this, a repeated line does not tell anything about its host.
LEAST_DOCUMENTS = 5
#: The least share of a document's words that must remain without such lines, in percent.
LEAST_LEFT = 30

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_NORMAL = textarrays.LOWER.copy()
_NORMAL[48:58] = 48

_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = "doc_id long, text string, " + ", ".join(f"{c} long" for c in _COLUMNS) + ", n_common_words long"
_LINES_SCHEMA = "host long, text_key long, lines array<long>"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which entries occur twice or more."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _in_repeated_windows(words: np.ndarray, text: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs twice or more in its text."""
    inside = np.zeros(len(words), dtype=bool)
    if len(words) < size:
        return inside
    n = len(words) - size + 1
    hashes = text[:n].astype(np.uint64)
    for k in range(size):
        hashes = textarrays.mix(hashes + words[k : k + n])
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    again = whole[_repeated(hashes[whole])]
    for k in range(size):
        inside[again + k] = True
    return inside


@dataclass
class Lines:
    """The lines with words of a slice of texts, one array entry per line.

    ``text`` is the index of its text, ``first`` and ``stop`` the bytes where its words begin and end.
    ``hash`` ignores case, and takes all digits as alike.
    """

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    words: np.ndarray
    hash: np.ndarray


def lines_of(part: textarrays.TextSlice) -> Lines:
    """Lines are the words between two line breaks, without the white space around them."""
    start, end = part.words()
    text = part.text_of(start)
    breaks = np.flatnonzero(part.data == 10)
    line = np.searchsorted(breaks, start) + text * (len(breaks) + 1)
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate((first, [len(line)])))
    normal = textarrays.TextSlice(part.first, _NORMAL[part.data], part.offsets)
    begin, stop = start[first], end[first + count - 1]
    return Lines(text[first], begin, stop, count, normal.span_hashes(normal.hash_sums(), begin, stop).view(np.int64))


def text_statistics(part: textarrays.TextSlice, lines: Lines) -> dict[str, np.ndarray]:
    """Statistics of each text."""
    size = len(part)
    start, end = part.words()
    text = part.text_of(start)
    words = part.span_hashes(part.hash_sums(), start, end)

    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(chosen, minlength=size)

    begins_character = ((part.data & 0xC0) != 0x80) & ~textarrays.SPACE[part.data]
    out = {
        "n_words": per_text(text),
        "word_chars": per_text(part.text_of(np.flatnonzero(begins_character))),
        "n_symbols": per_text(part.text_of(np.flatnonzero(_SYMBOLS[part.data]))),
        "n_repeat_words": per_text(text[_in_repeated_windows(words, text)]),
    }
    breaks = np.flatnonzero(part.data == 10)
    edges = np.unique(np.concatenate((part.offsets[:-1], breaks + 1)))
    at = lines.first
    begin = edges[np.searchsorted(edges, at, side="right") - 1]
    stops = np.sort(np.concatenate((part.offsets[1:], breaks)))
    stop = stops[np.searchsorted(stops, at, side="right")]
    owner = lines.text
    exact = part.span_hashes(part.hash_sums(), begin, stop) + textarrays.mix(owner.astype(np.uint64))
    order = np.argsort(exact, kind="stable")
    later = np.zeros(len(at), dtype=bool)
    later[order[1:][exact[order][1:] == exact[order][:-1]]] = True
    out["n_dup_lines"] = per_text(owner[later])
    return out


def _keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return textarrays.mix(text.astype(np.uint64) + np.uint64(1)) + hashes.view(np.uint64)


def _without(part: textarrays.TextSlice, lines: Lines, gone: np.ndarray) -> dict[int, str]:
    """The texts that lose a line, by index, without the lines marked in ``gone``."""
    breaks = np.flatnonzero(part.data == 10)
    text = lines.text[gone]
    place = np.searchsorted(breaks, lines.first[gone]) - np.searchsorted(breaks, part.offsets[text])
    out = {}
    for i in np.unique(text):
        cut = set(place[np.searchsorted(text, i) : np.searchsorted(text, i, side="right")].tolist())
        whole = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().split(b"\n")
        out[int(i)] = b"\n".join(line for k, line in enumerate(whole) if k not in cut).decode()
    return out


def _scan_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's distinct lines, and a hash of the text."""
    for batch in batches:
        for part in textarrays.slices(batch.column("text")):
            lines = lines_of(part)
            order = np.lexsort((lines.hash, lines.text))
            text, hashes = lines.text[order], lines.hash[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            offsets = np.searchsorted(text[new], np.arange(len(part) + 1)).astype(np.int32)
            keys = part.span_hashes(part.hash_sums(), part.offsets[:-1], part.offsets[1:]).view(np.int64)
            host = batch.column("host").slice(part.first, len(part))
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[new]))
            yield pa.RecordBatch.from_arrays([host, pa.array(keys), found], names=["host", "text_key", "lines"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Statistics, and the text without the lines in ``common``."""
    for batch in batches:
        for part in textarrays.slices(batch.column("text")):
            lines = lines_of(part)
            found = text_statistics(part, lines)
            chosen = batch.slice(part.first, len(part))
            common = chosen.column("common")
            owner = np.repeat(np.arange(len(part)), pc.list_value_length(common).fill_null(0).to_numpy(zero_copy_only=False))
            gone = np.isin(_keys(lines.text, lines.hash), _keys(owner, pc.list_flatten(common).to_numpy(zero_copy_only=False)))
            text = chosen.column("text")
            if gone.any():
                cut = _without(part, lines, gone)
                text = pa.array([cut.get(i, t) for i, t in enumerate(text.to_pylist())], text.type)
            lost = np.bincount(lines.text[gone], lines.words[gone], len(part)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [chosen.column("doc_id"), text, *[pa.array(found[c].astype(np.int64)) for c in _COLUMNS], pa.array(lost)],
                names=["doc_id", "text", *_COLUMNS, "n_common_words"],
            )


def lines_of_hosts(docs: DataFrame, most_share: float = MOST_SHARE) -> DataFrame:
    """Lines in over ``most_share`` % of a host's different documents, as ``host, common``, an array of hashes.

    ``docs`` needs ``host``, a long, and ``text``. Equal texts of a host count once.
    """
    scanned = docs.select("host", "text").mapInArrow(_scan_lines, _LINES_SCHEMA).where(F.size("lines") > 0)
    scanned = stored(scanned.dropDuplicates(["host", "text_key"]), "host-lines")
    sizes = scanned.groupBy("host").agg(F.count("*").alias("documents"))
    lines = scanned.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    often = lines.where(F.col("n") >= LEAST_DOCUMENTS).join(sizes, "host").where(100 * F.col("n") > most_share * F.col("documents"))
    return stored(often.groupBy("host").agg(F.collect_list("line").alias("common")), "common-lines")


def apply_quality_rules(docs: DataFrame, most_share: float = MOST_SHARE, least_left: int = LEAST_LEFT) -> DataFrame:
    """One row per document with its text without the host's lines, its statistics and whether it is kept.

    ``docs`` needs ``doc_id`` (a long), ``text`` and ``source``, the host; other columns are
    ignored. Lines found in over ``most_share`` % of the host's different documents, and in five at
    least, are cut out of ``text``; ``n_common_words`` counts their words. The other statistics
    describe the whole text. A document fails the basic rules with under 50 words, or with over half its
    words in three-word windows that it repeats. Of the others, a document is rejected when under
    ``least_left`` % of its words are left.

    Null and empty texts have no words and fail. Rows with a null host share one host. Equal texts of
    a host count as one document. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("source").alias("host"))
    common = sized(lines_of_hosts(docs, most_share), 50_000)
    judged = docs.join(common, "host", "left").select("doc_id", "text", "common").mapInArrow(_scan, _SCHEMA)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = 100 * (F.col("n_words") - F.col("n_common_words")) >= least_left * F.col("n_words")
    return judged.select("doc_id", "text", *_COLUMNS, failed.alias("base_failed"), (~failed & left).alias("kept"), "n_common_words")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over the documents table; the texts themselves are left out."""
    return apply_quality_rules(read_corpus_table(spark, folder, "documents")).drop("text")
