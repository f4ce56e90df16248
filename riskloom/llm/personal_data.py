"""Personal data in texts: fixed formats, and identifiers found by bootstrapping.

Matches of the fixed formats are the seeds. The words around them are lexical
patterns, and every pattern is linked with whatever stands in its slot anywhere: a word, a
number in several groups, or up to three of these between two words. Patterns that mostly
surround something else, such as "of the", are counted but not followed. The other patterns
and identifiers score each other over a few iterations: a pattern is as trustworthy as
the identifiers it surrounds, an unseen identifier as trustworthy as its best pattern.
Patterns that end up with a high score then point out further identifiers.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import textarrays
from riskloom.llm.tables import read_corpus_table, stored

ITERATIONS = 3
LEAST_SEEDS = 3
LEAST_SCORE = 0.8
MOST_PARTS = 3
#: A pattern is followed if seeds fill at least one in this many of its places.
PLACES_PER_SEED = 4
#: Size of the bit set that tells tasks which patterns matter: 8 MB, whatever the size of the corpus.
PATTERN_BITS = 1 << 26


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards carry."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, found from its @ so that long words take linear time."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(_MAILBOX))
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        begin = host.end() if host else at + 1
        at = text.find("@", begin)


#: The kinds besides e-mail, in the order in which they are listed: expression, and which matches count.
#: No expression tries a run of digits again from its middle.
NUMBERS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda m: all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
        lambda m: 16 <= len(d := _digits(m)) <= 19 and passes_luhn(d),
    ),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 8 <= len(_digits(m)) <= 15),
}
FORMATS = ("email", *NUMBERS)

_NORMAL = textarrays.LOWER.copy()
_NORMAL[48:58] = 48


def _bytes(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters)] = True
    return found


_NUMBER = _bytes(b"0123456789()./+-")
_OPENING, _CLOSING = _bytes(b"\"'<["), _bytes(b"\"'>],.;:!?")


def find_formats(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed formats as kind, start and end, by kind and then start."""
    found = [("email", start, end) for start, end in find_emails(text)]
    for kind, (pattern, accepts) in NUMBERS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if accepts(m[0])]
    return found


def _slots(part: textarrays.TextSlice, seeds: np.ndarray) -> dict[str, np.ndarray]:
    """Everything that stands in a pattern, one entry per pattern and place.

    ``seeds`` has the first and last byte of every seed, in order. A pattern is the two words before a
    slot, or the word on either side of it; case and the digits in them do not count.
    """
    start, end = part.words()
    text = part.text_of(start)
    normal = textarrays.TextSlice(part.first, _NORMAL[part.data], part.offsets)
    words = normal.span_hashes(normal.hash_sums(), start, end)
    first, last = start.copy(), end.copy()
    for _ in range(3):
        first += _OPENING[part.data[first]] & (last - first > 1)
        last -= _CLOSING[part.data[last - 1]] & (last - first > 1)
    other = np.concatenate(([0], np.cumsum(~_NUMBER[part.data])))
    number = other[first] == other[last]
    # Neighbouring groups of digits are one number, unless punctuation stands between them.
    goes_on = number[1:] & number[:-1] & (text[1:] == text[:-1]) & (last[:-1] == end[:-1]) & (first[1:] == start[1:])
    head = np.flatnonzero(np.concatenate(([True], ~goes_on))[: len(start)])
    tail = np.concatenate((head[1:], [len(start)]))[: len(head)] - 1
    before = np.searchsorted(seeds[:, 0], last[tail])
    seed = before > np.searchsorted(np.maximum.accumulate(seeds[:, 1]), first[head], side="right")
    seeds_until = np.concatenate(([0], np.cumsum(seed)))

    sums, found = part.hash_sums(), []
    for parts in range(1, MOST_PARTS + 1):
        at = np.arange(len(head) - parts + 1)
        at = at[text[head[at]] == text[tail[at + parts - 1]]]
        if parts > 1:
            at = at[seeds_until[at] == seeds_until[at + parts]]
        a, b = head[at], tail[at + parts - 1]
        right = np.minimum(b + 1, len(start) - 1)
        between = (a > 0) & (text[a - 1] == text[a]) & (right > b) & (text[right] == text[a])
        keys = [(between, textarrays.mix(words[a - 1] + textarrays.mix(words[right]) + np.uint64(1)))]
        if parts == 1:
            after = (a > 1) & (text[a - 2] == text[a])
            keys.append((after, textarrays.mix(words[a - 2] + textarrays.mix(words[a - 1]) + np.uint64(2))))
        for holds, key in keys:
            found.append((text[a][holds], first[a][holds], last[b][holds], seed[at][holds], key[holds].view(np.int64)))
    columns = dict(zip(("text", "start", "end", "seed", "pattern"), map(np.concatenate, zip(*found))))
    return columns | {"instance": part.span_hashes(sums, columns["start"], columns["end"]).view(np.int64)}


def _read(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices of a batch with each text's formats, the slots, and the characters begun before each byte."""
    for part in textarrays.slices(batch.column("text")):
        texts = batch.column("text").slice(part.first, len(part)).to_pylist()
        formats = [find_formats(text or "") for text in texts]
        begins = (part.data & 0xC0) != 0x80
        until = np.concatenate(([0], np.cumsum(begins)))
        byte = np.append(np.flatnonzero(begins), len(part.data))
        seeds = [(until[o] + s, until[o] + e) for o, base in zip(part.offsets, formats) for _, s, e in base]
        seeds = byte[np.array(sorted(seeds), dtype=np.int64).reshape(-1, 2)]
        yield part, formats, _slots(part, seeds), until


def _scan_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern and instance of every seed; texts without seeds are left out early."""
    for batch in batches:
        seeded = pa.array([bool(find_formats(text.as_py() or "")) for text in batch.column("text")], pa.bool_())
        for _, _, slots, _ in _read(batch.filter(seeded)):
            yield pa.RecordBatch.from_pydict({c: slots[c][slots["seed"]] for c in ("pattern", "instance")})


def _bit_set(patterns: DataFrame) -> np.ndarray:
    """A bit for every value that the low bits of ``patterns`` take, built in blocks by Spark."""
    bit = F.col("pattern").bitwiseAND(F.lit(PATTERN_BITS - 1))
    block = patterns.select(F.shiftright(bit, 15).alias("block"), bit.bitwiseAND(F.lit(32767)).alias("bit"))
    bits = np.zeros((PATTERN_BITS >> 15, 4096), dtype=np.uint8)
    for row in block.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[row["block"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def _among(patterns: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which patterns have their bit set: all that were put in, and a few others by chance."""
    bit = patterns & (PATTERN_BITS - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _count_places(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often the patterns in ``bits`` occur, with seeds or anything else in them."""
    for batch in batches:
        for part in textarrays.slices(batch.column("text")):
            patterns = _slots(part, np.zeros((0, 2), dtype=np.int64))["pattern"]
            found, places = np.unique(patterns[_among(patterns, bits)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pattern": found, "places": places})


def followed_patterns(docs: DataFrame) -> DataFrame:
    """The patterns worth following, as ``pattern``.

    They surround at least ``LEAST_SEEDS`` different seeds, and seeds fill at least one in
    ``PLACES_PER_SEED`` of their places, so the places to look at grow with the seeds only.
    """
    seeds = docs.mapInArrow(_scan_seeds, "pattern long, instance long").groupBy("pattern", "instance").count()
    known = seeds.groupBy("pattern").agg(F.count("*").alias("seeds"), F.sum("count").alias("seed_places"))
    known = stored(known.where(F.col("seeds") >= LEAST_SEEDS), "seed-patterns")
    bits = docs.sparkSession.sparkContext.broadcast(_bit_set(known))
    places = docs.mapInArrow(lambda batches: _count_places(batches, bits.value), "pattern long, places long")
    places = places.groupBy("pattern").agg(F.sum("places").alias("places"))
    common = F.col("places") > PLACES_PER_SEED * F.col("seed_places")
    return stored(known.join(places, "pattern").where(~common).select("pattern"), "followed-patterns")


_MENTION = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("seed", pa.bool_()), ("instance", pa.int64()), ("pattern", pa.int64())]
)
_SCAN = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64())]
    + [(f"n_{kind}", pa.int64()) for kind in FORMATS]
    + [("base_sha256", pa.string()), ("base", pa.string()), ("mentions", pa.list_(_MENTION))]
)
_SCAN_SCHEMA = (
    "row long, doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
    "mentions array<struct<start: long, end: long, seed: boolean, instance: long, pattern: long>>"
)


def _scan(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Matches of the formats, and what stands in the patterns in ``bits``."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for part, formats, slots, until in _read(batch):
            chosen = np.flatnonzero(_among(slots["pattern"], bits))
            chosen = chosen[np.argsort(slots["text"][chosen], kind="stable")]
            text, origin = slots["text"][chosen], until[part.offsets[slots["text"][chosen]]]
            values = {
                "start": until[slots["start"][chosen]] - origin, "end": until[slots["end"][chosen]] - origin,
                "seed": slots["seed"][chosen], "instance": slots["instance"][chosen], "pattern": slots["pattern"][chosen],
            }
            mentions = pa.StructArray.from_arrays([pa.array(values[f.name]) for f in _MENTION], fields=list(_MENTION))
            offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
            listed = [",".join(f"{k}:{s}:{e}" for k, s, e in base) for base in formats]
            columns = [pa.array(np.arange(number, number + len(part))), batch.column("doc_id").slice(part.first, len(part))]
            columns += [pa.array([sum(k == kind for k, _, _ in base) for base in formats], pa.int64()) for kind in FORMATS]
            columns += [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed]), pa.array(listed)]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, mentions)], schema=_SCAN)
            number += len(part)


def trusted_patterns(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Score a graph of patterns and instances; the patterns to trust, as ``pattern, score``.

    ``links`` has distinct rows ``pattern, instance, seed``. Seeds score 1 and stay there, other
    instances start at 0. Each iteration sets a pattern's score to the mean of its instances, and
    an unseen instance's score to that of its best pattern with at least ``LEAST_SEEDS`` seeds,
    squared so that doubt grows with distance from the seeds. A pattern is trusted with that
    many seeds and a score of at least ``LEAST_SCORE``.
    """
    scores = links.select("instance", F.col("seed").cast("double").alias("value")).groupBy("instance").agg(F.max("value").alias("value"))
    seeds = links.groupBy("pattern").agg(F.count_if("seed").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    links = stored(links.join(seeds, "pattern", "left_semi"), "pattern-links")
    for step in range(iterations):
        patterns = links.join(scores, "instance").groupBy("pattern").agg(F.avg("value").alias("score"))
        patterns = stored(patterns, "pattern-scores")
        if step + 1 < iterations:
            value = F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score") * F.col("score")))
            scores = links.join(patterns, "pattern").groupBy("instance").agg(value.alias("value"))
    return patterns.where(F.col("score") >= LEAST_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its personal data.

    ``docs`` needs ``doc_id`` (a long) and ``text``; other columns are ignored and null ids
    stay null. Null and empty texts have none. ``spans`` lists everything found as
    ``kind:start:end`` (characters, end exclusive), by kind and then start: e-mail and IP
    addresses, card and phone numbers, then the identifiers that trusted contexts point out,
    of kind ``context``. The counts and ``base_sha256``, the digest of their part of that
    list, cover the four fixed formats. Repeated rows give repeated results, and an empty
    table an empty result.
    """
    followed = followed_patterns(docs.select("text"))
    bits = docs.sparkSession.sparkContext.broadcast(_bit_set(followed))
    scanned = docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, bits.value), _SCAN_SCHEMA)
    scanned = stored(scanned, "personal-data")
    places = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    links = places.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    trusted = trusted_patterns(links.join(followed, "pattern", "left_semi"))
    new = places.where("not seed").join(trusted, "pattern", "left_semi").select("row", "start", "end").distinct()
    # Of places within each other, the longest one counts.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    new = new.withColumn("reach", F.max("end").over(earlier)).where("reach is null or end > reach")
    listed = F.transform(F.array_sort(F.collect_list(F.struct("start", "end"))), lambda s: F.concat_ws(":", F.lit("context"), s["start"], s["end"]))
    more = new.groupBy("row").agg(F.concat_ws(",", listed).alias("more"), F.count("*").alias("n_context"))
    return scanned.drop("mentions").join(more, "row", "left").select(
        "doc_id",
        *[f"n_{kind}" for kind in FORMATS],
        "base_sha256",
        F.concat_ws(",", F.nullif("base", F.lit("")), "more").alias("spans"),
        F.coalesce("n_context", F.lit(0)).alias("n_context"),
    )


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the texts of the documents table."""
    return find_personal_data(read_corpus_table(spark, folder, "documents"))
