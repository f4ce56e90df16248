"""Token-id files: documents as separately compressed id arrays with an offset index.

A file set is one folder with three Parquet tables:

* ``dictionary``: the zstandard dictionary shared by all documents, and its SHA-256;
* ``segments``: runs of documents in ascending ``doc_id`` order. A segment holds the
  documents' compressed frames back to back in ``payload``, and for each document its
  id, its number of tokens and the end of its frame. A frame is decompressed alone, so
  one short document costs one small read;
* ``starts``: how many tokens precede each segment in the whole set.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import read_corpus_table
from riskloom.llm.tokenizing import encoder
from riskloom.sources.store import new_folder

DICTIONARY_BYTES = 65_536
SAMPLE_DOCUMENTS = 1_000
SAMPLE_BYTES = 8_192
SEGMENT_BYTES = 1_000_000
TEXTS_AT_ONCE = 256

SEGMENT_SCHEMA = (
    "part int, number int, dictionary string, id_bytes int, n_tokens long, "
    "doc_ids array<long>, token_counts array<long>, frame_ends array<long>, payload binary"
)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[int | None, bytes]]:
    """Id and serialized token ids of each document, a bounded number of texts at a time."""
    encode = encoder(tokenizer).encode
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = [t or "" for t in texts.slice(first, TEXTS_AT_ONCE).to_pylist()]
            yield from zip(ids.slice(first, TEXTS_AT_ONCE).to_pylist(), encode(part))


def _trained(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; from too few samples, their plain content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """Train the shared dictionary on the ids of up to ``SAMPLE_DOCUMENTS`` documents.

    The sample is the documents with the lowest seeded hash of ``doc_id``, up to
    ``SAMPLE_BYTES`` of each. It only affects how well documents compress.
    """
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(SAMPLE_DOCUMENTS)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in _encoded(batches, tokenizer):
            yield pa.RecordBatch.from_arrays([pa.array([data[:SAMPLE_BYTES]], pa.binary())], names=["ids"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    rows = chosen.mapInArrow(sample, "ids binary").limit(SAMPLE_DOCUMENTS).collect()
    return _trained(sorted(bytes(r["ids"]) for r in rows if r["ids"]))


def _segment_writer(tokenizer: str, end_id: int | None, dictionary: bytes, digest: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        dtype = encoder(tokenizer).dtype
        end = b"" if end_id is None else np.array([end_id], dtype=dtype).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = {
                "part": part, "number": number, "dictionary": digest, "id_bytes": dtype.itemsize,
                "n_tokens": sum(counts), "doc_ids": ids, "token_counts": counts,
                "frame_ends": np.cumsum([len(f) for f in frames]).tolist(), "payload": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SEGMENT)

        for doc_id, data in _encoded(batches, tokenizer):
            data += end
            ids.append(doc_id)
            counts.append(len(data) // dtype.itemsize)
            frames.append(compress(data))
            size += len(frames[-1]) + 24
            if size >= SEGMENT_BYTES:
                yield segment()
                number += 1
                ids, counts, frames, size = [], [], [], 0
        if ids:
            yield segment()

    return write


_ARROW_SEGMENT = pa.schema(
    [("part", pa.int32()), ("number", pa.int32()), ("dictionary", pa.string()), ("id_bytes", pa.int32())]
    + [("n_tokens", pa.int64())]
    + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "token_counts", "frame_ends")]
    + [("payload", pa.binary())]
)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2) -> None:
    """Encode every text and write the file set described above into ``folder``.

    ``docs`` needs ``doc_id`` and ``text``. Each document is its whole text's ids
    followed by ``end_id``; null texts count as empty. Documents are stored in ascending
    order of ``doc_id``: null ids first, and equal ids ordered by text. ``tokenizer`` is a
    file that every executor can read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, content binary").coalesce(1).write.parquet(
        os.path.join(folder, "dictionary")
    )
    docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"), "text"
    ).mapInArrow(_segment_writer(tokenizer, end_id, dictionary, digest), SEGMENT_SCHEMA).write.parquet(
        os.path.join(folder, "segments")
    )
    # Running totals in two steps: over the parts, of which there are few, then inside each part.
    sizes = spark.read.schema(SEGMENT_SCHEMA).parquet(os.path.join(folder, "segments")).select("part", "number", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("number")), F.lit(0))
    sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "number", (F.col("base") + F.col("inside")).alias("start")
    ).write.parquet(os.path.join(folder, "starts"))


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.schema("sha256 string, content binary").parquet(os.path.join(folder, "dictionary")).first()
    content = bytes(row["content"])
    if hashlib.sha256(content).hexdigest() != row["sha256"]:
        raise ValueError("the dictionary does not match its hash")
    return row["sha256"], content


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    starts = spark.read.schema("part int, number int, start long").parquet(os.path.join(folder, "starts"))
    return spark.read.schema(SEGMENT_SCHEMA).parquet(os.path.join(folder, "segments")).join(starts, ["part", "number"])


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: list[int] | None = None, with_ids: bool = True
) -> DataFrame:
    """Read documents back: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the tokens of all documents before this one; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers. With ``doc_ids``, only
    those documents' frames are decompressed. A file set of an empty table reads as empty.
    """
    digest, dictionary = _dictionary(spark, folder)
    wanted = None if doc_ids is None else frozenset(doc_ids)
    segments = _segments(spark, folder)
    if wanted is not None:
        segments = segments.where(F.arrays_overlap("doc_ids", F.lit(sorted(wanted)).cast("array<long>")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError("a segment was written with another dictionary")
                out, begin, start = [], 0, row["start"]
                for doc_id, count, end in zip(row["doc_ids"], row["token_counts"], row["frame_ends"]):
                    if wanted is None or doc_id in wanted:
                        data = decompress(row["payload"][begin:end])
                        ids = np.frombuffer(data, dtype=f"<u{row['id_bytes']}").astype("<u4")
                        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), ids if with_ids else None))
                    begin, start = end, start + count
                if out:
                    columns = [pa.array(c, pa.int64()) for c in list(zip(*out))[:4]]
                    if with_ids:
                        columns.append(pa.array([o[4].astype(np.int64) for o in out], pa.list_(pa.int64())))
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return segments.mapInArrow(read, schema)


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read back each document's place and checksum.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer)
    return read_token_files(docs.sparkSession, folder, with_ids=False)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the documents table, read back: one row per document."""
    return tokenized(read_corpus_table(spark, folder, "documents"))
