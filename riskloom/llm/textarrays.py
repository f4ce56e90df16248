"""Words, lines and shingles of many texts at once, as numpy arrays.

A batch of texts arrives as one Arrow string column. The functions here work on
its UTF-8 bytes directly: a word is a run of bytes other than space and the
control characters 09 to 0D, and every word, line or shingle is represented by
a 64-bit hash. Batches are cut into slices of a few megabytes, so memory does not
depend on the batch, only on the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SLICE_TEXTS = 4_096

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for at least ``size`` positions; one table serves all ordinary slices."""
    room = SLICE_BYTES + 2
    while room < size:
        room *= 2
    return _powers(room)


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their bytes and where each text starts.

    ``first`` is the index of the first text within its batch; ``offsets`` has
    one more entry than there are texts.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "TextSlice":
        """The same texts with A to Z in lower case."""
        return TextSlice(self.first, LOWER[self.data], self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index (within the slice) of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hash_sums(self) -> np.ndarray:
        """Running sums from which :meth:`span_hashes` takes the hash of any span."""
        up, _ = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes give equal hashes."""
        _, down = _power_tables(len(self.data) + 1)
        return mix((sums[end] - sums[start]) * down[start])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word; words never run across two texts."""
        inside = ~SPACE[self.data]
        if not len(inside):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        bounds = self.offsets[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < len(self.data))]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[bounds] = inside[bounds]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        ends[bounds - 1] = inside[bounds - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[TextSlice]:
    """Cut a string column into slices; null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def segment_starts(counts: np.ndarray) -> np.ndarray:
    """Start of each segment, given the segments' lengths."""
    return np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64) if len(counts) else np.zeros(0, np.int64)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each segment of ``values``; empty segments give 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def shingle_keys(words: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of each text, as sorted keys of text index and hash.

    ``words`` holds the word hashes of all texts, ``counts`` the number of words
    of each. A key has the text's index in its top 16 bits and 48 bits of the
    hash of ``size`` consecutive words below. A text with fewer words has its
    whole word sequence as its one shingle, and a text without words has none.
    """
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    hashes = words.copy()
    short = np.repeat(counts < size, counts)
    for k in range(1, size):
        hashes[:-k] = hashes[:-k] * np.uint64(0x2545F4914F6CDD1D) + words[k:]
    last = np.cumsum(counts)
    position = np.arange(len(words)) - np.repeat(last - counts, counts)
    room = np.repeat(counts, counts) - position
    keep = (room >= size) & ~short
    if short.any():
        for i in np.flatnonzero((counts < size) & (counts > 0)):
            at = last[i] - counts[i]
            h = words[at]
            for w in words[at + 1 : last[i]]:
                h = np.uint64((int(h) * 0x2545F4914F6CDD1D + int(w)) & 0xFFFFFFFFFFFFFFFF)
            hashes[at] = h + np.uint64(counts[i])
            keep[at] = True
    keys = (text[keep] << np.uint64(48)) | (mix(hashes[keep]) >> np.uint64(16))
    keys.sort()
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
