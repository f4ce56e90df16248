"""Texts to token ids with a tokenizer file of the ``tokenizers`` library.

Tokenizers that split texts into pieces before merging give a piece the same ids
wherever it stands, and no piece reaches across white space. For the common layout
(lower-cased, split by one pattern, with an end-of-word suffix) each distinct word is
therefore encoded once, and looked up wherever it stands again.
Any other tokenizer, and any text with characters whose normalisation needs more
than lower-casing, is encoded as a whole. Both ways give the same ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Anything but plain white space, ASCII and Latin letters in composed form.
_UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e\xa1-įı-ɏ]")
SPECIAL_START = "<|"
#: Stands between words that are encoded together; plain texts do not hold it.
_BETWEEN = "\x01"
#: Words that a Python worker remembers.
CACHED_WORDS = 400_000


class Encoder:
    """Encodes texts to little-endian id arrays, without special tokens."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        vocabulary = self.whole.get_vocab(with_added_tokens=True)
        top = max(vocabulary.values(), default=0)
        self.dtype = np.dtype("<u2" if top < 1 << 16 else "<u4")
        self.splits_words = _splits_words(json.loads(self.whole.to_str()))
        self.words: dict[str, bytes] = {}
        if self.splits_words:
            self.plain = Tokenizer(self.whole.model)
            self.plain.pre_tokenizer = self.whole.pre_tokenizer
            (self.between,) = self.plain.encode(_BETWEEN, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, serialized in ``dtype``."""
        if not self.splits_words:
            return self._whole(texts)
        plain = [SPECIAL_START not in t and not _UNUSUAL.search(t) for t in texts]
        words = [t.lower().split() if p else [] for t, p in zip(texts, plain)]
        self._learn(list(set().union(*words).difference(self.words)))
        out = [b"".join(map(self.words.__getitem__, w)) for w in words]
        if len(self.words) > CACHED_WORDS:
            # Frequent words were met early, so the newer half goes.
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
        odd = [i for i, p in enumerate(plain) if not p]
        for i, ids in zip(odd, self._whole([texts[i] for i in odd])):
            out[i] = ids
        return out

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(e.ids, dtype=self.dtype).tobytes()
            for e in (self.whole.encode_batch(texts, add_special_tokens=False) if texts else [])
        ]

    def _learn(self, words: list[str]) -> None:
        text = f" {_BETWEEN} ".join([*words, ""])
        (encoded,) = self.plain.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype=self.dtype)
        ends = np.flatnonzero(ids == self.between)
        width, data = self.dtype.itemsize, np.delete(ids, ends).tobytes()
        ends = ((ends - np.arange(len(ends))) * width).tolist()
        self.words |= zip(words, map(data.__getitem__, map(slice, [0, *ends], ends)))


def _splits_words(config: dict) -> bool:
    """Whether the tokenizer has the layout described above."""
    normal = [n["type"] for n in (config.get("normalizer") or {}).get("normalizers", [])]
    split = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    model = config["model"]
    return (
        normal == ["NFC", "Replace", "Lowercase"]
        and config["normalizer"]["normalizers"][1]["pattern"] == {"Regex": "\\s+"}
        and [s["type"] for s in split] == ["Split", "ByteLevel"]
        and (split[0]["behavior"], split[0]["invert"], split[1]["use_regex"]) == ("Removed", True, False)
        and (model["type"], model.get("end_of_word_suffix")) == ("BPE", "</w>")
        and not model.get("continuing_subword_prefix")
    )


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder for a tokenizer file, loaded once per Python worker."""
    return Encoder(path)
