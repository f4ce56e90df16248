"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its three- and four-byte sequences, and a
linear layer with softmax turns that average into probabilities. Because both steps
are linear, a trained model is one table with a score per hashed sequence and
language, and scoring a text means averaging rows of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import textarrays
from riskloom.llm.samples import fitted, fold, labelled_sample
from riskloom.llm.tables import read_corpus_table

BUCKETS = 1 << 16
DIMENSIONS = 16
TRAINING_ROWS = 1_600
TRAINING_BYTES = 6_000_000
EPOCHS = 5
LEAST_PRECISION = 0.99

_FOLDED = textarrays.LOWER.copy()
_FOLDED[textarrays.SPACE] = 0x20
_FOLDED[48:58] = 48


def subwords(part: textarrays.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three- and four-byte sequences of every text, and how many each text has."""
    data = _FOLDED[part.data].astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(len(part), np.int64)
    three = data[:-2] | (data[1:-1] << 8) | (data[2:] << 16)
    four = three[:-1] | (data[3:] << 24)
    both = np.empty((len(four), 2), dtype=np.uint32)
    both[:, 0] = (three[:-1] * np.uint32(2654435761)) >> np.uint32(16)
    both[:, 1] = (four * np.uint32(2246822519)) >> np.uint32(16)
    length = np.diff(part.offsets)
    inside = np.ones(len(four), dtype=bool)
    for k in range(1, 4):
        last = part.offsets[1:] - k
        inside[last[(last >= 0) & (last < len(four))]] = False
    return both[inside].ravel().astype(np.int64), 2 * np.maximum(length - 3, 0)


@dataclass
class LanguageModel:
    """Languages, the score table, the temperature of the probabilities, and the least to accept."""

    languages: list[str]
    table: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def logits(self, part: textarrays.TextSlice) -> np.ndarray:
        """Average score of every language for each text."""
        ids, counts = subwords(part)
        out = np.zeros((len(part), len(self.languages)))
        full = counts > 0
        if full.any():
            sums = np.add.reduceat(self.table[ids], textarrays.segment_starts(counts[full]), axis=0)
            out[full] = sums / counts[full, None]
        return out

    def probabilities(self, part: textarrays.TextSlice) -> np.ndarray:
        return _softmax(self.sharpness * self.logits(part))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 3) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate on every fifth text.

    Calibration picks the sharpness under which the held-back texts are likeliest, and the
    lowest probability above which predictions reach ``LEAST_PRECISION``.
    """
    languages = sorted(set(labels.tolist()))
    if len(languages) < 2:
        return LanguageModel(languages or ["und"], np.zeros((BUCKETS, max(1, len(languages))), np.float32))
    target = np.searchsorted(languages, labels)
    features, owner = [], []
    for part in textarrays.slices(texts):
        ids, counts = subwords(part)
        features.append(ids)
        owner.append(counts)
    counts = np.concatenate(owner)
    ids, starts = np.concatenate(features), textarrays.segment_starts(counts)
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    weights += rng.normal(0, 0.1, weights.shape).astype(np.float32)
    usable = np.flatnonzero(counts > 0)
    held, fitted = usable[usable % 5 == 0], usable[usable % 5 != 0]
    for epoch in range(EPOCHS):
        rate = 1.0 - epoch / EPOCHS
        for batch in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 32)):
            own = np.concatenate([ids[starts[i] : starts[i] + counts[i]] for i in batch])
            size = counts[batch]
            mean = np.add.reduceat(embedding[own], textarrays.segment_starts(size), axis=0) / size[:, None]
            error = _softmax(mean @ weights)
            error[np.arange(len(batch)), target[batch]] -= 1
            step = (error @ weights.T / size[:, None]).astype(np.float32)
            weights -= (rate * mean.T @ error / len(batch)).astype(np.float32)
            rows, place = np.unique(own, return_inverse=True)
            which = np.repeat(np.arange(len(batch)), size)
            change = np.stack([np.bincount(place, step[which, d], len(rows)) for d in range(DIMENSIONS)], axis=1)
            embedding[rows] -= (20 * rate * change / len(batch)).astype(np.float32)
    model = LanguageModel(languages, (embedding @ weights).astype(np.float32))
    if len(held):
        logits = np.concatenate([model.logits(part) for part in textarrays.slices(texts)])[held]
        right = np.arange(len(held)), target[held]
        choices = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
        model.sharpness = max(choices, key=lambda s: np.log(_softmax(s * logits)[right] + 1e-9).sum())
        chances = _softmax(model.sharpness * logits)
        order = np.argsort(-chances.max(axis=1))
        hits = (chances.argmax(axis=1) == target[held])[order]
        enough = np.flatnonzero(np.cumsum(hits) >= LEAST_PRECISION * np.arange(1, len(hits) + 1))
        model.least = float(chances.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def train_on(docs: DataFrame, label: str = "lang") -> LanguageModel:
    """A model from a bounded sample: about ``TRAINING_ROWS`` whole texts, ``TRAINING_BYTES`` in all at most.

    An empty table gives a model that knows no language.
    """
    return fitted(labelled_sample(docs, label, TRAINING_ROWS), TRAINING_BYTES, train)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score, accepted``.

    ``docs`` needs ``doc_id`` (a long) and ``text``; other columns are ignored. ``lang_pred`` is
    the likeliest learned language and ``score`` its probability; ``accepted`` is false where that
    is below the calibrated least. Texts that are null or have no letters are ``und`` with
    score 0 and not accepted. Repeated rows give repeated results.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for part in textarrays.slices(texts):
                chances = model.probabilities(part)
                lettered = np.array([any(map(str.isalpha, t)) for t in texts.slice(part.first, len(part)).to_pylist()])
                best = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
                score = np.where(lettered, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(part)),
                        pa.array(np.where(lettered, best, "und"), pa.string()),
                        pa.array(score),
                        pa.array(lettered & (score >= model.least)),
                    ],
                    names=["doc_id", "lang_pred", "score", "accepted"],
                )

    found = docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; every fifth document is held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    return identify_languages(docs, train_on(docs.where(fold("doc_id", 5) != 0)))
