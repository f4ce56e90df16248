"""Toxicity: a small convolutional text classifier, trained on all labelled texts and run with numpy.

A word's embedding is the mean of the embeddings of its hashed form and of its first
four to six bytes, so unseen endings still land near known words. Filters of one, two and
three words run over the text, each filter's highest response anywhere in the text is
kept, and a logistic layer scores those. The score is then shifted so that one threshold
suits every language; the language comes from the text alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.llm import language_id, textarrays
from riskloom.llm.samples import averaged, fold
from riskloom.llm.tables import plainly_named, read_corpus_table, sized, stored

BUCKETS = 1 << 17
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIXES = (4, 5, 6)
#: Text that one task learns from.
TASK_BYTES = 32_000_000
#: Times that the tasks' models are averaged, and how often each task goes through its texts before.
ROUNDS = 4
PASSES = 2
THRESHOLD = 0.3
#: Thresholds are found among log-odds rounded to this.
STEP = 0.01
LEAST_PER_LANGUAGE = 100


def word_features(part: textarrays.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every word (one row per word) and the number of words of each text."""
    part = part.lowered()
    start, end = part.words()
    sums = part.hash_sums()
    columns = [part.span_hashes(sums, start, np.minimum(start + size, end)) + np.uint64(size) for size in PREFIXES]
    columns.append(part.span_hashes(sums, start, end))
    features = np.stack([(c >> np.uint64(47)).astype(np.int32) for c in columns], axis=1)
    return features, np.bincount(part.text_of(start), minlength=len(part))


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class ToxicityModel:
    """Embeddings, convolution filters, logistic layer, and the threshold of each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    languages: language_id.LanguageModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; filters do not reach into the next text."""
        words = self.embedding[features[:, 0]]
        for k in range(1, features.shape[1]):
            words = words + self.embedding[features[:, k]]
        words /= features.shape[1]
        out = np.empty((len(words), FILTERS * len(WIDTHS)), dtype=np.float32)
        for i, width in enumerate(WIDTHS):
            own = words @ self.filters[i][0]
            for k in range(1, width):
                inside = (text[k:] == text[:-k])[:, None]
                own[:-k] += (words[k:] @ self.filters[i][k]) * inside
            out[:, i * FILTERS : (i + 1) * FILTERS] = own
        return out

    def logits(self, part: textarrays.TextSlice) -> np.ndarray:
        """Uncalibrated log-odds of each text; a text without words has only the bias."""
        features, counts = word_features(part)
        out = np.full(len(part), self.bias)
        full = counts > 0
        if full.any():
            found = self.responses(features, np.repeat(np.arange(len(part)), counts))
            pooled = np.maximum.reduceat(found, textarrays.segment_starts(counts[full]), axis=0)
            out[full] += np.maximum(pooled, 0) @ self.weights
        return out

    def spoken(self, part: textarrays.TextSlice) -> list[str]:
        """The likeliest language of each text."""
        if self.languages is None:
            return [""] * len(part)
        return [self.languages.languages[i] for i in self.languages.logits(part).argmax(axis=1)]

    def scores(self, part: textarrays.TextSlice) -> np.ndarray:
        """Calibrated scores: at least ``THRESHOLD`` exactly where a language's own threshold is reached."""
        logits = self.logits(part)
        limit = np.full(len(part), self.thresholds.get("", 0.0))
        if self.languages is not None:
            limit = np.array([self.thresholds.get(x, limit[0]) for x in self.spoken(part)])
        return _logistic(logits - limit + np.log(THRESHOLD / (1 - THRESHOLD)))


def untrained(seed: int) -> ToxicityModel:
    """Random embeddings and filters to start from."""
    rng = np.random.default_rng(seed)
    return ToxicityModel(
        rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
        rng.normal(0.3, 0.1, FILTERS * len(WIDTHS)).astype(np.float32),
    )


@dataclass
class Training:
    """A model in training, with the sums of squared gradients that set the size of its steps."""

    model: ToxicityModel
    squares: list[np.ndarray]

    @classmethod
    def of(cls, model: ToxicityModel) -> Training:
        shapes = [(BUCKETS, 1), *[f.shape for f in model.filters], model.weights.shape]
        return cls(model, [np.full(shape, 1e-6, np.float32) for shape in shapes])

    def _arrays(self) -> list[np.ndarray]:
        return [self.model.embedding, *self.model.filters, self.model.weights, *self.squares]

    def numbers(self) -> np.ndarray:
        """All of it as one array."""
        return np.concatenate([*[a.ravel() for a in self._arrays()], [self.model.bias]], dtype=np.float32)

    def moved_to(self, numbers: np.ndarray) -> Training:
        """This training, continued from what :meth:`numbers` gave."""
        first = 0
        for array in self._arrays():
            array[:] = numbers[first : first + array.size].reshape(array.shape)
            first += array.size
        self.model.bias = float(numbers[-1])
        return self


def _fit(state: Training, texts: list[np.ndarray], target: np.ndarray, rates: tuple[float, ...], rng) -> None:
    """Adagrad over small batches, once per rate; the gradient of a maximum flows to the word where it was reached."""
    model = state.model

    def step(array: np.ndarray, square: np.ndarray, gradient: np.ndarray, rate: float, rows=slice(None)) -> None:
        size = gradient * gradient
        square[rows] += size.mean(axis=1, keepdims=True) if array is model.embedding else size
        array[rows] -= rate * gradient / np.sqrt(square[rows])

    for rate in rates:
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            counts = np.array([len(texts[i]) for i in batch])
            features = np.concatenate([texts[i] for i in batch])
            starts = textarrays.segment_starts(counts)
            text = np.repeat(np.arange(len(batch)), counts)
            found = model.responses(features, text)
            at = np.stack([found[s : s + n].argmax(axis=0) + s for s, n in zip(starts, counts)])
            pooled = np.maximum(np.take_along_axis(found, at, axis=0), 0)
            error = (_logistic(pooled @ model.weights + model.bias) - target[batch]) / len(batch)
            back = error[:, None] * model.weights * (pooled > 0)
            rows, gradients = [], []
            for i, width in enumerate(WIDTHS):
                columns = slice(i * FILTERS, (i + 1) * FILTERS)
                place, flow = at[:, columns].ravel(), back[:, columns].ravel()
                which = np.tile(np.arange(FILTERS), len(batch))
                change = np.zeros_like(model.filters[i])
                for k in range(width):
                    there = np.minimum(place + k, len(text) - 1)
                    inside = (text[there] == text[place]) & (place + k < len(text))
                    own, weight = features[there[inside]], flow[inside][:, None]
                    words = model.embedding[own].mean(axis=1)
                    for f in range(FILTERS):
                        chosen = which[inside] == f
                        change[k][:, f] = (weight[chosen] * words[chosen]).sum(axis=0)
                    rows.append(own.ravel())
                    share = weight * model.filters[i][k].T[which[inside]] / own.shape[1]
                    gradients.append(np.repeat(share, own.shape[1], axis=0))
                step(model.filters[i], state.squares[1 + i], change, rate)
            step(model.weights, state.squares[-1], (error @ pooled).astype(np.float32), rate)
            model.bias -= rate * float(error.sum())
            ids, place = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(ids), DIMENSIONS), np.float32)
            np.add.at(total, place, np.concatenate(gradients).astype(np.float32))
            step(model.embedding, state.squares[0], total, rate, ids)


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle between the two values that it parts.

    ``logits`` are distinct and ascending; ``toxic`` and ``clean`` count the texts at each.
    """
    errors = np.concatenate(([0], np.cumsum(toxic))) + clean.sum() - np.concatenate(([0], np.cumsum(clean)))
    best = np.flatnonzero(errors == errors.min())
    cut = best[len(best) // 2]
    edges = np.concatenate(([logits[0] - 1], logits, [logits[-1] + 1]))
    return float((edges[cut] + edges[cut + 1]) / 2)


def _learned(model: ToxicityModel, data: DataFrame, seed: int) -> ToxicityModel:
    """``model`` after ``ROUNDS`` rounds over all texts of ``data`` that are not held back.

    In every round each partition trains on its own texts, from the same start, and the changes are averaged.
    """
    state = Training.of(model)
    for i in range(ROUNDS):
        passes = np.arange(i * PASSES, (i + 1) * PASSES) / (ROUNDS * PASSES)
        rates = tuple(0.1 * (1 - passes) + 0.005)
        start = state.numbers()

        def learn(batches: Iterator[pa.RecordBatch], i=i, rates=rates, start=start) -> np.ndarray:
            words, target = [], []
            for batch in batches:
                own = batch.filter(pc.invert(batch.column("held")))
                for part in textarrays.slices(own.column("text")):
                    features, counts = word_features(part)
                    found = np.split(features, np.cumsum(counts)[:-1])
                    words += [w for w in found if len(w)]
                    labels = own.column("toxic").slice(part.first, len(part)).to_numpy()
                    target.append(labels[counts > 0])
            local = Training.of(untrained(seed)).moved_to(start)
            if words:
                _fit(local, words, np.concatenate(target).astype(np.float32), rates, np.random.default_rng((seed, i)))
            return local.numbers()

        state.moved_to(averaged(data, start, learn))
    return model


def _thresholds(model: ToxicityModel, data: DataFrame) -> dict[str, float]:
    """The best threshold of all held-back texts, and of each language with ``LEAST_PER_LANGUAGE`` of them.

    Texts are counted by language and log-odds, in steps of ``STEP``, so only counts reach the driver.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textarrays.slices(batch.column("text")):
                _, counts = word_features(part)
                at = np.rint(np.clip(model.logits(part), -40, 40) / STEP).astype(np.int32)
                columns = [pa.array(model.spoken(part)), pa.array(at), batch.column("toxic").slice(part.first, len(part))]
                yield pa.RecordBatch.from_arrays(columns, names=["language", "at", "toxic"]).filter(pa.array(counts > 0))

    found = data.where("held").select("text", "toxic").mapInArrow(place, "language string, at int, toxic int")
    rows = found.groupBy("language", "at").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    languages = {"": rows}
    for row in rows:
        if row["language"]:
            languages.setdefault(row["language"], []).append(row)
    thresholds = {}
    for name, own in languages.items():
        at, place_of = np.unique([r["at"] for r in own], return_inverse=True)
        toxic = np.bincount(place_of, [r["toxic"] for r in own], len(at))
        clean = np.bincount(place_of, [r["n"] for r in own], len(at)) - toxic
        if len(at) and (not name or toxic.sum() + clean.sum() >= LEAST_PER_LANGUAGE and toxic.any() and clean.any()):
            thresholds[name] = _best_threshold(at * STEP, toxic, clean)
    return thresholds


def train_on(docs: DataFrame, labels: DataFrame, seed: int = 9) -> ToxicityModel:
    """A model from all labelled documents with a text.

    Four fifths of them train the network and the rest set the thresholds; of fewer than 50, all do both.
    Texts are whole. Empty tables give a model that calls nothing toxic.
    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1); ``lang`` of ``docs`` only teaches the
    language model that picks thresholds.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marks = sized(stored(marks, "toxic-labels"))
    docs = docs.where("text is not null")
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(marks, "doc_id")
    found = sizes.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    model = untrained(seed)
    if len(found) < 2:
        model.weights[:] = 0
        model.thresholds = {"": -1.0 if any(r["toxic"] for r in found) else 1.0}
        return model
    model.languages = language_id.train_on(docs.select("doc_id", "text", "lang"))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    few = sum(r["n"] for r in found) < 50
    known = docs.select("doc_id", "text").join(marks, "doc_id").select("text", "toxic", order.alias("order"))
    if few:
        known = known.withColumn("held", F.explode(F.array(F.lit(False), F.lit(True))))
    else:
        known = known.withColumn("held", F.pmod("order", F.lit(5)) == 0)
    tasks = math.ceil(sum(r["size"] for r in found) / TASK_BYTES) or 1
    data = known.repartition(tasks).sortWithinPartitions("order", "text").persist(StorageLevel.DISK_ONLY)
    try:
        _learned(model, data, seed)
        model.thresholds = _thresholds(model, data)
    finally:
        data.unpersist()
    if not model.thresholds:
        model.weights[:], model.bias, model.thresholds = 0, 0.0, {"": 1.0}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``_toxicity``, a score from 0 to 1, to every document; the whole text counts.

    ``docs`` needs ``text``; all its columns are kept. Null and empty texts get the score that the
    model gives to a text without words.
    """
    schema = StructType([*docs.schema.fields, StructField("_toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textarrays.slices(batch.column("text")):
                own = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(model.scores(part))], names=schema.names)

    return docs.mapInArrow(score, schema)


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; every fourth document is held out of training.

    Returns ``doc_id, held_out, score, predicted``, one row per row of the documents table.
    """
    docs = read_corpus_table(spark, folder, "documents")
    model = train_on(docs.where(fold("doc_id", 4) != 2), read_corpus_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents scored below the threshold, with the columns of ``docs``, whatever their names."""
    scored = score_toxicity(plainly_named(docs, "text"), model)
    return scored.where(F.col("_toxicity") < THRESHOLD).drop("_toxicity").toDF(*docs.columns)
