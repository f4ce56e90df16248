"""Token files as an exact round trip; classifiers by held-out accuracy on made-up languages."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import language_id, toxicity
from riskloom.llm.samples import fitted, labelled_sample
from riskloom.llm.textarrays import slices
from riskloom.llm.token_files import read_token_files, write_token_files
from riskloom.sources.store import new_folder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, documents, odd_rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = odd_rows + [(20, "It's <|endoftext|> ÀÉ, ß ½ naïve x\x1fy", "a")]
    folder = new_folder(spark, "token-test")
    write_token_files(documents(rows), folder, path)
    encode = Tokenizer.from_file(path).encode
    want = sorted([(i or -1, encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows])
    got = read_token_files(spark, folder).collect()
    assert sorted((r["doc_id"] or -1, r["ids"]) for r in got) == want
    start = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == start and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]
    assert [r["doc_id"] for r in read_token_files(spark, folder, doc_ids=[7]).collect()] == [7]
    empty = new_folder(spark, "token-test")
    write_token_files(documents([]), empty, path)
    assert read_token_files(spark, empty).collect() == []


#: Two made-up languages by the letters of their words, and a made-up insult in each.
LETTERS = {"aa": "abcdefg", "bb": "mnopqrs"}
INSULTS = {"aa": "gaffe", "bb": "snorm"}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(7), []
    for i in range(900):
        lang, toxic = rng.choice(["aa", "bb"]), i % 3 == 0
        words = ["".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(rng.randint(5, 80))]
        if toxic:
            words[rng.randrange(len(words))] = INSULTS[lang] + rng.choice(["", "a", "op", "."])
        rows.append((i, " ".join(words), lang, int(toxic)))
    rows += [(None, "1234 !?", None, None), (5002, "½ ② 7", None, None), (5000, None, "aa", 0), (5001, "", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_language_identification(corpus):
    model = language_id.train_on(corpus.where("doc_id % 4 <> 0"))
    got = {r["doc_id"]: r for r in language_id.identify_languages(corpus, model).collect()}
    held = [r for r in corpus.where("doc_id % 4 = 0 and doc_id < 900").collect()]
    assert np.mean([got[r["doc_id"]]["lang_pred"] == r["lang"] for r in held]) > 0.97
    assert all(got[i]["lang_pred"] == "und" for i in (None, 5000, 5001, 5002))


def test_toxicity(corpus):
    model = toxicity.train_on(corpus.where("doc_id % 4 <> 0"), corpus.select("doc_id", "toxic"))
    kept = toxicity.without_toxic(corpus, model)
    assert kept.columns == corpus.columns
    left = {r["doc_id"] for r in kept.collect()}
    held = corpus.where("doc_id % 4 = 0 and doc_id < 900").collect()
    assert np.mean([(r["doc_id"] not in left) == bool(r["toxic"]) for r in held]) > 0.95


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made-up insults that only a few of many thousand labelled texts hold are known afterwards."""
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=7))
    insults, calm = [word("abcdefg") for _ in range(2_000)], [word("mnopqrs") for _ in range(500)]
    texts = [(" ".join([*rng.choices(calm, k=4), *own]), len(own)) for insult in insults for own in ([insult], []) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, "aa", n) for i, (t, n) in enumerate(texts)], "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_on(docs, docs.select("doc_id", "toxic"))
    used = np.abs(model.embedding - toxicity.untrained(9).embedding).max(axis=1) > 0
    (part,) = slices(pa.array(insults))
    features, _ = toxicity.word_features(part)
    assert used[features[:, -1]].mean() > 0.99


def test_training_keeps_texts_whole(spark):
    rows = [(i, "x" * (1000 if i == 3 else 10), i % 2) for i in range(10)]
    sample = labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, label int"), "label", 100)
    lengths = fitted(sample, 500, lambda texts, labels: (sorted(map(len, texts.to_pylist())), labels.sum()))
    assert lengths == ([10] * 9, 4)
    assert fitted(sample, 25, lambda texts, labels: len(texts)) == 2
    assert fitted(sample.limit(0), 25, lambda texts, labels: len(texts)) == 0


def test_models_of_empty_tables(corpus):
    nothing = corpus.limit(0)
    model = toxicity.train_on(nothing, nothing.select("doc_id", "toxic"))
    assert toxicity.without_toxic(nothing, model).collect() == []
    assert toxicity.without_toxic(corpus, model).count() == corpus.count()
    known = language_id.train_on(nothing)
    assert {r["lang_pred"] for r in language_id.identify_languages(corpus, known).collect()} == {"und"}
    assert language_id.identify_languages(nothing, known).collect() == []
