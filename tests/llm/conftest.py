"""Small document tables that the tests build."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text, source) rows, with an extra column."""

    def build(rows):
        full = [(i, t, "en", s, None if t is None else len(t), "x") for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long, repeated and tied rows; all made up."""
    rng = random.Random(1)
    long = sentence(rng, 30_000)
    return [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, long, "a"), (5, long, "b"), (None, "one two three four five six", "b"),
        (6, "tie tie tie", "b"), (6, "tie tie tie", "b"), (7, "Ünïcode ŝtring \U0001f600 é ǅ", "c"), (8, "x", None),
    ]
