"""Finding secrets in texts: keys, tokens and passwords."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import textarrays
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.trigrams import Trigrams, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and which matches count."""

    kind: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool] = lambda match: True


#: Rules in the order in which kinds are listed.
RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20),
    # Runs are taken whole, so asking for the length here finds the same ones as filtering afterwards.
    SecretRule("hex", re.compile(r"[0-9a-f]{24,}")),
    SecretRule("private_key", re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")),
    SecretRule("github", re.compile(r"gh[opsu]_[A-Za-z0-9]{36,}")),
    SecretRule("slack", re.compile(r"xox[abpr]-[A-Za-z0-9-]{10,}")),
    SecretRule("google", re.compile(r"AIza[A-Za-z0-9_-]{35}")),
    SecretRule("stripe", re.compile(r"sk_live_[A-Za-z0-9]{16,}")),
    SecretRule("jwt", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")),
)
BASE_KINDS = ("assign", "access", "hex")

Span = tuple[str, int, int]


@cache
def _prepared(rules: tuple[SecretRule, ...]) -> tuple[list, Trigrams]:
    queries = [trigram_query(rule.pattern) for rule in rules]
    return queries, Trigrams(queries)


def find_secrets(part: textarrays.TextSlice, texts: list[str], rules: tuple[SecretRule, ...] = RULES) -> list[list[Span]]:
    """The secrets of each text, as kind, start and end in characters, by start and then kind.

    A rule's expression runs over the texts that the trigram index admits; a rule whose
    expression has no trigram in every match runs over all texts.
    """
    queries, trigrams = _prepared(rules)
    index = trigrams.index(part)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, (rule, query) in enumerate(zip(rules, queries)):
        for i in np.flatnonzero(index.texts(query)).tolist():
            for match in rule.pattern.finditer(texts[i]):
                if rule.accepts(match):
                    found[i].append((match.start(), number, match.end()))
    return [[(rules[number].kind, start, end) for start, number, end in sorted(spans)] for spans in found]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("")
        for part in textarrays.slices(texts):
            spans = find_secrets(part, texts.slice(part.first, len(part)).to_pylist())
            base = [[s for s in found if s[0] in BASE_KINDS] for found in spans]
            counts = [pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64()) for kind in BASE_KINDS]
            digests = [hashlib.sha256(joined(b).encode()).hexdigest() for b in base]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(part.first, len(part)),
                    *counts,
                    pa.array(digests, pa.string()),
                    pa.array([joined(s) for s in spans], pa.string()),
                ],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets.

    ``docs`` needs ``doc_id`` (a long) and ``text``; other columns are ignored and null
    ids stay null. Null and empty texts have no secrets. ``spans`` lists every secret as
    ``kind:start:end`` (characters, end exclusive), by start and then kind; the counts and
    ``base_sha256``, the digest of their part of that list, cover the three general kinds:
    assigned values, access keys and long hexadecimal runs. Repeated rows give repeated results.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the texts of the documents table."""
    return scan_secrets(read_corpus_table(spark, folder, "documents"))
