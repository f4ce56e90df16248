"""Boolean trigram queries from regular expressions, answered by an inverted index.

A regular expression often cannot match unless certain three-letter sequences occur.
``trigram_query`` derives that condition as a tree of ANDs and ORs, and an
``Index`` answers it for many texts at once from postings, so the expression itself
only runs over texts that can match. Case is ignored throughout: the index holds
texts with A to Z lowered, and a condition may admit more texts than match, never fewer.
"""

from __future__ import annotations

import re
from itertools import product
from re import _constants as ops
from re import _parser as parser

import numpy as np

from riskloom.llm.textarrays import TextSlice

#: A query: a trigram, ("and", ...), ("or", ...), or None for "every text".
Query = str | tuple | None

MOST_STRINGS = 64


def _all_of(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return parts[0] if len(parts) == 1 else ("and", *parts) if parts else None


def _any_of(parts: list[Query]) -> Query:
    if not parts or any(p is None for p in parts):
        return None
    parts = list(dict.fromkeys(parts))
    return parts[0] if len(parts) == 1 else ("or", *parts)


def _containing(strings: set[str]) -> Query:
    """The condition that a text contains one of the strings."""
    return _any_of([_all_of([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _characters(items: list) -> set[str] | None:
    """The characters of a small class."""
    found: set[str] = set()
    for op, value in items:
        if op is ops.LITERAL:
            found.add(chr(value).lower())
        elif op is ops.RANGE and value[1] - value[0] < 4:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found if len(found) <= 4 else None


def _read(sequence) -> tuple[set[str] | None, Query]:
    """What a sequence matches: all its strings if they are few, else a condition on texts that match."""
    strings: set[str] | None = {""}
    needed: list[Query] = []
    exact = True
    for op, value in sequence:
        own, query = _read_one(op, value)
        if own is not None and len(own) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, own)}
            continue
        needed.append(_containing(strings))
        exact = False
        needed.append(query)
        strings = own if own is not None else {""}
    return (strings, None) if exact else (None, _all_of([*needed, _containing(strings)]))


def _read_one(op, value) -> tuple[set[str] | None, Query]:
    if op is ops.LITERAL:
        return {chr(value).lower()}, None
    if op is ops.IN:
        return _characters(value), None
    if op is ops.SUBPATTERN:
        return _read(value[3])
    if op is ops.BRANCH:
        read = [_read(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in read):
            together = set().union(*(strings for strings, _ in read))
            if len(together) <= MOST_STRINGS:
                return together, None
        return None, _any_of([q if s is None else _containing(s) for s, q in read])
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = _read(inner)
        if least == 0:
            return (strings | {""}, None) if most == 1 and strings is not None else (None, None)
        if strings is not None and least == most and len(strings) ** least <= MOST_STRINGS:
            return {"".join(p) for p in product(strings, repeat=least)}, None
        return None, _containing(strings) if strings is not None else query
    if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}, None
    return None, None


def trigram_query(pattern: re.Pattern) -> Query:
    """The trigrams every text that ``pattern`` matches must hold; None if there are none."""
    strings, query = _read(parser.parse(pattern.pattern, pattern.flags))
    return query if strings is None else _containing(strings)


def trigrams_of(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*(trigrams_of(q) for q in query[1:]))


class Trigrams:
    """The trigrams to index: those that the queries ask about."""

    def __init__(self, queries: list[Query]):
        self.known = sorted(set().union(*(trigrams_of(q) for q in queries), set()))
        self.known = [t for t in self.known if t.isascii()]
        self.number = np.zeros(1 << 24, dtype=np.uint16)
        for i, t in enumerate(self.known):
            a, b, c = t.encode()
            self.number[a << 16 | b << 8 | c] = i + 1

    def index(self, part: TextSlice) -> "Index":
        data = part.lowered().data.astype(np.int32)
        postings = np.zeros((len(self.known) + 1, len(part)), dtype=bool)
        if len(data) >= 3:
            number = self.number[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
            at = np.flatnonzero(number)
            postings[number[at], part.text_of(at)] = True
        return Index(dict(zip(self.known, postings[1:])), len(part))


class Index:
    """Postings of one slice of texts: for each trigram, which texts hold it."""

    def __init__(self, postings: dict[str, np.ndarray], size: int):
        self.postings, self.size = postings, size

    def texts(self, query: Query) -> np.ndarray:
        """Which texts satisfy the query, as a boolean array."""
        if query is None:
            return np.ones(self.size, dtype=bool)
        if isinstance(query, str):
            return self.postings.get(query, np.ones(self.size, dtype=bool))
        parts = [self.texts(q) for q in query[1:]]
        return np.logical_and.reduce(parts) if query[0] == "and" else np.logical_or.reduce(parts)
