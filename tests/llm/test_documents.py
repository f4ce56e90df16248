"""Per-document operators against plain versions, on odd rows and on small corpora."""

import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import toxicity
from riskloom.llm.decontamination import find_contamination, without_contamination
from riskloom.llm.mixing import mix, mixture
from riskloom.llm.near_duplicates import near_duplicates, without_near_duplicates
from riskloom.llm.personal_data import find_formats, find_personal_data, followed_patterns, passes_luhn
from riskloom.llm.quality import apply_quality_rules
from riskloom.llm.secrets import scan_secrets
from riskloom.llm.tables import row_key
from riskloom.llm.trigrams import trigram_query, trigrams_of

from .conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_secrets(documents):
    # Made-up secrets that follow the public formats.
    text = "é Token = 'abcdef123' AKIA" + "A1" * 8 + " password: short " + "0f" * 12 + " ghp_" + "a1B2" * 9
    row = scan_secrets(documents([(1, text, "a")])).first()
    found = [s.split(":") for s in row["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in found] == [
        ("assign", "Token = 'abcdef123"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12), ("github", "ghp_" + "a1B2" * 9),
    ]
    base = ",".join(":".join(s) for s in found[:3])
    assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()


@pytest.mark.parametrize("pattern", ["abc(def|xyz)?gh", "(cat|dog)s+nap", "[ab]cde{2}f", "x?yz+w", "[0-9]+"])
def test_trigram_queries_admit_every_match(pattern):
    compiled = re.compile(pattern)
    samples = ["abcdefgh", "abcgh", "catsssnap", "dogsnap", "acdeef", "bcdeef", "xyzzw", "yzw", "123"]

    def admits(query, text):
        if query is None or isinstance(query, str):
            return query is None or query in text
        return (all if query[0] == "and" else any)(admits(q, text) for q in query[1:])

    query = trigram_query(compiled)
    assert all(admits(query, s) for s in samples if compiled.search(s))
    assert bool(trigrams_of(query)) == (pattern != "[0-9]+" and pattern != "x?yz+w")


def test_personal_data_and_contexts(documents):
    # Made-up contacts; 4111 1111 1111 1111 is a public test number.
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    rows = [(i, f"word{i} please call us +1 555 010 {1000 + i} today", "a") for i in range(20)]
    rows.append((99, "mail a.b@c.example or 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111; call us 555-010-7777 today", "a"))
    found = {r["doc_id"]: r for r in find_personal_data(documents(rows)).collect()}
    last = found[99]
    assert (last["n_email"], last["n_ip"], last["n_card"], last["n_phone"]) == (1, 1, 1, 0)
    kind, start, end = last["spans"].split(",")[-1].split(":")
    assert (kind, rows[-1][1][int(start) : int(end)]) == ("context", "555-010-7777")
    assert found[3]["n_phone"] == 1


#: The fixed formats as plain expressions, to compare with the ones that read long runs in linear time.
PLAIN_FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts_as(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def test_formats_agree_with_plain_expressions():
    rng = random.Random(4)
    for characters in ("a1.@_ ", "12. ", "0123456789 -", "+1 ()-.a", "a@.é-"):
        for _ in range(3000):
            text = "".join(rng.choices(characters, k=rng.randint(0, 40)))
            want = [(k, m.start(), m.end()) for k, p in PLAIN_FORMATS.items() for m in re.finditer(p, text) if counts_as(k, m[0])]
            assert find_formats(text) == want, text


def test_formats_read_long_runs_in_linear_time():
    start = time.process_time()
    for text in ("1" * 1_000_000, "a" * 1_000_000, "a@" * 300_000, "1.1" * 300_000, "a" * 1_000_000 + "@b", "+1 (" * 200_000):
        find_formats(text)
    assert time.process_time() - start < 30


def test_common_contexts_are_not_followed(documents):
    # Made-up numbers: "of ... the" surrounds a few of them, and very many other words.
    rows = [(i, f"é{i} because of +1 555 010 {1000 + i} the end", "a") for i in range(10)]
    rows += [(100 + i, f"é{i} because of w{i}x the end", "a") for i in range(200)]
    assert followed_patterns(documents(rows)).count() == 0
    assert followed_patterns(documents(rows[:30])).count() > 0


def test_trusted_contexts_point_out_identifiers_of_any_form(documents):
    # Made-up contacts and codes.
    rows = [(i, f"é{i} please call us +1 555 010 {1000 + i} today", "a") for i in range(40)]
    unseen = ["(030) 123 4567", "743 555 3824", "K7-X9Q2", "jo_account"]
    rows += [(100 + i, f"é call us {x} today", "a") for i, x in enumerate(unseen)] + [(200, "we saw 743 555 3824 birds", "a")]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(rows)).collect()}
    assert [found[100 + i] for i in range(4)] == [f"context:10:{10 + len(x)}" for x in unseen] and found[200] == ""


def test_quality_discounts_lines_that_a_host_repeats(documents):
    rng = random.Random(2)
    shared = sentence(rng, 60)
    rows = [(i, shared + "\n" + sentence(rng, 5), "a") for i in range(12)]
    rows += [(50, shared + "\n" + sentence(rng, 5), "b"), (51, sentence(rng, 80), "a"), (52, "few words", "a")]
    got = {r["doc_id"]: r for r in apply_quality_rules(documents(rows)).collect()}
    assert not any(got[i]["kept"] for i in range(12)) and not got[0]["base_failed"]
    assert got[50]["kept"] and got[51]["kept"] and got[52]["base_failed"]


def test_quality_cuts_out_the_lines_of_a_host(documents):
    rng = random.Random(8)
    own = [sentence(rng, 60) for _ in range(10)]
    rows = [(i, f"Visit number {i}\n\né {text}\n VISIT number 7 ", "a") for i, text in enumerate(own)]
    got = {r["doc_id"]: r for r in apply_quality_rules(documents(rows + [(99, None, "a")])).collect()}
    assert all(got[i]["text"] == f"\né {text}" and got[i]["n_common_words"] == 6 and got[i]["kept"] for i, text in enumerate(own))
    assert got[99]["text"] is None


def test_quality_measures_lines_by_share_and_counts_equal_texts_once(documents):
    rng = random.Random(9)
    copied, shared = sentence(rng, 80), sentence(rng, 60)
    rows = [(i, copied, "a") for i in range(250)] + [(300 + i, sentence(rng, 60), "a") for i in range(20)]
    rows += [(1000 + i, sentence(rng, 60) + ("\n" + shared if i < 6 else ""), "b") for i in range(100)]
    rows += [(2000 + i, sentence(rng, 10) + ("\n" + shared if i < 6 else "\n" + sentence(rng, 60)), "c") for i in range(30)]
    got = {r["doc_id"]: r for r in apply_quality_rules(documents(rows)).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == set(range(2000, 2006))


def shingle_set(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def near_copies(rng):
    """Groups of edited copies among unrelated texts."""
    rows, number = [], 0
    for _ in range(12):
        words = sentence(rng, rng.randint(40, 200)).split()
        for edits in [0, 0, 1, 1, 2, 3, 5, 8]:
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((number := number + 1, " ".join(copy), "a"))
    return rows + [(1000 + i, sentence(rng, 50), "a") for i in range(50)]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(documents, size, percent):
    rows = near_copies(random.Random(3))
    sets = {i: shingle_set(t, size) for i, t, _ in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    docs = documents(rows)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, size, percent).collect()} == group
    if size == 5:
        kept = without_near_duplicates(docs)
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_contamination(spark, documents):
    rng = random.Random(4)
    items = [(i, sentence(rng, n)) for i, n in enumerate([8, 30, 60])] + [(7, "too short"), (8, None)]
    filler = sentence(rng, 3000)
    rows = [(i, f"{filler} {items[i][1].upper()}, {filler}", "a") for i in range(3)]
    rows += [(10, filler, "a"), (11, None, "a"), (12, " ".join(items[2][1].split()[:30]), "a"), (None, items[1][1], "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(rows)
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (None, 1)}
    clean = without_contamination(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {10, 11, 12}


def test_mixture_meets_targets(documents):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randint(1, 60)), "abcd"[min(3, i % 9)]) for i in range(300)]
    found = mix(documents(rows)).collect()
    assert sorted(found) == sorted(mix(documents(rows[::-1])).collect())
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert np.isclose(sum(target.values()), sum(r["size"] for r in found))
    docs = documents(rows)
    assert mixture(docs).columns == docs.columns


def test_filters_keep_columns_of_any_name(spark, documents):
    names = ["size", "source_size", "target", "taken", "row_key", "_key", "_toxicity", "_times", "_copy"]
    docs = documents([(i, f"text number {i}", "a") for i in range(20)])
    docs = docs.select("*", *[F.col("doc_id").alias(n) for n in names])
    benchmark = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    model = toxicity.train_on(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    want = sorted(docs.collect(), key=lambda r: r["doc_id"])
    for result in (mixture(docs), without_contamination(docs, benchmark), toxicity.without_toxic(docs, model), without_near_duplicates(docs)):
        assert result.columns == docs.columns and sorted(result.collect(), key=lambda r: r["doc_id"]) == want


def word_edits(a, b):
    """Edit distance in words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
