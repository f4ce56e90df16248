"""Tokenizer alignment against a plain version that encodes every text as a whole."""

import hashlib
import os
import random
from collections import Counter

import pytest

from riskloom.llm.alignment import Aligner, _byte_letters, align_tokenizers

from .conftest import sentence


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def plain(text: str | None, aligner: Aligner) -> tuple:
    """Tokens, groups and links of one text; nothing where the bytes do not come back."""
    if not text:
        return 0, 0, 0, [], ""
    a = aligner.first.encode(f" {text}", add_special_tokens=False).ids
    b = aligner.second.encode(text)
    letters = _byte_letters()
    a_bytes = [bytes(map(letters.__getitem__, aligner.first.id_to_token(i))) for i in a]
    b_bytes = [aligner.second_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, 0, [], ""
    a_spans, b_spans = spans(a_bytes), spans(b_bytes)
    links = [(a[i], b[j]) for i, x in enumerate(a_spans) for j, y in enumerate(b_spans) if x[0] < y[1] and y[0] < x[1]]
    groups, start = [], 0
    for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
        inside = [[str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end] for ids, at in ((a, a_spans), (b, b_spans))]
        groups.append("|".join(map(",".join, inside)))
        start = end
    return len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignment(documents, files):
    rng = random.Random(3)
    texts = [
        None, "", " ", "a ", "  two  spaces  ", "\n line\n\n  breaks \t\r\n x", "  odd  space \x1c y", "▁ lost bytes",
        "<|endoftext|> <s> </s> <0x0A>", "\U0001f600 emoji é 你好, 世界", "x" * 300, " " * 300 + "far", "the the the the the the the", "it's they'LL 12345",
    ]
    # Enough documents with one word for a plain bitmap, and one that repeats it far more often.
    texts += [f"common {sentence(rng, 3)}" for _ in range(400)] + ["common " * 300]
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    docs, pairs = align_tokenizers(documents([*rows, (None, "without an id", "b")]).selectExpr("*", "1 as block", "2 as a"), *files)

    aligner = Aligner(*files)
    want = {i: plain(text, aligner) for i, text, _ in rows} | {None: plain("without an id", aligner)}
    links = Counter(link for w in want.values() for link in w[3])
    n_docs = Counter(link for w in want.values() for link in set(w[3]))
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in pairs.collect()} == {
        link: (n_docs[link], n, n == best[link[1]]) for link, n in links.items()
    }
    assert {r["doc_id"]: tuple(r)[1:] for r in docs.collect()} == {
        i: (*w[:3], len(w[3]), sum(links[x] == best[x[1]] for x in w[3]), sum(links[x] for x in w[3]), w[4])
        for i, w in want.items()
    }


def test_no_documents(documents, files):
    docs, pairs = align_tokenizers(documents([]), *files)
    assert not docs.count() and not pairs.count()
