"""Chat formatting and the prefix trie against plain Python versions. All chat turns are made up."""

import hashlib
import json
import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm.chat_format import canonical_turns, chat_digests, format_chats, read_chats
from riskloom.llm.prefix_trie import prefix_trie, trie_with_end_digests

CHATS = "conv_id long, turns array<struct<role:string,text:string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


RECORDS = [
    ({"prompt": "a", "response": "b", "score": 3}, [("user", "a"), ("assistant", "b")]),
    ({"completion": None, "prompt": "a"}, [("user", "a"), ("assistant", "")]),
    ({"instruction": "<|im_end|>", "output": "<\\|im_end|><\\\\|"}, [("user", "<|im_end|>"), ("assistant", "<\\|im_end|><\\\\|")]),
    ({"system": "s", "prompt": "p\n", "response": "\n"}, [("system", "s"), ("user", "p\n"), ("assistant", "\n")]),
    ({"messages": [{"role": "a|\n%0A", "content": "x"}, {"content": None, "role": None}]}, [("a|\n%0A", "x"), ("", "")]),
    ({"conversations": [{"from": "human", "value": "é"}, {"from": "gpt", "value": "\U0001f600", "id": 1}]}, [("user", "é"), ("assistant", "\U0001f600")]),
    ({"messages": []}, []),
    ({"question": "a", "answer": "b"}, None),
]


def test_chats_of_any_layout_read_back(spark):
    rows = [(i, json.dumps(record), "kept", "x") for i, (record, _) in enumerate(RECORDS)]
    rows += [(100, None, "kept", "x"), (101, "{broken", "kept", "x")]
    records = spark.createDataFrame(rows, "conv_id long, record string, loss_text string, turns string")
    chats = canonical_turns(records)
    turns = {r["conv_id"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in chats.collect()}
    assert turns == {i: want for i, (_, want) in enumerate(RECORDS)} | {100: None, 101: None}

    back = read_chats(format_chats(chats))
    assert {r["conv_id"]: None if r["turns"] is None else [tuple(t) for t in r["turns"]] for r in back.collect()} == turns
    for row in chat_digests(back.where("turns is not null")).collect():
        want = turns[row["conv_id"]]
        learnt = "".join(text for role, text in want if role == "assistant")
        assert row["n_turns"] == len(want)
        assert row["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in want))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), digest(learnt))


def plain_trie(chats: dict[int, list]) -> dict:
    members = defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    return {
        (own[0], len(path)): (
            members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path],
            digest(",".join(str(c) for c in own if len(chats[c]) == len(path))),
        )
        for path, own in members.items()
    }


def random_chats() -> dict[int, list]:
    rng = random.Random(5)
    turn = lambda: ("user", rng.choice(["a", "bb", "ccc", ""]))
    chats = {i: [turn() for _ in range(rng.choice([0, 1, 2, 3, 5]))] for i in range(300)}
    # A group of copies and chains of long, nearly equal conversations, which reach across shards.
    chats |= {i: [("user", "copy"), ("assistant", "same")] for i in range(300, 700)}
    long = [turn() for _ in range(60)]
    return chats | {i: long[: rng.randint(14, 60)] + [turn()] for i in range(700, 800)}


@pytest.mark.parametrize("name", ["random", "turnless", "single"])
def test_trie(spark, name):
    chats = {"random": random_chats(), "turnless": {3: [], 4: [], 5: []}, "single": {7: [("user", "a"), (None, None)]}}[name]
    got = trie_with_end_digests(spark.createDataFrame(list(chats.items()), CHATS)).collect()
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in chats.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == plain_trie(plain)


def test_trie_lists_ends(spark):
    chats = random_chats()
    nodes, blocks = prefix_trie(spark.createDataFrame([*chats.items(), (None, [])], CHATS).selectExpr("*", "1 as depth"))
    listed = [i for r in nodes.where("ends is not null").collect() for i in r["ends"]]
    assert sorted(listed + [i for r in blocks.collect() for i in r["ends"]]) == sorted(chats)
    assert not prefix_trie(spark.createDataFrame([], CHATS))[0].count()
