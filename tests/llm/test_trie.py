"""The prefix trie against one built from Python dictionaries. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from gridcast.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def expected(rows: list[tuple], members: set[int] = frozenset()) -> set[tuple]:
    talks: dict[int, list] = {c: [] for c in members}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    totals, out = {}, set()
    for way in sorted(nodes, key=len, reverse=True):
        below = [totals[w] for w in totals if len(w) == len(way) + 1 and w[:-1] == way]
        own = (len(nodes[way]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", way[-1][1])) if way else 0
        totals[way] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(nodes[way]) if len(said[c]) == len(way))
        parent = min(nodes[way[:-1]]) if way else None
        out.add((min(nodes[way]), len(way), parent, len(nodes[way]), len(below), *totals[way], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def random_talks(seed: int, count: int, longest: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["yes", "no  way", "a b\tc"]), "extra") for c in range(count) for t in range(rng.randint(1, longest))]


def found(spark, rows, **more) -> set[tuple]:
    table = spark.createDataFrame(rows, SCHEMA)
    result = [tuple(r) for r in trie.prefix_trie(trie.placed(table), **more).collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_random_conversations(spark):
    rows = random_talks(1, 60, 9)
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first", ""), (1, 5, None, None, ""), (1, 5, None, None, ""), (1, 2, "user", "a", ""),
        (2, None, "user", "first", ""), (2, 2, "user", "a", ""), (None, 0, "user", "lost", ""), (-7, 3000, "", "", ""), (-7, -5, "u", "ser", ""), (8, 0, "us", "er", ""),
    ]
    members = spark.createDataFrame([(1,), (99,), (None,)], "conv_id long")
    assert found(spark, rows, members=members) == expected(rows, {99})


def test_one_long_conversation_and_its_copies(spark, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 7)
    monkeypatch.setattr(trie, "IDS_AT_ONCE", 3)
    talk = [("user", f"turn {i}") for i in range(70)]
    rows = [(c, i, *talk[i], "") for c in range(12) for i in range(70 if c < 10 else 33)]
    assert found(spark, rows) == expected(rows)


def test_no_conversations(spark):
    assert found(spark, []) == set()
