"""The conversation trie against building all beginnings. All turns here are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cartlens.llm import conversation_trie, running

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows: list[tuple], turnless: list[int]) -> list[tuple]:
    convs = defaultdict(list, {c: [] for c in turnless})
    for c, turn, role, text, _ in rows:
        if c is not None:
            convs[c].append((turn is not None, turn, role or "", text or ""))
    convs = {c: tuple((r, t) for *_, r, t in sorted(turns)) for c, turns in convs.items()}
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
            sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    out = []
    for conv in range(-3, 120):
        # A third of the conversations are equal, others begin alike.
        turns = [("user", "same é"), ("assistant", "\U0001f600")] if conv % 3 == 0 else [(rng.choice(["user", None]), rng.choice(["a", "bc", "", None])) for _ in range(rng.randint(1, 6))]
        out += [(conv, place or None, *turn, "x") for place, turn in enumerate(turns)]
    out += [(500, place, "user", "long", "x") for place in range(300)] + [(501, place, "user", "long", "x") for place in range(200)]
    return out + [(7, 1, "user", "repeated", "x")] * 3 + [(None, 1, "user", "lost", "x")]


@pytest.mark.parametrize("limit, part", [(10**6, 10**4), (60, 40)])
def test_trie_equals_brute_force(spark, rows, monkeypatch, limit, part):
    monkeypatch.setattr(conversation_trie, "TASK_TURNS", limit)
    monkeypatch.setattr(conversation_trie, "PART_TURNS", part)
    monkeypatch.setattr(conversation_trie, "IDS_A_PIECE", part)
    turnless = spark.createDataFrame([(900,), (901,)], "conv_id long")
    found = conversation_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), turnless)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, [900, 901])


def test_tables_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(empty).count() == 0
    alone = conversation_trie.conversation_trie(empty, spark.createDataFrame([(4,)], "conv_id long"))
    assert list(map(tuple, alone.collect())) == brute_force([], [4])


def test_components_of_any_shape_add_up():
    rng = random.Random(2)
    shapes = {"path": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(i), "pairs": lambda i: i - 1 if i % 2 else -1}
    for parent_of in shapes.values():
        parent = [-1] + [parent_of(i) for i in range(1, 400)]
        values = np.array([[i % 7, 1] for i in range(400)])
        totals, weight = values.copy(), [1] * 400
        for i in reversed(range(400)):
            if parent[i] >= 0:
                totals[parent[i]] += totals[i]
                weight[parent[i]] += weight[i]
        assert (conversation_trie.split_within_task(parent, weight, values) == totals).all()


def test_turns_of_one_long_conversation_are_numbered_in_parts(spark):
    rows = [(1, i // 3, "user", f"{i % 3:03}", "x") for i in range(3000)]
    random.Random(3).shuffle(rows)
    found = running.numbered_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.place, r.text) for r in found} == {(i + 1, f"{i % 3:03}") for i in range(3000)}
