"""The trie of conversation beginnings against nested loops, on made-up turns."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from orderflow.llm import prefix_trie

TURNS = "conv_id long, position int, role string, text string, conv string"


def trie_by_loops(convs):
    members, ends, longer = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                longer[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows = Counter()
    for top, shared in members.items():
        below = [b for b in members if b[: len(top)] == top]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        listed = hashlib.sha256(",".join(map(str, sorted(ends[top]))).encode()).hexdigest()
        parent = min(members[top[:-1]]) if top else None
        rows[(min(shared), len(top), parent, len(shared), len(longer[top]), sum(not longer[b] for b in below), saved, listed)] += 1
    return rows


def found(spark, rows):
    return Counter(map(tuple, prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()))


@pytest.mark.parametrize("block", [1, 7, 60, prefix_trie.BLOCK_TURNS])
def test_trie_matches_nested_loops(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    rng = random.Random(block)
    convs = {c: [(rng.choice(["user", "model"]), rng.choice(["hi", "é", "", "hi there"])) for _ in range(rng.randrange(6))] for c in range(150)}
    convs |= {c: [("user", "the same"), ("model", "answer")] for c in range(200, 260)}
    rows = [(c, None, None, None, "x") for c in convs]
    # An empty role or text and a missing one are the same turn.
    rows += [(c, k, r, t or rng.choice(["", None]), "y") for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    assert found(spark, rows) == trie_by_loops(convs)


def test_long_conversations_and_missing_ids(spark):
    long = [("user", f"turn {k}") for k in range(3000)]
    rows = [(c, k, *turn, None) for c in (4, 9) for k, turn in enumerate(long[: 3000 - c])] + [(None, 1, "user", "no id", None)]
    got = found(spark, rows)
    assert sum(got.values()) == 2997 and {(r[0], r[3]) for r in got} == {(4, 2), (4, 1)}


def test_no_conversations(spark):
    assert found(spark, []) == Counter()
