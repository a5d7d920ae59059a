"""The trie of conversation prefixes against a version that keeps every prefix in a dictionary."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from driftwood.llm.balanced_parentheses import build_trie, find_close, range_minimum
from driftwood.llm.prefix_trie import gather_messages, prefix_nodes

SCHEMA = "conv_id bigint, messages array<struct<role:string,text:string>>, depth int"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(own), len(prefix), parent, len(own), children, len(leaves), saved, digest))
    return rows


@pytest.mark.parametrize("block_turns", [10**6, 60, 7])
def test_prefixes_equal_brute_force(spark, block_turns):
    # Made-up turns of one to three words.
    rnd = random.Random(block_turns)
    turns = [("user", "a b"), ("user", "a"), ("assistant", "a b"), ("", ""), ("user", "b c d")]
    conversations = {c: rnd.choices(turns, [5, 1, 1, 1, 1], k=rnd.randint(0, 5)) for c in range(-20, 150)}
    conversations |= {c: [turns[0], turns[1]] for c in range(1000, 1120)}  # many copies
    conversations[2000] = rnd.choices(turns, k=60)
    rows = [(c, t, 1) for c, t in conversations.items()]
    rnd.shuffle(rows)
    found = prefix_nodes(spark.createDataFrame([*rows, (None, [turns[0]], 1)], SCHEMA), block_turns).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_nodes(conversations)


def test_missing_messages(spark):
    rows = [(5, None, 0), (3, [], 0), (4, [(None, None)], 0), (6, [("", "")], 0)]
    found = {tuple(r)[:7] for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(3, 0, None, 4, 1, 1, 0), (4, 1, 3, 2, 0, 1, 0)}
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", "z"), (1, 0, "user", None), (1, 0, "bot", "y"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    (row,) = gather_messages(turns).collect()
    assert [tuple(m) for m in row.messages] == [("", "a"), ("bot", "y"), ("user", ""), ("user", "z"), ("user", "c")]


def test_closing_parentheses():
    rnd = np.random.default_rng(5)
    lengths = np.sort(rnd.integers(0, 900, 40))
    trie = build_trie(lengths, np.zeros((lengths.sum(), 2), np.uint64))
    assert trie.stop.tolist() == [lengths[-1] + 1] * (lengths[-1] + 1)
    signs, depth = [], 0
    while depth or len(signs) < 5000:
        up = depth == 0 or (len(signs) < 5000 and rnd.random() < 0.5)
        signs.append(1 if up else -1)
        depth += signs[-1]
    stack, closing = [], {}
    for i, s in enumerate(signs):
        if s > 0:
            stack.append(i)
        else:
            closing[stack.pop()] = i
    opening = np.flatnonzero(np.array(signs) > 0)
    assert find_close(np.cumsum(signs), opening).tolist() == [closing[i] for i in opening.tolist()]
    values = rnd.integers(0, 1000, 300)
    start = rnd.integers(0, 299, 500)
    stop = start + 1 + rnd.integers(0, 300 - start)
    assert range_minimum(values, start, stop).tolist() == [values[a:b].min() for a, b in zip(start, stop)]
