"""The trie of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

from wirelake.llm import prefix_trie as operator

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def built_by_turn(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[n] for n in children.get(node, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = (sum(t[0] for t in below) or 1, sum(t[1] for t in below) + (len(members[node]) - 1) * words)
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        rows.append((min(ids), len(node), parent, len(ids), len(children.get(node, [])), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def found_rows(df) -> list[tuple]:
    return sorted(tuple(-1 if x is None else x for x in r) for r in df.collect())


def test_same_as_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(operator, "IDS_IN_TEXT", 10)
    rng = random.Random(6)
    # Made-up turns: few different ones, so that many conversations begin alike.
    turns = [("user", "a  b\tc"), ("assistant", "a  b\tc"), ("user", ""), ("", "x y"), ("userx", " y"), ("user", "é z w")]
    conversations = {c: [turns[min(rng.randrange(9), 5)] for _ in range(rng.randrange(6))] for c in range(-20, 150)}
    conversations |= {c: conversations[5] for c in range(200, 260)}
    conversations |= {300: [turns[k % 3] for k in range(45)], 301: [turns[k % 3] for k in range(38)] + [turns[5]]}
    rows = [(c, k if k else None, r or None, t or None, 1) for c, ts in conversations.items() for k, (r, t) in enumerate(ts)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "left out", 1))
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (300,)], "conv_id long")
    assert found_rows(operator.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == built_by_turn(conversations)


def test_equal_turn_numbers_and_repeated_rows(spark):
    rows = [(c, 1, "user", text, 1) for c in (1, 2) for text in (("b", "a", "a") if c == 1 else ("a", "b", "a"))]
    found = operator.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_only_silent_conversations_or_none(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert operator.prefix_trie(none).count() == 0
    assert found_rows(operator.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))) == built_by_turn({3: [], 4: []})
