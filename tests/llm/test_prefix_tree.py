"""The tree of shared beginnings against one built in memory. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sitescore.llm import prefix_tree


def build(conversations: dict[int, list[tuple[str, str]]]):
    """Nodes as (conv_id, depth): (parent, n_convs, n_children, n_leaves, saved_chars, digest of ends)."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in under if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        out[ids[0], len(node)] = (members[node[:-1]][0] if node else None, len(ids), sum(len(n) == len(node) + 1 for n in under), sum(n not in inner for n in under), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def rows_of(tree, ends):
    digests = {(r.node_conv_id, r.depth): r.ends_sha256 for r in prefix_tree.end_digests(ends, most=3).collect()}
    none = hashlib.sha256(b"").hexdigest()
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, digests.get((r.conv_id, r.depth), none)) for r in tree.collect()}


@pytest.mark.parametrize("local", [50_000, 25])
def test_equals_a_tree_in_memory(spark, monkeypatch, local):
    monkeypatch.setattr(prefix_tree, "LOCAL_TURNS", local)
    monkeypatch.setattr(prefix_tree, "WINDOW_TURNS", 7)
    draw = random.Random(local)
    made = {i: [(draw.choice("ab"), "x" * draw.randint(0, 2)) for _ in range(draw.randint(1, 5))] for i in range(100)}
    made |= {i: made[3] for i in range(200, 230)}
    made[300] = [("a", str(i)) for i in range(60)]  # long, with copies that leave it at some turn
    made |= {301 + i: made[300][: 9 * i + 1] + [("b", "other")] * (i % 3) for i in range(6)}
    rows = [(c, None if i == 0 else i, None if r == "a" and c % 2 else r.replace("a", ""), t or None, "z") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "b", "x", "z")], "conv_id long, turn long, role string, text string, conv string").repartition(5)
    turns = prefix_tree.numbered_turns(table)
    expected = build({c: [(r.replace("a", ""), t) for r, t in turns_] for c, turns_ in made.items()} | {-5: []})
    everyone = spark.createDataFrame([(-5,), (4,), (None,)], "conv long")
    assert rows_of(*prefix_tree.prefix_tree(turns, everyone)) == expected


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    tree, ends = prefix_tree.prefix_tree(prefix_tree.numbered_turns(none))
    assert tree.isEmpty() and ends.isEmpty() and prefix_tree.end_digests(ends).isEmpty()


def test_repeated_turns_count_each_time(spark):
    table = spark.createDataFrame([(1, 5, "u", "a"), (1, 5, "u", "a"), (2, 1, "u", "a"), (2, 1, "u", "b")], "conv_id long, turn int, role string, text string")
    tree, _ = prefix_tree.prefix_tree(prefix_tree.numbered_turns(table))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in tree.collect())[0] == (1, 0, 2) and tree.agg({"depth": "max"}).first()[0] == 2
