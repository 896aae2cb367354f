"""The prefix tree against one built from all prefixes, on conversations made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from patronage.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def made_up_turns() -> list[tuple]:
    """Made-up chat turns: few different texts, one very common opening, one long conversation and odd rows."""
    rnd = random.Random(9)
    rows = []
    for conv in range(300):
        for turn in range(rnd.randint(1, 6) if conv else 300):
            text = "Hello" if turn == 0 and conv % 3 else rnd.choice(["é?", "Yes", "No", "", None])
            rows.append((conv, turn if turn else None, ["user", "assistant", None][turn % 3], text, "x"))
    return rows + rows[-5:] + [(None, 1, "user", "Nobody's", "x")]


def all_prefixes(rows: list[tuple], ids: list[int]) -> tuple[list, dict]:
    said = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            said[conv].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {conv: tuple(t[1:] for t in sorted(turns)) for conv, turns in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        for depth in range(len(path)):
            children[path[:depth]].add(path[:depth + 1])
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    nodes = [(len(p), min(m), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p])
             for p, m in members.items()]
    return nodes, {conv: (len(path), min(members[path])) for conv, path in paths.items()}


@pytest.mark.parametrize("shard_turns", [40, 100_000])
def test_nodes_match_all_prefixes(spark, shard_turns):
    rows, ids = made_up_turns(), [5, 1000, 1001, 1001]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    nodes, ends = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), shard_turns)
    expected, expected_ends = all_prefixes(rows, ids)
    found = nodes.collect()
    assert sorted(map(repr, (tuple(r)[1:] for r in found))) == sorted(map(repr, expected))
    places = {r.node: (r.depth, r.conv_id) for r in found}
    assert {r.conv_id: places[r.node] for r in ends.collect()} == expected_ends
    assert ends.count() == len(expected_ends)


def test_empty_table(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
