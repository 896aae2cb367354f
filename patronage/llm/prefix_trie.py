"""The prefix tree of conversations: which openings many conversations share, and what sharing saves.

A node is a sequence of first turns, and its members are the conversations that start with it. Conversations
are dealt to shards of bounded size. In each shard a bitmap per position and turn tells who says what
when; going down the tree, a node's members that go on with a turn are the intersection of two bitmaps.
The nodes of all shards are then merged by a fingerprint of their turns.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.staging import staged

ROOT = bytes(16)
SHARD_TURNS = 20_000

LOCAL = ("shard long, place long, span long, parent long, node binary, depth long, conv_id long, n_convs long, "
         "n_bytes long, ends array<long>")
SUMS = ("node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_bytes long")


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The tree of one shard's conversations, parents before children."""
    order = pc.sort_indices(table, [("conv_id", "ascending"), ("turn", "ascending"), ("key", "ascending")],
                            null_placement="at_start")
    table = table.take(order)
    ids, sizes = table["conv_id"].to_numpy(), table["n_bytes"].to_pylist()
    keys = table["key"].to_pylist()
    convs, starts = np.unique(ids, return_index=True)
    said: dict[tuple[int, bytes], int] = defaultdict(int)
    over: dict[int, int] = defaultdict(int)
    first_turn = []
    for number, (start, end) in enumerate(zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])):
        while start < end and keys[start] is None:
            start += 1
        first_turn.append(start)
        over[end - start] |= 1 << number
        for place in range(start, end):
            said[place - start, keys[place]] |= 1 << number

    nodes = []
    left = [((1 << len(convs)) - 1, 0, ROOT, -1, 0)]
    while left:
        members, depth, node, parent, n_bytes = left.pop()
        place = len(nodes)
        ended = members & over.get(depth, 0)
        going = members ^ ended
        ends = []
        while ended:
            ends.append(ended.bit_length() - 1)
            ended ^= 1 << ends[-1]
        nodes.append((place, parent, node, depth, (members & -members).bit_length() - 1, members.bit_count(), n_bytes,
                      convs[ends[::-1]].tolist()))
        while going:
            turn = first_turn[(going & -going).bit_length() - 1] + depth
            child = going & said[depth, keys[turn]]
            going ^= child
            left.append((child, depth + 1, md5(node + keys[turn]).digest(), place, sizes[turn]))

    places, parents, names, depths, firsts, counts, n_bytes, ends = zip(*nodes)
    spans = [1] * len(nodes)
    for place in range(len(nodes) - 1, 0, -1):
        spans[parents[place]] += spans[place]
    shard = pa.repeat(table["shard"][0], len(nodes))
    return pa.table([shard, pa.array(places), pa.array(spans), pa.array(parents), pa.array(names, pa.binary()),
                     pa.array(depths), pa.array(convs[list(firsts)]), pa.array(counts), pa.array(n_bytes),
                     pa.array(ends, pa.list_(pa.int64()))],
                    ["shard", "place", "span", "parent", "node", "depth", "conv_id", "n_convs", "n_bytes", "ends"])


def _subtree_sums(table: pa.Table) -> pa.Table:
    """One shard's share in the sums over each of its nodes' subtrees.

    A node that several shards have counts in the one with its smallest conversation.
    """
    table = table.sort_by("place")
    place, span, parent, n_convs, n_ends, n_bytes, conv_id = (
        table[c].to_numpy() for c in ("place", "span", "parent", "n_convs", "n_ends", "n_bytes", "conv_id"))
    own = table["own"].to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
        return sums[place + span] - sums[place]

    children = np.bincount(parent[1:][own[1:]], minlength=len(place))
    above = pa.array(conv_id[parent], mask=parent < 0)
    return pa.table([table["node"], table["depth"], table["conv_id"], above, table["n_convs"],
                     pa.array(children.astype(np.int64)), pa.array(below((n_convs == n_ends).astype(np.int64))),
                     pa.array(below((n_convs - 1) * n_bytes))],
                    ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of ``turns`` (conv_id, turn, role, text) and the node where each conversation ends.

    Turns are equal when role and text are, NULL counting as empty. They follow one another by ``turn``, NULL first;
    turns with one number are ordered by their content, and repeated rows are turns of their own. Rows
    without ``conv_id`` are left out. ``conversations`` (conv_id) may name conversations without turns, which
    end at the root. Without any conversation there are no nodes.

    The first table has a row per node: node (a fingerprint of its turns), depth, conv_id (its smallest member),
    parent_conv_id (that of the node above; NULL at the root), n_convs (members), n_children,
    n_leaves (childless nodes from here down) and saved_bytes (bytes of text from here down that need no second copy,
    when each node's last text is kept once). The second has conv_id and node.

    A conversation is held by one task, at some 100 bytes a turn, whatever the length of its texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), key.alias("key"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = staged(rows.where("conv_id is not null"), "turns")
    shards = rows.count() // shard_turns + 1
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    local = staged(rows.select(shard, "*").groupBy("shard").applyInArrow(_shard_nodes, LOCAL), "shard-nodes")

    same = Window.partitionBy("node")
    first = F.min(F.struct("conv_id", "shard")).over(same)
    merged = local.select(
        "shard", "place", "span", "parent", "node", "depth", "n_bytes", first.conv_id.alias("conv_id"),
        (first.shard == F.col("shard")).alias("own"), F.sum("n_convs").over(same).alias("n_convs"),
        F.sum(F.size("ends")).over(same).alias("n_ends"))
    shared = merged.groupBy("shard").applyInArrow(_subtree_sums, SUMS)
    nodes = shared.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")])
    return nodes, local.select(F.explode("ends").alias("conv_id"), "node")
