"""Groups of near-duplicate documents by a multi-index search over MinHash signatures.

A document is the set of its distinct word shingles; documents are linked when
the Jaccard similarity of their sets reaches a threshold.

1. Equal sets collapse into one node, so exact copies cost nothing further.
2. Every node gets a signature of b-bit MinHash values, cut into chunks. By the
   pigeonhole principle, two signatures that differ in fewer than
   ``CHUNKS * (ERRORS + 1)`` places agree in some chunk up to ``ERRORS`` places.
   Each chunk is therefore indexed once for every way to leave out that many places, and all
   pairs within that distance share a key. Pairs beyond it mostly do as well: at
   a similarity of 0.8, about 3 pairs in a million share none.
3. Signatures of nodes that share a key are compared, and nodes whose signatures differ in at most ``APART``
   places are joined. So texts that agree in one key by chance stay apart, however many texts there are. Nodes joined
   directly or through others form a cell. Within cells the full sets are compared
   exactly. Large cells are cut into blocks: a few pivots are compared with every block
   first, and then only what they left outside the cell's main group. So a
   group of near copies is neither compared pair by pair nor gathered in one task.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import connected_components
from patronage.llm.staging import only, split_rows, staged, text_key
from patronage.llm.words import find_words, mix, shingle_hashes, text_blocks

CHUNKS = 12
PLACES = 6
ERRORS = 1
# Places in which the signatures of linked documents may differ. At a similarity of 0.8 they differ in 14 on
# average, and in more than 32 about once in a million pairs.
APART = 32
KEY_NODES = 1000
BLOCK_SHINGLES = 1_000_000
PIVOTS = 64

_MULTIPLIERS = np.random.default_rng(4).integers(1, 2**63, CHUNKS * PLACES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For every text of a column, in order: its sorted distinct shingle hashes."""
    for first, last, data, offsets in text_blocks(column):
        hashes, bounds = shingle_hashes(find_words(data, offsets, lower=True), size)
        for i in range(last - first):
            yield np.unique(hashes[bounds[i]:bounds[i + 1]])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16-bit MinHash values of non-empty sets, one row each."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), len(_MULTIPLIERS)), dtype=np.uint16)
    for k, multiplier in enumerate(_MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(joined * multiplier, starts) >> np.uint64(16)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk, once with each of its places left out."""
    keys = []
    for chunk in range(CHUNKS):
        values = signature[:, chunk * PLACES:(chunk + 1) * PLACES].astype(np.uint64)
        for out in range(PLACES):
            key = np.full(len(values), chunk * PLACES + out + 1, dtype=np.uint64)
            for place in range(PLACES):
                if place != out:
                    key = mix(key + values[:, place])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _describe(size: int):
    """Rows (doc_id, text_key, text) to their set's size, fingerprint and signature."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, shapes, marks, waiting = [], [], [], []

            def flush() -> None:
                if waiting:
                    marks.extend(row.tobytes() for row in signatures(waiting))
                    waiting.clear()

            held = 0
            for s in shingle_sets(batch["text"], size):
                counts.append(len(s))
                if not len(s):
                    flush()
                    shapes.append(None)
                    marks.append(None)
                    continue
                shapes.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                waiting.append(s)
                held += len(s)
                if held > 300_000:
                    flush()
                    held = 0
            flush()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()),
                 pa.array(shapes, pa.binary()), pa.array(marks, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "shape", "signature"])
    return describe


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, signature) to one row per key of the node."""
    for batch in batches:
        for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
            marks = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint16)
            keys = index_keys(marks.reshape(len(part), -1))
            nodes = np.repeat(part["node"].to_numpy(zero_copy_only=False), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], names=["key", "node"])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, hub, mark, hub_mark) to the number of places in which the two signatures differ."""
    for batch in batches:
        for part in (batch.slice(i, 5000) for i in range(0, len(batch), 5000)):
            one, other = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint16).reshape(len(part), -1)
                          for c in ("mark", "hub_mark"))
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["hub"], pa.array((one != other).sum(axis=1), pa.int32())],
                names=["node", "hub", "apart"])


def close_links(nodes: np.ndarray, marks: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all ``nodes`` whose signatures differ in at most ``APART`` places."""
    group, links = np.arange(len(nodes)), []
    for i in range(len(nodes)):
        close = (marks != marks[i]).sum(axis=1) <= APART
        for g in np.unique(group[close]):
            if g != group[i]:
                links.append((int(nodes[i]), int(nodes[np.flatnonzero(close & (group == g))[0]])))
                group[group == g] = group[i]
    return links


def _close_in_key(table: pa.Table) -> pa.Table:
    """All nodes of one key (node, signature) to the links between close ones."""
    marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), -1)
    a, b = zip(*close_links(table["node"].to_numpy(), marks) or [(None, None)])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def candidate_cells(nodes: DataFrame) -> DataFrame:
    """Cells (node, cell) of nodes (node, signature) that may be similar; nodes without a candidate are left out.

    Two nodes that share a key and differ in at most ``APART`` places always end up in one cell. Every node is compared
    with the smallest node of its key, the hub. If all are close to it, the key is settled. Otherwise all nodes of the
    key are compared. In keys of more than ``KEY_NODES`` nodes, those within half of ``APART`` of the hub are left out
    of that: what is close to them is within one and a half of the hub, and is joined to it. Should more than
    ``KEY_NODES`` be left even so, they are joined unseen, for the full sets to decide.
    """
    keys = nodes.select("node", "signature").mapInArrow(_index, "key long, node long")
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    hits = staged(keys.join(shared.select("key", "hub"), "key"), "hits")
    marks = nodes.select("node", F.col("signature").alias("mark"))
    pairs = hits.where("node <> hub").select("node", "hub").distinct()
    measured = staged(pairs.join(marks, "node").join(marks.toDF("hub", "hub_mark"), "hub").select(
        "node", "hub", "mark", "hub_mark").mapInArrow(_measure, "node long, hub long, apart int"), "measured")
    links = measured.where(F.col("apart") <= APART).select(F.col("node").alias("a"), F.col("hub").alias("b"))

    open_keys = hits.join(measured.where(F.col("apart") > APART), ["node", "hub"]).select("key").distinct()
    rows = hits.join(open_keys, "key").join(measured, ["node", "hub"], "left")
    counted = staged(rows.join(rows.groupBy("key").agg(F.count("*").alias("n")), "key"), "open-keys")
    crowded = F.col("n") > KEY_NODES
    halfway = counted.where(crowded & (F.col("apart") > APART) & (F.col("apart") <= APART + APART // 2))
    left = counted.where(~crowded | (F.col("apart") > APART // 2)).select("key", "node")
    sizes = left.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first")).where("n > 1")
    left = staged(left.join(sizes, "key"), "left")
    compared = left.where(~crowded).join(nodes.select("node", "signature"), "node").select(
        "key", "node", "signature").groupBy("key").applyInArrow(
        lambda table: _close_in_key(table.select(["node", "signature"])), "a long, b long").where("a is not null")
    unseen = left.where(crowded & (F.col("node") != F.col("first"))).select("node", "first")
    joined = links.unionByName(halfway.select(F.col("node").alias("a"), F.col("hub").alias("b"))).unionByName(
        compared).unionByName(unseen.toDF("a", "b"))
    return connected_components(joined).withColumnRenamed("label", "cell")


def _load_sets(size: int):
    """Rows (cell, node, text) to the node's full set."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays(
                [batch["cell"], batch["node"], pa.array(sets, pa.binary())], names=["cell", "node", "shingles"])
    return load


def confirmed_links(nodes: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, percent: int
                    ) -> list[tuple[int, int]]:
    """Links that join what the nodes marked in ``asks`` are similar to.

    Every such node is compared exactly with all ``nodes`` that it is not yet joined to. Only links between
    groups not joined before are returned, so their number stays below that of the nodes.
    """
    lengths = np.array([len(s) for s in sets])
    vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    group, links = np.arange(len(nodes)), []
    flags = np.zeros(len(vocabulary), dtype=np.int64)
    for i in np.flatnonzero(asks):
        if (group == group[i]).all():
            continue
        own = ids[starts[i]:starts[i + 1]]
        flags[own] = 1
        shared = np.add.reduceat(flags[ids], starts[:-1])
        flags[own] = 0
        similar = 100 * shared >= percent * (lengths + lengths[i] - shared)
        for g in np.unique(group[similar]):
            if g != group[i]:
                other = np.flatnonzero(similar & (group == g))[0]
                links.append((int(nodes[i]), int(nodes[other])))
                group[group == g] = group[i]
    return links


def _compare(percent: int):
    """One task's rows (cell, node, asks, shingles) to the links found in each cell."""
    def compare(table: pa.Table) -> pa.Table:
        cells = table["cell"].to_numpy()
        nodes, asks = table["node"].to_numpy(), table["asks"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        order = np.argsort(cells, kind="stable")
        links = []
        for part in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
            links += confirmed_links(nodes[part], [sets[i] for i in part], asks[part], percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def _links_in_cells(members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join the similar nodes of every cell.

    ``members`` has (cell, node, shingles). Cells of up to ``BLOCK_SHINGLES`` are compared whole,
    many to a task.
    """
    weight = F.greatest(F.octet_length("shingles") / 8, F.lit(1000))
    sizes = staged(members.groupBy("cell").agg(F.count("*").alias("n"), F.sum(weight).alias("weight")), "cells")
    small = F.col("weight") <= BLOCK_SHINGLES
    whole, n_large = sizes.agg(F.sum(F.when(small, F.col("weight"))), F.count(F.when(~small, 1))).first()
    tasks = int((whole or 0) / BLOCK_SHINGLES) + 1
    rows = members.join(sizes, "cell")
    columns = ("task", "cell", "node", "asks", "shingles")

    def compared(df: DataFrame) -> DataFrame:
        return df.select(*columns).groupBy("task").applyInArrow(_compare(percent), "a long, b long")

    links = compared(rows.where(small).withColumn("asks", F.lit(True)).withColumn(
        "task", F.struct(F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("i"), F.lit(0).cast("long").alias("j"),
                         F.lit(0).cast("long").alias("k"))))
    if not n_large:
        return staged(links, "links")
    blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES)
    large = rows.where(~small).withColumn("block", F.pmod(F.xxhash64("node"), blocks))

    def task(i, j):
        return F.struct(F.col("cell").alias("i"), i.cast("long").alias("j"), j.cast("long").alias("k"))

    def meet(asking: DataFrame, groups) -> DataFrame:
        """Every block of a cell with every group of the asking nodes."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
        asked = large.join(asking.select("cell", groups.alias("groups")).groupBy("cell").agg(
            F.max("groups").alias("groups")), "cell").withColumn(
            "g", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
        return compared(asked.withColumn("asks", F.lit(False)).withColumn("task", task(F.col("g"), F.col("block")))
                        .select(*columns).unionByName(
            asking.withColumn("asks", F.lit(True)).withColumn("other", every)
            .withColumn("task", task(F.pmod(F.xxhash64(F.lit("asks"), "node"), groups), F.col("other")))
            .select(*columns)))

    pivots = large.where(F.pmod(F.xxhash64(F.lit("pivot"), "node"), F.col("n")) < PIVOTS)
    first = staged(links.unionByName(meet(pivots, F.lit(1).cast("long"))), "links")
    joined = large.select("cell", "node").join(connected_components(first), "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    main = (joined.groupBy("cell", "label").agg(F.count("*").alias("m")).groupBy("cell")
            .agg(F.max_by("label", F.struct("m", "label")).alias("main")))
    outside = staged(joined.join(main, "cell").where("label <> main").select("cell", "node"), "outside")
    left = large.join(outside, ["cell", "node"], "left_semi")
    return staged(first.unionByName(meet(left, blocks)), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Find the group of near duplicates of every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space, with A-Z folded to a-z; two documents are linked when
    they share at least ``percent`` of the distinct shingles that either has. Returns one row
    per row: doc_id, text_key, n_shingles, component_id (the smallest doc_id that links
    lead to, the row's own included) and kept (whether that is the row's own id).

    A text shorter than a shingle counts as one; NULL and texts without words have no shingles and
    no links. Repeated rows are copies of each other and get equal results. Rows without doc_id take part in links,
    are never the smallest and never kept.
    """
    texts = only(docs, "doc_id", "text").withColumn("text_key", text_key())
    described = staged(texts.select("doc_id", "text_key", "text").mapInArrow(
        _describe(shingle_words),
        "doc_id long, text_key long, n_shingles long, shape binary, signature binary"), "sets")
    nodes = staged(described.where("shape is not null").groupBy("shape").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("rank"), "doc_id", "text_key")).alias("first"),
        F.first("signature").alias("signature"))
        .select(F.monotonically_increasing_id().alias("node"), "shape", "first.doc_id", "first.text_key",
                "signature"), "nodes")
    found = staged(nodes.drop("signature", "shape").join(candidate_cells(nodes), "node"), "candidates")
    chosen = found.select("cell", "node", F.col("text_key").alias("key"), F.col("doc_id").alias("id"))
    near, _ = split_rows(texts, found, "text_key")
    members = staged(
        near.join(chosen, (near.text_key == chosen.key) & near.doc_id.eqNullSafe(chosen.id))
        .select("cell", "node", "text").mapInArrow(_load_sets(shingle_words), "cell long, node long, shingles binary")
        .dropDuplicates(["node"]), "members")
    labels = connected_components(_links_in_cells(members, percent))
    grouped = nodes.select("node", "shape", "doc_id").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = grouped.join(smallest, "label").select("shape", "component_id")
    out = described.drop("signature").join(components, "shape", "left")
    component = F.when(F.col("shape").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
