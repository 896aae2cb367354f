"""Finding test items that leaked into training documents.

A document contains an item when it holds enough of the item's word shingles,
however long the rest of the document is. Comparing whole-document signatures can't see a
short item in a long text, so items are partitioned by size, and each partition has its own length of
MinHash sketch: the smallest shingle hashes of an item, one more than a
containing document may lack. Such a document has at least one hash of the
sketch. What the search finds is verified on all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from patronage.llm.near_duplicates import shingle_sets
from patronage.llm.staging import only, staged, text_key
from patronage.llm.words import find_words, shingle_hashes, text_blocks

BLOCK_SHINGLES = 2_000_000
_FILTER_BITS = 22


def sketch_length(n_shingles: int, percent: int) -> int:
    """Hashes in the sketches of the size partition (powers of two) that ``n_shingles`` falls in."""
    most = 2 ** max(int(n_shingles) - 1, 0).bit_length()
    return most - -(-most * percent // 100) + 1


class ItemIndex:
    """A block of items, indexed by the hashes of their sketches."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], percent: int):
        self.items, self.percent = items, percent
        sketches = [s[:sketch_length(len(s), percent)] for _, s in items]
        hashes = np.concatenate(sketches)
        owners = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        self.filter = np.zeros(2**_FILTER_BITS, dtype=bool)
        self.filter[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items contained in texts whose shingle hashes lie in ``bounds``: (text, item, shingles found)."""
        at = np.flatnonzero(self.filter[self._slot(hashes)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        high = np.searchsorted(self.hashes, hashes[at], "right")
        at, low, high = at[high > low], low[high > low], high[high > low]
        texts = np.searchsorted(bounds, at, "right") - 1
        for text in np.unique(texts):
            mine = texts == text
            spans = np.unique(np.stack([low[mine], high[mine]], axis=1), axis=0)
            candidates = np.unique(np.concatenate([self.owners[a:b] for a, b in spans]))
            own = np.unique(hashes[bounds[text]:bounds[text + 1]])
            for item in candidates:
                wanted = self.items[item][1]
                place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                found = int((own[place] == wanted).sum())
                if 100 * found >= self.percent * len(wanted):
                    yield int(text), int(item), found


def _item_sets(size: int):
    """Items to their shingles, and the words in each: fewer than ``size`` if the item is shorter."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_lower(batch["text"])
            sets = list(shingle_sets(texts, size))
            words = [np.diff(find_words(data, offsets).bounds) for _, _, data, offsets in text_blocks(texts)]
            run = np.minimum(np.concatenate([*words, np.empty(0, np.int64)]), size)
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(run, pa.int64())],
                names=["item_id", "n_shingles", "shingles", "run"])
    return load


def _search(indexes):
    """Search texts by an index for each length of shingles."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, totals, founds = [], [], [], []
            for first, _, data, offsets in text_blocks(pc.utf8_lower(batch["text"])):
                words = find_words(data, offsets)
                for size, items in indexes.value.items():
                    hashes, bounds = shingle_hashes(words, size)
                    for text, item, found in items.search(hashes, bounds):
                        rows.append(first + text)
                        ids.append(items.items[item][0])
                        totals.append(len(items.items[item][1]))
                        founds.append(found)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(ids, pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(founds, pa.int64())],
                names=["doc_id", "text_key", "item_id", "n_shingles", "n_found"])
    return search


def find_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document (doc_id, text) and an item (item_id, text) that it contains.

    A document contains an item when it holds at least ``percent`` of the item's distinct shingles, in upper or
    lower case. Returns doc_id, text_key, item_id, n_shingles (of the item) and n_found, a row per
    pair, also for repeated rows. NULL, empty and blank texts contain nothing and are in nothing. An item shorter than a shingle is
    found wherever its words follow each other.

    Items are searched in blocks of about ``BLOCK_SHINGLES`` shingles; each block is sent to the executors and takes
    one pass over the documents, so memory stays bounded for any number of items. How the items are spread over
    files doesn't matter: those that fit one block take one pass.
    """
    spark = docs.sparkSession
    sets = staged(only(items, "item_id", "text").withColumn("item_id", F.col("item_id").cast("long"))
                  .mapInArrow(_item_sets(shingle_words), "item_id long, n_shingles long, shingles binary, run long")
                  .where("n_shingles > 0"), "items")
    # Running totals within each part of the items, then over the parts, number the blocks through all items.
    through = Window.partitionBy("part").orderBy("n_shingles", "item_id").rowsBetween(Window.unboundedPreceding, 0)
    parts = staged(sets.withColumn("part", F.spark_partition_id())
                   .withColumn("total", F.sum("n_shingles").over(through)), "item-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").agg(F.max("total").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    blocks = staged(parts.join(starts, "part").withColumn(
        "block", F.floor((F.col("start") + F.col("total")) / BLOCK_SHINGLES)), "item-blocks")
    texts = only(docs, "doc_id", "text").withColumn("text_key", text_key())
    schema = "doc_id long, text_key long, item_id long, n_shingles long, n_found long"
    found = spark.createDataFrame([], schema)
    for b in blocks.select("block").distinct().orderBy("block").collect():
        rows = blocks.where(F.col("block") == b["block"]).collect()
        indexes = {run: ItemIndex([(r["item_id"], np.frombuffer(r["shingles"], np.uint64)) for r in rows if r["run"] == run],
                                  percent) for run in sorted({r["run"] for r in rows})}
        found = found.unionByName(texts.mapInArrow(
            _search(spark.sparkContext.broadcast(indexes)), schema))
    return found
