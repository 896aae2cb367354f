"""Removing passages that repeat across documents, by seed and extend.

1. Seeds. Of every window of ``least_words`` words, the smallest hash of the short word runs in it
   is an anchor. Equal passages of that length have an anchor in common, though a text has only about
   one anchor for 20 words.
2. Documents are joined on their anchors; an anchor that only one document has is dropped.
3. Around the anchors left, matches are extended both ways: each window that an anchor
   stands for is looked up among those of all documents, and is a repeat if a smaller doc_id has it too.
   Overlapping repeats merge into the maximal repeated passage.

Anchors and windows are grouped by hash with partial aggregation, never paired
within a group, so a passage that a third of all documents share costs one row for each. What a group is found to be
is shuffled on its own for the join with its rows, so that adaptive execution can divide a large group among tasks.
Repeated rows are searched once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.staging import NO_ID, only, split_rows, staged, text_key
from patronage.llm.words import Words, find_words, mix, run_hashes, text_blocks

SEED_WORDS = 10


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``length`` words inside one text: first word, anchor and window hash."""
    n = len(words.hashes)
    if n < length:
        return (np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2)
    seed = min(SEED_WORDS, length)
    least, width, span = run_hashes(words.hashes, seed), 1, length - seed + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    firsts = np.flatnonzero(np.arange(n - length + 1) + length <= ends[:n - length + 1])
    return firsts, least[firsts], run_hashes(words.hashes, length)[firsts]


def _outline(length: int):
    """Rows (doc_id, text_key, text) to word count, digest of the words and anchors."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, anchors = [], [], []
            for first, last, data, offsets in text_blocks(batch["text"]):
                words = find_words(data, offsets)
                firsts, least, _ = windows(words, length)
                cuts = np.searchsorted(firsts, words.bounds)
                raw = data.tobytes()
                for i in range(last - first):
                    digests.append(hashlib.sha256(b" ".join(raw[offsets[i]:offsets[i + 1]].split())).hexdigest())
                    anchors.append(np.unique(least[cuts[i]:cuts[i + 1]]).view(np.int64))
                counts.extend(np.diff(words.bounds).tolist())
            bounds = np.cumsum([0] + [len(a) for a in anchors])
            flat = np.concatenate(anchors) if anchors else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))],
                names=["doc_id", "text_key", "n_words", "digest", "anchors"])
    return outline


def _extend(length: int):
    """Rows (row, text, anchors) to the windows that the shared anchors stand for."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch["anchors"].to_pylist()
            hashes, starts = [], []
            for first, last, data, offsets in text_blocks(batch["text"]):
                words = find_words(data, offsets)
                firsts, least, whole = windows(words, length)
                cuts = np.searchsorted(firsts, words.bounds)
                for i in range(last - first):
                    part = slice(cuts[i], cuts[i + 1])
                    known = np.isin(least[part].view(np.int64), np.array(shared[first + i], np.int64))
                    hashes.append(whole[part][known].view(np.int64))
                    starts.append((firsts[part][known] - words.bounds[i]).astype(np.int32))
            bounds = pa.array(np.cumsum([0] + [len(h) for h in hashes]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(hashes))),
                 pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(starts)))],
                names=["row", "hashes", "starts"])
    return extend


def _cut(length: int):
    """Rows (row, text, starts) without the words that the repeated windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, removed = [], []
            for text, starts in zip(batch["text"].to_pylist(), batch["starts"].to_pylist()):
                words = (text or "").encode().split()
                steps = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(steps, np.array(starts), 1)
                np.add.at(steps, np.array(starts) + length, -1)
                kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
                kept_texts.append(b" ".join([words[i] for i in kept]).decode())
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(removed, pa.int64()), pa.array(kept_texts, pa.string())],
                names=["row", "n_removed", "kept_text"])
    return cut


def repeated_passages(docs: DataFrame, least_words: int = 50) -> tuple[DataFrame, DataFrame]:
    """Remove passages of at least ``least_words`` words that a smaller doc_id has as well.

    ``docs`` has (doc_id, text). Returns two tables: one row per document with row (a number of its own), doc_id,
    text_key, n_words, digest (SHA-256 of its words joined by spaces) and copied (all of it goes, as a copy of
    an earlier document); and, for other documents that lose words, row, n_removed and kept_text.

    Windows are judged on the input, so the first document that has a passage keeps it. Repeats inside one
    document stay. NULL and empty texts have no words. Repeated rows with one doc_id are equals and both
    stay; rows without doc_id come last, and are never what others repeat. Hashes have 64 bits.
    """
    texts = only(docs, "doc_id", "text").withColumn("text_key", text_key())
    rank = F.coalesce("doc_id", F.lit(NO_ID))
    outlines = staged(texts.select("doc_id", "text_key", "text").mapInArrow(
        _outline(least_words), "doc_id long, text_key long, n_words long, digest string, anchors array<long>")
        .withColumn("row", F.monotonically_increasing_id()).withColumn("rank", rank), "outlines")
    firsts = (outlines.where(F.col("n_words") >= least_words).groupBy("digest")
              .agg(F.min("rank").alias("first_rank")))
    marked = staged(outlines.drop("anchors").join(firsts, "digest", "left").withColumn(
        "copied", F.coalesce(F.col("first_rank") < F.col("rank"), F.lit(False))).drop("first_rank"), "marked")
    # Of rows that are equal in id and text, the first stands for all.
    leads = marked.where("not copied").groupBy("rank", "text_key").agg(F.min("row").alias("row"))
    originals = staged(outlines.select("row", "rank", "text_key", "anchors").join(leads.select("row"), "row"), "originals")
    seeds = originals.select("row", "rank", "text_key", F.explode("anchors").alias("anchor"))
    shared = seeds.groupBy("anchor").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where(
        "low < high").select("anchor")
    wanted = staged(seeds.join(shared.repartition("anchor"), "anchor").groupBy("row", "rank", "text_key").agg(
        F.collect_list("anchor").alias("anchors")), "wanted")
    near, _ = split_rows(texts.withColumn("rank", rank), wanted, "text_key")
    candidates = staged(near.select("rank", "text_key", "text").dropDuplicates(["rank", "text_key"])
                        .join(wanted, ["rank", "text_key"]), "candidates")
    extended = staged(candidates.select("row", "text", "anchors").mapInArrow(
        _extend(least_words), "row long, hashes array<long>, starts array<int>")
        .join(candidates.select("row", "rank"), "row"), "windows")
    spread = extended.select("row", "rank", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select(
        "row", "rank", F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start"))
    earliest = spread.groupBy("hash").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low < high")
    repeats = (spread.join(earliest.select("hash", "low").repartition("hash"), "hash").where("low < rank")
               .groupBy("row").agg(F.collect_list("start").alias("starts")))
    trimmed = staged(candidates.select("row", "text").join(repeats, "row").mapInArrow(
        _cut(least_words), "row long, n_removed long, kept_text string"), "trimmed")
    places = candidates.select("row", "rank", "text_key").join(trimmed, "row").drop("row")
    return marked, marked.select("row", "rank", "text_key").join(places, ["rank", "text_key"]).drop("rank", "text_key")
