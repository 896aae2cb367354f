"""Token sequences in training order, as fixed-stride binary shards.

Documents are tokenised and cut into sequences of equal length. A keyed Feistel
permutation gives every sequence its slot in the training order: it needs no
sort key, no shared state and no memory, and walks its cycle until the slot lies within
the number of sequences. Slots are range-partitioned into shards in which sequence ``i`` starts
at byte ``i`` times the stride, so a trainer reads on from any slot after a restart.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from patronage.llm.staging import staged
from patronage.llm.words import mix

# How the vocabulary's own byte-pair merges expect a text to be split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4
SHARDS_PER_TASK = 8


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``index`` in a keyed random order of 0 to ``n - 1``.

    A Feistel network permutes the next power of four; values outside the range walk on until they are in it.
    """
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(ROUNDS):
            scrambled = mix(right + np.uint64((key * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % 2**64))
            left, right = right, left ^ (scrambled & mask)
        out[walking] = (left << half) | right
        walking[walking] = out[walking] >= n
    return out.astype(np.int64)


def load_encoding(ranks: bytes):
    """A byte-pair encoding from the lines of a rank file (base64 token, rank)."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def _pack(ranks, length: int, end: int):
    """Texts to sequences of ``length`` token ids; documents follow each other, each closed by ``end``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, held, size, number = load_encoding(ranks.value), [], 0, 0

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal held, size, number
            tokens = np.concatenate(held) if held else np.empty(0, np.uint16)
            if last and len(tokens) % length:
                tokens = np.concatenate([tokens, np.full(-len(tokens) % length, end, np.uint16)])
            full = len(tokens) // length
            rows = [tokens[i * length:(i + 1) * length].astype("<u2").tobytes() for i in range(full)]
            held, size = [tokens[full * length:]], len(tokens) - full * length
            number += full
            return pa.RecordBatch.from_arrays(
                [pa.array(range(number - full, number), pa.int64()), pa.array(rows, pa.binary())],
                names=["number", "tokens"])

        for batch in batches:
            for text in batch["text"]:
                ids = encoding.encode_ordinary(text.as_py() or "")
                held.append(np.array([*ids, end], dtype=np.uint16))
                size += len(ids) + 1
                if size > 2_000_000:
                    yield cut(False)
        if size:
            yield cut(True)
    return pack


def _slots(n: int, key: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch["index"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(permute(index, n, key)), batch["tokens"]],
                                             names=["slot", "tokens"])
    return place


def _join_sequences(per_shard: int):
    """Sequences in slot order (slot, tokens) to shards; a task has all sequences of its shards."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, held = None, None, []

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), pa.array([first], pa.int64()), pa.array([len(held)], pa.int64()),
                 pa.array([b"".join(held)], pa.binary())], names=["shard", "first_slot", "n_sequences", "data"])

        for batch in batches:
            for slot, tokens in zip(batch["slot"].to_pylist(), batch["tokens"].to_pylist()):
                if slot // per_shard != shard:
                    if held:
                        yield close()
                    shard, first, held = slot // per_shard, slot, []
                held.append(tokens)
        if held:
            yield close()
    return join


def training_shards(docs: DataFrame, ranks: bytes, end: int, length: int = 2048,
                    sequences_per_shard: int = 1024, key: int = 1) -> DataFrame:
    """Binary shards of the training order of all texts in ``docs`` (text).

    ``ranks`` is the content of a rank file with at most 65,536 tokens, ``end`` the id that closes a document and
    fills the last sequence of a task. Returns shard, first_slot, n_sequences, stride (bytes per sequence) and data: little-endian 16-bit
    ids, where slot ``s`` starts at byte ``(s - first_slot) * stride``. Every shard but the last holds
    ``sequences_per_shard``, and shards come in order: each task makes those of one range of slots, so a written
    table is read on from any slot. NULL and empty texts are documents without tokens; repeated rows count each.
    The order depends on ``key`` and on how the input is split into tasks.
    """
    if end >= 2**16:
        raise ValueError("token ids must fit 16 bits")
    spark = docs.sparkSession
    packed = staged(docs.select("text").mapInArrow(_pack(spark.sparkContext.broadcast(ranks), length, end),
                                                   "number long, tokens binary")
                    .withColumn("part", F.spark_partition_id()), "sequences")
    counts = packed.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), "n"), "starts")
    n = starts.agg(F.sum("n")).first()[0] or 0
    per_task = SHARDS_PER_TASK * sequences_per_shard
    placed = (packed.join(F.broadcast(starts.select("part", "start")), "part")
              .select((F.col("start") + F.col("number")).alias("index"), "tokens")
              .mapInArrow(_slots(n, key), "slot long, tokens binary"))
    ranges = placed.repartitionById(max(1, -(-n // per_task)), F.floor(F.col("slot") / per_task).cast("int"))
    shards = ranges.sortWithinPartitions("slot").mapInArrow(
        _join_sequences(sequences_per_shard), "shard long, first_slot long, n_sequences long, data binary")
    return shards.select("shard", "first_slot", "n_sequences", F.lit(2 * length).alias("stride"), "data")
