"""Mixing the documents of several sources to target weights.

Each source gets a target number of words. Its documents lie in a keyed random
order that is cut into equal blocks; whole passes over the source and a last,
partial one fill the target. A splitting tree then deals the blocks to output shards:
at every fork the number of blocks per source that go left is drawn from the
multivariate hypergeometric distribution, so each shard is a fair sample of
the whole mix and block quotas are met exactly. The tree works on a table of blocks whose
size depends on the number of sources alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from patronage.llm.staging import staged
from patronage.llm.words import SPACE_PATTERN

BLOCKS = 64
FINE_STEPS = 4096


def count_words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; NULL has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")
    return F.size(words).cast("long")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float = 3.0) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``most_repeats`` times its size.

    What a full source can't take goes to the others by their weights, until none is above.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in sorted(open_) if left * weights[i] / weight > most_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most_repeats * sizes[i]
            open_.discard(i)
        left = max(0.0, sum(sizes) - sum(targets))
    return targets


def deal_blocks(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of every source for every shard, as an array of (shard, source).

    A fork with ``n`` shards sends half of them left, with their share of the blocks.
    """
    dealt = np.zeros((shards, len(quotas)), dtype=np.int64)

    def fork(first: int, last: int, blocks: np.ndarray) -> None:
        if last - first == 1:
            dealt[first] = blocks
            return
        middle = (first + last) // 2
        draws = int(blocks.sum()) * (middle - first) // (last - first)
        random = np.random.default_rng([seed, first, last])
        left = random.multivariate_hypergeometric(blocks, draws, method="marginals")
        fork(first, middle, left)
        fork(middle, last, blocks - left)

    fork(0, shards, np.asarray(quotas, dtype=np.int64))
    return dealt

# Words of a shard that one task puts in order: some 100 MB of text.
PART_WORDS = 15_000_000


def _place(order: Column, steps: int) -> Column:
    """The step from 0 to ``steps - 1`` that a place in the keyed order falls in."""
    return F.pmod(F.shiftright(order, 20), F.lit(steps)).cast("int")


def _cuts(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where the last, partial pass over each source ends: (source, step, order).

    Word counts by fine step of the order locate the step in which the wanted
    number of words is reached; only the documents of that step are then summed one by one.
    """
    steps = sized.groupBy("source", "step").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    last = (steps.withColumn("through", F.sum("words").over(upto)).join(wanted, "source")
            .withColumn("before", F.col("through") - F.col("words"))
            .where("before < wanted and wanted <= through").select("source", "step", "wanted", "before"))
    places = sized.join(last, ["source", "step"]).groupBy("source", "step", "order", "wanted", "before").agg(
        F.sum("size").alias("size"))
    upto = Window.partitionBy("source", "step").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    through = F.col("before") + F.sum("size").over(upto)
    taken = F.when(F.col("through") - F.col("size") / 2 <= F.col("wanted"), F.col("order"))
    return (places.withColumn("through", through).groupBy("source", "step")
            .agg(F.coalesce(F.max(taken), F.lit(-2**63).cast("long")).alias("order")))


def _source_key(source: Column) -> Column:
    """A source's name as a key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _draw(docs: DataFrame, weights: Sequence[float], most_repeats: float, shards: int, seed: int, text: str, source: str,
          doc_id: str) -> tuple[DataFrame, float]:
    """Every document as the struct ``row``, with its ``mix``; and the words that the whole mix takes."""
    spark = docs.sparkSession
    order = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{source}`"))
    keyed = {"source": _source_key(F.col(f"`{source}`")), "order": order,
             "step": _place(order, FINE_STEPS)}
    sized = staged(docs.select(*[c.alias(n) for n, c in keyed.items()],
                               count_words(F.col(f"`{text}`")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (not r["source"], r["source"]))
    sizes = [r["size"] for r in totals]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(totals))], most_repeats)
    passes = [min(int(t // s), int(most_repeats)) if s else 0 for t, s in zip(targets, sizes)]
    wanted = spark.createDataFrame(
        [(r["source"], max(0.0, t - p * r["size"])) for r, t, p in zip(totals, targets, passes)],
        "source string, wanted double")
    cuts = {r["source"]: (r["step"], r["order"]) for r in _cuts(sized, wanted).collect()}
    quotas = []
    for r, p in zip(totals, passes):
        cut = cuts.get(r["source"])
        quotas.append(p * BLOCKS + (0 if cut is None else cut[0] * BLOCKS // FINE_STEPS + 1))
    dealt = deal_blocks(quotas, shards, seed)
    plan = []
    for i, (r, t, p) in enumerate(zip(totals, targets, passes)):
        units = np.repeat(np.arange(shards), dealt[:, i])[
            np.random.default_rng([seed, i]).permutation(quotas[i])].tolist()
        units += [0] * ((p + 1) * BLOCKS - len(units))
        plan.append((r["source"], r["size"], t, p, *cuts.get(r["source"], (-1, 0)), units))
    plan = staged(spark.createDataFrame(
        plan, "source string, source_size long, target double, passes int, cut_step int, "
              "cut_order long, units array<int>").coalesce(1), "mix-plan")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), *[c.alias(n) for n, c in keyed.items()],
                       count_words(F.col(f"`{text}`")).alias("size"))
    joined = rows.join(plan, "source")
    last = (F.col("step") < F.col("cut_step")) | (
        (F.col("step") == F.col("cut_step")) & (F.col("order") <= F.col("cut_order")))
    joined = joined.withColumn("copies", F.col("passes") + last.cast("int"))
    block = F.floor(F.col("step") * BLOCKS / FINE_STEPS).cast("int")
    places = F.transform(F.slice(F.sequence(F.lit(0), F.col("copies")), F.lit(1), F.col("copies")),
                         lambda k: F.get("units", k * BLOCKS + block))
    return joined.select("row", F.struct(
        "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        places.alias("shards")).alias("mix")), sum(targets)


def draw_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3.0,
             shards: int = 16, seed: int = 7, text: str = "text", source: str = "source",
             doc_id: str = "doc_id") -> DataFrame:
    """Add the struct column ``mix`` to every document: how often it is taken, and where to.

    Fields: size (words), source_size, target, copies, taken (copies times
    size) and shards (the output shard of every copy). Sources in the order of their names, NULL
    last, weigh ``weights``, repeating. A document has a fixed place in the keyed order, so reruns
    agree; equal rows share a place and are taken alike. Texts without words have size 0 and are
    taken as often as their source's full passes. The driver sees one row per source.
    """
    drawn, _ = _draw(docs, weights, most_repeats, shards, seed, text, source, doc_id)
    return drawn.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix"], "mix")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3.0, shards: int = 16,
                    seed: int = 7, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                    in_order: bool = True) -> DataFrame:
    """The mix itself: a row for every copy taken, in training order within its shard.

    Columns are those of ``docs``, whatever their names. Rows move to their shards once and are shuffled there by a keyed
    hash; a shard is split over as many tasks as its words need. Without ``in_order`` the copies stay where their
    documents are, for a later step that deals them out itself.
    """
    drawn, words = _draw(docs, weights, most_repeats, shards, seed, text, source, doc_id)
    copies = drawn.select("row", F.posexplode("mix.shards").alias("number", "shard"))
    if in_order:
        parts = int(words / shards / PART_WORDS) + 1
        copies = (copies.withColumn("order", F.xxhash64("number", F.col("row")[doc_id]))
                  .repartition("shard", F.pmod("order", F.lit(parts))).sortWithinPartitions("shard", "order"))
    return copies.select("row.*")
