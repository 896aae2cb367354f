"""Splitting documents over shards of near-equal size without parting equal texts.

Best-fit-decreasing bin packing: groups, largest first, enter the shard with the
least room that still holds them. Texts are looked at once, for their size and
fingerprint. Groups below a small share of a shard are packed in parcels, so
that the packing itself handles a bounded number of items however many
documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from patronage.llm.staging import only, staged

ROW_BYTES = 8
PARCELS_PER_SHARD = 128
CHUNKS = 64


def best_fit_decreasing(sizes: Sequence[int], shards: int, capacity: int) -> list[int]:
    """The shard of each size, for ``shards`` shards of ``capacity`` each.

    Items are placed from large to small, ties in the given order. Remaining capacities are
    kept in a balanced order that is searched by halving, so an item costs the
    logarithm of the number of shards. An item that fits nowhere enters the
    emptiest shard.
    """
    room = [(capacity, -k) for k in range(shards)]
    room.sort()
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = min(bisect_left(room, (sizes[i], -shards)), shards - 1)
        left, shard = room.pop(at)
        placed[i] = -shard
        insort(room, (left - sizes[i], shard))
    return placed


def size_of(text: Column) -> Column:
    """Bytes of a text in UTF-8 plus a fixed share for its row; NULL counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _item(parcels: int) -> Column:
    """The parcel of small groups that a text belongs to."""
    return F.pmod(F.xxhash64(F.lit("parcel"), "group"), F.lit(parcels))


def plan_shards(rows: DataFrame, shards: int) -> tuple[DataFrame, int]:
    """Pack the groups of ``rows`` (group, size) into shards.

    Returns one row per large group (group, piece, shard) and per parcel (parcel, shard),
    and the number of parcels. A group larger than a whole shard fits in none, so it is cut
    into as many pieces as shards that it needs; every other group stays whole. Groups of at least a parcel's
    mean size are packed by themselves, and there can't be more of them than parcels.
    """
    spark, parcels = rows.sparkSession, shards * PARCELS_PER_SHARD
    groups = staged(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    capacity = -(-total // shards) if total else 1
    large = groups.where(F.col("size") * parcels >= total).orderBy("group").collect()
    small = (groups.where(F.col("size") * parcels < total).groupBy(_item(parcels).alias("parcel"))
             .agg(F.sum("size").alias("size")).orderBy("parcel").collect())
    items = [(g["group"], None, piece, pieces, g["size"] // pieces) for g in large
             for pieces in [-(-g["size"] // capacity)] for piece in range(pieces)]
    items += [(None, p["parcel"], 0, 1, p["size"]) for p in small]
    placed = best_fit_decreasing([i[-1] for i in items], shards, capacity)
    plan = [(*i[:4], shard) for i, shard in zip(items, placed)]
    return spark.createDataFrame(
        plan, "`group` long, parcel long, piece int, pieces int, shard int"), parcels


def assign_shards(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id",
                  into: str = "shard") -> DataFrame:
    """Add the column ``into`` with each document's shard from 0 to ``shards - 1``.

    Shards get near-equal bytes, and equal texts share one (NULL counts as
    empty), unless their bytes exceed a whole shard. The plan has a few
    hundred rows a shard; Spark broadcasts it only under its own size threshold, and joins by
    shuffling beyond. An empty table gives an empty result; a column named ``into`` is replaced.
    """
    group = F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit("")))
    rows = docs.select(group.alias("group"), size_of(F.col(f"`{text}`")).alias("size"))
    plan, parcels = plan_shards(rows, shards)
    plan = staged(plan.coalesce(1), "shard-plan")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != into])
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    found = kept.select(row, group.alias("group"),
                        F.xxhash64(F.lit("piece"), F.col(f"`{doc_id}`")).alias("spread"))
    groups = (plan.where("group is not null").groupBy("group")
              .agg(F.sort_array(F.collect_list(F.struct("piece", "shard"))).alias("pieces")))
    singles = plan.where("parcel is not null").select("parcel", F.col("shard").alias("parcel_shard"))
    found = (found.join(groups, "group", "left").withColumn("parcel", _item(parcels))
             .join(singles, "parcel", "left"))
    piece = F.get("pieces", F.pmod("spread", F.size("pieces")).cast("int"))["shard"]
    return found.select("row.*", F.coalesce(piece, "parcel_shard").alias(into))


def number_slots(rows: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: positions from 0 without gaps in every shard.

    Each shard is cut into chunks by a hash of its rows. A chunk starts
    where the chunks before it end, so no task sorts a whole shard.
    """
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(CHUNKS)))
    counts = rows.groupBy(shard, "chunk").agg(F.count("*").alias("n"))
    before = (Window.partitionBy(shard).orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(shard, "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(shard, "chunk").orderBy(*order))
    return (rows.withColumn("at", within).join(starts, [shard, "chunk"])
            .withColumn("slot", F.col("start") + F.col("at") - 1).drop("chunk", "at", "start"))


def shard_directory(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot; no text is moved."""
    body = F.coalesce(F.col("text"), F.lit(""))
    placed = assign_shards(only(docs, "doc_id", "text"), shards)
    rows = staged(placed.select("doc_id", size_of(F.col("text")).alias("size"),
                                F.crc32(body.cast("binary")).alias("text_crc32"), "shard"), "placed")
    return number_slots(rows, "shard", ["doc_id", "text_crc32"])
