"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Every record hashes by its id into one of ``SLOTS`` virtual slots, for good.
Shards own slots, and a small table says which.  Bytes are added up per slot, and
rebalancing edits the map: it moves slots from shards that hold too much to those
with too little, and stores the result as the map's next version.  Older versions
stay readable, so a reader can finish with the map that it started with.

``shard_by_bytes`` makes a new map unless it is given the folder of one.  A job that
keeps its map calls ``create_map`` once and then passes the folder on every run: few
records move, also when the number of shards changes.

A null text has no bytes.  Rows without an id take their slot from their text.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyhazard.operators.components import settled
from skyhazard.session import new_workspace

SLOTS = 6144
SHARDS = 24
# Bytes that a record takes besides its text.
HEADER = 8


def virtual_slot(key: Column, slots: int = SLOTS, instead: Column | None = None) -> Column:
    """A key's slot; ``instead`` is hashed where the key is null."""
    h = F.xxhash64(key) if instead is None else F.when(key.isNull(), F.xxhash64(instead)).otherwise(F.xxhash64(key))
    return F.pmod(h, F.lit(slots)).cast("int")


def rebalance(shard_of: list[int], size: list[int], shards: int) -> list[int]:
    """Move slots until all shards hold about the same; most slots stay where they are.

    Shards above the mean give up slots until they are below it, and shards
    beyond the number of ``shards`` give up all.  The slots given up go, largest
    first, each to the shard that then holds least.
    """
    own: list[list[int]] = [[] for _ in range(shards)]
    held, moving = [], []
    for slot, shard in enumerate(shard_of):
        (own[shard] if shard < shards else moving).append(slot)
    mean = sum(size) / shards
    for slots in own:
        total = sum(size[s] for s in slots)
        for s in sorted(slots, key=lambda s: (-size[s], s)):
            if total - size[s] >= mean:
                total -= size[s]
                moving.append(s)
        for s in sorted(slots, key=lambda s: (size[s], s)):
            # The smallest slots make up for the rest and even out the end.
            if total > 0.98 * mean and size[s] and s not in moving:
                total -= size[s]
                moving.append(s)
        held.append(total)
    heap = [(total, shard) for shard, total in enumerate(held)]
    heapq.heapify(heap)
    out = list(shard_of)
    for s in sorted(moving, key=lambda s: (-size[s], s)):
        total, shard = heap[0]
        out[s] = shard
        heapq.heapreplace(heap, (total + size[s], shard))
    return out


def write_map(spark: SparkSession, path: str, version: int, shard_of: list[int], size: list[int]) -> None:
    """Store a version of the map: every slot with its shard and the bytes it held when the version was made."""
    column = lambda v: F.expr(f"cast(split('{','.join(map(str, v))}', ',') as array<bigint>)")
    rows = spark.range(1).select(F.posexplode(F.arrays_zip(column(shard_of).alias("shard"), column(size).alias("bytes")))
                                 .alias("virtual_slot", "x"))
    rows = rows.select("virtual_slot", F.col("x.shard").cast("int").alias("shard"), "x.bytes")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def create_map(spark: SparkSession, path: str, shards: int = SHARDS, slots: int = SLOTS) -> None:
    """Store the first version of a map in a new folder: slots are dealt to the shards in turn."""
    write_map(spark, path, 0, [s % shards for s in range(slots)], [0] * slots)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, DataFrame]:
    """A version of the map, by default the newest, and its number."""
    found = spark.read.parquet(path)
    if version is None:
        version = found.agg(F.max("version")).first()[0]
    return version, found.filter(F.col("version") == version).drop("version")


def rebalance_map(spark: SparkSession, path: str, sizes: DataFrame, shards: int) -> DataFrame:
    """Store and return the map's next version, even for the bytes in ``sizes(virtual_slot, bytes)``."""
    version, slot_map = read_map(spark, path)
    rows = slot_map.drop("bytes").join(sizes, "virtual_slot", "left").orderBy("virtual_slot").collect()
    size = [r["bytes"] or 0 for r in rows]
    write_map(spark, path, version + 1, rebalance([r.shard for r in rows], size, shards), size)
    return read_map(spark, path, version + 1)[1]


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, id_column: str = "doc_id",
                   text_column: str = "text", map_path: str | None = None) -> DataFrame:
    """Every row's size, checksum, shard and place there; shards hold nearly equal bytes.

    ``map_path`` is the folder of a map with this number of slots, which gets a new version.

    Places in a shard are numbered from 0 without gaps: a slot's rows are
    numbered in that slot alone, after the rows of the slots before it.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = settled(docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + HEADER).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), virtual_slot(F.col(id_column), slots, text).alias("virtual_slot")),
                   "sized_rows")
    if map_path is None:
        map_path = new_workspace(spark, "slot_map")
        create_map(spark, map_path, shards, slots)
    held = settled(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "slot_sizes")
    slot_map = rebalance_map(spark, map_path, held.drop("rows"), shards)
    # A slot's rows come after those of the slots before it in the shard.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_map = (slot_map.join(held.select("virtual_slot", "rows"), "virtual_slot")
                .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")) - 1
    return (rows.withColumn("place", place).join(F.broadcast(slot_map), "virtual_slot")
            .select(F.col("id").alias(id_column), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
