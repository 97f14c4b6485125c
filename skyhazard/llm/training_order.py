"""Token sequences written in their training order.

Texts are joined, each followed by id 0, and cut into sequences of equal length.
A keyed Feistel network permutes the numbers of all sequences: it permutes the next
power of four, and numbers that land beyond the last sequence are sent through
again until they don't (cycle walking).  So each sequence knows its global slot
from its own number and the key, without sorting by random numbers.

Ranges of slots become shards.  A shard is one file of records of equal size, each a
sequence's ids and a newline byte, so the record of a slot begins at
``slot % shard_rows * (record_bytes + 1)``.  A training job reads a file from there on;
``read_from`` does the same as a DataFrame.

The last sequence of each input partition is filled up with id 0.  A null text is
empty.  An empty table gives no sequences.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.llm.batches import text_slices
from skyhazard.llm.bpe import shared_encoder
from skyhazard.operators.components import settled
from skyhazard.llm.shingles import mix
from skyhazard.session import new_workspace

LENGTH = 2048
ROUNDS = 4
# Sequences in a shard: 16 MB of 16-bit ids.
SHARD_ROWS = 4096
# Tasks that write shards, at most; each then writes several in turn.
WRITERS = 20_000


def id_type(spec: bytes) -> str:
    """The narrowest little-endian unsigned integers that hold every id of a vocabulary."""
    parts = json.loads(spec)
    top = max([*parts["model"]["vocab"].values(), *(t["id"] for t in parts.get("added_tokens") or [])])
    return "<u2" if top < 1 << 16 else "<u4"


def _cut(batches: Iterator[pa.RecordBatch], spec: Broadcast, length: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Sequences of one partition in order, with the documents that each one holds."""
    encoder, part, at = shared_encoder(spec.value), TaskContext.get().partitionId(), 0
    pack = zstandard.ZstdCompressor(level=1).compress
    rest, docs = np.zeros(0, kind), []

    def emit(flat, owners, ends, end):
        nonlocal at
        rows, names, sums = [], [], []
        for k in range(0, end, length):
            first, last = np.searchsorted(ends, (k, min(k + length, len(flat)) - 1), "right")
            ids = flat[k:k + length].tobytes()
            rows.append(pack(ids))
            sums.append(zlib.crc32(ids))
            names.append(owners[first:last + 1])
        n = len(rows)
        at += n
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * n, pa.int32()), pa.array(range(at - n, at), pa.int64()),
             pa.array(names, pa.list_(pa.int64())), pa.array(sums, pa.int64()), pa.array(rows, pa.binary())],
            names=["part", "n", "doc_ids", "ids_crc32", "ids"])

    for b in text_slices(batches, "text"):
        parts = [np.frombuffer(x + b"\0\0\0\0", "<u4").astype(kind)
                 for x in encoder.encode_bytes(b.column("text").to_pylist())]
        flat = np.concatenate([rest, *parts])
        owners = [d for d, _ in docs] + b.column("id").to_pylist()
        ends = np.cumsum([n for _, n in docs] + [len(p) for p in parts])
        cut = len(flat) // length * length
        if cut:
            yield emit(flat, owners, ends, cut)
        first = int(np.searchsorted(ends, cut, "right"))
        docs = [(owners[k], int(ends[k] - max(cut, ends[k - 1] if k else 0))) for k in range(first, len(owners))]
        rest = flat[cut:]
    if len(rest):
        ends = np.cumsum([n for _, n in docs])
        flat = np.concatenate([rest, np.zeros(length - len(rest), kind)])
        ends[-1] = length
        yield emit(flat, [d for d, _ in docs], ends, length)


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of some of the numbers 0 to ``count - 1``: a permutation that ``key`` selects."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    x = numbers.astype(np.uint64)
    out = np.arange(len(x)) >= 0
    while out.any():
        left, right = x[out] >> half, x[out] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.uint64([key * ROUNDS + r]))) & mask)
        x[out] = left << half | right
        out = x >= np.uint64(count)
    return x.astype(np.int64)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = zstandard.ZstdDecompressor().decompress
    for b in batches:
        for k in range(0, b.num_rows, 1024):
            c = b.slice(k, 1024)
            ids = pa.array([read(x.as_py()) for x in c.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([c.column("slot"), ids], names=["slot", "ids"])


def write_training_order(docs: DataFrame, spec: Broadcast, key: int = 1, length: int = LENGTH,
                         shard_rows: int = SHARD_ROWS, id_column: str = "doc_id",
                         text_column: str = "text") -> tuple[str, DataFrame]:
    """Write all sequences in training order; returns the folder and the place of each.

    Columns: ``slot`` (the global place), ``shard`` and ``row`` (the same place as shard and
    record in it), ``doc_ids`` and ``ids_crc32``.  The folder holds the shards' files, this
    table and the sizes that a reader needs.
    """
    spark, kind = docs.sparkSession, id_type(spec.value)
    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    cut = settled(narrow.mapInArrow(partial(_cut, spec=spec, length=length, kind=kind),
                                    "part int, n long, doc_ids array<long>, ids_crc32 long, ids binary"), "sequences")
    # One number per input partition: where its sequences begin among all.
    before, count = {}, 0
    for r in cut.groupBy("part").count().orderBy("part").collect():
        before[r.part] = count
        count += r["count"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first = np.array([before[p] for p in b.column("part").to_pylist()], np.int64)
            slot = permute(first + b.column("n").to_numpy(), count, key) if len(first) else first
            names = b.schema.names[2:]
            yield pa.RecordBatch.from_arrays([pa.array(slot), *map(b.column, names)], names=["slot", *names])

    path = new_workspace(spark, "training_order")
    shard = F.floor(F.col("slot") / shard_rows).cast("int")
    places = cut.select("part", "n", "doc_ids", "ids_crc32").mapInArrow(place, "slot long, doc_ids array<long>, ids_crc32 long")
    places.select("slot", shard.alias("shard"), F.pmod("slot", F.lit(shard_rows)).cast("int").alias("row"),
                  "doc_ids", "ids_crc32").write.parquet(f"{path}/places")

    # Neighbouring shards go to one task, whole.
    shards = max(1, -(-count // shard_rows))
    tasks = min(shards, WRITERS)
    (cut.select("part", "n", "ids").mapInArrow(place, "slot long, ids binary")
     .repartitionById(tasks, F.floor(shard.cast("long") * tasks / shards).cast("int"))
     .mapInArrow(_unpack, "slot long, ids binary").withColumn("shard", shard)
     .sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\n").text(f"{path}/shards"))
    sizes = {"sequences": count, "shard_rows": shard_rows, "record_bytes": length * np.dtype(kind).itemsize}
    spark.range(1).select(*[F.lit(v).alias(k) for k, v in sizes.items()]).write.json(f"{path}/sizes")
    return path, spark.read.parquet(f"{path}/places")


def read_from(spark: SparkSession, path: str, slot: int = 0) -> DataFrame:
    """``(slot, ids)`` of all sequences from ``slot`` on; shards that lie before it aren't opened."""
    sizes = spark.read.json(f"{path}/sizes").first()
    if slot >= sizes.sequences:
        return spark.createDataFrame([], "slot long, ids binary")
    stride = sizes.record_bytes + 1
    files = (spark.read.format("binaryFile").load(f"{path}/shards")
             .filter(F.col("shard") >= slot // sizes.shard_rows))
    record = lambda k: F.struct(
        (F.col("shard").cast("long") * sizes.shard_rows + k).alias("slot"),
        F.substring("content", (k * stride + 1).cast("int"), F.lit(sizes.record_bytes)).alias("ids"))
    records = F.transform(F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1), record)
    return files.select(F.inline(records)).filter(F.col("slot") >= slot)
