"""Packing tokenised documents into fixed-length sequences with a grouping genetic algorithm.

Every document becomes its token ids and a closing id 0.  Only documents longer
than a sequence are cut.  The pieces are dealt into blocks of bounded size.  On
each block several islands evolve packings on their own: a crossover injects
well-filled sequences of one parent whole into the other, removes those that hold
an injected piece twice, and puts the displaced pieces back by best fit.  Then the
islands' best packings migrate and evolve together, and the best one stays.
Sequences that are left with much room are taken apart and packed again across
blocks, so blocks cost next to nothing.

A null or empty text is the closing id alone.  Repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.batches import text_slices
from skyhazard.llm.bpe import shared_encoder
from skyhazard.operators.components import settled

LENGTH = 2048
# Pieces that one island packs, on average.
BLOCK = 8000
ISLANDS = 3
GENERATIONS = 8
# Sequences filled less than this are packed again across blocks.
LOOSE = 0.97


def _cut(batches: Iterator[pa.RecordBatch], spec: Broadcast, length: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(spec.value)
    row = 0
    for b in text_slices(batches, "text"):
        out = []
        for k, ids in enumerate(encoder.encode_bytes(b.column("text").to_pylist())):
            ids += b"\0\0\0\0"
            for p, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at:at + 4 * length]
                out.append((k, p, at // 4, len(part) // 4, zlib.crc32(part), row + k))
        row += b.num_rows
        k, *rest = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [b.column("id").take(pa.array(k)), pa.array(rest[0], pa.int32()), *map(pa.array, rest[1:])],
            names=["id", "piece", "start", "length", "ids_crc32", "row"])


def cut_pieces(docs: DataFrame, spec: Broadcast, length: int = LENGTH) -> DataFrame:
    """The pieces of ``docs(id, text)``: piece number, start, length and checksum of its ids.

    ``spec`` is the broadcast vocabulary file; ``row`` tells repeated rows apart.
    """
    return docs.mapInArrow(partial(_cut, spec=spec, length=length),
                           "id long, piece int, start long, length long, ids_crc32 long, row long")


class Packing:
    """Bins of piece numbers, with a quick search for the fullest bin that still has room."""

    def __init__(self, sizes: list[int], room: int):
        self.sizes, self.room = sizes, room
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self.at: list[list[int]] = [[] for _ in range(room + 1)]
        self.some = 0  # bit r is set if a bin with r free places may exist

    def add_bin(self, items: list[int]) -> None:
        self.bins.append(items)
        self.free.append(free := self.room - sum(map(self.sizes.__getitem__, items)))
        self.at[free].append(len(self.bins) - 1)
        self.some |= 1 << free

    def best_fit(self, items: list[int]) -> None:
        """Put items, in the given order, each where the least room remains."""
        sizes, at = self.sizes, self.at
        for i in items:
            s = sizes[i]
            fits = self.some >> s
            if not fits:
                self.add_bin([i])
                continue
            r = s + (fits & -fits).bit_length() - 1
            b = at[r].pop()
            if not at[r]:
                self.some &= ~(1 << r)
            self.bins[b].append(i)
            self.free[b] = r - s
            at[r - s].append(b)
            self.some |= 1 << (r - s)

    def worth(self) -> tuple[int, int]:
        """Fewer bins are better, then fuller ones beside emptier ones."""
        return -len(self.bins), sum((self.room - f) ** 2 for f in self.free)


def cross(a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    """Inject well-filled bins of ``b`` into ``a`` and repair the rest by best fit."""
    order = np.argsort(b.free, kind="stable")[:max(1, len(b.free) * 2 // 3)]
    chosen = order[rng.random(len(order)) < 0.5]
    child = Packing(a.sizes, a.room)
    taken = set()
    for k in chosen.tolist():
        child.add_bin(list(b.bins[k]))
        taken.update(b.bins[k])
    displaced = []
    for items in a.bins:
        if taken.isdisjoint(items):
            child.add_bin(list(items))
        else:
            displaced += [i for i in items if i not in taken]
    child.best_fit(sorted(displaced, key=a.sizes.__getitem__, reverse=True))
    return child


def evolve(sizes: list[int], room: int, seed: int, elite: list[Packing] = (),
           generations: int = GENERATIONS, population: int = 4) -> Packing:
    """The best packing found; ends early when no packing can have fewer bins."""
    rng = np.random.default_rng(seed)
    least = -(-sum(sizes) // room)
    own = list(elite)
    while len(own) < population and not any(len(p.bins) <= least for p in own):
        # Best fit by falling size, each time with a little more disorder.
        blur = np.array(sizes) * (1 + 0.05 * (len(own) + seed % ISLANDS) * rng.random(len(sizes)))
        p = Packing(sizes, room)
        p.best_fit(np.argsort(-blur, kind="stable").tolist())
        own.append(p)
    own.sort(key=Packing.worth, reverse=True)
    for _ in range(generations):
        if len(own[0].bins) <= least or len(own) < 2:
            break
        i, j = rng.choice(len(own), 2, replace=False)
        own.append(cross(own[i], own[j], rng))
        own.sort(key=Packing.worth, reverse=True)
        own.pop()
    return own[0]


_ORDER = ["id", "piece", "row", "length", "start", "ids_crc32"]


def _evolve_island(df: pd.DataFrame, island: int, length: int) -> pd.DataFrame:
    """One island's own packing of a block."""
    df = df.sort_values(_ORDER, ignore_index=True)
    best = evolve(df.length.tolist(), length, island)
    bin_of = np.zeros(len(df), np.int64)
    for k, items in enumerate(best.bins):
        bin_of[items] = k
    return df.assign(bin=bin_of)


def _migrate_elite(df: pd.DataFrame, block: int, length: int, level: int) -> pd.DataFrame:
    """Let the islands' best packings of one block evolve together and lay out the winner."""
    parts = [p.sort_values(_ORDER, ignore_index=True) for _, p in df.groupby("island")]
    first, elite = parts[0], []
    sizes = first.length.tolist()
    for p in parts:
        packing = Packing(sizes, length)
        order = np.argsort(p.bin.to_numpy(), kind="stable")
        for items in np.split(order, np.flatnonzero(np.diff(p.bin.to_numpy()[order])) + 1):
            packing.add_bin(items.tolist())
        elite.append(packing)
    best = evolve(sizes, length, block, elite)
    bin_of, offset, free = (np.zeros(len(first), np.int64) for _ in range(3))
    for k, items in enumerate(best.bins):
        at = np.cumsum([0] + [sizes[i] for i in items])
        bin_of[items], offset[items], free[items] = k, at[:-1], length - at[-1]
    return first.drop(columns=["island", "bin", "level"]).assign(
        sequence_id=(level << 60) + (block << 24) + bin_of, offset=offset, free=free)


def pack_pieces(pieces: DataFrame, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; offsets in a sequence have no gaps."""
    columns = "id long, piece int, start long, length long, ids_crc32 long, row long, block long"
    left, out = pieces, None
    for level in range(3):
        n = left.count()
        blocks = -(-n // block)
        if not n:
            break
        dealt = left.withColumn("block", F.pmod(F.xxhash64("id", "piece", "row", F.lit(level)), F.lit(blocks)))
        islands = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
        best = islands.groupBy("block", "island").applyInPandas(
            lambda key, df: _evolve_island(df, int(key[1]), length), columns + ", island int, bin long")
        packed = best.withColumn("level", F.lit(level)).groupBy("block", "level").applyInPandas(
            lambda key, df: _migrate_elite(df, int(key[0]), length, int(key[1])),
            columns + ", sequence_id long, offset long, free long")
        packed = settled(packed, "packed")
        again = (F.col("free") > (1 - LOOSE) * length) & F.lit(blocks > 1 and level < 2)
        done = packed.filter(~again).select(*pieces.columns, "sequence_id", "offset")
        out = done if out is None else out.unionByName(done)
        left = packed.filter(again).select(*pieces.columns)
    return out if out is not None else pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                                                     F.lit(0).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, spec: Broadcast, id_column: str = "doc_id",
                   text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per piece of every document, with its sequence and its place there."""
    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = settled(cut_pieces(narrow, spec, length), "pieces")
    return pack_pieces(pieces, length).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
