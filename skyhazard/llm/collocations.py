"""Collocations: phrases of two to four words that are frequent and hold together, per language.

Phrases are counted length by length.  The frequent words, and later the frequent phrases,
are ranked by how often they occur; a phrase of one more word is a pair of two ranks, that of
all but its last and that of all but its first word.  Pairs fall into square tiles of ranks.
Tiles of very frequent ranks are dense and counted by direct address, all others as sorted
lists of pairs.  Each task adds up what it has read, and Spark sums the tasks' counts.

Only phrases whose parts are frequent can be frequent themselves, so all others are dropped
while reading.  At most ``RANKED`` parts get a rank and are sent to the tasks.  Those beyond
are known by a bitmap of fixed size, and their phrases are counted by the parts' hashes.

Words, phrases and parts are told apart by 64-bit hashes, into which the language enters.
Null texts hold no words, a null language is ``und``, and repeated rows count each.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyhazard.llm.batches import text_slices
from skyhazard.operators.components import settled
from skyhazard.llm.shingles import hash_words, mix, words_of

LEAST_COUNT, LONGEST = 30, 4
# A phrase is dropped if this percentage of its occurrences lie in one longer phrase.
ABSORBED = 80
MOST_PHRASES = 2000
# Parts with a rank, at most; parts in each direction that dense tiles cover, and a tile's side.
RANKED, DENSE, TILE = 1 << 21, 4096, 1024
# Positions of the bitmap for parts without a rank.
BITMAP = 1 << 27
# Entries that a task gathers before it hands them on.
GATHERED = 1 << 22

_U = np.uint64
_CLEAN = bytes(10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


class Parts(NamedTuple):
    """Frequent parts: hashes in order with their ranks, hashes by rank, and a bitmap of the rest."""

    sorted: np.ndarray
    rank: np.ndarray
    by_rank: np.ndarray
    rest: np.ndarray | None


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its two parts."""
    return mix(left * _U(0x9E3779B97F4A7C15) + mix(right))


def words(texts: list[str | None], langs: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, whether the next word follows in the same piece, all bytes, and where words begin."""
    data = [(t or "").encode().translate(_CLEAN) for t in texts]
    raw, first, starts = words_of(data)
    names = sorted(set(langs))
    seeds = hash_words(*words_of([b"_" + n.encode().hex().encode() for n in names])[:2])
    code = np.array([names.index(n) for n in langs], np.int64)
    hashes = join_hashes(seeds[np.repeat(code, np.diff(starts))], hash_words(raw, first)) if len(first) else np.zeros(0, _U)
    piece = np.cumsum(raw == 10)[first]
    return hashes, np.append(piece[1:] == piece[:-1], False)[:len(first)], raw, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's distinct words with their numbers; a null word stands for all words of a language."""
    for b in text_slices(batches, "text"):
        texts, langs = b.column("text").to_pylist(), b.column("lang").to_pylist()
        for name in sorted(set(langs)):
            own = [t for t, n in zip(texts, langs) if n == name]
            hashes, _, raw, first = words(own, [name] * len(own))
            if not len(hashes):
                continue
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            # Every second item of this list is a word, the others are what follows it.
            end = np.append(np.flatnonzero((raw == 32) | (raw == 10)), len(raw))
            start = first[at].astype(np.int64)
            stop = end[np.searchsorted(end, start)]
            order = np.argsort(start)
            edges = np.column_stack([start[order], stop[order]]).ravel()
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(raw)])
            text = pieces.take(pa.array(np.arange(0, len(edges), 2))).cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(found) + 1), pa.string()), pa.array([*text.to_pylist(), None], pa.string()),
                 pa.array(np.append(found[order].view(np.int64), 0)), pa.array(np.append(n[order], len(hashes)))],
                names=["lang", "word", "id", "n"])


def frequent_parts(phrases: DataFrame) -> Parts:
    """Rank the most frequent of ``phrases(id, f)``; the others go into the bitmap."""
    top = phrases.select("id", "f").orderBy(F.desc("f"), "id").limit(RANKED).toPandas()
    by_rank = top.id.to_numpy(np.int64).view(_U)
    order = np.argsort(by_rank)
    rest = None
    if len(top) == RANKED:
        last = top.iloc[-1]
        beyond = phrases.filter((F.col("f") < int(last.f)) | ((F.col("f") == int(last.f)) & (F.col("id") > int(last.id))))
        place = F.pmod("id", F.lit(BITMAP))
        # One number for 64 positions: its size doesn't depend on the phrases.
        bits = beyond.groupBy(F.shiftright(place, 6).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(id, {BITMAP}) & 63 AS int))")).alias("bits")).toPandas()
        rest = np.zeros(BITMAP // 64, _U)
        rest[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(_U)
    return Parts(by_rank[order], order.astype(np.int64), by_rank, rest)


def _ranks(parts: Parts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each part, -1 without one, and whether it can be frequent."""
    if not len(parts.sorted):
        return np.full(len(hashes), -1), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(parts.sorted, hashes), len(parts.sorted) - 1)
    rank = np.where(parts.sorted[at] == hashes, parts.rank[at], -1)
    usual = rank >= 0
    if parts.rest is not None:
        place = hashes % _U(len(parts.rest) * 64)
        usual |= (parts.rest[(place >> _U(6)).astype(np.int64)] >> (place & _U(63)) & _U(1)) > 0
    return rank, usual


class _Tiles:
    """Counts of pairs in one task: dense tiles by direct address, sparse ones as sorted pairs."""

    def __init__(self, covered: int, side: int) -> None:
        self.covered, self.side, self.across = covered, side, covered // side
        self.dense: dict[tuple[int, int], np.ndarray] = {}
        self.sparse = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self.size = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        near = (left < self.covered) & (right < self.covered)
        tile = left[near] // self.side * self.across + right[near] // self.side
        cell = left[near] % self.side * self.side + right[near] % self.side
        for t in np.unique(tile).tolist():
            here = np.bincount(cell[tile == t], minlength=self.side ** 2)
            self.dense[t] = self.dense.get(t, 0) + here
        keys, n = np.unique(left[~near] << 32 | right[~near], return_counts=True)
        self.sparse.append((keys, n))
        self.size += len(keys)

    def merge(self) -> None:
        keys = np.concatenate([k for k, _ in self.sparse])
        n = np.concatenate([n for _, n in self.sparse])
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.sparse = [(keys[new], np.add.reduceat(n, new) if len(new) else n)]
        self.size = len(new)

    def taken(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs with their counts; the tiles are empty afterwards."""
        self.merge()
        keys, counts = [self.sparse[0][0]], [self.sparse[0][1]]
        for t, cells in self.dense.items():
            held = np.flatnonzero(cells)
            row = t // self.across * self.side + held // self.side
            column = t % self.across * self.side + held % self.side
            keys.append(row << 32 | column)
            counts.append(cells[held])
        self.__init__(self.covered, self.side)
        return np.concatenate(keys), np.concatenate(counts)


def count_phrases(docs: DataFrame, length: int, parts: Parts) -> DataFrame:
    """``(id, left, right, f)`` of the frequent phrases of ``length`` words, with the ids of their two parts."""
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(a), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(v[k:k + (1 << 16)]) for v in (a, b, n)], names=["a", "b", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tiles = shared.value, _Tiles(DENSE, TILE)
        for b in text_slices(batches, "text"):
            part, follows, _, _ = words(b.column("text").to_pylist(), b.column("lang").to_pylist())
            for _ in range(length - 2):
                part, follows = join_hashes(part[:-1], part[1:]), follows[:-1] & follows[1:]
            rank, usual = _ranks(known, part)
            at = np.flatnonzero(follows[:-1] & usual[:-1] & usual[1:])
            ranked = (rank[at] >= 0) & (rank[at + 1] >= 0)
            tiles.add(rank[at[ranked]], rank[at[ranked] + 1])
            if not ranked.all():
                pairs, n = np.unique(np.column_stack([part[at[~ranked]], part[at[~ranked] + 1]]), axis=0, return_counts=True)
                yield from rows(pairs[:, 0].view(np.int64), pairs[:, 1].view(np.int64), n)
            if tiles.size > GATHERED:
                tiles.merge()
                if tiles.size > GATHERED // 2:
                    keys, n = tiles.taken()
                    yield from rows(keys, np.full(len(keys), -1), n)
        keys, n = tiles.taken()
        yield from rows(keys, np.full(len(keys), -1), n)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = shared.value.by_rank
        for b in batches:
            a, right = b.column("a").to_numpy(), b.column("b").to_numpy().view(_U)
            ranked, left = b.column("b").to_numpy() == -1, a.view(_U)
            if ranked.any():
                left = np.where(ranked, by_rank[np.where(ranked, a >> 32, 0)], left)
                right = np.where(ranked, by_rank[np.where(ranked, a & 0xFFFFFFFF, 0)], right)
            yield pa.RecordBatch.from_arrays([*(pa.array(v.view(np.int64)) for v in (join_hashes(left, right), left, right)),
                                              b.column("f")], names=["id", "left", "right", "f"])

    return (docs.select("text", "lang").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("f"))
            .filter(F.col("f") >= LEAST_COUNT).mapInArrow(name, "id long, left long, right long, f long"))


def _with_parts(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add the phrase's text and how often its first and its last k words occur, from its two parts."""
    left = shorter.select(F.col("id").alias("left"), "lang", "phrase", "heads")
    right = shorter.select(F.col("id").alias("right"), "last", "tails")
    return found.join(left, "left").join(right, "right").select(
        "id", "left", "right", "lang", F.concat("phrase", F.lit(" "), "last").alias("phrase"), "last", "f",
        F.concat("heads", F.array("f")).alias("heads"), F.concat("tails", F.array("f")).alias("tails"))


def _lowest_cut(length: int) -> Column:
    """The cut into two parts with the lowest score, the first of equal ones; exact beyond 64 bits."""
    def cut(k: int) -> Column:
        l, r = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(length - k - 1))
        both = l.cast("decimal(20,0)") + r.cast("decimal(20,0)")
        return F.struct(F.call_function("div", F.col("f").cast("decimal(20,0)") * F.lit(2_000_000), both).alias("score"),
                        F.lit(k).alias("k"), l.alias("l"), r.alias("r"))
    return F.array_min(F.array(*[cut(k) for k in range(1, length)]))


def collocations(docs: DataFrame, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best phrases of each language of ``docs(text, lang)``.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts at the
    weakest cut), n (all words of the language) and score, ``2000000 * a / (l + r)``.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = settled(docs.mapInArrow(_count_words, "lang string, word string, id long, n long").groupBy("lang", "word")
                      .agg(F.first("id").alias("id"), F.sum("n").alias("f")).filter((F.col("f") >= LEAST_COUNT) | F.isnull("word")),
                      "words")
    totals = counted.filter("word IS NULL").select("lang", F.col("f").alias("n"))
    level = counted.filter("word IS NOT NULL").select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "f",
                                                      F.array("f").alias("heads"), F.array("f").alias("tails"))
    levels = []
    for length in range(2, LONGEST + 1):
        level = settled(_with_parts(count_phrases(docs, length, frequent_parts(level)), level), f"phrases_{length}")
        levels.append(level)
    kept = None
    for k, phrases in enumerate(levels):
        scored = phrases.select("id", "lang", "phrase", F.col("f").alias("a"), _lowest_cut(k + 2).alias("cut"))
        if k + 1 < len(levels):
            # A phrase inside one two words longer is inside the one between them as often.
            longer = levels[k + 1].select(F.explode(F.array("left", "right")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("held"))
            scored = scored.join(longer, "id", "left").filter(
                F.isnull("held") | (F.col("held").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * ABSORBED)).drop("held")
        kept = scored if kept is None else kept.unionByName(scored)
    kept = kept.select("id", "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Parts of a language first, so that no task sorts all of its phrases.
    part = Window.partitionBy("lang", F.pmod("id", F.lit(256))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
