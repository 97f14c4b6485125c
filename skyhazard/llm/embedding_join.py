"""Near-duplicate embeddings by an exact metric range join.

On the unit sphere a cosine of at least ``COSINE`` is a distance of at most
``radius``.  Pivots, the centres of clusters, divide each label's vectors into
cells: a vector lives in the cell of its nearest pivot.  By the triangle
inequality, a vector can only be in reach of another cell's vectors if it lies
within ``radius`` of the plane halfway between the two pivots, and no farther from
the other pivot than that cell's own radius and ``radius`` together.  Such vectors
are copied to the cell beyond the border, always from the higher cell to the lower
one, so that every pair meets in one cell and each cell is joined on its own.  A
cell with more rows than one task should hold is joined in blocks.

Equal vectors are joined as one and counted by their number.  Vectors that are
null, zero or hold a null or non-finite component, or have no label, are linked
with nothing, and so are rows without an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyhazard.operators.components import components, settled

COSINE = 0.98
# Pivots of a label with n vectors: this share of the root of n, as each vector is compared
# with every pivot and then with the vectors of its cell.
PIVOT_SHARE = 0.25
# Pivots of all labels together at most; they are sent to all tasks.
MOST_PIVOTS = 1024
# Vectors for each pivot from which the centres are found.
SAMPLE_ROWS = 16
# Rows of a cell that are compared in one task.
BLOCK_ROWS = 8_000


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


class Pivots(NamedTuple):
    """Pivots of one label as unit vectors, and the largest distance of each cell's vectors from its own."""

    centres: np.ndarray
    reach: np.ndarray


def _by_label(b: pa.RecordBatch, pivots: dict[tuple, Pivots]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Key, row numbers and unit vectors of a batch's rows for each label that has pivots."""
    column = b.column("embedding")
    start, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    label, size = b.column("label").to_numpy(), np.diff(start)
    for key in pivots:
        own = np.flatnonzero((label == key[0]) & (size == key[1]))
        if len(own):
            yield key, own, _unit(flat[start[own][:, None] + np.arange(key[1])])


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def with_reach(distinct: DataFrame, pivots: dict[tuple, Pivots]) -> dict[tuple, Pivots]:
    """The same pivots with the radius of each cell."""
    if not pivots:
        return pivots

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = {k: np.zeros(len(p.reach)) for k, p in pivots.items()}
        for b in batches:
            for key, _, x in _by_label(b, pivots):
                close = x @ pivots[key].centres.T
                np.maximum.at(most[key], close.argmax(1), _distance(close.max(1)))
        rows = [(*k, c, float(d)) for k, v in most.items() for c, d in enumerate(v)]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*rows)], names=["label", "n", "cell", "reach"])

    found = distinct.select("label", "embedding").mapInArrow(farthest, "label long, n long, cell long, reach double")
    out = {k: Pivots(p.centres, np.zeros(len(p.reach))) for k, p in pivots.items()}
    for r in found.groupBy("label", "n", "cell").agg(F.max("reach").alias("reach")).collect():
        out[r.label, r.n].reach[r.cell] = r.reach
    return out


def cell_rows(distinct: DataFrame, pivots: dict[tuple, Pivots], radius: float) -> DataFrame:
    """Each vector once with ``home`` true, and once for each lower cell whose vectors may be in its reach."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            home = np.zeros(b.num_rows, np.int64)
            rows, cells = [np.arange(b.num_rows)], [home]
            for key, own, x in _by_label(b, pivots):
                p, reach = pivots[key]
                close = x @ p.T
                home[own] = at = close.argmax(1)
                # Distance to the plane between the two pivots; a little slack for rounding.
                near = (close.max(1, keepdims=True) - close) <= (radius + 1e-9) * _distance(p @ p.T)[at] + 1e-12
                near &= _distance(close) <= reach + radius + 1e-6
                r, c = np.nonzero(near & (np.arange(len(p)) < at[:, None]))
                rows.append(own[r])
                cells.append(c)
            rows, cells = np.concatenate(rows), np.concatenate(cells)
            kept = b.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cells), pa.array(np.arange(len(rows)) < b.num_rows)],
                                             names=[*b.schema.names, "cell", "home"])

    columns = ", ".join(f"{n} {t}" for n, t in distinct.dtypes)
    return distinct.mapInArrow(assign, columns + ", cell long, home boolean")


def _centres(x: np.ndarray, k: int, steps: int = 4) -> np.ndarray:
    """``k`` unit vectors in the middle of clusters of ``x``."""
    p = x[:k]
    for _ in range(steps):
        home = (x @ p.T).argmax(1)
        total = np.zeros_like(p)
        np.add.at(total, home, x)
        p = _unit(np.where(np.abs(total).max(1, keepdims=True) > 1e-9, total, p))
    return p


def choose_pivots(distinct: DataFrame) -> dict[tuple[int, int], Pivots]:
    """Pivots of each label (and length of its vectors) that has enough vectors for two.

    They are found from a sample of bounded size.  Which ones are taken only matters for speed.
    """
    n = F.size("embedding").alias("n")
    sizes = distinct.groupBy("label", n).count().withColumn("pivots", F.sqrt("count") * PIVOT_SHARE)
    total = sizes.agg(F.sum("pivots")).first()[0] or 0
    wanted = (sizes.withColumn("pivots", F.floor(F.col("pivots") * min(1.0, MOST_PIVOTS / max(total, 1)))).filter("pivots >= 2")
              .withColumn("share", 2 * SAMPLE_ROWS * F.col("pivots") / F.col("count")).drop("count"))
    # A hash thins large labels before they are ranked.
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    first = Window.partitionBy("label", "n").orderBy("h", "id")
    some = (distinct.select("id", "label", n, "embedding", chance.alias("h")).join(wanted, ["label", "n"]).filter("h < share")
            .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= F.col("pivots") * SAMPLE_ROWS)
            .orderBy("label", "n", "rank").select("label", "n", "pivots", "embedding").collect())
    found: dict[tuple[int, int], list] = {}
    for r in some:
        found.setdefault((r.label, r.n, r.pivots), []).append(r.embedding)
    centres = {(label, size): _centres(_unit(np.array(v, np.float64)), k) for (label, size, k), v in found.items()}
    return {k: Pivots(p, np.full(len(p), 2.0)) for k, p in centres.items()}


def _join_block(df: pd.DataFrame) -> pd.DataFrame:
    """Links between the block's ``left`` and ``right`` rows, and who is connected in it.

    ``left`` rows are at home in the cell.  Links of two rows that both are get counted for the
    left one only, as the block with the sides exchanged counts the other.
    """
    left, right = df[df.side == 0], df[df.side == 1]
    if not len(left) or not len(right):
        return pd.DataFrame({"id": [], "n_links": [], "root": []})
    x = np.array(left.embedding.tolist(), np.float64)
    y = np.array(right.embedding.tolist(), np.float64)
    nx, ny = (np.sqrt((v * v).sum(1)) for v in (x, y))
    ids, other, weight = left.id.to_numpy(), right.id.to_numpy(), right.weight.to_numpy()
    own_weight, copied = left.weight.to_numpy(), ~right.home.to_numpy()
    links, back = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    root = {}

    def find(i: int) -> int:
        while (up := root.setdefault(i, i)) != i:
            root[i] = i = root.setdefault(up, up)
        return i

    for k in range(0, len(left), 512):
        near = (x[k:k + 512] @ y.T) >= COSINE * np.outer(nx[k:k + 512], ny)
        near &= ids[k:k + 512, None] != other[None]
        links[k:k + 512] = near @ weight
        back += own_weight[k:k + 512] @ near
        for r in np.flatnonzero(near.any(1)).tolist():
            found = {find(i) for i in (int(ids[k + r]), *other[near[r]].tolist())}
            low = min(found)
            for i in found:
                root[i] = low
    met = back > 0
    out = pd.DataFrame({"id": np.append(ids, other[met]), "n_links": np.append(links, (back * copied)[met])})
    return out.assign(root=[find(i) if i in root else i for i in out.id.tolist()])


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``vectors(vec_id, embedding, label)``."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("embedding", lambda v: v != 0), F.lit(False))
    base = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.when(usable, F.col("embedding")).alias("embedding"))
    keys = [F.xxhash64("label", "embedding").alias("key_a"), F.xxhash64("embedding", F.lit(1), "label").alias("key_b")]
    named = base.select("*", *keys)
    distinct = settled(named.filter("embedding IS NOT NULL").groupBy("key_a", "key_b").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "distinct_vectors")

    pivots = with_reach(distinct, choose_pivots(distinct))
    placed = cell_rows(distinct.select("id", "weight", "label", "embedding"), pivots,
                       float(np.sqrt(2 - 2 * COSINE))).withColumn("n", F.size("embedding"))
    cell = ["label", "n", "cell"]
    placed = settled(placed, "cells")
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = placed.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = placed.filter("home").select("*", F.lit(0).alias("side"), every.alias("j")).withColumn("i", F.col("own"))
    right = placed.select("*", F.lit(1).alias("side"), every.alias("i")).withColumn("j", F.col("own"))
    both = left.select(*cell, "i", "j", "side", "home", "id", "weight", "embedding").unionByName(
        right.select(*cell, "i", "j", "side", "home", "id", "weight", "embedding"))
    found = settled(both.groupBy(*cell, "i", "j").applyInPandas(
        _join_block, "id long, n_links long, root long"), "links")

    links = found.groupBy("id").agg(F.sum("n_links").alias("links"))
    known = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (distinct.select("key_a", "key_b", "id", "weight").join(links, "id").join(known, "id", "left")
              .select("key_a", "key_b", (F.col("weight") - 1 + F.col("links")).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    return (named.withColumn("used", F.col("embedding").isNotNull()).drop("embedding")
            .join(groups.withColumn("used", F.lit(True)), ["key_a", "key_b", "used"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
