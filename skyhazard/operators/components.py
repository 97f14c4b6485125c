"""Connected components of a graph given as rows, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.session import new_workspace


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``edges(a, b)``; component is its smallest id.

    Alternates two steps until no edge changes: every id passes its smallest
    neighbour to its larger ones, then to its smaller ones.  Edges turn into
    stars around the smallest id after a number of steps that grows with the
    logarithm of the longest path.  Neighbour lists are never gathered: a step
    is one minimum per id (combined before the shuffle) and one join, which
    adaptive execution splits for ids with very many neighbours.  Loops and
    repeated edges are harmless, null ids are left out.
    """
    a, b = F.col("a"), F.col("b")
    e = settled(edges.filter(a.isNotNull() & b.isNotNull() & (a != b))
                .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    seen = None
    while True:
        # Larger neighbours: the smallest of an id and its neighbours takes them over.
        both = e.unionByName(e.select(b.alias("a"), a.alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        large = (both.join(low, "a").filter(b > a)
                 .select(b.alias("a"), F.col("low").alias("b")).distinct())
        # Smaller neighbours: the smallest one takes over the others and the id itself.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a")
                 .select(F.explode(F.array(a, b)).alias("a"), F.col("low").alias("b"))
                 .filter(a != b).distinct())
        e = settled(small, "edges")
        # The sum of the edges' hashes tells whether a step has changed any.
        now = e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = e.select(b.alias("id"), b.alias("component")).distinct()
    return e.select(a.alias("id"), b.alias("component")).unionByName(roots)
