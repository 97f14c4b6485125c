"""Point-in-ring containment and the cell join against brute force."""

import random

from pyspark.sql import functions as F

from skyhazard.functions import geometry as G
from skyhazard.operators import spatial as S

CONCAVE = [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]


def _inside(ring, x, y):
    """Plain Python ray crossing with boundary points outside."""
    n = len(ring)
    crossings = 0
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return False
        if (ay > y) != (by > y) and (cross > 0) == (by > ay):
            crossings += 1
    return n >= 3 and crossings % 2 == 1


def _ring_col(ring):
    return F.array(*[F.struct(F.lit(float(x)).alias("lon"), F.lit(float(y)).alias("lat"))
                     for x, y in ring]).cast(G.RING_TYPE)


def test_concave_ring_cases(spark):
    pts = [(1, 1, True), (1, 2, True), (2, 3, False), (5, 2, False), (2, 2, False),
           (4, 1, False), (3, 3, False)]
    df = spark.createDataFrame([(float(x), float(y), w) for x, y, w in pts],
                               "x double, y double, want boolean")
    got = df.select("want", G.ring_contains(_ring_col(CONCAVE), F.col("x"), F.col("y"))
                    .alias("got")).collect()
    assert all(r.want == r.got for r in got)
    empty = df.select(G.ring_contains(_ring_col(CONCAVE[:2]), F.col("x"), F.col("y"))
                      .alias("got")).collect()
    assert not any(r.got for r in empty)


def test_cell_join_equals_brute_force(spark):
    rnd = random.Random(11)
    rings = []
    for rid in range(25):
        cx, cy = rnd.uniform(-10, 10), rnd.uniform(-10, 10)
        k = rnd.randint(3, 8)
        ring = [(round(cx + rnd.uniform(-3, 3) * 4) / 4, round(cy + rnd.uniform(-3, 3) * 4) / 4)
                for _ in range(k)]
        if rnd.random() < 0.5:
            ring = ring[::-1]
        rings.append((rid, ring))
    points = [(pid, round(rnd.uniform(-13, 13) * 4) / 4, round(rnd.uniform(-13, 13) * 4) / 4)
              for pid in range(800)]
    expected = {(pid, rid) for pid, x, y in points for rid, ring in rings if _inside(ring, x, y)}
    rdf = spark.createDataFrame(
        [(rid, [{"lon": float(x), "lat": float(y)} for x, y in ring]) for rid, ring in rings],
        "rid int, ring " + G.RING_TYPE)
    pdf = spark.createDataFrame(points, "pid int, x double, y double")
    for cell in (0.5, 1.0, 3.0):
        m = S.join_points_in_rings(S.point_cells(pdf, "x", "y", cell, zero_is_missing=False),
                                   S.ring_cells(rdf, "ring", cell), "x", "y")
        got = [(r.pid, r.rid) for r in m.collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected
