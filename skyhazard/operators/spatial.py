"""Spatial joins of points with squares and rings on a grid of cells.

A bare "point inside polygon" condition plans as a nested-loop join.  Here
every point gets one grid cell, ``(floor(x / c), floor(y / c))``, and every
polygon is exploded over the cells its bounding box touches.  The join is
then an equi-join on the cell, followed by the exact containment test.  A
point has one cell, so no (point, polygon) pair appears twice.  Which side
is broadcast is left to the planner and adaptive execution, which only
broadcast a side whose measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import geometry as G

# Cell side in degrees.  A 1-degree hazard square touches at most 4 cells.
DEFAULT_CELL_DEG = 1.0
# Slack for rounding at a cell's border, in parts of a cell.
_EDGE = 1e-6


def point_cells(points: DataFrame, x: str, y: str, cell_deg: float = DEFAULT_CELL_DEG,
                zero_is_missing: bool = True) -> DataFrame:
    """Points that can match, with their cell (``cx``, ``cy``).

    A null, NaN or infinite coordinate matches nothing; so does an exact 0
    when ``zero_is_missing`` (a zero coordinate counts as missing).
    """
    ok = G.is_finite(F.col(x)) & G.is_finite(F.col(y))
    if zero_is_missing:
        ok = ok & (F.col(x) != 0) & (F.col(y) != 0)
    return (points.filter(ok)
            .withColumn("cx", G.cell_of(F.col(x), cell_deg))
            .withColumn("cy", G.cell_of(F.col(y), cell_deg)))


def square_cells(zones: DataFrame, lon: str = "longitude", lat: str = "latitude",
                 cell_deg: float = DEFAULT_CELL_DEG,
                 half: float = G.ZONE_HALF_WIDTH) -> DataFrame:
    """Each square zone once per cell it touches, with its open box ``x_lo < x < x_hi``.

    Zones with a non-finite centre contain nothing and are left out.
    """
    z = (zones.filter(G.is_finite(F.col(lon)) & G.is_finite(F.col(lat)))
         .withColumn("x_lo", F.col(lon) - half).withColumn("x_hi", F.col(lon) + half)
         .withColumn("y_lo", F.col(lat) - half).withColumn("y_hi", F.col(lat) + half))
    return box_cells(z, cell_deg)


def box_cells(boxes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Each row once per cell of its box given in columns ``x_lo, x_hi, y_lo, y_hi``."""
    b = boxes.filter(G.is_finite(F.col("x_lo")) & G.is_finite(F.col("x_hi"))
                     & G.is_finite(F.col("y_lo")) & G.is_finite(F.col("y_hi")))
    return (b.withColumn("cx", F.explode(G.cells_between(F.col("x_lo"), F.col("x_hi"), cell_deg)))
             .withColumn("cy", F.explode(G.cells_between(F.col("y_lo"), F.col("y_hi"), cell_deg))))


def ring_cells(rings: DataFrame, ring: str = "ring", cell_deg: float = DEFAULT_CELL_DEG,
               span: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Each ring once per cell of its bounding box, with the box in ``x_lo..y_hi``.

    Each cell gets only the ring's edges that decide about points in it
    (``__edges``): those level with the cell and not left of it, as a point is
    inside if an odd number of edges lies to its right.  Cells without any hold no
    point of the ring and are left out, as are rings with fewer than 3 vertices or a
    non-finite vertex.  ``span``, the points' least and greatest x and y, keeps a far
    vertex from making cells that no point lies in.
    """
    r = F.col(ring)
    finite = F.forall(r, lambda p: G.is_finite(p["lon"]) & G.is_finite(p["lat"]))
    x_lo, y_lo, x_hi, y_hi = G.ring_bounds(r)
    z = (rings.filter(r.isNotNull() & (F.size(r) >= 3) & finite)
         .withColumn("x_lo", x_lo).withColumn("x_hi", x_hi)
         .withColumn("y_lo", y_lo).withColumn("y_hi", y_hi)
         .withColumn("__edges", G.ring_edges(r)))
    box = [F.col(c) for c in ("x_lo", "x_hi", "y_lo", "y_hi")]
    if span:
        limits = [F.lit(float(v)) for v in span]
        z = z.filter((box[0] <= limits[1]) & (box[1] >= limits[0])
                     & (box[2] <= limits[3]) & (box[3] >= limits[2]))
        box = [F.greatest(box[0], limits[0]), F.least(box[1], limits[1]),
               F.greatest(box[2], limits[2]), F.least(box[3], limits[3])]
    # Slack for rounding: an edge too many changes nothing.
    low, high = (lambda c: (F.col(c) - _EDGE) * cell_deg), (lambda c: (F.col(c) + 1 + _EDGE) * cell_deg)
    z = z.withColumn("cy", F.explode(G.cells_between(box[2], box[3], cell_deg)))
    z = z.withColumn("__edges", F.filter("__edges", lambda e: (F.least(e["ay"], e["by"]) <= high("cy"))
                                         & (F.greatest(e["ay"], e["by"]) >= low("cy"))))
    z = z.withColumn("cx", F.explode(G.cells_between(box[0], box[1], cell_deg)))
    z = z.withColumn("__edges", F.filter("__edges", lambda e: F.greatest(e["ax"], e["bx"]) >= low("cx")))
    return z.filter(F.size("__edges") > 0)


def _box(x: Column, y: Column) -> Column:
    return ((F.col("x_lo") < x) & (x < F.col("x_hi"))
            & (F.col("y_lo") < y) & (y < F.col("y_hi")))


def join_points_in_squares(points: DataFrame, cells: DataFrame, x: str, y: str,
                           condition: Column | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a point (from ``point_cells``) and a square (from ``square_cells``) containing it.

    The open box test is exact for squares; ``condition`` adds any further
    predicate, such as the as-of validity of a zone version.  Both sides must
    also agree in the columns ``also``.
    """
    cond = _box(F.col(x), F.col(y))
    if condition is not None:
        cond = cond & condition
    return points.join(cells, ["cx", "cy", *also]).filter(cond).drop("cx", "cy")


def join_points_in_rings(points: DataFrame, cells: DataFrame, x: str, y: str,
                         condition: Column | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a point and a ring strictly containing it.

    ``points`` come from ``point_cells`` and ``cells`` from ``ring_cells``.
    Box test first, then ray crossing over the ring's precomputed edges.  Both
    sides must also agree in the columns ``also``.  The size of a table of rings
    tells little about that of its cells, so neither side is broadcast.
    """
    cond = _box(F.col(x), F.col(y))
    if condition is not None:
        cond = cond & condition
    joined = points.join(cells.hint("merge"), ["cx", "cy", *also]).filter(cond)
    return (joined.filter(G.edges_contain(F.col("__edges"), F.col(x), F.col(y)))
            .drop("cx", "cy", "__edges"))
