"""Planar geometry as column expressions: hazard squares, grid cells, point in ring.

Coordinates are degrees, planar, with no wrap at +-180.  Containment is
strict: points on an edge or a vertex are outside, as for a polygon's
interior.  Rings close implicitly (the last vertex connects to the first).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RING_TYPE = "array<struct<lon:double,lat:double>>"

# Half the side of the square zone drawn around a turbulence report, in degrees.
ZONE_HALF_WIDTH = 0.5


def square(lon: Column, lat: Column, half: float = ZONE_HALF_WIDTH) -> Column:
    """The four corners of the square around (lon, lat), counter-clockwise from south-west."""
    def corner(x, y):
        return F.struct(x.alias("lon"), y.alias("lat"))
    return F.array(corner(lon - half, lat - half), corner(lon + half, lat - half),
                   corner(lon + half, lat + half), corner(lon - half, lat + half))


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def cell_of(c: Column, cell_deg: float) -> Column:
    """Grid cell index of a finite coordinate."""
    return F.floor(c / F.lit(float(cell_deg))).cast("long")


def cells_between(lo: Column, hi: Column, cell_deg: float) -> Column:
    """Cell indexes covering the closed range [lo, hi]."""
    return F.sequence(cell_of(lo, cell_deg), cell_of(hi, cell_deg))


def ring_bounds(ring: Column) -> tuple[Column, Column, Column, Column]:
    """(min lon, min lat, max lon, max lat) of a ring."""
    lons = F.transform(ring, lambda p: p["lon"])
    lats = F.transform(ring, lambda p: p["lat"])
    return F.array_min(lons), F.array_min(lats), F.array_max(lons), F.array_max(lats)


def ring_edges(ring: Column) -> Column:
    """The ring's edges as ``(ax, ay, bx, by)``, the last vertex joined back to the first."""
    n = F.size(ring)
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.element_at(ring, i + 1)["lon"].alias("ax"), F.element_at(ring, i + 1)["lat"].alias("ay"),
        F.element_at(ring, F.pmod(i + 1, n) + 1)["lon"].alias("bx"),
        F.element_at(ring, F.pmod(i + 1, n) + 1)["lat"].alias("by")))


def edges_contain(edges: Column, x: Column, y: Column) -> Column:
    """Strict point-in-ring test over precomputed edges (see ``ring_contains``).

    Edges that lie wholly above, below or left of the point may be missing.
    """
    def cross(e):
        return (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])

    def on_edge(e):
        return ((cross(e) == 0)
                & (x >= F.least(e["ax"], e["bx"])) & (x <= F.greatest(e["ax"], e["bx"]))
                & (y >= F.least(e["ay"], e["by"])) & (y <= F.greatest(e["ay"], e["by"])))

    def crosses(e):
        return ((e["ay"] > y) != (e["by"] > y)) & ((cross(e) > 0) == (e["by"] > e["ay"]))

    crossings = F.size(F.filter(edges, crosses))
    return F.coalesce(~F.exists(edges, on_edge) & (F.pmod(crossings, F.lit(2)) == 1), F.lit(False))


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Strict point-in-ring test by ray crossing, with boundary points outside.

    For each edge a -> b (the last vertex joined back to the first):
    ``cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)``.  The point is on
    the boundary when some edge has cross 0 and the point lies in that edge's
    box; an edge is crossed when ``(ay > y) != (by > y)`` and
    ``(cross > 0) == (by > ay)``.  Inside means not on the boundary and an odd
    number of crossed edges.  Rings with fewer than 3 vertices contain nothing.
    """
    return F.coalesce(F.size(ring) >= 3, F.lit(False)) & edges_contain(ring_edges(ring), x, y)
