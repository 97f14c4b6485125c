"""Turbulence areas: observations that overlap in place and time, joined over any number of others.

Observations of one small cell of place and time always overlap, so only cells
are compared, however many observations a busy cell holds.  The bounds of two
cells mostly tell whether some of their observations overlap.  Where they leave it
open, and the cells aren't connected over others already, their distinct places
decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import geometry as G
from skyhazard.operators.components import components, settled

# Overlapping observations are less than this far apart in latitude and in longitude, rounded to DECIMALS.
REACH_DEG = 1.0
DECIMALS = 6
REACH_S = 3600
# Blocks in which cells find their neighbours: large enough that a cell looks into two along each axis at most.
BLOCK_DEG = 3 * REACH_DEG
BLOCK_S = 3 * REACH_S
# A coordinate beyond this is no place on a map; only equal ones share a cell.
FAR_DEG = 1e6


def _within(lat: Column, lon: Column, seconds: Column) -> Column:
    """Whether distances (those below 0 count as 0) are in reach."""
    near = lambda d: F.round(d, DECIMALS) < REACH_DEG
    return near(lat) & near(lon) & (seconds <= REACH_S)


def _apart(kind: str) -> tuple[Column, Column, Column]:
    """Per axis the least (``gap``) or greatest (``span``) distance between points of boxes ``a`` and ``b``."""
    sides = {"gap": ("lo", "hi"), "span": ("hi", "lo")}[kind]
    return tuple(F.greatest(F.col(f"a.{x}_{sides[0]}") - F.col(f"b.{x}_{sides[1]}"),
                            F.col(f"b.{x}_{sides[0]}") - F.col(f"a.{x}_{sides[1]}")) for x in ("lat", "lon", "time"))


def overlap_cells(observations: DataFrame) -> DataFrame:
    """Observations with their cell: any two of one cell overlap."""
    lat, lon = F.col("latitude"), F.col("longitude")
    side = REACH_DEG * 0.49
    far = F.when(F.greatest(F.abs(lat), F.abs(lon)) > FAR_DEG, F.struct(lat, lon))
    return observations.select("first_seq", "turbulence_intensity", "time", lat.alias("lat"), lon.alias("lon"),
                               G.cell_of(lat, side).alias("cy"), G.cell_of(lon, side).alias("cx"),
                               F.floor(F.col("time") * 2 / REACH_S).alias("ct"), far.alias("far"))


def _neighbours(cells: DataFrame) -> DataFrame:
    """Pairs of cells (``a.id < b.id``) with points that may overlap; ``sure`` if all of them do."""
    axes = (("by", "lat", REACH_DEG, BLOCK_DEG), ("bx", "lon", REACH_DEG, BLOCK_DEG), ("bt", "time", REACH_S, BLOCK_S))
    # A cell is in the block of its lowest corner and looks around in all those that its neighbours' corners may be in.
    around = cells
    for block, c, reach, side in axes:
        around = around.withColumn(block, F.explode(G.cells_between(F.col(f"{c}_lo") - 1.5 * reach, F.col(f"{c}_hi") + reach, side)))
    homes = cells.withColumns({block: G.cell_of(F.col(f"{c}_lo"), side) for block, c, _, side in axes})
    # The size of the cells' table tells little about that of the rows made from it, so neither side is broadcast.
    met = around.alias("a").join(homes.hint("merge").alias("b"), [F.col(f"a.{x[0]}") == F.col(f"b.{x[0]}") for x in axes])
    met = met.filter((F.col("a.id") < F.col("b.id")) & _within(*_apart("gap")))
    return met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), _within(*_apart("span")).alias("sure"))


def _linked(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` of cells of which some places overlap."""
    one, other = (places.select(F.col("id").alias(k), F.struct(*[c for c in places.columns if c != "id"]).alias(f"{k}_at"))
                  for k in ("a", "b"))
    both = pairs.join(one, "a").join(other, "b").select(
        F.col("a").alias("id_a"), F.col("b").alias("id_b"), F.col("a_at").alias("a"), F.col("b_at").alias("b"))
    return both.filter(_within(*_apart("gap"))).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def turbulence_areas(observations: DataFrame) -> DataFrame:
    """One row per area with its extent, duration, number of observations and their intensities.

    An area is named by the lowest ``first_seq`` in it.  An observation that
    overlaps no other is an area of its own; without observations there are no areas.
    """
    cell = ["cy", "cx", "ct", "far"]
    bounds = [f(c).alias(f"{c}_{end}") for c in ("lat", "lon", "time") for f, end in ((F.min, "lo"), (F.max, "hi"))]
    rows = settled(overlap_cells(observations), "overlap_cells")
    cells = settled(rows.groupBy(*cell).agg(
        F.min("first_seq").alias("id"), F.count("*").alias("reports"),
        F.collect_set("turbulence_intensity").alias("intensities"), *bounds), "cells")
    pairs = settled(_neighbours(cells), "neighbours")
    joined = settled(components(pairs.filter("sure")), "joined_cells")

    # Pairs that their bounds leave open matter only between cells that aren't connected yet.
    group = lambda k: joined.select(F.col("id").alias(k), F.col("component").alias(f"{k}_group"))
    unsure = (pairs.filter("NOT sure").join(group("a"), "a", "left").join(group("b"), "b", "left")
              .withColumns({f"{k}_group": F.coalesce(f"{k}_group", k) for k in ("a", "b")}).filter("a_group <> b_group"))
    unsure = settled(unsure, "open_pairs")
    places = (rows.groupBy(*cell, "lat", "lon").agg(F.min("time").alias("time_lo"), F.max("time").alias("time_hi"))
              .withColumns({"lat_lo": F.col("lat"), "lat_hi": F.col("lat"), "lon_lo": F.col("lon"), "lon_hi": F.col("lon")}))
    same = [places[c].eqNullSafe(cells[c]) for c in cell]
    places = places.join(cells.select("id", *cell), same).select("id", *[f"{c}_{e}" for c in ("lat", "lon", "time") for e in ("lo", "hi")])
    bridges = unsure.join(_linked(unsure.select("a", "b"), places), ["a", "b"])
    merged = components(bridges.select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))

    named = (cells.join(joined, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
             .join(merged.select(F.col("id").alias("group"), "component"), "group", "left")
             .withColumn("first_seq", F.coalesce("component", "group")))
    seen = (named.select("first_seq", F.explode("intensities").alias("intensity")).groupBy("first_seq")
            .agg(F.array_sort(F.collect_set("intensity")).alias("intensities")))
    extent = named.groupBy("first_seq").agg(
        F.min("time_lo").alias("start_time"), F.max("time_hi").alias("end_time"), F.sum("reports").alias("reports"),
        F.min("lat_lo").alias("min_lat"), F.max("lat_hi").alias("max_lat"),
        F.min("lon_lo").alias("min_lon"), F.max("lon_hi").alias("max_lon"))
    return (extent.join(seen, "first_seq", "left")
            .withColumn("intensities", F.coalesce("intensities", F.array().cast("array<string>"))))
