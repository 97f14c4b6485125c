"""Flown tracks: an aircraft's positions split where it was silent for long.

One aircraft can hold a large share of all rows, so its positions are first cut
into ranges of time.  Each range gives the pieces of tracks in it, with their ends
and lengths, and pieces of neighbouring ranges are then joined where the gap
between them is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# A longer silence ends a track.
GAP_S = 1800


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on the sphere between two points in degrees."""
    half = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def track_points(flights: DataFrame, width: float) -> DataFrame:
    """One row per aircraft and time of position, from the row that was stored first.

    Rows without an aircraft, time or position are left out; a coordinate of 0
    counts as missing.  ``range`` numbers spans of ``width`` seconds.
    """
    rows = (flights.filter(F.col("icao24").isNotNull() & F.col("time_position").isNotNull()
                           & (F.col("latitude") != 0) & (F.col("longitude") != 0))
            .select("icao24", F.floor(F.col("time_position") / F.lit(float(width))).cast("long").alias("range"),
                    F.col("time_position").alias("time"), "seq", F.col("latitude").alias("lat"),
                    F.col("longitude").alias("lon"), "callsign"))
    same_range = Window.partitionBy("icao24", "range").orderBy("time", "seq")
    rows = rows.withColumn("before", F.lag("time").over(same_range))
    return rows.filter(F.col("before").isNull() | (F.col("before") != F.col("time"))).drop("before", "seq")


def _joined(rows: DataFrame, keys: list[str], gap_s: float) -> DataFrame:
    """Number (``track``) the runs of rows whose gaps are short, and measure the way across each gap (``leg``)."""
    order = Window.partitionBy(*keys).orderBy("start_time")
    end = F.lag(F.struct("end_time", "end_lat", "end_lon")).over(order)
    d = rows.withColumn("__end", end)
    near = F.coalesce(F.col("start_time") - F.col("__end.end_time") <= F.lit(gap_s), F.lit(False))
    leg = great_circle_km(F.col("__end.end_lat"), F.col("__end.end_lon"), F.col("start_lat"), F.col("start_lon"))
    return (d.withColumn("leg", F.when(near, leg).otherwise(0.0))
            .withColumn("track", F.sum(F.when(near, 0).otherwise(1)).over(order)).drop("__end"))


def _merged(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run that ``_joined`` has numbered."""
    first = {c: F.min_by(c, "start_time").alias(c) for c in ("start_lat", "start_lon")}
    last = {c: F.max_by(c, "end_time").alias(c) for c in ("end_lat", "end_lon")}
    named = F.when(F.col("callsign") != "", F.col("start_time"))
    return rows.groupBy(*keys, "track").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.min_by("callsign", named).alias("callsign"), F.sum("points").alias("points"),
        *first.values(), *last.values(),
        F.sum(F.col("distance_km") + F.col("leg")).alias("distance_km")).drop("track")


def flight_tracks(flights: DataFrame, width: float, gap_s: float = GAP_S) -> DataFrame:
    """One row per track with its ends, callsign, number of points and distance flown.

    A track starts at an aircraft's first point and at each that comes more than
    ``gap_s`` seconds after the one before.  Its callsign is the earliest that isn't empty.
    """
    steps = track_points(flights, width).select(
        "icao24", "range", F.col("time").alias("start_time"), F.col("time").alias("end_time"), "callsign",
        F.lit(1).cast("long").alias("points"), F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"),
        F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon"), F.lit(0.0).alias("distance_km"))
    pieces = _merged(_joined(steps, ["icao24", "range"], gap_s), ["icao24", "range"]).drop("range")
    tracks = _merged(_joined(pieces, ["icao24"], gap_s), ["icao24"])
    return tracks.select("icao24", "start_time", "end_time", "callsign", "points", "start_lat", "start_lon",
                         "end_lat", "end_lon", "distance_km")


def turbulence_map(points: DataFrame, observations: DataFrame) -> DataFrame:
    """Turbulence observations per aircraft-hour in every one-degree cell with traffic or observations.

    ``points`` come from ``track_points``.  An aircraft counts once per hour and cell.
    Places outside the globe's range of degrees are left out; a cell without traffic has no rate.
    """
    def cells(rows: DataFrame, lat: str, lon: str) -> DataFrame:
        on_globe = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)
        return rows.filter(on_globe).withColumns({"cell_lat": F.floor(lat), "cell_lon": F.floor(lon)})

    cell = ["cell_lat", "cell_lon"]
    hours = (cells(points, "lat", "lon").select(*cell, "icao24", F.floor(F.col("time") / 3600).alias("hour")).distinct()
             .groupBy(*cell).agg(F.count("*").alias("aircraft_hours")))
    reports = cells(observations, "latitude", "longitude").groupBy(*cell).agg(F.count("*").alias("reports"))
    return (hours.join(reports, cell, "full")
            .select(*cell, F.coalesce("aircraft_hours", F.lit(0)).alias("aircraft_hours"),
                    F.coalesce("reports", F.lit(0)).alias("reports"))
            .withColumn("rate", F.when(F.col("aircraft_hours") > 0, F.col("reports") / F.col("aircraft_hours"))))
