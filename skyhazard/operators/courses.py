"""Which zones lie ahead of an aircraft that keeps its present course.

The course is a straight line in degrees.  It is cut into the grid cells that it
passes, and each zone is looked up in the cells that it touches, so the join is
an equi-join; the times at which the line enters and leaves the square then
decide.  The cells of very long courses grow with them, so that no speed makes
more than a few dozen cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import geometry as G
from skyhazard.functions import slots as L

METRES_PER_DEGREE = 111_320.0
HORIZON_S = 1800.0
# Cells along each axis that a course passes at most.
COURSE_CELLS = 16
# Slack for rounding where a course leaves a column of cells, in parts of a cell.
_EDGE = 1e-3


def _cos(degrees: Column) -> Column:
    """Cosine that is exactly 0 for right angles, so that a course due east keeps its latitude."""
    return F.when(F.pmod(degrees, F.lit(180.0)) == 90.0, F.lit(0.0)).otherwise(F.cos(F.radians(degrees)))


def _sin(degrees: Column) -> Column:
    return F.when(F.pmod(degrees, F.lit(180.0)) == 0.0, F.lit(0.0)).otherwise(F.sin(F.radians(degrees)))


def courses(latest: DataFrame, horizon_s: float = HORIZON_S) -> DataFrame:
    """Start (``x``, ``y``), degrees per second (``dx``, ``dy``) and end of every aircraft's course.

    ``latest`` holds the flight columns of each aircraft's last message.  Aircraft
    without a position, speed or direction are left out; a coordinate of 0 counts as missing.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    speed, track = F.col("velocity"), F.col("true_track")
    d = (latest.filter((lat != 0) & (lon != 0) & speed.isNotNull() & track.isNotNull())
         .select("icao24", "seq", lon.alias("x"), lat.alias("y"),
                 (speed * _sin(track) / (METRES_PER_DEGREE * F.cos(F.radians(lat)))).alias("dx"),
                 (speed * _cos(track) / METRES_PER_DEGREE).alias("dy"))
         .withColumn("x_end", F.col("x") + F.col("dx") * horizon_s)
         .withColumn("y_end", F.col("y") + F.col("dy") * horizon_s))
    return d.filter(G.is_finite(F.col("x_end")) & G.is_finite(F.col("y_end")))


def course_cells(lines: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Each course once for every grid cell (``level``, ``cx``, ``cy``) that it passes."""
    x, y, x_end, y_end = (F.col(c) for c in ("x", "y", "x_end", "y_end"))
    longest = F.greatest(F.abs(x_end - x), F.abs(y_end - y))
    level = F.col("level")
    side = F.lit(float(cell_deg)) * F.pow(F.lit(2.0), level)
    d = lines.withColumn("level", L.level_of(longest / COURSE_CELLS, cell_deg))
    d = d.withColumn("cx", F.explode(L.slots_between(F.least(x, x_end), F.greatest(x, x_end), level, cell_deg)))

    slack = side * _EDGE

    def height(edge: Column, steep: Column) -> Column:
        """Latitude at which the course meets a column's edge; that of an end if it hardly leaves the column."""
        part = (edge - x) / F.nullif(x_end - x, F.lit(0.0))
        within = y + F.greatest(F.least(part, F.lit(1.0)), F.lit(0.0)) * (y_end - y)
        return F.when(F.abs(x_end - x) < slack, steep).otherwise(within)

    one, other = height(F.col("cx") * side, y), height((F.col("cx") + 1) * side, y_end)
    return d.withColumn("cy", F.explode(L.slots_between(
        F.least(one, other) - slack, F.greatest(one, other) + slack, level, cell_deg)))


def _times(start: Column, speed: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """When a coordinate that moves evenly is above ``low`` and below ``high``: from, to."""
    to_low, to_high = ((edge - start) / F.nullif(speed, F.lit(0.0)) for edge in (low, high))
    never, ever = F.lit(float("inf")), F.lit(float("-inf"))
    still = F.when((start > low) & (start < high), ever).otherwise(never)
    return (F.when(speed == 0, still).otherwise(F.least(to_low, to_high)),
            F.when(speed == 0, never).otherwise(F.greatest(to_low, to_high)))


def zones_ahead(lines: DataFrame, zones: DataFrame, horizon_s: float = HORIZON_S,
                cell_deg: float = 1.0) -> DataFrame:
    """``(icao24, seq, zone_id, hazard_type, eta_s)`` for each zone that a course enters in time.

    A zone around the start isn't ahead.  Edges are outside, so a start on an edge
    counts if the course leads inward, after 0 seconds, and a course along one doesn't.
    """
    paths = course_cells(lines, cell_deg)
    g = F.col("geometry")
    squares = zones.select("zone_id", "hazard_type", g[0]["lon"].alias("x_lo"), g[1]["lon"].alias("x_hi"),
                           g[0]["lat"].alias("y_lo"), g[2]["lat"].alias("y_hi"))
    squares = squares.filter(G.is_finite(F.col("x_lo")) & G.is_finite(F.col("y_lo")))
    squares = L.at_levels(squares, L.levels_in_use(paths))
    for cell, low, high in (("cx", "x_lo", "x_hi"), ("cy", "y_lo", "y_hi")):
        squares = squares.withColumn(cell, F.explode(
            L.slots_between(F.col(low), F.col(high), F.col("level"), cell_deg)))
    x_in, x_out = _times(F.col("x"), F.col("dx"), F.col("x_lo"), F.col("x_hi"))
    y_in, y_out = _times(F.col("y"), F.col("dy"), F.col("y_lo"), F.col("y_hi"))
    enter, leave = F.greatest(x_in, y_in), F.least(x_out, y_out)
    met = (paths.join(squares, ["level", "cx", "cy"])
           .filter((enter >= 0) & (enter < leave) & (enter < F.lit(float(horizon_s))))
           .select("icao24", "seq", "zone_id", "hazard_type", (enter + 0.0).alias("eta_s")))
    return met.dropDuplicates(["icao24", "zone_id"])


def first_ahead(ahead: DataFrame) -> DataFrame:
    """Per aircraft the number of zones ahead and the first one; on a tie that with the lowest id."""
    return (ahead.groupBy("icao24", "seq")
            .agg(F.count("*").alias("zones"), F.min(F.struct("eta_s", "zone_id", "hazard_type")).alias("first"))
            .select("icao24", "seq", "zones", "first.zone_id", "first.hazard_type", "first.eta_s"))
