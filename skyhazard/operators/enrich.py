"""As-of hazard enrichment: which zones known at that moment contain each position.

Each position sees, for every zone id, only the version current when the
position arrived (valid_from < at <= valid_to), never a later one.  Its
``active_hazards`` lists the labels of the containing versions ordered by the
id's first report, keeping duplicates and nulls, and is ``[]`` when nothing
matches or a coordinate is null or 0.  Every position gives exactly one row.

Plan: versions are compacted (re-sent identical reports merge) and exploded to
grid cells and slots of arrival.  Positions and versions are gathered per cell and
slot, and these lists joined.  The exact box and validity tests compare two lists
at once, as a position may lie in thousands of zones, and the labels found are
joined back to the positions on their key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from skyhazard.functions import ordered as O
from skyhazard.functions import slots as L
from skyhazard.operators import spatial as S


# Shortest slot of time in which positions and observations are brought together.
SLOT_S = 3600.0
# Slots of arrival.  A busy id's versions are in one or two, those that stay current in up to all.
ARRIVAL_SLOTS = 64
CELL = ("cx", "cy", "slot")
# A position may lie in thousands of zones, so a task of the join gets about so many positions.
POSITIONS_PER_TASK = 20_000
# Pairs of a position and a version that are tested at once, and labels that are handed on at once.
PAIRS_AT_ONCE = 1 << 18
LABELS_AT_ONCE = 1 << 20


def _valid_at(at: Column, ties_count: bool = False) -> Column:
    start, end = F.col("valid_from"), F.col("valid_to")
    if ties_count:
        return (start <= at) & (end.isNull() | (at < end))
    return (start < at) & (end.isNull() | (at <= end))


def _arrival_slot(positions: DataFrame, at: str) -> tuple[Callable[[Column], Column], int]:
    """Numbers the slots of arrivals, in their order, from 0 to ``ARRIVAL_SLOTS`` - 1; null comes last.

    The middle 98 percent of the ``positions`` bound them; what lies outside is in the first or last slot.
    Also returns the number of positions.
    """
    ends, count = positions.agg(F.percentile_approx(at, [0.01, 0.99], 1000), F.count(F.lit(1))).first()
    low, high = ends or (0, 0)
    width = (high - low) / ARRIVAL_SLOTS or 1.0
    last = F.lit(ARRIVAL_SLOTS - 1).cast("long")
    return (lambda c: F.when(c.isNull() | (c >= F.lit(high)), last).otherwise(
        F.least(F.greatest(F.floor((c - F.lit(low)) / F.lit(float(width))), F.lit(0)), last))), count


def _on_cells(positions: DataFrame, versions: DataFrame, key: str, at: str, x: str, y: str, carry: tuple[str, ...],
              order_key: str, cell_deg: float, zero_is_missing: bool) -> tuple[DataFrame, DataFrame]:
    """Positions and zone versions with the cells and slots they are in (``CELL``), dealt out by these.

    A position is in one of them, a version in all that it touches.
    """
    slot, count = _arrival_slot(positions, at)
    pts = S.point_cells(positions.select(key, *carry, *{at, x, y} - {key, *carry}),
                        x, y, cell_deg, zero_is_missing)
    # Both sides are small next to their cells and matches, so their sizes don't tell how many tasks these need.
    tasks = max(positions.sparkSession.sparkContext.defaultParallelism, -(-count // POSITIONS_PER_TASK))
    cells = S.square_cells(
        versions.select("zone_id", "hazard_type", F.col("latitude").alias("__zlat"),
                        F.col("longitude").alias("__zlon"), "valid_from", "valid_to",
                        F.col(order_key).alias("__order")).repartition(tasks),
        lon="__zlon", lat="__zlat", cell_deg=cell_deg)
    cells = cells.withColumn("slot", F.explode(F.sequence(
        slot(F.col("valid_from")), slot(F.col("valid_to")))))
    return pts.withColumn("slot", slot(F.col(at))).repartition(tasks, *CELL), cells.repartition(tasks, *CELL)


def hazard_matches(positions: DataFrame, versions: DataFrame, *, key: str = "seq",
                   at: str = "seq", x: str = "lon", y: str = "lat",
                   carry: tuple[str, ...] = (), order_key: str = "first_seq",
                   cell_deg: float = S.DEFAULT_CELL_DEG,
                   zero_is_missing: bool = True, ties_count: bool = False) -> DataFrame:
    """One row per (position, zone version) where the version was current and contains it.

    ``versions`` needs zone_id, hazard_type, latitude, longitude, valid_from,
    valid_to and ``order_key``.  With ``ties_count`` a position also sees the reports
    of its own moment.  Returns ``key``, ``carry`` columns, zone_id, hazard_type and
    ``order_key``.  The range of arrivals is read first, so pass written positions.
    """
    pts, cells = _on_cells(positions, versions, key, at, x, y, carry, order_key, cell_deg, zero_is_missing)
    # The size of a table of versions tells little about that of its cells, so neither side is broadcast.
    m = S.join_points_in_squares(pts, cells.hint("merge"), x, y, _valid_at(F.col(at), ties_count), ("slot",))
    return m.select(key, *carry, "zone_id", "hazard_type", F.col("__order").alias(order_key))


def _numbers(values: pa.Array) -> np.ndarray:
    """Numbers without nulls; NaN is greater than all others, as in SQL."""
    found = pc.fill_null(values, 0).to_numpy(zero_copy_only=False)
    return np.where(np.isnan(found), np.inf, found) if found.dtype.kind == "f" else found


def _changes(values: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before; those of a struct by any of its fields."""
    if pa.types.is_struct(values.type):
        return np.logical_or.reduce([_changes(field) for field in values.flatten()])
    return pc.fill_null(pc.not_equal(values[1:], values[:-1]), True).to_numpy(zero_copy_only=False)


def _labels(batches: Iterator[pa.RecordBatch], key: str, ties_count: bool) -> Iterator[pa.RecordBatch]:
    """The labels of the versions that each position lies in, for lists of both that share a cell and slot.

    ``positions`` are sorted by key and ``zones`` in the order of labels.  Positions of one
    key and cell share a row; those outside all zones have none.
    """
    below = np.less_equal if ties_count else np.less
    before_end = np.less if ties_count else np.less_equal
    for batch in batches:
        positions, zones = batch.column("positions"), batch.column("zones")
        p_ends, z_ends = positions.offsets.to_numpy(), zones.offsets.to_numpy()
        positions, zones = positions.values, zones.values
        keys, hazards = positions.field("key"), zones.field("hazard_type")
        at, x, y = (_numbers(positions.field(c))[:, None] for c in ("at", "x", "y"))
        start, end, x_lo, x_hi, y_lo, y_hi = (
            _numbers(zones.field(c)) for c in ("valid_from", "valid_to", "x_lo", "x_hi", "y_lo", "y_hi"))
        lasting = zones.field("valid_to").is_null().to_numpy(zero_copy_only=False)
        new_key = np.ones(len(keys) + 1, bool)
        new_key[1:-1] = _changes(keys)
        new_key[p_ends] = True
        rows = np.flatnonzero(new_key)

        found, sizes, labels, n = [], [], [], 0

        def gathered() -> pa.RecordBatch:
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), hazards.take(pa.array(np.concatenate(labels))))
            return pa.RecordBatch.from_arrays([keys.take(pa.array(np.concatenate(found))), lists], [key, "active_hazards"])

        for (first, last), (a, b) in zip(np.searchsorted(rows, np.stack([p_ends[:-1], p_ends[1:]], 1)),
                                         np.stack([z_ends[:-1], z_ends[1:]], 1)):
            step = max(1, PAIRS_AT_ONCE // (b - a))
            for r in range(first, last, step):
                some = rows[r:min(r + step, last) + 1]
                p = slice(some[0], some[-1])
                inside = below(start[a:b], at[p]) & (before_end(at[p], end[a:b]) | lasting[a:b])
                inside &= (x_lo[a:b] < x[p]) & (x[p] < x_hi[a:b])
                inside &= (y_lo[a:b] < y[p]) & (y[p] < y_hi[a:b])
                row, zone = np.nonzero(inside)
                if len(some) - 1 < len(inside):
                    row = np.searchsorted(some, row + some[0], "right") - 1
                    order = np.lexsort((zone, row))
                    row, zone = row[order], zone[order]
                size = np.bincount(row, minlength=len(some) - 1)
                found.append(some[:-1][size > 0])
                sizes.append(size[size > 0])
                labels.append(zone + a)
                n += len(zone)
                if n >= LABELS_AT_ONCE:
                    yield gathered()
                    found, sizes, labels, n = [], [], [], 0
        if n:
            yield gathered()


def enrich_with_hazards(positions: DataFrame, versions: DataFrame, *, key: str = "seq",
                        at: str = "seq", x: str = "lon", y: str = "lat",
                        order_key: str = "first_seq", cell_deg: float = S.DEFAULT_CELL_DEG,
                        zero_is_missing: bool = True, ties_count: bool = False) -> DataFrame:
    """``positions`` plus ``active_hazards``: a left as-of spatial join, one row per position."""
    pts, cells = _on_cells(positions, versions, key, at, x, y, (), order_key, cell_deg, zero_is_missing)
    pts = (pts.filter(F.col(at).isNotNull()).groupBy(*CELL)
           .agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("key"), F.col(at).alias("at"), F.col(x).alias("x"),
                                                     F.col(y).alias("y")))).alias("positions")))
    cells = (cells.filter("valid_from IS NOT NULL").groupBy(*CELL)
             .agg(F.sort_array(F.collect_list(F.struct("__order", "hazard_type", "valid_from", "valid_to",
                                                       "x_lo", "x_hi", "y_lo", "y_hi"))).alias("zones")))
    hits = (pts.join(cells.hint("merge"), list(CELL)).select("positions", "zones")
            .mapInArrow(partial(_labels, key=key, ties_count=ties_count),
                        StructType([positions.schema[key]]).add("active_hazards", ArrayType(StringType()))))
    empty = F.array().cast("array<string>")
    return (positions.join(hits, key, "left")
            .withColumn("active_hazards", F.coalesce("active_hazards", empty)))


def zones_containing(states: DataFrame, zones: DataFrame,
                     cell_deg: float = S.DEFAULT_CELL_DEG) -> DataFrame:
    """(icao24, zone_id, hazard_type) for each square zone strictly containing a state's point.

    ``zones`` carries the square as ``geometry`` (corners counter-clockwise
    from south-west); the test uses those corner values.  Null or zero
    coordinates match nothing.
    """
    g = F.col("geometry")
    boxes = zones.select("zone_id", "hazard_type",
                         g[0]["lon"].alias("x_lo"), g[1]["lon"].alias("x_hi"),
                         g[0]["lat"].alias("y_lo"), g[2]["lat"].alias("y_hi"))
    pts = S.point_cells(states.select("icao24", "lon", "lat"), "lon", "lat", cell_deg)
    m = S.join_points_in_squares(pts, S.box_cells(boxes, cell_deg), "lon", "lat")
    return m.select("icao24", "zone_id", "hazard_type")


def exposure_by_aircraft(enriched: DataFrame) -> DataFrame:
    """Per aircraft: positions, positions with a hazard, and hazard entries (nulls included)."""
    n = F.size("active_hazards")
    return (enriched.groupBy("icao24")
            .agg(F.count(F.lit(1)).alias("positions"),
                 F.count_if(n > 0).alias("exposed"),
                 F.sum(n).cast("long").alias("entries")))


def hazard_counts(enriched: DataFrame) -> DataFrame:
    """Per hazard label (null its own group): entries and positions holding it.

    A position's labels are counted in its own list first, so no distinct count is needed.
    """
    labels = F.array_distinct("active_hazards")
    held = F.transform(labels, lambda h: F.struct(h.alias("hazard"), F.size(
        F.filter("active_hazards", lambda x: x.eqNullSafe(h))).alias("n")))
    e = enriched.select(F.explode(held).alias("e"))
    return (e.groupBy(F.col("e.hazard").alias("hazard"))
            .agg(F.sum("e.n").alias("entries"), F.count(F.lit(1)).alias("positions")))


def zone_hits(matches: DataFrame, key: str = "seq") -> DataFrame:
    """Per zone id: positions inside one of its current versions, and distinct aircraft.

    One version of an id is current at a time, so a position meets an id once.
    """
    return (matches.groupBy("zone_id")
            .agg(F.count(key).alias("positions"),
                 F.count_distinct("icao24").alias("aircraft")))


def zone_timeline(matches: DataFrame) -> DataFrame:
    """Per zone id and hour: positions that were inside its current version; a null time is an hour of its own."""
    hour = (F.floor(F.col("last_contact") / 3600) * 3600).cast("long")
    return matches.groupBy("zone_id", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("positions"))


def hazard_encounters(enriched: DataFrame, width: float) -> DataFrame:
    """Encounters: per aircraft, maximal runs of consecutive positions inside a zone.

    Positions are ordered by seq per icao24; a run is a maximal sequence of
    consecutive positions with a non-empty ``active_hazards``.  One row per
    run: icao24, first_seq, last_seq, positions, entries (hazard entries,
    nulls included) and hazards (distinct non-null labels, sorted).  Runs
    are found with the skew-safe ordered scans, which carry only the number of
    a position's hazards and its distinct labels; labels are gathered per run
    with ``collect_set``, bounded by the number of distinct labels.
    """
    n = F.size("active_hazards")
    e = enriched.select("seq", "icao24", (n > 0).alias("__ex"), n.alias("__n"), F.array_distinct("active_hazards").alias("__h"))
    e = O.previous_value(e, ["icao24"], ["seq"], "__ex", "__prev_ex", width, default=False)
    e = (e.filter("__ex").withColumn("__start", F.when(~F.col("__prev_ex"), F.col("seq")))
         .select("seq", "icao24", "__n", "__h", "__start"))
    e = O.max_before(e, ["icao24"], ["seq"], "__start", "__start_before", width)
    # Every row has a first label, which may be null; it stands for the row in the counts.
    runs = e.select("icao24", F.coalesce("__start", "__start_before").alias("__run"), "seq", "__n",
                    F.posexplode("__h").alias("__pos", "__label"))
    first = F.col("__pos") == 0
    return (runs.groupBy("icao24", "__run")
            .agg(F.max("seq").alias("last_seq"), F.count_if(first).alias("positions"),
                 F.sum(F.when(first, F.col("__n"))).cast("long").alias("entries"),
                 F.array_sort(F.collect_set("__label")).alias("hazards"))
            .withColumnRenamed("__run", "first_seq"))


def missed_warnings(states: DataFrame, observations: DataFrame, width: float) -> DataFrame:
    """Per observation, the positions and aircraft that flew into it before its report arrived.

    A position missed the warning if its seq is below that of the observation's first report, it
    isn't older than the observation, and it lies in the open square around it.  The join is on
    a grid cell and a slot of time.  An observation takes part from its own time to the latest
    time of any position before its report.  ``width`` is that of ranges of seqs.
    """
    timed = states.select("seq", "icao24", "lon", "lat", F.col("last_contact").alias("at")).filter("at IS NOT NULL")
    arrivals = timed.select("seq", "at", F.lit(False).alias("report")).unionByName(
        observations.select(F.col("first_seq").alias("seq"), F.lit(None).cast("double").alias("at"), F.lit(True).alias("report")))
    last = (O.max_before(arrivals.withColumn("all", F.lit(0)), ["all"], ["seq"], "at", "until", width)
            .filter("report").select(F.col("seq").alias("first_seq"), "until"))
    open_ = (observations.select("first_seq", "longitude", "latitude", "time").join(last, "first_seq").filter("until >= time")
             .withColumn("level", L.level_of(F.col("until") - F.col("time"), SLOT_S)))
    levels = L.levels_in_use(open_)
    slots = open_.withColumn("slot", F.explode(L.slots_between(F.col("time"), F.col("until"), F.col("level"), SLOT_S)))
    points = L.at_levels(S.point_cells(timed, "lon", "lat"), levels).withColumn(
        "slot", L.slot_of(F.col("at"), F.col("level"), SLOT_S))
    met = S.join_points_in_squares(points, S.square_cells(slots), "lon", "lat",
                                   (F.col("seq") < F.col("first_seq")) & (F.col("at") >= F.col("time")), ("level", "slot"))
    missed = (met.groupBy("first_seq", "icao24").agg(F.count("*").alias("n"))
              .groupBy("first_seq").agg(F.sum("n").alias("positions"), F.count("*").alias("aircraft")))
    return (observations.join(missed, "first_seq", "left")
            .select("first_seq", "time_observed", "latitude", "longitude", "turbulence_intensity", "delay_s",
                    F.coalesce("positions", F.lit(0)).alias("positions"), F.coalesce("aircraft", F.lit(0)).alias("aircraft")))
