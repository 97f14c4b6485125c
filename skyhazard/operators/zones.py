"""Turbulence zones built from decoded reports.

Each accepted report draws a square of +-0.5 degrees around its position.
Its zone id is ``<turbulence_type>_<time_observed>`` with a missing part
printed as ``None``; the id carries no location, so a later report with the
same type and time replaces the zone wherever it is.  The zone's label is
the report's intensity.  Zones never expire.

A report stream therefore defines versions: each report of an id is current
from its own arrival until the next report of the same id arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import geometry as G
from skyhazard.functions import ordered as O


def zone_id(turbulence_type: Column, time_observed: Column, *extra: Column) -> Column:
    """``<type>_<time>`` with an absent or null part printed as ``None``.

    ``extra`` columns widen the key (for example the report's position, so
    that distant reports with the same type and time stay separate zones).
    """
    parts = [turbulence_type, time_observed, *extra]
    return F.concat_ws("_", *[F.coalesce(p.cast("string"), F.lit("None")) for p in parts])


def report_zones(reports: DataFrame) -> DataFrame:
    """One square zone per decoded report: seq, zone_id, hazard_type, geometry."""
    return reports.select(
        "seq", zone_id(F.col("turbulence_type"), F.col("time_observed")).alias("zone_id"),
        F.col("turbulence_intensity").alias("hazard_type"),
        G.square(F.col("longitude"), F.col("latitude")).alias("geometry"))


def _zone_rows(reports: DataFrame, order: str = "seq") -> DataFrame:
    return reports.select(
        "seq", zone_id(F.col("turbulence_type"), F.col("time_observed")).alias("zone_id"),
        F.col("turbulence_intensity").alias("hazard_type"), "latitude", "longitude",
        *([] if order == "seq" else [order]))


def zone_versions(reports: DataFrame, width: float | None = None) -> DataFrame:
    """Every version of every zone with the arrival interval during which it was current.

    ``valid_from`` is the report's seq and ``valid_to`` the seq of the next
    report of the same id (null for the last); ``first_seq`` is the id's first
    seq.  A version is current for positions with valid_from < seq <= valid_to.
    Computed with skew-safe ordered scans, so a hot id is split across tasks.
    """
    z = _zone_rows(reports)
    if width is None:
        width = O.bucket_width(reports.select("seq"), "seq")
    z = O.next_value(z, ["zone_id"], ["seq"], "seq", "valid_to", width)
    firsts = z.groupBy("zone_id").agg(F.min("seq").alias("first_seq"))
    return (z.join(firsts, "zone_id")
            .select(F.col("seq").alias("valid_from"), "zone_id", "hazard_type", "latitude",
                    "longitude", "valid_to", "first_seq"))


def compact_versions(versions: DataFrame, width: float,
                     order: tuple[str, ...] = ("valid_from",),
                     order_key: str = "first_seq") -> DataFrame:
    """Merge consecutive identical versions of each id into single intervals.

    A run is a maximal sequence of consecutive versions (by ``order``, which
    starts with ``valid_from``) with equal hazard_type, latitude and
    longitude, null equal to null.  The run keeps the first version's
    ``valid_from``, the last one's ``valid_to`` and counts its versions in
    ``reports``.
    """
    order = list(order)
    props = F.struct("hazard_type", "latitude", "longitude")
    v = O.previous_value(versions, ["zone_id"], order, props, "__prev", width)
    same = (F.col("__prev").isNotNull()
            & F.col("__prev.hazard_type").eqNullSafe(F.col("hazard_type"))
            & F.col("__prev.latitude").eqNullSafe(F.col("latitude"))
            & F.col("__prev.longitude").eqNullSafe(F.col("longitude")))
    v = v.withColumn("__start", F.when(~same, F.struct(*order)))
    v = O.max_before(v, ["zone_id"], order, "__start", "__start_before", width)
    v = v.withColumn("__run", F.coalesce("__start", "__start_before"))
    return (v.groupBy("zone_id", "__run")
            .agg(F.max_by("valid_to", F.struct(*order)).alias("valid_to"),
                 F.first("hazard_type").alias("hazard_type"),
                 F.first("latitude").alias("latitude"),
                 F.first("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("reports"),
                 F.min(order_key).alias(order_key))
            .select(F.col("__run.valid_from").alias("valid_from"), "zone_id", "valid_to",
                    "hazard_type", "latitude", "longitude", "reports", order_key))


def run_intervals(rows: DataFrame, width: float, order: tuple[str, ...] = ("valid_from",),
                  order_key: str = "first_seq") -> DataFrame:
    """Validity intervals of each zone's runs of identical versions, for joins.

    ``rows`` holds one row per report: zone_id, hazard_type, latitude,
    longitude, the ``order`` columns (the first named ``valid_from``) and
    ``order_key``.  A run starts at a report whose content differs from the
    previous report of the same id; it lasts until the next run starts, which
    is exactly the interval the merged versions cover.  Two ordered passes:
    one over all reports to find run starts, one over the (far fewer) starts
    to find where each run ends.  Returns zone_id, hazard_type, latitude,
    longitude, valid_from, valid_to and ``order_key``.
    """
    order = list(order)
    props = F.struct("hazard_type", "latitude", "longitude")
    v = O.previous_value(rows, ["zone_id"], order, props, "__prev", width)
    same = (F.col("__prev").isNotNull()
            & F.col("__prev.hazard_type").eqNullSafe(F.col("hazard_type"))
            & F.col("__prev.latitude").eqNullSafe(F.col("latitude"))
            & F.col("__prev.longitude").eqNullSafe(F.col("longitude")))
    starts = v.filter(~same).drop("__prev")
    starts = O.next_value(starts, ["zone_id"], order, "valid_from", "valid_to", width)
    return starts.select("zone_id", "hazard_type", "latitude", "longitude", "valid_from",
                         "valid_to", order_key)


def zone_intervals(reports: DataFrame, width: float) -> DataFrame:
    """Compacted zone validity intervals by arrival seq, ready for the as-of join."""
    z = _zone_rows(reports).withColumn("valid_from", F.col("seq"))
    firsts = z.groupBy("zone_id").agg(F.min("seq").alias("first_seq"))
    return run_intervals(z.join(firsts, "zone_id").drop("seq"), width)


def zone_versions_by_time(reports: DataFrame, width: float) -> DataFrame:
    """Zone versions ordered by (ingestion_timestamp, seq), compacted.

    A version is current at time t when valid_from < t <= valid_to, where
    valid_from is its report's ingestion time and valid_to the next report
    of the same id.  Reports without an ingestion time never count.  The
    hazard order key is the id's first report as (time, seq).
    """
    r = reports.filter(F.col("ingestion_timestamp").isNotNull())
    zid = zone_id(F.col("turbulence_type"), F.col("time_observed"))
    z = r.select("seq", zid.alias("zone_id"),
                 F.col("turbulence_intensity").alias("hazard_type"), "latitude", "longitude",
                 F.col("ingestion_timestamp").alias("valid_from"))
    firsts = z.groupBy("zone_id").agg(F.min(F.struct("valid_from", "seq")).alias("first_report"))
    return run_intervals(z.join(firsts, "zone_id"), width, order=("valid_from", "seq"),
                           order_key="first_report")


def compact_zone_versions(reports: DataFrame) -> DataFrame:
    """Zone versions of decoded reports with re-sent identical versions merged."""
    width = O.bucket_width(reports.select("seq"), "seq")
    return compact_versions(zone_versions(reports, width), width)


def last_versions(reports: DataFrame) -> DataFrame:
    """The last-arrived version of every zone id, with the id's first arrival and version count.

    The ids' highest seqs are found first and joined back, so that the text of
    the reports is neither sorted nor carried through the aggregation.
    """
    z = _zone_rows(reports)
    last = z.groupBy("zone_id").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("seq"),
                                    F.count(F.lit(1)).alias("versions"))
    return (z.join(last, ["zone_id", "seq"]).dropDuplicates(["zone_id", "seq"])
            .select("zone_id", "hazard_type", "latitude", "longitude", "first_seq",
                    F.col("seq").alias("last_seq"), "versions"))


def current_zones(reports: DataFrame) -> DataFrame:
    """The last version of every zone id as a square, replaced whole, nulls included."""
    return last_versions(reports).select(
        "zone_id", "hazard_type", G.square(F.col("longitude"), F.col("latitude")).alias("geometry"),
        "first_seq", "last_seq", "versions")


def zones_as_of(reports: DataFrame, at_seq: int) -> DataFrame:
    """Zones current just before arrival point ``at_seq`` (reports with seq < at_seq)."""
    return last_versions(reports.filter(F.col("seq") < F.lit(at_seq))).drop("versions")
