"""Flights against hazards: zones as of ingestion time, advisories, zones ahead, and flown tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions import ordered as O
from skyhazard.operators import advisories as A
from skyhazard.operators import areas as AR
from skyhazard.operators import courses as P
from skyhazard.operators import enrich as E
from skyhazard.operators import reports as R
from skyhazard.operators import telemetry as T
from skyhazard.operators import tracking as K
from skyhazard.operators import tracks as TR
from skyhazard.operators import zones as Z
from skyhazard.operators.components import settled
from skyhazard.plans import messages as M
from skyhazard.sinks import writers as W
from skyhazard.session import new_workspace
from skyhazard.sources import read_table


def enrich_flights(flights: DataFrame, reports: DataFrame, width: float) -> DataFrame:
    """``seq, icao24, active_hazards`` for every flights row, as of its ingestion time."""
    versions = Z.zone_versions_by_time(reports, width)
    positions = flights.select("seq", "icao24", "longitude", "latitude", "ingestion_timestamp")
    out = E.enrich_with_hazards(positions, versions, key="seq", at="ingestion_timestamp",
                                x="longitude", y="latitude", order_key="first_report")
    return out.select("seq", "icao24", "active_hazards")


def enrich_flights_asof(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: every stored flight row tagged with the zones known at its ingestion time."""
    out = new_workspace(spark, "enrich_flights_asof")
    W.write_table(R.decode_reports(read_table(spark, root, "report_messages"), position_only=True),
                  f"{out}/reports")
    reports = spark.read.parquet(f"{out}/reports")
    width = O.bucket_width(reports.select("ingestion_timestamp"), "ingestion_timestamp")
    W.write_table(enrich_flights(read_table(spark, root, "flights"), reports, width),
                  f"{out}/enriched_flights")
    return spark.read.parquet(f"{out}/enriched_flights")


def advisories_in_force(advisories: DataFrame) -> DataFrame:
    """Distinct advisories with their ring and when they hold (``in_force_from``, ``in_force_to``).

    The window stated in the properties decides.  Without a stated start an
    advisory holds from the first poll that returned it, and without a stated
    end until its source is polled next after the last one that did.
    """
    d = A.with_validity(A.advisory_dedup(advisories))
    polls = advisories.select("source", F.col("ingested_at").alias("last_ingested")).distinct()
    polls = O.next_value(polls, ["source"], ["last_ingested"], "last_ingested", "next_poll",
                         O.bucket_width(advisories.select("ingested_at"), "ingested_at"))
    return d.join(polls, ["source", "last_ingested"], "left").select(
        F.col("first_seq").alias("advisory_seq"), "source", "type", A.single_ring().alias("ring"),
        F.coalesce("valid_from", "first_ingested").alias("in_force_from"),
        F.coalesce("valid_to", "next_poll", "last_ingested").alias("in_force_to"))


def advisories_at(flights: DataFrame, advisories: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Flight positions inside advisories in force at their ingestion time.

    Containment is strict, against the advisory's single ring.
    """
    areas = settled(advisories_in_force(advisories).filter("ring IS NOT NULL").withColumnsRenamed(
        {"in_force_from": "valid_from", "in_force_to": "valid_to"}), "advisories_in_force")
    points = flights.select("seq", "icao24", "longitude", "latitude", "ingestion_timestamp")
    return A.points_in_areas(points, areas, "ingestion_timestamp", cell_deg).select(
        "seq", "icao24", "advisory_seq", "source", "type")


def advisories_at_positions(spark: SparkSession, root: str) -> DataFrame:
    """Flight positions tagged with the advisories in force whose polygons contain them."""
    return advisories_at(read_table(spark, root, "flights"), read_table(spark, root, "advisories"))


def verify_advisories(spark: SparkSession, root: str) -> DataFrame:
    """How many pilot reports, and of which intensities, each advisory was confirmed by while it was valid."""
    out = new_workspace(spark, "verify_advisories")
    W.write_table(A.warned_areas(read_table(spark, root, "advisories")), f"{out}/areas")
    reports = R.report_dedup(R.decode_reports(read_table(spark, root, "report_messages")))
    W.write_table(reports.select("longitude", "latitude", "turbulence_intensity",
                                 R.observed_epoch(F.col("time_observed")).alias("time")), f"{out}/reports")
    return A.confirmed_by_reports(spark.read.parquet(f"{out}/areas"), spark.read.parquet(f"{out}/reports"))


def upcoming_hazards(spark: SparkSession, root: str, horizon_s: float = P.HORIZON_S) -> DataFrame:
    """The first turbulence zone that each aircraft enters soon if it keeps its course, and the time left."""
    out = new_workspace(spark, "upcoming_hazards")
    flights = M.stage_flights(spark, root, out)
    W.write_table(P.courses(K.current_positions(flights), horizon_s), f"{out}/courses")
    zones = Z.current_zones(M.stage_reports(spark, root, out, position_only=True))
    return P.first_ahead(P.zones_ahead(spark.read.parquet(f"{out}/courses"), zones, horizon_s))


def flight_tracks(spark: SparkSession, root: str, gap_s: float = TR.GAP_S) -> DataFrame:
    """Every aircraft's flown tracks, rebuilt from the stored positions."""
    flights = read_table(spark, root, "flights")
    return TR.flight_tracks(flights, O.bucket_width(flights.select("time_position"), "time_position"), gap_s)


def turbulence_map(spark: SparkSession, root: str) -> DataFrame:
    """Where pilots report turbulence most often for the traffic flown, per one-degree cell."""
    flights = read_table(spark, root, "flights")
    points = TR.track_points(flights, O.bucket_width(flights.select("time_position"), "time_position"))
    reports = R.report_dedup(R.decode_reports(read_table(spark, root, "report_messages")))
    return TR.turbulence_map(points, R.observations(reports))


def missed_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft that flew into an observed turbulence before its report arrived: what delays in the feed cost."""
    out = new_workspace(spark, "missed_warnings")
    states = T.aircraft_states(M.stage_flights(spark, root, out))
    W.write_table(R.observations(R.report_dedup(M.stage_reports(spark, root, out))), f"{out}/observations")
    return E.missed_warnings(states, spark.read.parquet(f"{out}/observations"), O.bucket_width(states.select("seq"), "seq"))


def turbulence_areas(spark: SparkSession, root: str) -> DataFrame:
    """Where and how long pilots met turbulence: their observations joined into areas."""
    out = new_workspace(spark, "turbulence_areas")
    return AR.turbulence_areas(R.observations(R.report_dedup(M.stage_reports(spark, root, out))))
