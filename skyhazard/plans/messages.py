"""Queries over the two message topics (telemetry and turbulence reports).

Each function takes ``(spark, root)``, where ``root`` is the folder holding
the tables, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions import ordered as O
from skyhazard.operators import enrich as E
from skyhazard.operators import reports as R
from skyhazard.operators import telemetry as T
from skyhazard.operators import tracking as K
from skyhazard.operators import zones as Z
from skyhazard.schemas import FLIGHT_COLUMNS, REPORT_COLUMNS
from skyhazard.sinks import writers as W
from skyhazard.session import new_workspace
from skyhazard.sources import read_table

TAG = T.DEFAULT_TAG


def _telemetry(spark, root):
    return read_table(spark, root, "telemetry")


def _reports(spark, root):
    return read_table(spark, root, "report_messages")


def _width(spark, root, table):
    return O.bucket_width(read_table(spark, root, table).select("seq"), "seq")


# --- decoding and quarantine ---------------------------------------------------

def decode_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight rows from telemetry; rejected messages quarantined beside them."""
    out = new_workspace(spark, "decode_telemetry")
    classified = T.classify_telemetry(_telemetry(spark, root))
    W.write_accepted_and_rejects(classified, out, "flights", T.ACCEPTED, T.REJECT_REASONS,
                                 ["seq", *FLIGHT_COLUMNS])
    return spark.read.parquet(f"{out}/flights")


def decode_reports(spark: SparkSession, root: str) -> DataFrame:
    """Typed report rows from report messages; rejected messages quarantined beside them."""
    out = new_workspace(spark, "decode_reports")
    classified = R.classify_reports(_reports(spark, root))
    W.write_accepted_and_rejects(classified, out, "reports", R.ACCEPTED, R.REJECT_REASONS,
                                 ["seq", *REPORT_COLUMNS])
    return spark.read.parquet(f"{out}/reports")


def telemetry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry that is JSON but cannot become an aircraft state, written as a reject table."""
    out = new_workspace(spark, "telemetry_rejects")
    W.write_table(T.telemetry_rejects(_telemetry(spark, root)), f"{out}/telemetry_rejects")
    return spark.read.parquet(f"{out}/telemetry_rejects")


def report_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Report messages that decode but cannot become zones, written as a reject table."""
    out = new_workspace(spark, "report_rejects")
    W.write_table(R.report_rejects(_reports(spark, root)), f"{out}/report_rejects")
    return spark.read.parquet(f"{out}/report_rejects")


def message_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and outcome (accepted, dropped or a reject reason)."""
    t = (T.classify_telemetry(_telemetry(spark, root))
         .select(F.lit("telemetry").alias("topic"), "outcome"))
    r = (R.classify_reports(_reports(spark, root))
         .select(F.lit("reports").alias("topic"), "outcome"))
    return (t.unionByName(r).groupBy("topic", "outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


# --- staging --------------------------------------------------------------------------
#
# Queries that make several ordered passes over decoded messages decode them
# once into a table below their run folder (with the rejects beside it) and
# run the passes from that table, instead of re-parsing the JSON per branch.

def stage_flights(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Decoded telemetry flight rows written to ``out/flights``; rejects beside them."""
    W.write_accepted_and_rejects(T.classify_telemetry(_telemetry(spark, root)), out, "flights",
                                 T.ACCEPTED, T.REJECT_REASONS, ["seq", *FLIGHT_COLUMNS])
    return spark.read.parquet(f"{out}/flights")


def stage_reports(spark: SparkSession, root: str, out: str, position_only: bool = False) -> DataFrame:
    """Decoded reports written to ``out/reports``; rejects beside them."""
    classified = R.classify_reports(_reports(spark, root), position_only=position_only)
    W.write_accepted_and_rejects(classified, out, "reports", R.ACCEPTED, R.REJECT_REASONS,
                                 ["seq", *REPORT_COLUMNS])
    return spark.read.parquet(f"{out}/reports")


# --- aircraft state -------------------------------------------------------------

def _states(spark, root, tag=TAG):
    return T.aircraft_states(T.decode_telemetry(_telemetry(spark, root)), tag)


def aircraft_states(spark: SparkSession, root: str, tag: str = TAG) -> DataFrame:
    """The aircraft-state row the tracker emits for each accepted telemetry message."""
    return _states(spark, root, tag)


def latest_aircraft_state(spark: SparkSession, root: str) -> DataFrame:
    """Last-arrived state of every aircraft with its accepted message count."""
    return K.latest_aircraft_state(_states(spark, root))


def previous_contact(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted message with the same aircraft's previous last_contact (0 if none)."""
    flights = stage_flights(spark, root, new_workspace(spark, "previous_contact"))
    s = T.aircraft_states(flights).select("seq", "icao24", "last_contact")
    return K.previous_contact(s, O.bucket_width(flights.select("seq"), "seq"))


def out_of_order_positions(spark: SparkSession, root: str) -> DataFrame:
    """Messages that arrived after a newer position of the same aircraft."""
    flights = stage_flights(spark, root, new_workspace(spark, "out_of_order_positions"))
    return K.out_of_order_positions(flights, O.bucket_width(flights.select("seq"), "seq"))


# --- zones ------------------------------------------------------------------------

def _decoded_reports(spark, root):
    return R.decode_reports(_reports(spark, root))


def report_zones(spark: SparkSession, root: str) -> DataFrame:
    """One square hazard zone per accepted report."""
    return Z.report_zones(_decoded_reports(spark, root))


def zone_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every zone version with the arrival interval during which it was current."""
    reports = stage_reports(spark, root, new_workspace(spark, "zone_versions"))
    return Z.zone_versions(reports, O.bucket_width(reports.select("seq"), "seq"))


def compact_zone_versions(spark: SparkSession, root: str) -> DataFrame:
    """Zone versions with consecutive identical re-sent versions merged."""
    out = new_workspace(spark, "compact_zone_versions")
    reports = stage_reports(spark, root, out)
    w = O.bucket_width(reports.select("seq"), "seq")
    W.write_table(Z.zone_versions(reports, w), f"{out}/zone_versions")
    return Z.compact_versions(spark.read.parquet(f"{out}/zone_versions"), w)


def current_zones(spark: SparkSession, root: str) -> DataFrame:
    """The last-arrived version of every zone id.

    Only a report without a numeric position is rejected, as in the zone stream.
    """
    return Z.current_zones(stage_reports(spark, root, new_workspace(spark, "current_zones"), True))


def zones_as_of(spark: SparkSession, root: str, at_seq: int | None = None) -> DataFrame:
    """Zones current just before ``at_seq`` (default: the middle of the report seq range)."""
    if at_seq is None:
        lo, hi = _reports(spark, root).agg(F.min("seq"), F.max("seq")).first()
        at_seq = ((lo or 0) + (hi or 0)) // 2
    return Z.zones_as_of(stage_reports(spark, root, new_workspace(spark, "zones_as_of")), at_seq)


# --- enrichment ---------------------------------------------------------------------

def _versions(spark, root):
    reports = R.decode_reports(_reports(spark, root), position_only=True)
    return Z.zone_intervals(reports, _width(spark, root, "report_messages"))


def enriched_positions(spark: SparkSession, root: str, tag: str = TAG) -> DataFrame:
    """Aircraft states with ``active_hazards`` from the zones current at their arrival.

    A single lazy plan; the batch job below stages it through written tables.
    """
    return E.enrich_with_hazards(_states(spark, root, tag), _versions(spark, root))


def run_enrichment_job(spark: SparkSession, telemetry: DataFrame, reports: DataFrame, out: str,
                       tag: str = TAG) -> str:
    """The batch enrichment job, staged through tables below ``out``.

    1. Classify each topic once: accepted rows and rejects are written side
       by side (``aircraft_states``/``telemetry_rejects``,
       ``reports``/``report_rejects``).
    2. Build compacted zone versions from the written reports (``zone_versions``).
    3. Join the written states with the versions (``enriched_positions``).

    Each stage reads the previous stage's table, so the JSON is parsed once
    and a lost executor only recomputes from the last written table.
    Returns the path of the enriched table.
    """
    stage_enrichment_inputs(spark, telemetry, reports, out, tag)
    W.write_table(E.enrich_with_hazards(spark.read.parquet(f"{out}/aircraft_states"),
                                        spark.read.parquet(f"{out}/zone_versions")),
                  f"{out}/enriched_positions")
    return f"{out}/enriched_positions"


def stage_enrichment_inputs(spark: SparkSession, telemetry: DataFrame, reports: DataFrame,
                            out: str, tag: str = TAG) -> None:
    """Steps 1 and 2 of the enrichment job: ``aircraft_states`` and ``zone_versions`` tables."""
    tel = T.classify_telemetry(telemetry)
    W.write_split(tel, "outcome", T.ACCEPTED, T.state_columns(tag), f"{out}/aircraft_states",
                  T.REJECT_REASONS, ["seq", "value", "reason"], f"{out}/telemetry_rejects")
    rep = R.classify_reports(reports, position_only=True)
    W.write_split(rep, "outcome", R.ACCEPTED, ["seq", *REPORT_COLUMNS], f"{out}/reports",
                  R.REJECT_REASONS, ["seq", "value", "reason"], f"{out}/report_rejects")
    decoded = spark.read.parquet(f"{out}/reports")
    width = O.bucket_width(decoded.select("seq"), "seq")
    W.write_table(Z.zone_intervals(decoded, width), f"{out}/zone_versions")


def _enrichment_tables(spark, root, name):
    out = new_workspace(spark, name)
    run_enrichment_job(spark, _telemetry(spark, root), _reports(spark, root), out)
    return out


def enrich_positions_batch(spark: SparkSession, root: str, tag: str = TAG) -> DataFrame:
    """Batch as-of enrichment of stored telemetry; writes enriched positions and rejects."""
    out = _enrichment_tables(spark, root, "enrich_positions_batch")
    return spark.read.parquet(f"{out}/enriched_positions")


def hazard_exposure_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft: enriched positions, exposed positions and hazard entries."""
    out = _enrichment_tables(spark, root, "hazard_exposure_by_aircraft")
    return E.exposure_by_aircraft(spark.read.parquet(f"{out}/enriched_positions"))


def hazard_counts_by_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per intensity label: hazard entries and positions holding it."""
    out = _enrichment_tables(spark, root, "hazard_counts_by_intensity")
    return E.hazard_counts(spark.read.parquet(f"{out}/enriched_positions"))


def hazard_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft, runs of consecutive positions inside turbulence zones."""
    out = _enrichment_tables(spark, root, "hazard_encounters")
    enriched = spark.read.parquet(f"{out}/enriched_positions")
    return E.hazard_encounters(enriched, O.bucket_width(enriched.select("seq"), "seq"))


def _zone_matches(spark: SparkSession, root: str, name: str, carry: str) -> DataFrame:
    out = new_workspace(spark, name)
    stage_enrichment_inputs(spark, _telemetry(spark, root), _reports(spark, root), out)
    return E.hazard_matches(spark.read.parquet(f"{out}/aircraft_states"),
                            spark.read.parquet(f"{out}/zone_versions"), carry=(carry,))


def zone_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per zone id: positions inside one of its current versions and distinct aircraft."""
    return E.zone_hits(_zone_matches(spark, root, "zone_hits", "icao24"))


def zone_exposure_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per zone id and hour: positions inside its current version, to see how long re-sent reports keep it busy."""
    return E.zone_timeline(_zone_matches(spark, root, "zone_exposure_timeline", "last_contact"))


def aircraft_in_current_zones(spark: SparkSession, root: str) -> DataFrame:
    """Current zones containing each aircraft's latest position (arrival order ignored)."""
    latest = K.latest_aircraft_state(_states(spark, root))
    reports = stage_reports(spark, root, new_workspace(spark, "aircraft_in_current_zones"), True)
    return E.zones_containing(latest, Z.current_zones(reports))
