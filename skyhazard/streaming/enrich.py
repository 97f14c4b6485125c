"""Stream enrichment: tag each position with the zones known at the moment it arrived.

Both topics are merged into one tagged stream.  Each micro-batch adds its decoded
positions and reports to tables that keep all of them.  Only the zones that its
reports touch get new versions, so a batch without reports reads no old ones.
Topics may land unevenly: when a report comes in after positions that arrived later
than it, those inside one of its zone's squares are tagged again, and readers take
the last tags of a position.  The result is therefore the same for any micro-batch
split.

A batch writes its own folders, a replayed one writes them again, and nothing is
rewritten.  Zone versions and exposure counts are kept as changes that readers merge.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions import ordered as O
from skyhazard.operators import enrich as E
from skyhazard.operators import reports as R
from skyhazard.operators import telemetry as T
from skyhazard.operators import zones as Z
from skyhazard.session import new_workspace
from skyhazard.sinks import changes as L
from skyhazard.sinks import writers as W
from skyhazard.sources import read_topic_stream
from skyhazard.streaming import common as C

EXPOSURE = "icao24 string, positions bigint, exposed bigint, entries bigint"


class Arrival(NamedTuple):
    """How positions and reports are ordered: which reports a position has seen.

    A position has seen the reports whose ``report_time`` is below its own column ``at``,
    and with ``ties_count`` also those of the same moment.  ``intervals`` makes zone
    versions of reports, whose ids' first reports stand in column ``first``.  Column
    ``seq`` of a position is its id.
    """

    at: str
    report_time: str
    ties_count: bool
    intervals: Callable[[DataFrame, float], DataFrame]
    first: str
    time_type: str
    position_id: str
    first_type: str

    @property
    def versions(self) -> str:
        return (f"zone_id string, hazard_type string, latitude double, longitude double, valid_from {self.time_type}, "
                f"valid_to {self.time_type}, {self.first} {self.first_type}, written_by bigint")

    @property
    def enriched(self) -> str:
        return (f"seq {self.position_id}, icao24 string, lat double, lon double, alt double, velocity double, "
                "last_contact double, processed_by string, active_hazards array<string>")

    def matching(self) -> dict:
        """Arguments of the as-of join."""
        return {"at": self.at, "order_key": self.first, "ties_count": self.ties_count}


# One sequence number orders the messages of both topics.
BY_SEQ = Arrival("seq", "seq", False, Z.zone_intervals, "first_seq", "bigint", "bigint", "bigint")


def merge_versions(changes: DataFrame) -> DataFrame:
    """Of each zone the versions that the last batch to touch it has written."""
    newest = changes.groupBy("zone_id").agg(F.max("written_by").alias("written_by"))
    return changes.join(newest, ["zone_id", "written_by"]).select(*changes.columns)


def positions_to_revise(earlier: DataFrame, reports: DataFrame, new_reports: DataFrame,
                        arrival: Arrival = BY_SEQ) -> DataFrame:
    """Those of the ``earlier`` positions whose tags ``new_reports`` can change.

    A late report can add its own square, end the version before it, and move its
    zone in the order of hazards.  All of this concerns only positions that arrived
    after it and lie in a square of any of the zone's ``reports``.
    """
    zid = Z.zone_id(F.col("turbulence_type"), F.col("time_observed")).alias("zone_id")
    since = new_reports.groupBy(zid).agg(F.min(arrival.report_time).alias("valid_from"))
    squares = (reports.select(zid, "latitude", "longitude").distinct().join(since, "zone_id")
               .withColumn("hazard_type", F.lit(None).cast("string"))
               .withColumn("valid_to", F.lit(None).cast(arrival.time_type))
               .withColumn(arrival.first, F.lit(0)))
    touched = E.hazard_matches(earlier, squares, **arrival.matching()).select("seq").distinct()
    return earlier.join(touched, "seq", "left_semi")


def last_tags(spark: SparkSession, out: str, before: int | None = None, arrival: Arrival = BY_SEQ) -> DataFrame:
    """Every position that the stream below ``out`` has tagged, with its last tags.

    ``before`` leaves out what that micro-batch and later ones wrote.
    """
    first = C.read_batches(spark, f"{out}/enriched", arrival.enriched, before)
    if not L.exists(spark, f"{out}/revised"):
        return first
    revised = spark.read.parquet(f"{out}/revised")
    if before is not None:
        revised = revised.filter(F.col("batch") < before)
    newest = revised.groupBy("seq").agg(F.max("batch").alias("batch"))
    revised = revised.join(newest, ["seq", "batch"]).drop("batch")
    return first.join(revised, "seq", "left_anti").unionByName(revised)


def exposure_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-aircraft exposure counts of the stream below ``out``: the sum of all batches' changes."""
    return L.read_merged(spark, f"{out}/exposure_changes", EXPOSURE, _add_up)


def _add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("icao24").agg(
        *[F.sum(c).alias(c) for c in ("positions", "exposed", "entries")])


def _negative(counts: DataFrame) -> DataFrame:
    return counts.select("icao24", *[(-F.col(c)).alias(c) for c in ("positions", "exposed", "entries")])


def _touched_reports(spark: SparkSession, out: str, new_reports: DataFrame, batch_id: int) -> DataFrame:
    """All reports so far of the zones that ``new_reports`` touch."""
    zid = Z.zone_id(F.col("turbulence_type"), F.col("time_observed"))
    ids = new_reports.select(zid.alias("zone_id")).distinct()
    reports = C.read_batches(spark, f"{out}/reports", new_reports.schema, batch_id + 1)
    return reports.withColumn("zone_id", zid).join(ids, "zone_id", "left_semi").drop("zone_id")


def tag_batch(spark: SparkSession, out: str, batch_id: int, arrival: Arrival = BY_SEQ, echo_rows: int = 0) -> None:
    """Tag a micro-batch's positions, which lie with its reports below ``out``.

    The batch's folders of ``aircraft_states`` and ``reports`` are read.  ``echo_rows`` > 0
    also prints that many enriched positions, for watching a running stream.
    """
    states = spark.read.parquet(C.batch_dir(f"{out}/aircraft_states", batch_id))
    new_reports = spark.read.parquet(C.batch_dir(f"{out}/reports", batch_id))
    first_report = new_reports.agg(F.min(arrival.report_time)).first()[0]
    if first_report is not None:
        reports = _touched_reports(spark, out, new_reports, batch_id)
        width = O.bucket_width(reports.select(arrival.report_time), arrival.report_time)
        changed = arrival.intervals(reports, width).withColumn("written_by", F.lit(batch_id).cast("long"))
        L.write_changes(changed, f"{out}/zone_versions", batch_id, arrival.versions, merge_versions)
    versions = L.read_merged(spark, f"{out}/zone_versions", arrival.versions, merge_versions, batch_id + 1)

    enriched_dir = C.batch_dir(f"{out}/enriched", batch_id)
    W.write_table(E.enrich_with_hazards(states, versions, **arrival.matching()), enriched_dir)
    enriched = spark.read.parquet(enriched_dir)
    if echo_rows > 0:
        enriched.orderBy("seq").show(echo_rows, truncate=False)
    changes = E.exposure_by_aircraft(enriched)

    # Normally no earlier position arrived after a new report, and file statistics show it.
    if first_report is not None:
        earlier = (C.read_batches(spark, f"{out}/aircraft_states", states.schema, batch_id)
                   .filter(F.col(arrival.at) >= first_report))
        if not earlier.isEmpty():
            revised_dir = C.batch_dir(f"{out}/revised", batch_id)
            again = positions_to_revise(earlier, reports, new_reports, arrival)
            W.write_table(E.enrich_with_hazards(again, versions, **arrival.matching()), revised_dir)
            revised = spark.read.parquet(revised_dir)
            old = last_tags(spark, out, batch_id, arrival).join(revised, "seq", "left_semi")
            changes = (changes.unionByName(E.exposure_by_aircraft(revised))
                       .unionByName(_negative(E.exposure_by_aircraft(old))))
    L.write_changes(_add_up(changes), f"{out}/exposure_changes", batch_id, EXPOSURE, _add_up)


def enrichment_batch(out: str, tag: str = T.DEFAULT_TAG, echo_rows: int = 0):
    """The ``foreachBatch`` function of the enrichment stream writing below ``out``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tel = T.classify_telemetry(
                b.filter(F.col("topic") == "telemetry").select("seq", "value"))
            rep = R.classify_reports(b.filter(F.col("topic") == "reports").select("seq", "value"),
                                     position_only=True)
            W.write_split(tel, "outcome", T.ACCEPTED, T.state_columns(tag),
                          C.batch_dir(f"{out}/aircraft_states", batch_id),
                          T.REJECT_REASONS, ["seq", "value", "reason"],
                          C.batch_dir(f"{out}/telemetry_rejects", batch_id))
            W.write_split(rep, "outcome", R.ACCEPTED, ["seq", *R.REPORT_COLUMNS],
                          C.batch_dir(f"{out}/reports", batch_id),
                          R.REJECT_REASONS, ["seq", "value", "reason"],
                          C.batch_dir(f"{out}/report_rejects", batch_id))
        finally:
            b.unpersist()
        tag_batch(batch.sparkSession, out, batch_id, echo_rows=echo_rows)
    return process


def run_enrichment(spark: SparkSession, telemetry: DataFrame, reports: DataFrame, out: str,
                   tag: str = T.DEFAULT_TAG, echo_rows: int = 0, every: str | None = None) -> None:
    """Run the enrichment stream, checkpointed below ``out``; with ``every``, until stopped."""
    stream = C.tagged_union(telemetry=telemetry, reports=reports)
    C.run(stream, enrichment_batch(out, tag, echo_rows), f"{out}/_checkpoint", "enrich_positions",
          every)


def _run_on_tables(spark: SparkSession, root: str, name: str) -> str:
    out = new_workspace(spark, name)
    telemetry = read_topic_stream(spark, "telemetry", root=root, starting_offsets="latest")
    reports = read_topic_stream(spark, "report_messages", root=root, starting_offsets="earliest")
    run_enrichment(spark, telemetry, reports, out)
    return out


def enrich_positions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched position written by the enrichment stream over the two topics."""
    return last_tags(spark, _run_on_tables(spark, root, "enrich_positions_stream"))


def hazard_exposure_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-aircraft exposure counts maintained by the enrichment stream."""
    return exposure_counts(spark, _run_on_tables(spark, root, "hazard_exposure_stream"))
