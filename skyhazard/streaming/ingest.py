"""Stream ingestion of landed responses: flights, pilot reports and advisories.

Each micro-batch runs the batch ingestion job into its own ``batch=<id>``
folders, overwriting them on replay, so a restart neither loses nor repeats
rows.  State-vector responses stored twice under one seq are de-duplicated
across batches by the stream itself (state keyed by seq, in the checkpoint).
With ``every`` (such as "10 seconds") a stream runs until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyhazard.operators import flights as FL
from skyhazard.plans import ingest as I
from skyhazard.session import new_workspace
from skyhazard.sources import read_responses_stream
from skyhazard.sources.tables import spread_documents
from skyhazard.streaming import common as C

FLIGHT_ROWS = ", ".join(
    ["response_seq bigint", "vector_index int"]
    + [f"{n} {t}" for n, t in FL.FLIGHT_FIELDS])
REPORT_ROWS = ("response_seq bigint, item_index int, raw_text string, aircraft_type string, "
               "time_observed string, latitude double, longitude double, altitude_ft_msl double, "
               "turbulence_intensity string, turbulence_type string, ingestion_timestamp double")
ADVISORY_ROWS = ("response_seq bigint, item_index int, type string, geometry string, "
                 "properties string, source string, ingested_at double")


def run_flight_ingestion(spark: SparkSession, responses: DataFrame, out: str,
                         every: str | None = None) -> None:
    """Ingest state-vector responses as they land, into ``out/flights/batch=<id>``."""
    def process(batch, batch_id):
        I.ingest_flights(batch, out, mode="overwrite", part=f"/batch={batch_id}")
    C.run(responses.dropDuplicates(["seq"]), process, f"{out}/_checkpoint", "ingest_flights", every)


def run_report_publishing(spark: SparkSession, responses: DataFrame, out: str,
                          topic: dict | None = None, every: str | None = None) -> None:
    """Publish pilot reports from responses as they land, into ``out/reports/batch=<id>``."""
    def process(batch, batch_id):
        I.publish_reports(spread_documents(batch), out, mode="overwrite", part=f"/batch={batch_id}", topic=topic)
    C.run(responses, process, f"{out}/_checkpoint", "publish_reports", every)


def run_advisory_ingestion(spark: SparkSession, responses: DataFrame, out: str,
                           every: str | None = None) -> None:
    """Normalize advisory responses as they land, into ``out/isigmet`` and ``out/gairmet``."""
    def process(batch, batch_id):
        I.ingest_advisory_responses(spread_documents(batch), out, mode="overwrite", part=f"/batch={batch_id}")
    C.run(responses, process, f"{out}/_checkpoint", "ingest_advisories", every)


def ingest_flight_snapshots_stream(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows appended by the ingestion stream over landed state-vector responses."""
    out = new_workspace(spark, "ingest_flight_snapshots_stream")
    run_flight_ingestion(spark, read_responses_stream(spark, root, "state_responses"), out)
    return C.read_batches(spark, f"{out}/flights", FLIGHT_ROWS)


def publish_pilot_reports_stream(spark: SparkSession, root: str) -> DataFrame:
    """Report rows published by the stream over landed pilot-report responses."""
    out = new_workspace(spark, "publish_pilot_reports_stream")
    run_report_publishing(spark, read_responses_stream(spark, root, "pirep_responses"), out)
    return C.read_batches(spark, f"{out}/reports", REPORT_ROWS)


def ingest_advisories_stream(spark: SparkSession, root: str) -> DataFrame:
    """Advisory rows appended by the stream over landed advisory responses."""
    out = new_workspace(spark, "ingest_advisories_stream")
    run_advisory_ingestion(spark, read_responses_stream(spark, root, "advisory_responses"), out)
    return (C.read_batches(spark, f"{out}/isigmet", ADVISORY_ROWS)
            .unionByName(C.read_batches(spark, f"{out}/gairmet", ADVISORY_ROWS)))
