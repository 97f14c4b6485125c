"""Ingestion jobs and queries over landed responses and the stored tables.

Each query function takes ``(spark, root)``, where ``root`` is the folder
holding the tables, and returns a DataFrame.  Jobs that the pipeline runs
for real (ingestion, publishing) write their accepted rows and their reject
tables below a fresh folder in the shared checkpoint folder and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.operators import advisories as A
from skyhazard.operators import flights as FL
from skyhazard.operators import pireps as P
from skyhazard.operators import reports as R
from skyhazard.operators import tracking as K
from skyhazard.plans import quality as Q
from skyhazard.sinks import writers as W
from skyhazard.session import new_workspace, passing_workspace, run_part
from skyhazard.sources import read_table


# --- state vectors and flights ---------------------------------------------------------

def state_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Raw state vectors, one per row, slots as text."""
    return FL.state_vectors(read_table(spark, root, "state_responses"))


def normalize_state_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Typed flight rows from every accepted vector (no box filter); rejects written beside."""
    out = new_workspace(spark, "normalize_state_vectors")
    c = FL.classified_vectors(read_table(spark, root, "state_responses"))
    W.write_split(c, "outcome", FL.ACCEPTED, FL.NORMALIZED_COLUMNS, f"{out}/flights",
                  FL.REJECT_REASONS, FL.REJECT_COLUMNS, f"{out}/state_vector_rejects")
    return spark.read.parquet(f"{out}/flights")


def state_vector_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Vectors that cannot become flight rows, written as a reject table."""
    out = new_workspace(spark, "state_vector_rejects")
    W.write_table(FL.state_vector_rejects(read_table(spark, root, "state_responses")),
                  f"{out}/state_vector_rejects")
    return spark.read.parquet(f"{out}/state_vector_rejects")


def ingest_flights(responses: DataFrame, out: str, mode: str = "append", part: str = "",
                   database: dict | None = None) -> None:
    """Flight ingestion: typed rows inside the US box appended to ``out/flights``.

    Rejected vectors go to ``out/state_vector_rejects`` and accepted rows per
    response to ``out/ingest_counts``.  Nothing is de-duplicated on write.
    ``part`` names a sub-folder (such as one micro-batch) to write into; without
    it each run gets its own, and counts and inserts only its own rows.
    With ``database`` (keyword arguments of ``write_jdbc``: url, table,
    properties ...) the accepted rows are also appended to that table.
    """
    part = part or run_part()
    c = FL.classified_vectors(responses)
    c = c.withColumn("outcome", F.when(
        (F.col("outcome") == FL.ACCEPTED)
        & ~F.coalesce(FL.in_box(F.col("latitude"), F.col("longitude"), **FL.US_BOX), F.lit(False)),
        F.lit("dropped")).otherwise(F.col("outcome")))
    W.write_split(c, "outcome", FL.ACCEPTED, FL.NORMALIZED_COLUMNS, f"{out}/flights{part}",
                  FL.REJECT_REASONS, FL.REJECT_COLUMNS, f"{out}/state_vector_rejects{part}",
                  mode=mode)
    spark = c.sparkSession
    accepted = spark.read.parquet(f"{out}/flights{part}")
    # Items are counted before copies are dropped, so the payloads aren't shuffled again.
    items = responses.select("seq", "fetched_at", Q.state_items().alias("items"))
    counts = Q.counts_from_outputs(FL.distinct_responses(items), F.lit("states"), F.col("items"), accepted,
                                   [spark.read.parquet(f"{out}/state_vector_rejects{part}")])
    W.write_table(counts, f"{out}/ingest_counts{part}", mode=mode)
    if database:
        W.write_jdbc(accepted, **database)


def ingest_flight_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Saved state-vector responses to flight rows in the US box, appended to a flights table."""
    out = new_workspace(spark, "ingest_flight_snapshots")
    ingest_flights(read_table(spark, root, "state_responses"), out)
    return spark.read.parquet(f"{out}/flights").drop("run")


def flights_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Stored flight rows inside the contiguous-US box."""
    return FL.flights_in_box(read_table(spark, root, "flights"))


def flight_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Flight rows appended more than once collapsed into one with a copy count."""
    return FL.flight_dedup(read_table(spark, root, "flights"))


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    """The most recently stored row of every aircraft."""
    return K.current_positions(read_table(spark, root, "flights"))


def publish_telemetry(spark: SparkSession, root: str, topic: dict | None = None) -> DataFrame:
    """Stored flight rows as JSON telemetry messages, written as message files.

    With ``topic`` (``topic`` and ``options`` of ``writers.publish``) they are also
    sent to that Kafka topic.
    """
    out = new_workspace(spark, "publish_telemetry")
    W.publish(FL.telemetry_messages(read_table(spark, root, "flights")), f"{out}/telemetry")
    messages = spark.read.parquet(f"{out}/telemetry")
    if topic:
        W.publish(messages, format="kafka", **topic)
    return messages


def approx_distinct_aircraft_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct aircraft per hour of stored flight rows."""
    return FL.distinct_aircraft_per_hour(read_table(spark, root, "flights"))


def approx_contact_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of ingestion lag."""
    return FL.contact_lag_quantiles(read_table(spark, root, "flights"))


# --- pilot reports -----------------------------------------------------------------------

def pilot_report_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw pilot-report items; non-array object payloads written to a reject table."""
    out = new_workspace(spark, "pilot_report_items")
    responses = read_table(spark, root, "pirep_responses")
    W.write_table(P.response_rejects(responses), f"{out}/pirep_response_rejects")
    return P.pilot_report_items(responses)


def pirep_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Responses and items that would stop the report publisher, written as a reject table."""
    out = new_workspace(spark, "pirep_rejects")
    W.write_table(P.pirep_rejects(read_table(spark, root, "pirep_responses")),
                  f"{out}/pirep_rejects")
    return spark.read.parquet(f"{out}/pirep_rejects")


def publish_reports(responses: DataFrame, out: str, mode: str = "append", part: str = "",
                    topic: dict | None = None, box: dict = P.REPORT_BOX) -> None:
    """Publish turbulence reports inside ``box`` as JSON messages; rows and rejects written beside them.

    ``out/reports`` holds the typed rows, ``out/report_messages`` the
    unkeyed JSON messages with null fields included, ``out/pirep_rejects``
    the rejects.  With ``topic`` (``topic`` and ``options`` of ``writers.publish``)
    the messages are also sent to that Kafka topic.
    """
    part = part or run_part()
    c = P.classify_items(P.explode_items(responses))
    c = c.withColumn("outcome", F.when(
        (F.col("outcome") == P.ACCEPTED)
        & ~F.coalesce(FL.in_box(F.col("latitude"), F.col("longitude"), **box), F.lit(False)),
        F.lit(P.SKIPPED)).otherwise(F.col("outcome")))
    W.write_split(c, "outcome", P.ACCEPTED, P.REPORT_OUTPUT, f"{out}/reports{part}",
                  P.ITEM_REJECT_REASONS, P.REJECT_COLUMNS, f"{out}/pirep_item_rejects{part}",
                  mode=mode)
    W.write_table(P.response_rejects(responses), f"{out}/pirep_response_rejects{part}", mode=mode)
    spark = responses.sparkSession
    reports = spark.read.parquet(f"{out}/reports{part}")
    counts = Q.counts_from_outputs(
        responses, F.lit("pireps"), Q.pirep_items(), reports,
        [spark.read.parquet(f"{out}/pirep_item_rejects{part}"),
         spark.read.parquet(f"{out}/pirep_response_rejects{part}")])
    W.write_table(counts, f"{out}/ingest_counts{part}", mode=mode)
    msgs = W.json_messages(reports.drop("response_seq", "item_index"), key=None)
    W.publish(msgs, f"{out}/report_messages{part}", format="text", mode=mode)
    if topic:
        W.publish(msgs, format="kafka", **topic)


def publish_pilot_reports(spark: SparkSession, root: str) -> DataFrame:
    """Saved pilot-report responses to turbulence report messages inside the report box."""
    out = new_workspace(spark, "publish_pilot_reports")
    publish_reports(read_table(spark, root, "pirep_responses"), out)
    return spark.read.parquet(f"{out}/reports").drop("run")


def fresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Decoded reports observed within the hour before they were sent."""
    reports = R.decode_reports(read_table(spark, root, "report_messages"))
    return R.fresh_reports(reports).select("seq", "time_observed", "ingestion_timestamp", "age_s")


def report_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent reports collapsed into one row per distinct report with send counts."""
    return R.report_dedup(R.decode_reports(read_table(spark, root, "report_messages")))


# --- advisories --------------------------------------------------------------------------

def advisory_response_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Each advisory response's source, top-level shape and item count."""
    return A.response_shapes(read_table(spark, root, "advisory_responses"))


def ingest_advisory_responses(responses: DataFrame, out: str, mode: str = "append",
                              part: str = "", database: dict | None = None) -> None:
    """Advisory ingestion: ISIGMET rows to ``out/isigmet``, G-AIRMET rows to ``out/gairmet``.

    Rejected items go to ``out/advisory_rejects``.  Every poll appends its
    whole result again.  With ``database`` (url, properties ... of
    ``write_jdbc``) both tables are also appended to the database tables
    ``isigmet`` and ``gairmet``, created if absent.
    """
    part = part or run_part()
    spark = responses.sparkSession
    items = (A.classified_items(responses).filter(F.col("outcome").isin(A.ACCEPTED, *A.REJECT_REASONS))
             .withColumn("__accepted", F.col("outcome") == A.ACCEPTED)
             .withColumn("__isigmet", F.col("source") == A.ISIGMET))
    # One write decodes the responses, and each table is made from its own partition.
    with passing_workspace(spark, "advisory_items") as staged:
        W.write_table(items, staged, partition_by=["__isigmet", "__accepted"])
        rows = spark.read.schema(items.schema).parquet(staged).withColumn("reason", F.col("outcome"))
        for feed, table, rejects in (("__isigmet", "isigmet", "isigmet_rejects"),
                                     ("NOT __isigmet", "gairmet", "advisory_rejects")):
            W.write_table(rows.filter(f"{feed} AND __accepted").select(*A.OUTPUT), f"{out}/{table}{part}", mode)
            W.write_table(rows.filter(f"{feed} AND NOT __accepted").select(*A.REJECT_COLUMNS),
                          f"{out}/{rejects}{part}", mode)
    accepted = (spark.read.parquet(f"{out}/isigmet{part}")
                .unionByName(spark.read.parquet(f"{out}/gairmet{part}")))
    rejects = [spark.read.parquet(f"{out}/isigmet_rejects{part}"),
               spark.read.parquet(f"{out}/advisory_rejects{part}")]
    counts = Q.counts_from_outputs(responses, F.col("source"), Q.advisory_items(), accepted,
                                   rejects)
    W.write_table(counts, f"{out}/ingest_counts{part}", mode=mode)
    if database:
        for table in ("isigmet", "gairmet"):
            W.write_jdbc(spark.read.parquet(f"{out}/{table}{part}"), table=table, **database)


def ingest_advisories(spark: SparkSession, root: str) -> DataFrame:
    """Saved advisory responses normalized and appended to the isigmet and gairmet tables."""
    out = new_workspace(spark, "ingest_advisories")
    ingest_advisory_responses(read_table(spark, root, "advisory_responses"), out)
    return (spark.read.parquet(f"{out}/isigmet").unionByName(spark.read.parquet(f"{out}/gairmet"))
            .drop("run"))


def advisory_rejects(spark: SparkSession, root: str) -> DataFrame:
    """G-AIRMET items that would stop ingestion, written as a reject table."""
    out = new_workspace(spark, "advisory_rejects")
    W.write_table(A.advisory_rejects(read_table(spark, root, "advisory_responses")),
                  f"{out}/advisory_rejects")
    return spark.read.parquet(f"{out}/advisory_rejects")


def advisory_rings(spark: SparkSession, root: str) -> DataFrame:
    """Each stored advisory's single ring in (lon, lat) order."""
    return A.advisory_rings(read_table(spark, root, "advisories"))


def advisory_validity(spark: SparkSession, root: str) -> DataFrame:
    """Every stored advisory with the validity window that its properties state."""
    return A.with_validity(read_table(spark, root, "advisories"))


def advisory_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Advisories re-appended on every poll collapsed with poll count and time span."""
    return A.advisory_dedup(read_table(spark, root, "advisories"))
