"""The whole chain as one stream: landed responses in, tagged positions out.

Flight and pilot-report responses are read together.  Each micro-batch ingests its
state vectors into the flights table, publishes positions and reports as JSON
messages, and tags every position with the turbulence zones known when it arrived.

Responses carry no common sequence number.  Positions and reports are ordered by the
time their response was fetched; at the same moment reports come first, then the
response with the lower seq and the item with the lower index.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.operators import flights as FL
from skyhazard.operators import telemetry as T
from skyhazard.operators import zones as Z
from skyhazard.plans import ingest as I
from skyhazard.session import new_workspace
from skyhazard.sinks import writers as W
from skyhazard.sources import read_responses_stream
from skyhazard.streaming import common as C
from skyhazard.streaming import enrich as SE

POSITION_ID = "struct<response_seq:bigint,vector_index:int>"
REPORT_ID = "struct<response_seq:bigint,item_index:int>"
BY_TIME = SE.Arrival("last_contact", "ingestion_timestamp", True, Z.zone_versions_by_time, "first_report", "double",
                     POSITION_ID, f"struct<valid_from:double,seq:{REPORT_ID}>")
OUTPUT = ["icao24", "lat", "lon", "alt", "velocity", "last_contact", "processed_by", "active_hazards"]


def feed_batch(out: str, tag: str = T.DEFAULT_TAG, topics: dict | None = None, echo_rows: int = 0):
    """The ``foreachBatch`` function of the chain writing below ``out``.

    ``topics`` may name Kafka topics for ``telemetry`` and ``reports`` (each ``topic``
    and ``options`` of ``writers.publish``) that also get the messages.
    """
    topics = topics or {}

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"/batch={batch_id}"
        b = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            I.ingest_flights(b.filter("feed = 'states'").drop("feed"), f"{out}/ingested_states", "overwrite", part)
            I.publish_reports(b.filter("feed = 'pireps'").drop("feed"), f"{out}/ingested_pireps", "overwrite", part,
                              topic=topics.get("reports"), box=FL.US_BOX)
        finally:
            b.unpersist()
        flights = spark.read.parquet(f"{out}/ingested_states/flights{part}")
        messages = W.json_messages(flights.drop("response_seq", "vector_index"), key=None)
        W.publish(messages, f"{out}/telemetry_messages{part}", format="text", mode="overwrite")
        if "telemetry" in topics:
            W.publish(messages, format="kafka", **topics["telemetry"])
        known = flights.filter("icao24 IS NOT NULL").withColumn("seq", F.struct("response_seq", "vector_index"))
        W.write_table(T.aircraft_states(known, tag), f"{out}/aircraft_states{part}")
        reports = spark.read.parquet(f"{out}/ingested_pireps/reports{part}")
        W.write_table(reports.withColumn("seq", F.struct("response_seq", "item_index")), f"{out}/reports{part}")
        SE.tag_batch(spark, out, batch_id, BY_TIME, echo_rows)
    return process


def run_feed(spark: SparkSession, states: DataFrame, pireps: DataFrame, out: str, tag: str = T.DEFAULT_TAG,
             topics: dict | None = None, every: str | None = None) -> None:
    """Run the chain, checkpointed below ``out``; with ``every`` (such as "10 seconds"), until stopped.

    State-vector responses stored twice under one seq count once.
    """
    both = (states.dropDuplicates(["seq"]).withColumn("feed", F.lit("states"))
            .unionByName(pireps.withColumn("feed", F.lit("pireps"))))
    C.run(both, feed_batch(out, tag, topics), f"{out}/_checkpoint", "hazard_feed", every)


def tagged_positions(spark: SparkSession, out: str) -> DataFrame:
    """Every position that the chain below ``out`` has ingested, with its hazards."""
    return SE.last_tags(spark, out, arrival=BY_TIME).select("seq.response_seq", "seq.vector_index", *OUTPUT)


def hazard_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses ingested, published and tagged by one stream."""
    out = new_workspace(spark, "hazard_feed_stream")
    run_feed(spark, read_responses_stream(spark, root, "state_responses"),
             read_responses_stream(spark, root, "pirep_responses"), out)
    return tagged_positions(spark, out)
