"""Stream zone upkeep: a zone table keyed by zone id, kept from report messages.

Each micro-batch writes one row for every zone that its accepted reports touch,
and readers merge the rows of all batches, so a batch never rewrites other zones
and the order in which messages land makes no difference.  A report is rejected
only when it is not an object or lacks a numeric position; rejects are
quarantined per batch.  Zones never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions import geometry as G
from skyhazard.operators import reports as R
from skyhazard.operators import zones as Z
from skyhazard.session import new_workspace
from skyhazard.sinks import changes as L
from skyhazard.sinks import writers as W
from skyhazard.sources import read_topic_stream
from skyhazard.streaming import common as C

ZONE_CHANGES = ("zone_id string, hazard_type string, latitude double, longitude double, "
                "first_seq bigint, last_seq bigint, versions bigint")


def zones_batch(out: str):
    """The ``foreachBatch`` function of the zone stream writing below ``out``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reports_dir = C.batch_dir(f"{out}/reports", batch_id)
        W.write_split(R.classify_reports(batch.select("seq", "value"), position_only=True),
                      "outcome", R.ACCEPTED, ["seq", *R.REPORT_COLUMNS], reports_dir,
                      R.REJECT_REASONS, ["seq", "value", "reason"],
                      C.batch_dir(f"{out}/report_rejects", batch_id))
        L.write_changes(Z.last_versions(spark.read.parquet(reports_dir)), f"{out}/zone_changes", batch_id,
                        ZONE_CHANGES, merge_zones)
    return process


def run_zones(spark: SparkSession, reports: DataFrame, out: str, every: str | None = None) -> None:
    """Run the zone stream, checkpointed below ``out``; with ``every``, until stopped."""
    C.run(reports.select("seq", "value"), zones_batch(out), f"{out}/_checkpoint", "maintain_zones",
          every)


def merge_zones(changes: DataFrame) -> DataFrame:
    """The last version of every zone from the rows of several batches."""
    zones = changes.groupBy("zone_id").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        F.sum("versions").alias("versions"))
    last = changes.select("zone_id", "last_seq", "hazard_type", "latitude", "longitude")
    return (zones.join(last, ["zone_id", "last_seq"]).dropDuplicates(["zone_id"])
            .select("zone_id", "hazard_type", "latitude", "longitude", "first_seq", "last_seq", "versions"))


def zone_table(spark: SparkSession, out: str) -> DataFrame:
    """The zone table of the stream below ``out``: the last version of every zone."""
    return L.read_merged(spark, f"{out}/zone_changes", ZONE_CHANGES, merge_zones).select(
        "zone_id", "hazard_type", G.square(F.col("longitude"), F.col("latitude")).alias("geometry"),
        "first_seq", "last_seq", "versions")


def maintain_zones_stream(spark: SparkSession, root: str) -> DataFrame:
    """The zone table kept by the zone stream over the report topic."""
    out = new_workspace(spark, "maintain_zones_stream")
    run_zones(spark, read_topic_stream(spark, "report_messages", root=root), out)
    return zone_table(spark, out)
