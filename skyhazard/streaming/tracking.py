"""Stream tracking: emit a state row per telemetry message and keep the latest state.

Each micro-batch emits its state rows and writes one row for every aircraft it
holds: the state of the highest-seq message, taken whole, and the message just
before it.  Readers merge the rows of all batches, so a batch never rewrites
other aircraft and the order in which messages land makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions import ordered as O
from skyhazard.operators import telemetry as T
from skyhazard.session import new_workspace
from skyhazard.sinks import changes as L
from skyhazard.sinks import writers as W
from skyhazard.sources import read_topic_stream
from skyhazard.streaming import common as C

STATE_COLS = ["seq", "lat", "lon", "alt", "velocity", "last_contact", "processed_by"]
CHANGES = ("icao24 string, seq bigint, lat double, lon double, alt double, velocity double, "
           "last_contact double, processed_by string, "
           "before struct<seq: bigint, last_contact: double>, messages bigint")


def latest_of_batch(states: DataFrame) -> DataFrame:
    """Per aircraft: its last state, the message before that one, and the number of messages."""
    width = O.bucket_width(states.select("seq"), "seq")
    rows = O.previous_value(states, ["icao24"], ["seq"], F.struct("seq", "last_contact"), "before", width)
    last = states.groupBy("icao24").agg(F.max("seq").alias("seq"), F.count(F.lit(1)).alias("messages"))
    return rows.join(last, ["icao24", "seq"]).dropDuplicates(["icao24"]).select("icao24", *STATE_COLS, "before", "messages")


def merge_latest(changes: DataFrame) -> DataFrame:
    """One row per aircraft from the rows of several batches.

    The message before the last one is in the same batch or the last of another batch.
    """
    last = changes.groupBy("icao24").agg(F.max("seq").alias("last_seq"), F.sum("messages").alias("messages"))
    rows = changes.drop("messages").join(last, "icao24")
    is_last = F.col("seq") == F.col("last_seq")
    other = (rows.select("icao24", F.when(is_last, F.col("before"))
                         .otherwise(F.struct("seq", "last_contact")).alias("m"))
             .filter(F.col("m").isNotNull()).groupBy("icao24")
             .agg(F.struct(F.max("m.seq").alias("seq"), F.max_by("m.last_contact", "m.seq").alias("last_contact"))
                  .alias("before")))
    return (rows.filter(is_last).drop("before").dropDuplicates(["icao24"]).join(other, "icao24", "left")
            .select("icao24", *STATE_COLS, "before", "messages"))


def latest_states(spark: SparkSession, out: str) -> DataFrame:
    """The latest-state table of the stream below ``out``, with ``previous_contact`` and ``messages``.

    ``previous_contact`` is the last_contact of the message just before the last one (0 if none).
    """
    rows = L.read_merged(spark, f"{out}/latest_changes", CHANGES, merge_latest)
    previous = F.when(F.col("before").isNotNull(), F.col("before.last_contact")).otherwise(0.0)
    return rows.select("icao24", *STATE_COLS, previous.alias("previous_contact"), "messages")


def tracking_batch(out: str, tag: str = T.DEFAULT_TAG):
    """The ``foreachBatch`` function of the tracking stream writing below ``out``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        states_dir = C.batch_dir(f"{out}/states", batch_id)
        W.write_split(T.classify_telemetry(batch.select("seq", "value")), "outcome", T.ACCEPTED,
                      T.state_columns(tag), states_dir, T.REJECT_REASONS, ["seq", "value", "reason"],
                      C.batch_dir(f"{out}/telemetry_rejects", batch_id))
        L.write_changes(latest_of_batch(spark.read.parquet(states_dir)), f"{out}/latest_changes", batch_id,
                        CHANGES, merge_latest)
    return process


def run_tracking(spark: SparkSession, telemetry: DataFrame, out: str,
                 tag: str = T.DEFAULT_TAG, every: str | None = None) -> None:
    """Run the tracking stream, checkpointed below ``out``; with ``every``, until stopped."""
    C.run(telemetry.select("seq", "value"), tracking_batch(out, tag), f"{out}/_checkpoint",
          "track_aircraft", every)


def track_aircraft_stream(spark: SparkSession, root: str) -> DataFrame:
    """The latest-state table kept by the tracking stream over the telemetry topic."""
    out = new_workspace(spark, "track_aircraft_stream")
    run_tracking(spark, read_topic_stream(spark, "telemetry", root=root), out)
    return latest_states(spark, out).drop("messages")
