"""A latest-aircraft-state table kept up to date by merging message batches.

A merge writes only the latest state of the aircraft in its batch, and readers take
the newest of all batches (see ``sinks.changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.operators import telemetry as T
from skyhazard.operators import tracking as K
from skyhazard.sinks import changes as L

STATES = ("icao24 string, seq bigint, lat double, lon double, alt double, velocity double, last_contact double, "
          "messages bigint")


def merge_states(changes: DataFrame) -> DataFrame:
    """The highest-seq state of every aircraft, taken whole, and the sum of its messages."""
    return changes.groupBy("icao24").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in K.STATE_COLUMNS],
        F.sum("messages").alias("messages"))


def read_state_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of the state table."""
    return L.read_merged(spark, table, STATES, merge_states)


def merge_batch(spark: SparkSession, table: str, messages: DataFrame, batch_id: int) -> bool:
    """Merge one batch of telemetry messages; returns False when it was already merged.

    Ids must rise from batch to batch.
    """
    done = L.written_batches(spark, table)
    if batch_id in done:
        return False
    if done and batch_id < done[-1]:
        raise ValueError(f"batch {batch_id} comes after batch {done[-1]}")
    states = T.aircraft_states(T.decode_telemetry(messages))
    L.write_changes(K.latest_aircraft_state(states), table, batch_id, STATES, merge_states)
    return True
