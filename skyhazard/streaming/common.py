"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyhazard.sinks.changes import exists
from skyhazard.sources.tables import spread


def batch_dir(base: str, batch_id: int) -> str:
    """Output folder of one micro-batch."""
    return f"{base}/batch={batch_id}"


def start(stream: DataFrame, process, checkpoint: str, name: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``process(batch_df, batch_id)`` per micro-batch.

    ``available_now`` processes everything available and stops, the way a
    scheduled catch-up run works; otherwise the query runs continuously
    with the given processing-time trigger.
    """
    def spread_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch of one landed file is one partition; spread it over the cores.
        process(spread(batch), batch_id)

    w = (stream.writeStream.queryName(name).foreachBatch(spread_batch)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "10 seconds")
    return w.start()


def run(stream: DataFrame, process, checkpoint: str, name: str, every: str | None = None) -> None:
    """Process all available input and return, or with ``every`` (such as "10 seconds") run until stopped."""
    q = start(stream, process, checkpoint, name, every is None, every)
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc


def read_batches(spark: SparkSession, base: str, schema: str | StructType,
                 before: int | None = None) -> DataFrame:
    """All micro-batch outputs under ``base`` (empty with ``schema`` when there are none).

    ``before`` leaves out that micro-batch and later ones, as a replayed batch must.
    """
    if not exists(spark, base):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(base)
    return (rows if before is None else rows.filter(F.col("batch") < before)).drop("batch")


def tagged_union(**streams: DataFrame) -> DataFrame:
    """Merge message streams into one ``(topic, seq, value)`` stream."""
    out = None
    for topic, s in streams.items():
        t = s.select(F.lit(topic).alias("topic"), "seq", "value")
        out = t if out is None else out.unionByName(t)
    return out
