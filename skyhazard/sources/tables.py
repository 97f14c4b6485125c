"""Readers with declared schemas.

Tables are Parquet files named ``<table>.parquet`` in a folder (or folders of
Parquet parts).  Streams read the same files as a file source, or a Kafka
topic when ``format="kafka"`` is given, always with the declared schema
rather than inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON text; decoding them is CPU-bound per row.
JSON_TABLES = {"telemetry", "report_messages", "state_responses", "pirep_responses",
               "advisory_responses"}
# Those whose every row is a document of many items.
DOCUMENT_TABLES = {"pirep_responses", "advisory_responses"}
TASKS_PER_CORE = 3


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan has fewer partitions.

    A small file scans as one partition, which would decode all its JSON in
    one task.  Large inputs already have more splits than cores and are
    returned unchanged, with no shuffle.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def spread_documents(df: DataFrame) -> DataFrame:
    """Deal rows that are whole landed documents evenly, a few tasks for each core.

    The partitions of a scan don't tell how the work is spread: a file may hold all its
    documents in one row group, which a single task reads however many splits there are.
    """
    return df.repartition(max(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
                              df.rdd.getNumPartitions()))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` in folder ``root`` with its declared schema.

    Tables of JSON text are spread over the cores when they scan as fewer
    partitions (see ``spread``), those of whole documents always.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    if name in DOCUMENT_TABLES:
        return spread_documents(df)
    return spread(df) if name in JSON_TABLES else df


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in folder ``root``.

    When ``root/<name>`` (or ``root/<name>.parquet``) is a folder, every
    Parquet file landing in it is input.  Otherwise the files in ``root``
    named ``<name>*.parquet`` (such as ``<name>.parquet`` or
    ``<name>-0001.parquet``) are.  Files landing later are new input for the
    next micro-batch.
    """
    r = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (f"{root.rstrip('/')}/{name}", table_path(root, name)):
        if _is_folder(spark, folder):
            return r.parquet(folder)
    return r.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def arrival_seq(timestamp: Column, partition: Column, offset: Column, place: int) -> Column:
    """One arrival order over the partitions of two topics, as a BIGINT.

    Milliseconds decide first, then ``place`` (0 or 1, the topic), the partition
    and the offset.  Values differ as long as a partition takes at most 4,096
    messages in a millisecond.  More than 512 partitions stop the job.
    """
    known = F.when(partition < 512, partition.cast("long")).otherwise(
        F.raise_error(F.lit("a topic may have at most 512 partitions")).cast("long"))
    return (F.unix_millis(timestamp) * F.lit(1 << 22) + F.lit(place << 21)
            + known * F.lit(1 << 12) + F.pmod(offset, F.lit(1 << 12))).cast("long")


def read_topic_stream(spark: SparkSession, topic: str, *, format: str = "parquet",
                      root: str | None = None, starting_offsets: str = "earliest",
                      options: dict | None = None, place: int = 0,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A message topic as a stream of ``(seq, value)`` text messages.

    With ``format="kafka"`` the topic is read from the brokers in ``options``
    starting at ``starting_offsets``; ``seq`` is then made by ``arrival_seq``, which
    sorts in append order when topics are stamped with the broker's append time.  Give
    positions ``place=1``, so that reports of the same millisecond come before them.
    Otherwise the topic's landed Parquet files in ``root`` are read.
    """
    if format == "kafka":
        df = (spark.readStream.format("kafka").options(**(options or {}))
              .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
        seq = arrival_seq(F.col("timestamp"), F.col("partition"), F.col("offset"), place)
        return df.select(seq.alias("seq"), F.col("value").cast("string").alias("value"))
    return read_table_stream(spark, root, topic, max_files_per_trigger)


def read_responses(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a landed-response table (state, pilot-report or advisory responses)."""
    return read_table(spark, root, name)


def read_responses_stream(spark: SparkSession, root: str, name: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a file stream with the declared schema."""
    return read_table_stream(spark, root, name, max_files_per_trigger)
