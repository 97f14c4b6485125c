"""Table and message writers.

Tables are Parquet folders.  A job that splits its input into accepted rows
and rejects parses it once: one write, partitioned by outcome, goes to the shared
folder, and each table is made from its own partition.  Nothing is cached, so
memory doesn't grow with the output and a lost executor costs no second parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.session import passing_workspace


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path`` (``mode`` overwrite or append)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _split_projection(classified: DataFrame, status: str, accepted: str,
                      accepted_cols: Sequence, reject_cols: Sequence):
    """One projection holding both outputs: accepted-only columns are null in
    reject rows and reject-only columns (such as the raw text) null in
    accepted rows.  Returns it with the two lists of output names."""
    c = classified.withColumn("reason", F.col(status))
    acc_names = c.select(*accepted_cols).columns
    rej_names = c.select(*reject_cols).columns
    is_acc = F.col(status) == accepted
    exprs = []
    for col, name in zip(accepted_cols, acc_names):
        col = F.col(col) if isinstance(col, str) else col
        exprs.append((col if name in rej_names else F.when(is_acc, col)).alias(name))
    for col, name in zip(reject_cols, rej_names):
        if name not in acc_names:
            col = F.col(col) if isinstance(col, str) else col
            exprs.append(F.when(~is_acc, col).alias(name))
    return c.select(*exprs, F.col(status).alias("__status")), acc_names, rej_names


def write_split(classified: DataFrame, status: str, accepted: str,
                accepted_cols: Sequence, accepted_path: str, reasons: Sequence[str],
                reject_cols: Sequence, rejects_path: str, mode: str = "overwrite") -> None:
    """Write accepted rows and rejected rows of one classified DataFrame.

    ``status`` holds ``accepted`` for accepted rows and one of ``reasons``
    for rejects; rows with any other status (dropped, skipped) are in neither.
    ``reject_cols`` may refer to the reason as column ``reason``; columns named
    in both lists must be the same expression.  The input is decoded once, and
    raw text is kept for reject rows alone.
    """
    u, acc_names, rej_names = _split_projection(classified, status, accepted, accepted_cols,
                                                reject_cols)
    u = (u.filter(F.col("__status").isin(accepted, *reasons))
         .withColumn("__accepted", F.col("__status") == accepted).drop("__status"))
    spark = classified.sparkSession
    with passing_workspace(spark, "split") as both:
        write_table(u, both, partition_by=["__accepted"])
        rows = spark.read.schema(u.schema).parquet(both)
        write_table(rows.filter("__accepted").select(*acc_names), accepted_path, mode)
        write_table(rows.filter("NOT __accepted").select(*rej_names), rejects_path, mode)


def write_accepted_and_rejects(classified: DataFrame, out: str, name: str, accepted: str,
                               reasons: Sequence[str], accepted_cols: Sequence[str]) -> None:
    """Messages: accepted rows to ``out/name``, ``(seq, value, reason)`` to ``out/name_rejects``."""
    write_split(classified, "outcome", accepted, accepted_cols, f"{out}/{name}", reasons,
                ["seq", "value", "reason"], f"{out}/{name}_rejects")


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               properties: dict | None = None, column_types: str | None = None,
               batch_size: int = 10000, partitions: int | None = None) -> None:
    """Append ``df`` to a database table through Spark's JDBC writer.

    The table is created on first write if absent (``column_types`` sets
    column DDL, for example JSONB for advisory geometry with the
    PostgreSQL driver's ``stringtype=unspecified``).  Rows go out in
    batches of ``batch_size`` per partition; ``partitions`` caps the number
    of concurrent connections.  Nothing is de-duplicated.
    """
    if partitions is not None:
        df = df.coalesce(partitions)
    w = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
         .option("batchsize", batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def json_messages(df: DataFrame, key: str | None = "seq") -> DataFrame:
    """Rows as ``(key, value)`` JSON messages with every field, nulls written as null."""
    fields = [c for c in df.columns if c != key]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    cols = [F.col(key)] if key else []
    return df.select(*cols, value.alias("value"))


def publish(messages: DataFrame, target: str = "", *, format: str = "parquet",
            topic: str | None = None, options: dict | None = None, mode: str = "append") -> None:
    """Publish ``(seq, value)`` messages: to a Kafka topic (unkeyed) or as files at ``target``."""
    if format == "kafka":
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**(options or {})).option("topic", topic).save())
    elif format == "text":
        messages.select("value").write.mode(mode).text(target)
    else:
        messages.write.mode(mode).parquet(target)
