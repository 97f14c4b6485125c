"""Tables kept as changes: a batch writes what it changes, and readers merge the batches.

Changes lie in ``<base>/batch=<id>``.  Now and then a batch also writes the table as
merged so far to ``<base>_merged/batch=<id>``; readers start from the last such table,
so what they open doesn't grow with the number of batches.  A repeated batch writes
its own folders again and changes nothing else.

A table's ``merge`` function takes changes and gives one state per key, in the same
columns, so that merged changes can be merged again.  The changes of one batch are
merged already.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyhazard.sinks.writers import write_table

# A batch writes the merged table after so many batches.
MERGE_EVERY = 20

Merge = Callable[[DataFrame], DataFrame]


def _folder(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _folder(spark, path)
    return bool(fs.exists(p))


def written_batches(spark: SparkSession, base: str) -> list[int]:
    """Ids of the batches that lie completely written below ``base``, ascending."""
    p, fs = _folder(spark, base)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(n[6:]) for n in names if n.startswith("batch=") and exists(spark, f"{base}/{n}/_SUCCESS"))


def read_merged(spark: SparkSession, base: str, schema: str, merge: Merge, before: int | None = None) -> DataFrame:
    """The table below ``base`` after all batches, or after those ``before`` a given one."""
    def earlier(folder: str) -> list[int]:
        return [b for b in written_batches(spark, folder) if before is None or b < before]

    merged = earlier(f"{base}_merged")[-1:]
    paths = [f"{base}_merged/batch={b}" for b in merged]
    paths += [f"{base}/batch={b}" for b in earlier(base) if not merged or b > merged[0]]
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*paths)
    return merge(rows) if len(paths) > 1 else rows


def write_changes(changes: DataFrame, base: str, batch_id: int, schema: str, merge: Merge,
                  merge_every: int = MERGE_EVERY) -> None:
    """Write the changes of one batch, and the merged table if its turn has come."""
    write_table(changes, f"{base}/batch={batch_id}")
    if (batch_id + 1) % merge_every == 0:
        write_table(read_merged(changes.sparkSession, base, schema, merge, batch_id + 1),
                    f"{base}_merged/batch={batch_id}")
