"""Token counts per source, language and tokenizer version, maintained by deltas.

Totals are sums, so they are kept as sums of signed changes: an insert adds a
document's tokens, a delete takes them away, and a revised count does both.  A
batch is added up by key and written under its own name.  Writing the same batch
again changes nothing, so a job that was interrupted or ran twice leaves right
totals.

Null sources and languages are keys of their own.  A null text has no tokens but
counts as a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.llm.batches import text_slices
from skyhazard.llm.bpe import shared_encoder
from skyhazard.sinks.changes import exists

KEYS = ("source", "lang", "tokenizer")
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def tokenizer_version(spec: bytes) -> str:
    """A name that changes with the vocabulary's content."""
    return hashlib.sha256(spec).hexdigest()[:12]


def _count(batches: Iterator[pa.RecordBatch], spec: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(spec.value)
    for b in text_slices(batches, "text"):
        n = [len(ids) // 4 for ids in encoder.encode_bytes(b.column("text").to_pylist())]
        names = [c for c in b.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*map(b.column, names), pa.array(n, pa.int64())], names=[*names, "tokens"])


def count_tokens(docs: DataFrame, spec: Broadcast, keep: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs(source, lang, text)``: its keys, the columns to ``keep`` and its number of tokens."""
    kept = docs.select("source", "lang", *keep)
    counted = docs.select(*kept.columns, "text").mapInArrow(partial(_count, spec=spec), kept.schema.add("tokens", "long"))
    return counted.withColumn("tokenizer", F.lit(tokenizer_version(spec.value)))


def inserts(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace counts, for example by those of another tokenizer version."""
    return deletes(old).unionByName(inserts(new))


def commit_batch(store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals in folder ``store``; false if it was there already."""
    path = f"{store}/batch={batch}"
    if exists(changes.sparkSession, f"{path}/_SUCCESS"):
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"),
                                      F.sum("tokens").cast("long").alias("tokens"))
    sums.write.mode("overwrite").parquet(path)
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by key over all committed batches; keys without documents are left out."""
    return (spark.read.schema(_TOTALS).parquet(store).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents <> 0 OR tokens <> 0"))
