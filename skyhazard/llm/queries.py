"""The operators applied to whole tables: each function takes a session and the tables' folder.

The vocabulary is read from the folder that the environment variable
``TOKENIZER_DIR`` names and sent to all tasks.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.llm import (bpe, collocations, embedding_join, language_id, packing, quality_attention,
                           quality_rules, sharding, token_rollups, training_order, url_filter, whitening)
from skyhazard.operators.components import settled
from skyhazard.session import new_workspace
from skyhazard.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
# Batches in which the documents' token counts are committed.
COUNT_BATCHES = 3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by attention over its passages, learned from ``labels``."""
    docs = _table(spark, root, "documents")
    return quality_attention.score_documents(docs, quality_attention.train(docs, _table(spark, root, "labels")))


def find_similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-equal vectors with one label."""
    return embedding_join.near_duplicates(_table(spark, root, "embeddings"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, with nearly equal bytes in all shards."""
    return sharding.shard_by_bytes(_table(spark, root, "documents"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    The documents come in batches.  Each is first counted in characters and then revised to the
    vocabulary's tokens.  Every revision is delivered twice and counts once.  The texts are read
    once: both counts of every document go to a small table, from which all batches are made.
    """
    store, spec = new_workspace(spark, "token_totals"), vocabulary(spark)
    docs = _table(spark, root, "documents").select(
        "source", "lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(COUNT_BATCHES)).alias("batch"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("characters"))
    counts = settled(token_rollups.count_tokens(docs, spec, keep=["batch", "characters"]), "token_counts")
    for k in range(COUNT_BATCHES):
        batch = counts.filter(F.col("batch") == k)
        first = batch.select("source", "lang", F.lit("characters").alias("tokenizer"), F.col("characters").alias("tokens"))
        token_rollups.commit_batch(store, f"first-{k}", token_rollups.inserts(first))
        revised = token_rollups.revisions(first, batch)
        for _ in range(2):
            token_rollups.commit_batch(store, f"revised-{k}", revised)
    return token_rollups.totals(spark, store)


def digest_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    coded = bpe.encode_and_decode(_table(spark, root, "documents"), vocabulary(spark))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url by path rules and a block list."""
    return url_filter.judge_urls(_table(spark, root, "pages"))


def order_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write the token sequences of all documents in training order; returns each one's place."""
    return training_order.write_training_order(_table(spark, root, "documents"), vocabulary(spark))[1]


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's pieces in as few sequences of 2048 tokens as can be found."""
    return packing.pack_documents(_table(spark, root, "documents"), vocabulary(spark))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and the verdict of the rules learned from ``labels``."""
    docs = _table(spark, root, "documents")
    return quality_rules.judge(docs, quality_rules.learn(docs, _table(spark, root, "labels")))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = _table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language_id.identify(docs, language_id.learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return collocations.collocations(_table(spark, root, "documents"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the largest components of all distinct ones."""
    return whitening.whiten(_table(spark, root, "embeddings"))
