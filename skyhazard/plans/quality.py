"""Ingestion bookkeeping: items, accepted and rejected rows per saved response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyhazard.functions import json as J
from skyhazard.operators import advisories as A
from skyhazard.operators import flights as FL
from skyhazard.operators import pireps as P
from skyhazard.sources import read_table


def _per_response(responses: DataFrame, feed, items, outcomes: DataFrame,
                  extra_rejects: DataFrame | None = None) -> DataFrame:
    """Join per-response item counts with accepted/rejected counts from ``outcomes``."""
    counts = (outcomes.groupBy("response_seq")
              .agg(F.count_if(F.col("outcome") == "accepted").alias("accepted"),
                   F.count_if(F.col("outcome") == "rejected").alias("rejected")))
    if extra_rejects is not None:
        counts = (counts.unionByName(extra_rejects.select(
            "response_seq", F.lit(0).cast("long").alias("accepted"),
            F.lit(1).cast("long").alias("rejected")))
            .groupBy("response_seq").agg(F.sum("accepted").alias("accepted"),
                                         F.sum("rejected").alias("rejected")))
    base = responses.select(feed.alias("feed"), "seq", "fetched_at", items.alias("items"))
    return (base.join(counts, base["seq"] == counts["response_seq"], "left")
            .select("feed", "seq", "fetched_at", "items",
                    F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")))


def counts_from_outputs(responses: DataFrame, feed, items, accepted: DataFrame,
                        rejects: list[DataFrame]) -> DataFrame:
    """Per-response counts of an ingestion run, from the tables it has written.

    ``accepted`` and ``rejects`` hold ``response_seq``; ``items`` is an
    expression over the response (an array length on the raw payload, which
    needs no second decode).  Responses without rows still appear.
    """
    acc = accepted.groupBy("response_seq").agg(F.count(F.lit(1)).alias("accepted"))
    rej = None
    for r in rejects:
        r = r.select("response_seq")
        rej = r if rej is None else rej.unionByName(r)
    rej = rej.groupBy("response_seq").agg(F.count(F.lit(1)).alias("rejected"))
    base = responses.select(feed.alias("feed"), "seq", "fetched_at",
                            F.coalesce(items, F.lit(0)).cast("long").alias("items"))
    return (base.join(acc, base["seq"] == acc["response_seq"], "left").drop("response_seq")
            .join(rej, base["seq"] == rej["response_seq"], "left")
            .select("feed", "seq", "fetched_at", "items",
                    F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")))


def state_items():
    """Vectors in a state response's ``states`` array, read with Spark's JSON tokenizer."""
    return F.json_array_length(F.get_json_object(F.col("payload"), "$.states"))


def pirep_items():
    """Items of a pilot-report response's top-level array."""
    return F.json_array_length(F.col("payload"))


def advisory_items():
    """Items of an advisory response: its top-level array, else its ``features`` array."""
    return F.coalesce(F.json_array_length(F.col("payload")),
                      F.json_array_length(F.get_json_object(F.col("payload"), "$.features")))


def _size_or_zero(arr):
    return F.coalesce(F.size(arr), F.lit(0)).cast("long")


def state_counts(responses: DataFrame) -> DataFrame:
    r = FL.distinct_responses(responses)
    outcomes = (FL.classified_vectors(responses)
                .select("response_seq", F.when(F.col("outcome") == FL.ACCEPTED, "accepted")
                        .otherwise("rejected").alias("outcome")))
    document = J.document("payload", "states")
    items = _size_or_zero(F.when(document["kind"] == J.OBJECT, document["items"]))
    return _per_response(r, F.lit("states"), items, outcomes)


def pirep_counts(responses: DataFrame) -> DataFrame:
    c = P.classify_items(P.explode_items(responses))
    accepted = ((F.col("outcome") == P.ACCEPTED)
                & F.coalesce(FL.in_box(F.col("latitude"), F.col("longitude"), **P.REPORT_BOX),
                             F.lit(False)))
    outcomes = c.select("response_seq", F.when(accepted, "accepted")
                        .when(~F.col("outcome").isin(P.ACCEPTED, P.SKIPPED), "rejected")
                        .alias("outcome"))
    document = J.document("payload", "properties")
    items = _size_or_zero(F.when(document["kind"] == J.ARRAY, document["items"]))
    return _per_response(responses, F.lit("pireps"), items, outcomes,
                         P.response_rejects(responses))


def advisory_counts(responses: DataFrame) -> DataFrame:
    c = A.classified_items(responses)
    outcomes = c.select("response_seq", F.when(F.col("outcome") == A.ACCEPTED, "accepted")
                        .when(F.col("outcome").isin("not_object", "null_properties"), "rejected")
                        .alias("outcome"))
    items = _size_or_zero(J.document("payload", "features")["items"])
    return _per_response(responses, F.col("source"), items, outcomes)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per saved response of each feed: items carried, accepted and rejected rows."""
    return (state_counts(read_table(spark, root, "state_responses"))
            .unionByName(pirep_counts(read_table(spark, root, "pirep_responses")))
            .unionByName(advisory_counts(read_table(spark, root, "advisory_responses"))))
