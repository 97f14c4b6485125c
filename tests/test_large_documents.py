"""Landed responses of any size, and what counts as valid JSON."""

import json

from pyspark.sql import functions as F

from skyhazard import schemas
from skyhazard.functions import json as J
from skyhazard.operators import advisories as A
from skyhazard.operators import flights as FL
from skyhazard.operators import pireps as P

CASES = {
    '[1,{"a":2},null]': ("array", 3), " [] ": ("array", 0), '{"m":[[1],2]}': ("object", 2), '{"m":null}': ("object", None),
    '{"m":5}': ("object", None), "{}": ("object", None), '{"m":[1],"m":[2,3]}': ("object", 2), "null": ("null", None),
    "5": ("number", None), '"x"': ("string", None),
    **dict.fromkeys(["", "[1],[2]", "[1] x", "[1", "[1]]", '{"m":[1]},{"__mark":3}', '{"m":[1]', '{"m":[1]} x', "[NaN]",
                     "['a']", '{"m":[1],"x":[tru]}', '{"m":[1]}]', None], (None, None))}


def test_only_whole_documents_are_valid(spark):
    df = spark.createDataFrame([(t,) for t in CASES], "t string").withColumn("d", J.document("t", "m"))
    got = {r.t: (r.kind, r.n) for r in df.select("t", "d.kind", F.size("d.items").alias("n")).collect()}
    assert got == CASES


def large(spark, item, before, after, schema):
    """One response with 64 items, each with a megabyte of text where ``item`` says PAD."""
    padding = F.repeat(F.lit("x"), (F.col("id") + 1_000_000).cast("int"))
    items = F.array_join(F.array_repeat(F.replace(F.lit(json.dumps(item)), F.lit("PAD"), padding), 64), ",")
    df = spark.range(1).select((F.col("id") + 1).alias("seq"), F.lit(5.0).alias("fetched_at"), F.lit("ISIGMET").alias("source"),
                               F.concat(F.lit(before), items, F.lit(after)).alias("payload"))
    return df.select(*[c.split()[0] for c in schema.split(", ")])


def test_state_response_of_64_megabytes_gives_all_rows(spark):
    vector = ["a", "CS", "PAD", 1, 2, 10.0, 20.0, 1.0, False, 1.0, 1.0, 1.0, None, 1.0]
    states = large(spark, vector, '{"time": 1, "states": [', "]}", schemas.RESPONSES)
    assert FL.normalize_state_vectors(states).count() == 64


def test_report_response_of_64_megabytes_gives_all_rows(spark):
    item = {"turb": 1, "raw_text": "PAD", "geometry": {"coordinates": [7.0, 46.0]}}
    assert P.pilot_reports(large(spark, item, "[", "]", schemas.RESPONSES)).count() == 64
    assert P.pilot_reports(large(spark, item, "[", "] x", schemas.RESPONSES)).count() == 0


def test_advisory_response_of_64_megabytes_gives_all_rows(spark):
    item = {"hazard": "ICE", "rawSigmet": "PAD"}
    assert A.normalize_advisories(large(spark, item, "[", "]", schemas.ADVISORY_RESPONSES)).count() == 64
