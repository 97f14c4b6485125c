"""Sinks: JDBC append into an embedded database and JSON messages with nulls kept."""

import glob
import json
import os

from skyhazard.operators import flights as FL
from skyhazard.session import shared_dir
from skyhazard.sinks import writers as W
from skyhazard.sources import read_table
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_jdbc_create_and_append_keeps_repeats(spark, scratch):
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    rows = FL.normalize_state_vectors(read_table(spark, data_dir("sf0.001"), "state_responses"))
    n = rows.count()
    W.write_jdbc(rows, url, "FLIGHTS", properties=DERBY, partitions=2)
    W.write_jdbc(rows, url, "FLIGHTS", properties=DERBY, partitions=2)
    back = (spark.read.format("jdbc").option("url", url).option("dbtable", "FLIGHTS")
            .options(**DERBY).load())
    assert back.count() == 2 * n
    assert set(c.lower() for c in back.columns) == set(FL.NORMALIZED_COLUMNS)


def test_advisory_ingestion_appends_to_database(spark, scratch):
    from skyhazard.plans import ingest
    url = f"jdbc:derby:{os.path.join(scratch, 'adv')};create=true"
    responses = read_table(spark, data_dir("sf0.001"), "advisory_responses")
    out = os.path.join(scratch, "out")
    ingest.ingest_advisory_responses(responses, out, database={"url": url, "properties": DERBY})
    for table in ("isigmet", "gairmet"):
        db = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**DERBY).load())
        assert db.count() == spark.read.parquet(f"{out}/{table}").count()


def test_split_parses_once_and_leaves_only_the_two_tables(spark, scratch):
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            parsed.add(len(b))
            yield b

    rows = [(1, "a", "ok"), (2, "b", "bad"), (3, None, "ok"), (4, "d", "dropped"), (5, "e", "worse")]
    schema = "seq bigint, value string, outcome string"
    for part in (rows, []):
        classified = spark.createDataFrame(part, schema).mapInPandas(count, schema)
        W.write_split(classified, "outcome", "ok", ["seq"], f"{scratch}/good", ["bad", "worse"],
                      ["seq", "value", "reason"], f"{scratch}/rejects", mode="append")
    assert parsed.value == len(rows)
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/good").collect()) == [1, 3]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/rejects").collect())) == [(2, "b", "bad"), (5, "e", "worse")]
    assert not glob.glob(f"{shared_dir(spark).removeprefix('file:')}/skyhazard/split-*")


def test_json_messages_keep_null_fields(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.5)], "seq bigint, k string, x double")
    msgs = {r.seq: json.loads(r.value) for r in W.json_messages(df).collect()}
    assert msgs == {1: {"k": "a", "x": None}, 2: {"k": None, "x": 3.5}}
