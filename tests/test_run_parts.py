"""Append jobs handle only their own rows, and JSON text must be one whole value."""

from pyspark.sql import functions as F

from skyhazard.functions import json as J
from skyhazard.operators import advisories as A
from skyhazard.operators import flights as FL
from skyhazard.plans import hazards, ingest
from skyhazard.sinks import writers

REPORT = ('[{"properties": {"raw_text": "UA %d", "turb": "1", "turb_int": "MOD", "turb_type": "CHOP"},'
          ' "geometry": {"coordinates": [7.0, 46.5]}}]')
POLYGON = '{"type": "Polygon", "coordinates": [[[%s, 40], [-90, 40], [-90, 45], [-100, 45]]]}'


def test_text_after_a_json_value_is_invalid(spark):
    texts = ['{"a": 1}', '{"a": 1} xyz', "1, 2", "[1]", "", None, "null", '{"a": 1}]', ' {"a": 1} ', '"x"', '"x",']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(J.parse("t").isNotNull().alias("ok")).collect()]
    assert got == [True, False, False, True, False, False, True, False, True, True, False]


def test_second_run_counts_and_inserts_only_its_own_rows(spark, scratch, monkeypatch):
    # Made-up aircraft positions.
    vector = '["%s", "X1", "A", 1, 1, -100.0, 40.0, 1.0, false, 1.0, 1.0, 1.0, null, 1.0]'
    inserted = []
    monkeypatch.setattr(writers, "write_jdbc", lambda df, **_: inserted.append(df.count()))
    for seq in (1, 2):
        payload = '{"time": 1, "states": [' + ", ".join(vector % f"a{k}" for k in range(seq)) + "]}"
        df = spark.createDataFrame([(seq, 1.0, payload)], "seq long, fetched_at double, payload string")
        ingest.ingest_flights(df, scratch, database={"url": "unused", "table": "flights"})
    assert inserted == [1, 2]
    assert spark.read.parquet(f"{scratch}/flights").count() == 3
    assert spark.read.parquet(f"{scratch}/ingest_counts").agg(F.sum("accepted")).first()[0] == 3


def test_reports_can_go_to_a_topic(spark, scratch, monkeypatch):
    sent = []
    files = writers.publish

    def publish(messages, target="", **how):
        if how.get("format") == "kafka":
            sent.append((how["topic"], messages.count()))
        else:
            files(messages, target, **how)

    monkeypatch.setattr(writers, "publish", publish)
    df = spark.createDataFrame([(1, 1.0, REPORT % 1)], "seq long, fetched_at double, payload string")
    ingest.publish_reports(df, scratch, topic={"topic": "reports", "options": {}})
    assert sent == [("reports", 1)]


def test_second_run_publishes_only_its_own_reports(spark, scratch):
    for seq in (1, 2):
        df = spark.createDataFrame([(seq, 1.0, REPORT % seq)], "seq long, fetched_at double, payload string")
        ingest.publish_reports(df, scratch)
    rows = spark.read.parquet(f"{scratch}/reports").count()
    assert rows == spark.read.text(f"{scratch}/report_messages").count() == 2


def test_empty_addresses_count_as_aircraft(spark):
    df = spark.createDataFrame([(x, 10.0) for x in ("", "a", "b", None)], "icao24 string, ingestion_timestamp double")
    assert FL.distinct_aircraft_per_hour(df).first().aircraft == 3


def test_stated_validity(spark):
    cases = [('{"validTimeFrom": 5, "validTime": 7, "validTimeTo": 9.5}', 5.0, 9.5), ('{"validTime": 7}', 7.0, None),
             ('{"validTimeFrom": null, "validTime": 7, "validTimeTo": "9"}', 7.0, None), ("null", None, None), ("[1]", None, None)]
    df = spark.createDataFrame([(k, p) for k, (p, _, _) in enumerate(cases)], "seq long, properties string")
    got = [(r.valid_from, r.valid_to) for r in A.with_validity(df).orderBy("seq").collect()]
    assert got == [c[1:] for c in cases]


def test_advisories_hold_as_stated_and_far_vertices_do_no_harm(spark):
    flights = spark.createDataFrame([(k, "a", -95.0, 42.0, t) for k, t in enumerate((90.0, 150.0, 250.0, 350.0))],
                                    "seq long, icao24 string, longitude double, latitude double, ingestion_timestamp double")
    advisories = spark.createDataFrame([
        (1, "STATED", POLYGON % "-100", '{"validTimeFrom": 80, "validTimeTo": 160}', "GAIRMET", 100.0),
        (2, "POLLED", POLYGON % "-1e10", "{}", "GAIRMET", 200.0),
        (3, "OTHER", "null", "{}", "GAIRMET", 300.0)],
        "seq long, type string, geometry string, properties string, source string, ingested_at double")
    got = {(r.seq, r.type) for r in hazards.advisories_at(flights, advisories).collect()}
    assert got == {(0, "STATED"), (1, "STATED"), (2, "POLLED")}
