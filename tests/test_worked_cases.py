"""Hand-worked cases for decoding, zones and the as-of enrichment.

All flight, report and advisory values below are made up for the tests.
"""

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyhazard.operators import advisories as A
from skyhazard.operators import enrich as E
from skyhazard.operators import flights as FL
from skyhazard.operators import pireps as P
from skyhazard.operators import reports as R
from skyhazard.operators import telemetry as T
from skyhazard.operators import tracking as K
from skyhazard.operators import zones as Z
from skyhazard.functions import ordered as O


def _messages(spark, rows):
    return spark.createDataFrame(
        [(seq, v if isinstance(v, str) or v is None else json.dumps(v)) for seq, v in rows],
        "seq bigint, value string")


def _flight(lat, lon):
    return {"icao24": "a00001", "latitude": lat, "longitude": lon, "ingestion_timestamp": 1.0}


def _report(ttype, tobs, lat, lon, intensity):
    return {"turbulence_type": ttype, "time_observed": tobs, "latitude": lat,
            "longitude": lon, "turbulence_intensity": intensity}


# One interleaved arrival sequence of positions and reports with the
# active_hazards each position must get.
SEQUENCE = [
    (1, "f", _flight(40, -100), []),
    (2, "r", _report("CAT", "t1", 40, -100, "MOD"), None),
    (3, "f", _flight(40.25, -100.25), ["MOD"]),
    (4, "f", _flight(40.5, -100), []),
    (5, "r", _report("CHOP", "t1", 40.25, -100, "LGT"), None),
    (6, "f", _flight(40.25, -100.25), ["MOD", "LGT"]),
    (7, "r", _report("CAT", "t1", 40, -100, "SEV"), None),
    (8, "f", _flight(40.25, -100.25), ["SEV", "LGT"]),
    (9, "r", _report("CAT", "t1", 10, 10, "SEV"), None),
    (10, "f", _flight(40.25, -100.25), ["LGT"]),
    (11, "r", _report("CAT", "t2", 40, -100, None), None),
    (12, "r", _report("CAT", "t3", 40, -100, "LGT"), None),
    (13, "f", _flight(40.25, -100.25), ["LGT", None, "LGT"]),
    (14, "r", _report("Unknown", None, 0, 0, "Unknown"), None),
    (15, "f", _flight(0, 0.25), []),
    (16, "f", _flight(0.25, 0.25), ["Unknown"]),
    (17, "f", _flight(None, -100), []),
]


def test_enrichment_sequence(spark):
    tel = _messages(spark, [(s, v) for s, k, v, _ in SEQUENCE if k == "f"])
    rep = _messages(spark, [(s, v) for s, k, v, _ in SEQUENCE if k == "r"])
    states = T.aircraft_states(T.decode_telemetry(tel))
    reports = R.decode_reports(rep)
    versions = Z.compact_versions(Z.zone_versions(reports, 4.0), 4.0)
    got = {r.seq: r.active_hazards for r in E.enrich_with_hazards(states, versions).collect()}
    assert got == {s: h for s, k, _, h in SEQUENCE if k == "f"}


def test_zone_ids_and_versions(spark):
    rep = _messages(spark, [(s, v) for s, k, v, _ in SEQUENCE if k == "r"])
    reports = R.decode_reports(rep)
    cur = {r.zone_id: r for r in Z.current_zones(reports).collect()}
    assert set(cur) == {"CAT_t1", "CHOP_t1", "CAT_t2", "CAT_t3", "Unknown_None"}
    assert cur["CAT_t1"].first_seq == 2 and cur["CAT_t1"].last_seq == 9
    assert cur["CAT_t1"].versions == 3 and cur["CAT_t1"].hazard_type == "SEV"
    assert [(p.lon, p.lat) for p in cur["CAT_t1"].geometry] == [(9.5, 9.5), (10.5, 9.5),
                                                                (10.5, 10.5), (9.5, 10.5)]
    v = {r.valid_from: r for r in Z.zone_versions(reports, 2.0).collect()}
    assert (v[2].valid_to, v[7].valid_to, v[9].valid_to) == (7, 9, None)
    assert all(r.first_seq == 2 for k, r in v.items() if r.zone_id == "CAT_t1")
    asof = {r.zone_id: r for r in Z.zones_as_of(reports, 8).collect()}
    assert asof["CAT_t1"].hazard_type == "SEV" and asof["CAT_t1"].last_seq == 7
    assert "CAT_t2" not in asof


def test_compaction_merges_only_consecutive_equal_versions(spark):
    rows = [(1, "A", "x", 1.0, 1.0, 2), (2, "A", "x", 1.0, 1.0, 3), (3, "A", "y", 1.0, 1.0, 4),
            (4, "A", "x", 1.0, 1.0, None), (5, "B", None, 2.0, 2.0, 6),
            (6, "B", None, 2.0, 2.0, None)]
    v = (spark.createDataFrame(rows, "valid_from bigint, zone_id string, hazard_type string, "
                                     "latitude double, longitude double, valid_to bigint")
         .withColumn("first_seq", F.min("valid_from").over(Window.partitionBy("zone_id"))))
    got = sorted((r.zone_id, r.valid_from, r.valid_to, r.reports)
                 for r in Z.compact_versions(v, 1.0).collect())
    assert got == [("A", 1, 3, 2), ("A", 3, 4, 1), ("A", 4, None, 1), ("B", 5, None, 2)]


def test_message_outcomes(spark):
    # Made-up telemetry covering every outcome.
    tel = _messages(spark, [
        (1, "{bad"), (2, ""), (3, "null"), (4, None), (5, "[1]"), (6, "{}"),
        (7, {"icao24": None}), (8, {"icao24": "a", "time_position": 5.0}),
        (9, {"icao24": "a", "latitude": "47"}), (10, {"icao24": "a"}),
        (11, {"icao24": "a", "ingestion_timestamp": None}),
        (12, {"icao24": "a", "last_contact": 5, "ingestion_timestamp": 9}),
        (13, {"icao24": 7})])
    out = {r.seq: r.outcome for r in T.classify_telemetry(tel).collect()}
    assert out == {1: "dropped", 2: "dropped", 3: "dropped", 4: "dropped", 5: "not_object",
                   6: "no_icao24", 7: "no_icao24", 8: "bad_type", 9: "bad_type",
                   10: "accepted", 11: "accepted", 12: "accepted", 13: "bad_type"}
    st = {r.seq: r for r in T.aircraft_states(T.decode_telemetry(tel)).collect()}
    assert st[10].last_contact == 0.0 and st[10].lat is None
    assert st[11].last_contact is None
    assert st[12].last_contact == 9.0
    rep = _messages(spark, [(1, "{}"), (2, "[]"), (3, {"latitude": 1}),
                            (4, {"latitude": 1, "longitude": None}),
                            (5, {"latitude": 1, "longitude": "2"}),
                            (6, {"latitude": 1, "longitude": 2, "raw_text": 3}),
                            (7, {"latitude": 1, "longitude": 2})])
    out = {r.seq: r.outcome for r in R.classify_reports(rep).collect()}
    assert out == {1: "dropped", 2: "not_object", 3: "no_position", 4: "no_position",
                   5: "bad_type", 6: "bad_type", 7: "accepted"}


def test_state_history(spark):
    tel = _messages(spark, [(1, {"icao24": "a", "latitude": 5.0, "ingestion_timestamp": 20}),
                            (2, {"icao24": "a", "ingestion_timestamp": 10})])
    states = T.aircraft_states(T.decode_telemetry(tel))
    latest = K.latest_aircraft_state(states).collect()
    assert len(latest) == 1 and latest[0].last_contact == 10.0 and latest[0].lat is None
    prev = sorted((r.seq, r.previous_contact) for r in K.previous_contact(states, 1.0).collect())
    assert prev == [(1, 0.0), (2, 20.0)]


def test_state_vectors(spark):
    vec = ["a00001", "TST1  ", "Testland", 1, 2, -100.5, 40.25, 900, False, 210.5, 90, -1.5,
           [7], 930, "1200"]
    payload = {"time": 1, "states": [vec, vec[:10], [None, None, None, None, None, None, None,
                                                     None, None, None, None, None, None, None],
                                     [*vec[:1], "   ", *vec[2:]], [*vec[:3], "1", *vec[4:]]]}
    resp = spark.createDataFrame([(1, 5.0, json.dumps(payload)), (1, 5.0, json.dumps(payload)),
                                  (2, 6.0, '{"states": null}'), (3, 7.0, '{"time": 1')],
                                 "seq bigint, fetched_at double, payload string")
    rows = {r.vector_index: r for r in FL.normalize_state_vectors(resp).collect()}
    assert set(rows) == {0, 2, 3}
    assert rows[0].callsign == "TST1" and rows[0].geo_altitude == 930.0
    assert rows[0].ingestion_timestamp == 5.0 and rows[2].callsign is None
    assert rows[3].callsign == ""
    rej = sorted((r.vector_index, r.reason, r.slot_count)
                 for r in FL.state_vector_rejects(resp).collect())
    assert rej == [(1, "short", 10), (4, "bad_type", 15)]
    raw = {r.vector_index: r for r in FL.state_vectors(resp).collect()}
    assert raw[0].slots[1] == "TST1  " and raw[0].slots[12] == "[7]" and raw[2].slots[0] is None


def test_pilot_reports(spark):
    # Made-up pilot-report items covering the filter and default rules.
    items = [
        {"properties": {"turb": 1, "turb_int": "MOD", "turb_type": "CAT"},
         "geometry": {"coordinates": [8, 47]}},
        {"turb-int": "SEV", "lat": 47, "lon": 8},
        {"turb_int": "SEV"},
        {"turb": None, "turb_int": None},
        {"turb": 1, "properties": {}},
        {"turb": 1, "geometry": None},
        {"properties": None},
        5,
    ]
    resp = spark.createDataFrame([(1, 9.0, json.dumps(items)), (2, 9.0, '{"error": "x"}'),
                                  (3, 9.0, "{}")],
                                 "seq bigint, fetched_at double, payload string")
    c = {r.item_index: r for r in P.classify_items(P.explode_items(resp)).collect()}
    assert c[0].outcome == "accepted" and (c[0].latitude, c[0].longitude) == (47.0, 8.0)
    assert (c[1].outcome, c[1].latitude, c[1].turbulence_intensity) == ("accepted", 0.0, "Unknown")
    assert c[2].outcome == "skipped" and c[4].outcome == "skipped"
    assert (c[3].outcome, c[3].turbulence_intensity, c[3].turbulence_type) == (
        "accepted", None, "Unknown")
    assert c[5].outcome == "null_geometry" and c[6].outcome == "null_properties"
    assert c[7].outcome == "not_object"
    rej = sorted((r.response_seq, r.item_index if r.item_index is not None else -1, r.reason)
                 for r in P.pirep_rejects(resp).collect())
    assert rej == [(1, 5, "null_geometry"), (1, 6, "null_properties"), (1, 7, "not_object"),
                   (2, -1, "object_response")]
    kept = P.pilot_reports(resp).collect()
    assert [r.item_index for r in kept] == [0]


RING = {"type": "Polygon", "coordinates": [[[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]]}


def test_advisory_items(spark):
    cases = [
        ({"hazard": "TURB", "points": "1,2 3,4 5,6"}, "TURB", RING),
        ({"latlonpairs": "1 2 3 4 5 6 junk"}, "UNKNOWN", RING),
        ({"hazard": None, "points": "1,2 3,4"}, None, None),
        ({"points": "1,2 3,4 5,6 7,8,9"}, "UNKNOWN", None),
        ({"points": "x", "latlonpairs": "1 2 3 4 5 6"}, "UNKNOWN", None),
        ({"points": [1], "latlonpairs": "1 2 3 4 5 6"}, "UNKNOWN", RING),
    ]
    payload = json.dumps([c[0] for c in cases] + [5])
    feats = json.dumps({"features": [
        {"properties": {"hazard": "ICE"}, "geometry": {"type": "Point", "coordinates": [8, 47]}},
        {}, {"properties": None}]})
    resp = spark.createDataFrame(
        [(1, 1.0, "ISIGMET", payload), (2, 2.0, "GAIRMET", payload), (3, 3.0, "GAIRMET", feats),
         (4, 4.0, "ISIGMET", feats)],
        "seq bigint, fetched_at double, source string, payload string")
    rows = {(r.response_seq, r.item_index): r for r in A.normalize_advisories(resp).collect()}
    for i, (_, typ, geom) in enumerate(cases):
        for seq in (1, 2):
            r = rows[(seq, i)]
            assert r.type == typ and json.loads(r.geometry) == geom
    assert (1, 6) not in rows and (2, 6) not in rows
    assert rows[(3, 0)].type == "ICE" and json.loads(rows[(3, 0)].geometry)["type"] == "Point"
    assert rows[(3, 1)].type == "UNKNOWN" and rows[(3, 1)].geometry == "null"
    assert rows[(3, 1)].properties == "null"
    assert not [k for k in rows if k[0] == 4]
    rej = sorted((r.response_seq, r.item_index, r.reason)
                 for r in A.advisory_rejects(resp).collect())
    assert rej == [(2, 6, "not_object"), (3, 2, "null_properties")]


def test_advisory_rings_swap_and_validity(spark):
    adv = spark.createDataFrame([
        (1, json.dumps(RING), json.dumps({"points": "1,2 3,4 5,6"})),
        (2, json.dumps(RING), json.dumps({"hazard": "ICE"})),
        (3, "null", "{}"),
        (4, json.dumps({"type": "Polygon", "coordinates": [[[1, 2], [3, 4], [5, "x"]]]}), "{}"),
        (5, json.dumps({"type": "Polygon", "coordinates": [[[1, 2], [3, 4], [5, 6]], [[0, 0]]]}),
         "{}")], "seq bigint, geometry string, properties string").select(
        "seq", F.lit("S").alias("source"), F.lit("T").alias("type"), "geometry", "properties",
        F.lit(1.0).alias("ingested_at"))
    rings = {r.seq: r.ring for r in A.advisory_rings(adv).collect()}
    assert [(p.lon, p.lat) for p in rings[1]] == [(2.0, 1.0), (4.0, 3.0), (6.0, 5.0)]
    assert [(p.lon, p.lat) for p in rings[2]] == [(1.0, 2.0), (3.0, 4.0), (5.0, 6.0)]
    assert rings[3] is None and rings[4] is None and rings[5] is None


def test_skew_helpers_equal_plain_windows(spark):
    import random
    rnd = random.Random(7)
    # A hot key holding most rows, plus small keys; values include nulls.
    rows = [(("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"), seq,
             (None if rnd.random() < 0.1 else rnd.randint(0, 50)))
            for seq in rnd.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "key string, seq bigint, v bigint")
    w = Window.partitionBy("key").orderBy("seq")
    plain = df.select(
        "seq", F.when(F.row_number().over(w) == 1, F.lit(-1)).otherwise(F.lag("v").over(w))
        .alias("p"), F.lead("v").over(w).alias("n"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    exp = {r.seq: (r.p, r.n, r.m) for r in plain.collect()}
    derived = O.bucket_width(df.select("seq"), "seq", min_buckets=1, rows_per_bucket=10)
    lo, hi = min(r[1] for r in rows), max(r[1] for r in rows)
    assert abs(derived - (hi - lo) / 60) < 1e-3
    for width in (7.0, 130.0, 20_000.0, derived):
        a = O.previous_value(df, ["key"], ["seq"], "v", "p", width, default=-1)
        a = O.next_value(a, ["key"], ["seq"], "v", "n", width)
        a = O.max_before(a, ["key"], ["seq"], "v", "m", width)
        got = {r.seq: (r.p, r.n, r.m) for r in a.collect()}
        assert got == exp


def test_opt_in_report_rules(spark):
    # Made-up items: only turb_int, and only turb-int without coordinates.
    items = [{"turb_int": "SEV", "geometry": {"coordinates": [8, 47]}}, {"turb-int": "MOD"}]
    resp = spark.createDataFrame([(1, 9.0, json.dumps(items))],
                                 "seq bigint, fetched_at double, payload string")
    strict = {r.item_index: r for r in P.classify_items(P.explode_items(resp)).collect()}
    assert strict[0].outcome == "skipped" and strict[1].turbulence_intensity == "Unknown"
    lenient = {r.item_index: r for r in P.classify_items(
        P.explode_items(resp), lenient_keys=True, default_position=None).collect()}
    assert lenient[0].outcome == "accepted" and lenient[0].turbulence_intensity == "SEV"
    assert lenient[1].turbulence_intensity == "MOD" and lenient[1].latitude is None


def test_zone_id_can_be_widened(spark):
    df = spark.createDataFrame([("CAT", None, 1.5)], "t string, o string, lat double")
    row = df.select(Z.zone_id(F.col("t"), F.col("o")).alias("a"),
                    Z.zone_id(F.col("t"), F.col("o"), F.col("lat")).alias("b")).first()
    assert (row.a, row.b) == ("CAT_None", "CAT_None_1.5")


def test_enrichment_takes_other_report_fields_as_given(spark):
    # Made-up report whose type is a number: the enrichment only needs its position.
    rep = _messages(spark, [(1, {"turbulence_type": 5, "time_observed": "t1", "latitude": 40,
                                 "longitude": -100, "turbulence_intensity": "MOD"})])
    tel = _messages(spark, [(2, _flight(40.25, -100.25))])
    assert R.decode_reports(rep).count() == 0
    reports = R.decode_reports(rep, position_only=True)
    assert [r.turbulence_type for r in reports.collect()] == ["5"]
    states = T.aircraft_states(T.decode_telemetry(tel))
    got = E.enrich_with_hazards(states, Z.zone_intervals(reports, 1.0)).collect()
    assert [r.active_hazards for r in got] == [["MOD"]]
    assert [r.zone_id for r in Z.report_zones(reports).collect()] == ["5_t1"]


def test_repeated_json_key_keeps_the_last_value(spark):
    tel = _messages(spark, [(1, '{"icao24": "a", "icao24": "b", "latitude": 1.5}')])
    rows = T.decode_telemetry(tel).collect()
    assert [(r.icao24, r.latitude) for r in rows] == [("b", 1.5)]
