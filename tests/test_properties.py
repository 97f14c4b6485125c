"""Property tests: the as-of enrichment equals a sequential model of its rules.

Positions and reports are generated on a quarter-degree grid so that many
points fall exactly on zone edges; all values are made up for the test.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyhazard.functions import ordered as O
from skyhazard.operators import enrich as E
from skyhazard.operators import reports as R
from skyhazard.operators import telemetry as T
from skyhazard.operators import zones as Z

coord = st.one_of(st.none(), st.integers(-4, 4).map(lambda i: i / 4))
event = st.one_of(
    st.tuples(st.just("f"), coord, coord),
    st.tuples(st.just("r"), st.sampled_from(["CAT", "CHOP", None]),
              st.sampled_from(["t1", "t2", None]), st.integers(-3, 3).map(lambda i: i / 4),
              st.integers(-3, 3).map(lambda i: i / 4),
              st.sampled_from(["LGT", "MOD", None])))


def model(events):
    """Sequential model: a dict of zones in first-arrival order, overwritten in place."""
    zones, out = {}, {}
    for seq, e in enumerate(events):
        if e[0] == "r":
            _, typ, obs, lat, lon, hazard = e
            zones[f"{typ}_{obs}"] = (hazard, lat, lon)
        else:
            _, lat, lon = e
            if lat and lon:
                out[seq] = [h for h, zl, zo in zones.values()
                            if zo - 0.5 < lon < zo + 0.5 and zl - 0.5 < lat < zl + 0.5]
            else:
                out[seq] = []
    return out


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40))
def test_enrichment_equals_sequential_model(spark, events):
    tel, rep = [], []
    for seq, e in enumerate(events):
        if e[0] == "f":
            tel.append((seq, json.dumps({"icao24": "a", "latitude": e[1], "longitude": e[2],
                                         "ingestion_timestamp": 1.0})))
        else:
            rep.append((seq, json.dumps({"turbulence_type": e[1], "time_observed": e[2],
                                         "latitude": e[3], "longitude": e[4],
                                         "turbulence_intensity": e[5]})))
    tel_df = spark.createDataFrame(tel, "seq bigint, value string")
    rep_df = spark.createDataFrame(rep, "seq bigint, value string")
    states = T.aircraft_states(T.decode_telemetry(tel_df))
    reports = R.decode_reports(rep_df)
    width = 3.0
    got = {r.seq: r.active_hazards
           for r in E.enrich_with_hazards(states, Z.zone_intervals(reports, width)).collect()}
    assert got == model(events)
    cells = {r.seq: r.active_hazards for r in E.enrich_with_hazards(
        states, Z.zone_intervals(reports, width), cell_deg=0.25).collect()}
    assert cells == got


def test_a_stray_value_does_not_stretch_the_ranges(spark):
    df = spark.range(1000, 11000).selectExpr("cast(id as double) AS t")
    stray = df.unionByName(spark.createDataFrame([(0.0,), (1e12,)], "t double"))
    assert O.bucket_width(stray, "t") < 1.1 * O.bucket_width(df, "t")
