"""Flown tracks, zones ahead and confirmed advisories against plain models, on rows made up for the tests."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from skyhazard import schemas
from skyhazard.functions import geometry as G
from skyhazard.operators import advisories as A
from skyhazard.operators import courses as P
from skyhazard.operators import tracks as T
from skyhazard.operators import zones as Z


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def tracks_of(rows, gap):
    """(seq, icao24, callsign, time, lat, lon) rows to tracks, one after the other."""
    points = {}
    for r in sorted(rows, key=lambda r: r[0]):
        if None not in (r[1], r[3], r[4], r[5]) and r[4] and r[5]:
            points.setdefault((r[1], r[3]), r)
    done, last = [], None
    for (craft, time), (_, _, sign, _, lat, lon) in sorted(points.items()):
        if last is None or last["icao24"] != craft or time - last["end_time"] > gap:
            last = {"icao24": craft, "start_time": time, "start_lat": lat, "start_lon": lon, "callsign": None,
                    "points": 0, "distance_km": 0.0}
            done.append(last)
        else:
            last["distance_km"] += km((last["end_lat"], last["end_lon"]), (lat, lon))
        last["points"] += 1
        last["callsign"] = last["callsign"] or sign or None
        last |= {"end_time": time, "end_lat": lat, "end_lon": lon}
    return done


@pytest.mark.parametrize("width", [70.0, 100_000.0])
def test_tracks_equal_a_sequential_model(spark, width):
    rng = random.Random(4)
    rows = [(k, "hot" if k % 5 else rng.choice(["a", "A", None]), rng.choice(["X1", "", None]),
             rng.choice([None, *[rng.randrange(4000)] * 9]), rng.choice([0.0, None, *[rng.uniform(30, 40)] * 12]),
             rng.uniform(-170, 170)) for k in range(900)]
    df = spark.createDataFrame(rows, "seq long, icao24 string, callsign string, time_position long, "
                                     "latitude double, longitude double")
    got = {(r.icao24, r.start_time): r.asDict() for r in T.flight_tracks(df, width, gap_s=20).collect()}
    want = {(t["icao24"], t["start_time"]): t for t in tracks_of(rows, 20)}
    assert len(want) > 20 and got.keys() == want.keys()
    for key, t in want.items():
        assert got[key].pop("distance_km") == pytest.approx(t.pop("distance_km"), abs=1e-6)
        assert got[key] == t


LATEST = "icao24 string, seq long, latitude double, longitude double, velocity double, true_track double"
ONE_DEGREE_S = P.METRES_PER_DEGREE


def ahead(spark, crafts, centres, horizon=1800.0):
    latest = spark.createDataFrame([(str(k), k, *c) for k, c in enumerate(crafts)], LATEST)
    zones = spark.createDataFrame([(f"z{k}", "MOD", *c) for k, c in enumerate(centres)],
                                  "zone_id string, hazard_type string, latitude double, longitude double")
    zones = zones.withColumn("geometry", G.square(F.col("longitude"), F.col("latitude")))
    met = P.zones_ahead(P.courses(latest, horizon), zones, horizon)
    return {(int(r.icao24), r.zone_id): r.eta_s for r in met.collect()}


def test_hand_worked_courses(spark):
    speed = ONE_DEGREE_S / 1000  # a degree of latitude in 1,000 seconds
    crafts = [(10.0, 20.0, speed, 0.0),    # north, reaches the square at 11.0 after 1,000 s
              (11.5, 20.0, speed, 0.0),    # inside already
              (11.0, 20.0, speed, 0.0),    # on the southern edge, inward
              (11.0, 20.0, speed, 180.0),  # on the southern edge, outward
              (11.0, 19.0, speed, 90.0),   # due east along the southern edge
              (10.0, 19.5, speed, 0.0),    # north along the western edge
              (9.1, 20.0, speed, 0.0),     # too far by 100 s
              (10.0, 20.0, 0.0, 0.0), (0.0, 20.0, speed, 0.0), (10.0, 20.0, None, 0.0), (10.0, 20.0, speed, None)]
    got = ahead(spark, crafts, [(11.5, 20.0)])
    assert got == {(0, "z0"): pytest.approx(1000.0), (2, "z0"): 0.0}


def test_zones_ahead_equal_brute_force(spark):
    rng = random.Random(8)
    crafts = [(rng.uniform(30, 50), rng.uniform(-100, -80), rng.choice([90.0, 250.0, 30_000.0]),
               rng.choice([1e-9, 90.0, 270.0, *[rng.uniform(0, 360)] * 5])) for _ in range(250)]
    centres = [(rng.uniform(25, 55), rng.uniform(-110, -70)) for _ in range(150)]
    want = {}
    for a, (lat, lon, v, track) in enumerate(crafts):
        dy = v * math.cos(math.radians(track)) / ONE_DEGREE_S
        dx = v * math.sin(math.radians(track)) / (ONE_DEGREE_S * math.cos(math.radians(lat)))
        for z, (zlat, zlon) in enumerate(centres):
            spans = [sorted(((c - 0.5 - s) / d, (c + 0.5 - s) / d)) for s, d, c in ((lon, dx, zlon), (lat, dy, zlat))]
            enter, leave = max(s[0] for s in spans), min(s[1] for s in spans)
            if 0 <= enter < min(leave, 1800):
                want[a, f"z{z}"] = pytest.approx(enter, abs=1e-6)
    assert len(want) > 200 and ahead(spark, crafts, centres) == want


def test_absurd_speeds_make_few_cells(spark):
    latest = spark.createDataFrame([("a", 1, 40.0, 20.0, 1e12, 45.0), ("b", 2, 89.9999999, 20.0, 300.0, 90.0)], LATEST)
    assert P.course_cells(P.courses(latest)).count() < 200


def test_first_zone_ahead_is_the_lowest_id_on_a_tie(spark):
    rows = [("a", 1, "b", None, 5.0), ("a", 1, "B", "SEV", 5.0), ("a", 1, "A", "SEV", 6.0)]
    df = spark.createDataFrame(rows, "icao24 string, seq long, zone_id string, hazard_type string, eta_s double")
    assert [tuple(r) for r in P.first_ahead(df).collect()] == [("a", 1, 3, "B", "SEV", 5.0)]


def crosses(ring, x, y):
    """Odd number of edges that a ray to the east crosses."""
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            odd = not odd
    return odd


def test_confirmed_advisories_equal_brute_force(spark):
    rng = random.Random(2)
    rings = [[(rng.uniform(-95, -75), rng.uniform(30, 45)) for _ in range(rng.choice([3, 5, 7]))] for _ in range(40)]
    windows = [(t := rng.uniform(0, 1e6), t + rng.choice([0.0, 3e3, 2e4, 5e5, 1e15])) for _ in rings]
    rows = [(k, None if k % 7 == 0 else "CONVECTIVE", json.dumps({"type": "Polygon", "coordinates": [ring]}),
             json.dumps({"id": k, "validTimeFrom": a, "validTimeTo": b}), "GAIRMET", 5.0)
            for k, (ring, (a, b)) in enumerate(zip(rings, windows))]
    rows += [(90, "A", "null", "{}", "ISIGMET", 5.0)]
    reports = [(rng.uniform(-95, -75), rng.uniform(30, 45), rng.choice(["MOD", "SEV", "LGT", None]),
                rng.choice([None, *[rng.randrange(1_500_000)] * 9])) for _ in range(800)] + [(0.0, 40.0, "SEV", 1)]
    areas = A.warned_areas(spark.createDataFrame(rows, schemas.ADVISORIES))
    points = spark.createDataFrame(reports, "longitude double, latitude double, turbulence_intensity string, time long")
    got = {r.first_seq: (r.reports, r.intensities) for r in A.confirmed_by_reports(areas, points).collect()}
    want = {}
    for k, (ring, (a, b)) in enumerate(zip(rings, windows)):
        held = [r for r in reports if r[3] is not None and r[0] and a <= r[3] <= b and crosses(ring, r[0], r[1])]
        want[k] = len(held), sorted({r[2] for r in held if r[2]})
    assert got == want and 0 in {n for n, _ in want.values()} and max(n for n, _ in want.values()) > 50
    none = A.confirmed_by_reports(areas, points.limit(0)).collect()
    assert {(r.reports, tuple(r.intensities)) for r in none} == {(0, ())} and len(none) == 40


def test_number_spelling_makes_no_other_advisory(spark):
    texts = ['{"top": 100, "b": "1e2 \\" 100.0"}', '{"b":"1e2 \\" 100.0","top":100.0}', '{"top": 1e2, "b": "1e2 \\" 100.0"}',
             '{"top": 100, "b": "100 \\" 100.0"}', '{"top": 100.5, "b": "1e2 \\" 100.0"}']
    rows = [(k, "ICE", "null", t, "ISIGMET", float(k)) for k, t in enumerate(texts)]
    got = A.advisory_dedup(spark.createDataFrame(rows, schemas.ADVISORIES)).collect()
    assert {(r.first_seq, r.polls) for r in got} == {(0, 3), (3, 1), (4, 1)}


def test_only_the_position_decides_about_current_zones(spark, scratch):
    from skyhazard.plans import messages
    value = {"raw_text": 5, "latitude": 40.0, "longitude": -90.0, "turbulence_type": "CAT", "turbulence_intensity": "MOD",
             "time_observed": "2026-06-03T14:22:00Z"}
    spark.createDataFrame([(1, json.dumps(value))], schemas.MESSAGES).write.parquet(f"{scratch}/report_messages.parquet")
    assert [r.zone_id for r in messages.current_zones(spark, scratch).collect()] == ["CAT_2026-06-03T14:22:00Z"]


def test_joins_need_no_nested_loops(spark):
    latest = spark.createDataFrame([("a", 1, 40.0, -90.0, 250.0, 45.0)], LATEST)
    reports = spark.createDataFrame([(1, "", "", "t", 41.0, -89.0, 0.0, "MOD", "CAT", 1.0)],
                                    "seq long, " + ", ".join(f"{n} {t}" for n, t in schemas.REPORT_FIELDS))
    plan = P.zones_ahead(P.courses(latest), Z.current_zones(reports))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
