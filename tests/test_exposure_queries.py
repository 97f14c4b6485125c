"""Missed warnings, turbulence map and zone timeline against plain models."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skyhazard import schemas
from skyhazard.operators import enrich as E
from skyhazard.operators import reports as R
from skyhazard.operators import tracks as T
from skyhazard.plans import messages
from tests.conftest import data_dir

STATES = "seq long, icao24 string, lon double, lat double, last_contact double"
REPORTS = "seq long, " + ", ".join(f"{n} {t}" for n, t in schemas.REPORT_FIELDS)


def test_missed_warnings_equal_brute_force(spark):
    rng = random.Random(3)
    states = [(2 * k, rng.choice("abc"), rng.choice([0.0, *[rng.uniform(-92, -88)] * 9]), rng.uniform(38, 42),
               rng.choice([None, 1e9, *[1780000000.0 + 30 * k - rng.choice([0, 50, 4000])] * 20])) for k in range(700)]
    reports = []
    for k in range(150):
        seen, sent = rng.randrange(20_000), rng.choice([100, 3000, 9000])
        place = rng.uniform(38, 42), rng.choice([0.0, *[rng.uniform(-92, -88)] * 9])
        text = rng.choice([f"2026-05-28T{20 + seen // 3600 % 4:02d}:{seen // 60 % 60:02d}:{seen % 60:02d}Z", "2026-02-30T00:00:00Z"][:1 + (k % 9 == 0)])
        for again in range(rng.choice([1, 3])):
            reports.append((2 * ((seen + sent) // 30 + again * 9) * 150 + 2 * k + 1, f"r{k}", None, text, *place, 1.0, rng.choice(["MOD", None]),
                            "CAT", 1780000000.0 + seen + sent + again))
    # Positions arrive every 300 seqs to share one order with the reports.
    states = [(s * 150, *rest) for s, *rest in states]
    found = R.observations(R.report_dedup(spark.createDataFrame(reports, REPORTS)))
    got = {r.first_seq: (r.positions, r.aircraft) for r in E.missed_warnings(spark.createDataFrame(states, STATES), found, 9_000.0).collect()}
    want = {}
    for o in found.collect():
        met = [s[1] for s in states if s[0] < o.first_seq and s[4] is not None and s[4] >= o.time and s[2] and s[3]
               and o.longitude - 0.5 < s[2] < o.longitude + 0.5 and o.latitude - 0.5 < s[3] < o.latitude + 0.5]
        want[o.first_seq] = len(met), len(set(met))
    assert got == want and len(want) > 100 and sum(n > 0 for n, _ in want.values()) > 20


def test_an_observation_counts_once(spark):
    row = ("text", None, "2026-06-03T14:22:00Z", 40.0, -90.0, 1.0)
    rows = [(9, *row, "SEV", "CAT", 1780500000.0), (5, *row, None, "CAT", None), (7, *row, None, "CHOP", 1780496600.0),
            (8, *row[:3], 0.0, -90.0, 1.0, "SEV", "CAT", 1.0), (6, *row[:2], "soon", 40.0, -90.0, 1.0, "SEV", "CAT", 1.0)]
    got = R.observations(R.report_dedup(spark.createDataFrame(rows, REPORTS))).collect()
    assert [(r.first_seq, r.turbulence_intensity, r.delay_s) for r in got] == [(5, None, 1780496600.0 - 1780496520)]


def test_map_equals_plain_counts(spark):
    rng = random.Random(1)
    points = [(rng.choice("aAb"), rng.randrange(20_000), rng.uniform(-92, 92), rng.uniform(-3, 3)) for _ in range(500)]
    seen = [(rng.uniform(85, 91), rng.uniform(-3, 3)) for _ in range(50)]
    got = T.turbulence_map(spark.createDataFrame(points, "icao24 string, time long, lat double, lon double"),
                           spark.createDataFrame(seen, "latitude double, longitude double")).collect()
    hours, reports = defaultdict(set), Counter((int(a // 1), int(b // 1)) for a, b in seen if a <= 90)
    for craft, time, lat, lon in points:
        if -90 <= lat <= 90:
            hours[int(lat // 1), int(lon // 1)].add((craft, time // 3600))
    want = {c: (len(hours[c]), reports[c], reports[c] / len(hours[c]) if hours[c] else None) for c in {*hours, *reports}}
    assert {(r.cell_lat, r.cell_lon): (r.aircraft_hours, r.reports, r.rate) for r in got} == want
    assert any(r.rate is None for r in got)


def test_hours_of_a_zone_add_up_to_its_hits(spark):
    root = data_dir("sf0.01")
    hours = messages.zone_exposure_timeline(spark, root)
    sums = {r.zone_id: r.n for r in hours.groupBy("zone_id").agg(F.sum("positions").alias("n")).collect()}
    assert sums == {r.zone_id: r.positions for r in messages.zone_hits(spark, root).collect()} and sums
    assert hours.filter("hour_start % 3600 <> 0").count() == 0
