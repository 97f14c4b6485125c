"""Queries without a single exact answer, checked by round trips, laws and brute force."""

import json
import math
import os

from pyspark.sql import functions as F

from skyhazard.plans import hazards, ingest
from skyhazard.sources import read_table
from skyhazard.streaming import common as C
from skyhazard.streaming import ingest as SI
from tests.conftest import data_dir
from tests.test_spatial import _inside

FLIGHT_KEYS = ["icao24", "callsign", "origin_country", "time_position", "last_contact",
               "longitude", "latitude", "baro_altitude", "on_ground", "velocity", "true_track",
               "vertical_rate", "geo_altitude", "ingestion_timestamp"]


def test_pilot_report_items_round_trip(spark):
    root = data_dir("sf0.01")
    got = {(r.response_seq, r.item_index): json.loads(r.item)
           for r in ingest.pilot_report_items(spark, root).collect()}
    want = {}
    for r in read_table(spark, root, "pirep_responses").collect():
        try:
            doc = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(doc, list):
            for i, item in enumerate(doc):
                want[(r.seq, i)] = item
    assert got == want


def test_publish_telemetry_round_trip(spark):
    root = data_dir("sf0.01")
    msgs = {r.seq: json.loads(r.value) for r in ingest.publish_telemetry(spark, root).collect()}
    rows = read_table(spark, root, "flights").collect()
    assert len(msgs) == len(rows)
    for r in rows:
        m = msgs[r.seq]
        assert sorted(m) == sorted(FLIGHT_KEYS)
        for k in FLIGHT_KEYS:
            a, b = m[k], r[k]
            assert a == b or (isinstance(a, float) and isinstance(b, float)
                              and math.isnan(a) and math.isnan(b))


def test_distinct_aircraft_estimate_within_bounds(spark):
    root = data_dir("sf0.1")
    exact = {r.h: (r.n, r.d) for r in read_table(spark, root, "flights")
             .groupBy((F.floor(F.col("ingestion_timestamp") / 3600) * 3600).cast("long").alias("h"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("icao24").alias("d")).collect()}
    got = {r.hour_start: (r.rows, r.aircraft)
           for r in ingest.approx_distinct_aircraft_per_hour(spark, root).collect()}
    assert set(got) == set(exact)
    for h, (n, d) in exact.items():
        rows, est = got[h]
        assert rows == n
        if d < 100:
            assert est == d
        else:
            assert abs(est - d) <= 0.05 * d


def test_contact_lag_quantiles_are_ranked_values(spark):
    root = data_dir("sf0.01")
    lags = {}
    for r in read_table(spark, root, "flights").filter(F.col("last_contact").isNotNull()).collect():
        day = int(math.floor(r.ingestion_timestamp / 86400) * 86400)
        lags.setdefault(day, []).append(r.ingestion_timestamp - r.last_contact)
    got = {r.day_start: r for r in ingest.approx_contact_lag_quantiles(spark, root).collect()}
    assert set(got) == set(lags)
    for day, values in lags.items():
        values.sort()
        n = len(values)
        r = got[day]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_advisories_at_positions_equals_brute_force(spark):
    root = data_dir("sf0.01")
    inforce = hazards.advisories_in_force(read_table(spark, root, "advisories")).collect()
    flights = read_table(spark, root, "flights").collect()
    want = set()
    for a in inforce:
        if a.ring is None:
            continue
        ring = [(p.lon, p.lat) for p in a.ring]
        for f in flights:
            if f.longitude is None or f.latitude is None or f.longitude == 0 or f.latitude == 0:
                continue
            if a.in_force_from <= f.ingestion_timestamp <= a.in_force_to and _inside(
                    ring, f.longitude, f.latitude):
                want.add((f.seq, a.advisory_seq))
    got = [(r.seq, r.advisory_seq) for r in hazards.advisories_at_positions(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def _land(spark, root, name, target, parts):
    df = read_table(spark, root, name)
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    cuts = [lo + (hi - lo + 1) * i // parts for i in range(parts + 1)]
    for i in range(parts):
        tmp = os.path.join(target, f"_{name}_{i}")
        df.filter((F.col("seq") >= cuts[i]) & (F.col("seq") < cuts[i + 1])).coalesce(1) \
          .write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, f), os.path.join(target, f"{name}-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingestion_streams_equal_batch(spark, scratch):
    root = data_dir("sf0.01")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name in ("state_responses", "pirep_responses", "advisory_responses"):
        _land(spark, root, name, landing, 3)
    src = {name: spark.readStream.schema(read_table(spark, root, name).schema)
           .option("pathGlobFilter", f"{name}*.parquet").option("maxFilesPerTrigger", 1)
           .parquet(landing) for name in ("state_responses", "pirep_responses",
                                          "advisory_responses")}
    out = os.path.join(scratch, "flights")
    SI.run_flight_ingestion(spark, src["state_responses"], out)
    assert _rows(C.read_batches(spark, f"{out}/flights", SI.FLIGHT_ROWS)) == _rows(
        ingest.ingest_flight_snapshots(spark, root))
    out = os.path.join(scratch, "reports")
    SI.run_report_publishing(spark, src["pirep_responses"], out)
    assert _rows(C.read_batches(spark, f"{out}/reports", SI.REPORT_ROWS)) == _rows(
        ingest.publish_pilot_reports(spark, root))
    out = os.path.join(scratch, "advisories")
    SI.run_advisory_ingestion(spark, src["advisory_responses"], out)
    got = (C.read_batches(spark, f"{out}/isigmet", SI.ADVISORY_ROWS)
           .unionByName(C.read_batches(spark, f"{out}/gairmet", SI.ADVISORY_ROWS)))
    assert _rows(got) == _rows(ingest.ingest_advisories(spark, root))


def test_ingestion_jobs_count_what_they_wrote(spark, scratch):
    from skyhazard.plans import quality
    root = data_dir("sf0.01")
    out = os.path.join(scratch, "ingest")
    ingest.ingest_flights(read_table(spark, root, "state_responses"), out)
    ingest.publish_reports(read_table(spark, root, "pirep_responses"), out)
    ingest.ingest_advisory_responses(read_table(spark, root, "advisory_responses"), out)
    written = {(r.feed, r.seq): r for r in spark.read.parquet(f"{out}/ingest_counts").collect()}
    want = {(r.feed, r.seq): r for r in quality.ingest_counts(spark, root).collect()}
    assert set(written) == set(want)
    for key, w in want.items():
        got = written[key]
        assert (got.items, got.rejected) == (w.items, w.rejected)
        if key[0] != "states":
            assert got.accepted == w.accepted
    flights = spark.read.parquet(f"{out}/flights")
    assert sum(r.accepted for k, r in written.items() if k[0] == "states") == flights.count()
