"""A replayed micro-batch or merge leaves every output unchanged."""

import os

from pyspark.sql import functions as F

from skyhazard.plans import state as ST
from skyhazard.sources import read_table
from skyhazard.streaming import enrich as SE
from skyhazard.streaming import tracking as STR
from skyhazard.streaming import zones as SZ
from tests.conftest import data_dir


def _batches(spark, root):
    tel = (read_table(spark, root, "telemetry")
           .select(F.lit("telemetry").alias("topic"), "seq", "value"))
    rep = read_table(spark, root, "report_messages").select(F.lit("reports").alias("topic"), "seq",
                                                            "value")
    both = tel.unionByName(rep)
    lo, hi = both.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    return both.filter(F.col("seq") < mid), both.filter(F.col("seq") >= mid)


def _snapshot(spark, out):
    enriched = sorted(tuple(r) for r in SE.last_tags(spark, out)
                      .select("seq", "icao24", F.array_join("active_hazards", ",", "null"))
                      .collect())
    counts = sorted(tuple(r) for r in SE.exposure_counts(spark, out).collect())
    return enriched, counts


def test_replayed_enrichment_batch_changes_nothing(spark, scratch):
    first, second = _batches(spark, data_dir("sf0.001"))
    out = os.path.join(scratch, "enrich")
    process = SE.enrichment_batch(out)
    process(first, 0)
    process(second, 1)
    before = _snapshot(spark, out)
    process(second, 1)
    assert _snapshot(spark, out) == before
    # A fresh process after a restart replays the last batch the same way.
    SE.enrichment_batch(out)(second, 1)
    assert _snapshot(spark, out) == before


def test_replayed_tracking_and_zone_batches_change_nothing(spark, scratch):
    first, second = _batches(spark, data_dir("sf0.001"))
    tel = [b.filter(F.col("topic") == "telemetry").select("seq", "value") for b in (first, second)]
    rep = [b.filter(F.col("topic") == "reports").select("seq", "value") for b in (first, second)]
    tout, zout = os.path.join(scratch, "track"), os.path.join(scratch, "zones")
    track, zones = STR.tracking_batch(tout), SZ.zones_batch(zout)
    for i in (0, 1):
        track(tel[i], i)
        zones(rep[i], i)

    def state():
        return (sorted(map(str, STR.latest_states(spark, tout).collect())),
                sorted(map(str, SZ.zone_table(spark, zout).collect())))
    before = state()
    track(tel[1], 1)
    zones(rep[1], 1)
    assert state() == before


def test_replayed_merge_changes_nothing(spark, scratch):
    telemetry = read_table(spark, data_dir("sf0.001"), "telemetry")
    lo, hi = telemetry.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    table = os.path.join(scratch, "state")
    ST.merge_batch(spark, table, telemetry.filter(F.col("seq") < mid), batch_id=0)
    update = telemetry.filter(F.col("seq") >= mid)
    assert ST.merge_batch(spark, table, update, batch_id=7)
    before = sorted(tuple(r) for r in ST.read_state_table(spark, table).collect())
    assert not ST.merge_batch(spark, table, update, batch_id=7)
    assert sorted(tuple(r) for r in ST.read_state_table(spark, table).collect()) == before
