"""Stream jobs equal their batch queries for any micro-batch split and across restarts."""

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from skyhazard.plans import messages
from skyhazard.sources import read_table, read_topic_stream
from skyhazard.sources.tables import arrival_seq
from skyhazard.streaming import enrich as SE
from skyhazard.streaming import tracking as ST
from skyhazard.streaming import zones as SZ
from tests.conftest import data_dir


def _split_topics(spark, root, target, cuts):
    """Write telemetry and report_messages as one file per seq range, as topics landing in order."""
    for name in ("telemetry", "report_messages"):
        df = read_table(spark, root, name)
        bounds = [None, *cuts, None]
        for i in range(len(bounds) - 1):
            part = df
            if bounds[i] is not None:
                part = part.filter(F.col("seq") >= bounds[i])
            if bounds[i + 1] is not None:
                part = part.filter(F.col("seq") < bounds[i + 1])
            tmp = os.path.join(target, f"_{name}_{i}")
            part.coalesce(1).write.parquet(tmp)
            f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
            os.rename(os.path.join(tmp, f), os.path.join(target, f"{name}-{i:03d}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols)
                  for r in df.collect())


def _cuts(spark, root, n):
    lo, hi = read_table(spark, root, "telemetry").agg(F.min("seq"), F.max("seq")).first()
    return [lo + (hi - lo) * (i + 1) // n for i in range(n - 1)]


def test_enrichment_stream_equals_batch_across_restart(spark, scratch):
    root = data_dir("sf0.001")
    cuts = _cuts(spark, root, 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _split_topics(spark, root, landing, cuts)
    out = os.path.join(scratch, "out")

    def stream(max_files):
        tel = read_topic_stream(spark, "telemetry", root=landing, max_files_per_trigger=max_files)
        rep = read_topic_stream(spark, "report_messages", root=landing,
                                max_files_per_trigger=max_files)
        return tel, rep

    # First run sees only the files present so far (the first two ranges).
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    for f in sorted(os.listdir(landing)):
        if f.endswith(".parquet") and int(f[-11:-8]) >= 2:
            os.rename(os.path.join(landing, f), os.path.join(held, f))
    SE.run_enrichment(spark, *stream(1), out)
    for f in os.listdir(held):
        os.rename(os.path.join(held, f), os.path.join(landing, f))
    SE.run_enrichment(spark, *stream(1), out)

    cols = ["seq", "icao24", "lat", "lon", "last_contact", "active_hazards"]
    got = SE.last_tags(spark, out)
    want = messages.enriched_positions(spark, root)
    assert _rows(got, cols) == _rows(want, cols)
    counts = SE.exposure_counts(spark, out)
    cc = ["icao24", "positions", "exposed", "entries"]
    assert _rows(counts, cc) == _rows(messages.hazard_exposure_by_aircraft(spark, root), cc)


@pytest.mark.parametrize("order", ["reports first", "positions first", "uneven"])
def test_enrichment_does_not_depend_on_which_topic_lands_first(spark, scratch, order):
    root = data_dir("sf0.001")
    tel = read_table(spark, root, "telemetry").select(F.lit("telemetry").alias("topic"), "seq", "value")
    rep = read_table(spark, root, "report_messages").select(F.lit("reports").alias("topic"), "seq", "value")
    middle = _cuts(spark, root, 2)[0]
    batches = {
        "reports first": [rep, tel],
        "positions first": [tel, rep],
        "uneven": [tel.filter(F.col("seq") < middle).unionByName(rep.filter(F.col("seq") >= middle)),
                   rep.filter(F.col("seq") < middle), tel.filter(F.col("seq") >= middle)],
    }[order]
    process = SE.enrichment_batch(scratch)
    for n, batch in enumerate(batches):
        process(batch, n)
    cols = ["seq", "icao24", "active_hazards"]
    assert _rows(SE.last_tags(spark, scratch), cols) == _rows(messages.enriched_positions(spark, root), cols)
    cols = ["icao24", "positions", "exposed", "entries"]
    assert _rows(SE.exposure_counts(spark, scratch), cols) == _rows(
        messages.hazard_exposure_by_aircraft(spark, root), cols)


def test_a_batch_writes_only_the_aircraft_and_zones_it_holds(spark, scratch):
    # Made-up messages of two aircraft; the second batch lands late.
    def telemetry(*rows):
        return spark.createDataFrame(
            [(s, '{"icao24": "%s", "ingestion_timestamp": %d}' % (a, t)) for s, a, t in rows], "seq long, value string")

    process = ST.tracking_batch(scratch)
    process(telemetry((1, "a", 10), (5, "a", 50), (6, "b", 60)), 0)
    process(telemetry((3, "a", 30), (4, "a", 40)), 1)
    written = spark.read.parquet(os.path.join(scratch, "latest_changes")).filter("batch = 1")
    assert [r.icao24 for r in written.collect()] == ["a"]
    got = ST.latest_states(spark, scratch)
    assert _rows(got, ["icao24", "seq", "last_contact", "previous_contact", "messages"]) == [
        ("a", 5, 50.0, 40.0, 4), ("b", 6, 60.0, 0.0, 1)]


def test_tracking_and_zone_streams_equal_batch(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _split_topics(spark, root, landing, _cuts(spark, root, 3))
    out = os.path.join(scratch, "track")
    ST.run_tracking(spark, read_topic_stream(spark, "telemetry", root=landing,
                                             max_files_per_trigger=1), out)
    latest = ST.latest_states(spark, out)
    want = messages.latest_aircraft_state(spark, root)
    cols = ["icao24", "seq", "lat", "lon", "last_contact", "messages"]
    assert _rows(latest, cols) == _rows(want, cols)
    prev = {r.seq: r.previous_contact for r in messages.previous_contact(spark, root).collect()}
    assert all(prev[r.seq] == r.previous_contact for r in latest.collect())

    zout = os.path.join(scratch, "zones")
    SZ.run_zones(spark, read_topic_stream(spark, "report_messages", root=landing,
                                          max_files_per_trigger=1), zout)
    zones = SZ.zone_table(spark, zout)
    zc = ["zone_id", "hazard_type", "first_seq", "last_seq", "versions"]
    assert _rows(zones, zc) == _rows(messages.current_zones(spark, root), zc)


def test_topic_folder_is_streamed(spark, scratch):
    root = data_dir("sf0.001")
    folder = os.path.join(scratch, "report_messages")
    read_table(spark, root, "report_messages").repartition(3).write.parquet(folder)
    out = os.path.join(scratch, "zones")
    SZ.run_zones(spark, read_topic_stream(spark, "report_messages", root=scratch), out)
    zones = SZ.zone_table(spark, out)
    zc = ["zone_id", "hazard_type", "first_seq", "last_seq", "versions"]
    assert _rows(zones, zc) == _rows(messages.current_zones(spark, root), zc)


def test_stream_runs_until_stopped(spark, scratch):
    root = data_dir("sf0.001")
    messages_in = read_topic_stream(spark, "report_messages", root=root)
    job = threading.Thread(target=SZ.run_zones, args=(spark, messages_in, scratch, "1 second"))
    job.start()
    end = time.time() + 60
    while time.time() < end and not os.path.exists(os.path.join(scratch, "_checkpoint", "commits", "0")):
        time.sleep(0.5)
    assert job.is_alive()
    for query in spark.streams.active:
        query.stop()
    job.join(30)
    assert not job.is_alive()
    assert SZ.zone_table(spark, scratch).count() > 0


def test_arrival_order_of_topic_messages_is_unique(spark):
    # Made-up messages: equal times and offsets in two partitions of two topics.
    rows = spark.sql("""SELECT timestamp_millis(1780000000000 + t) AS t, p, o
                        FROM (SELECT explode(array(0, 1)) AS t), (SELECT explode(array(0, 1)) AS p),
                             (SELECT explode(array(7L, 8L)) AS o)""")
    reports, positions = (rows.select("t", arrival_seq(F.col("t"), F.col("p"), F.col("o"), k).alias("seq"))
                          for k in (0, 1))
    assert reports.unionByName(positions).distinct().count() == 16
    last_report = {r.t: r.m for r in reports.groupBy("t").agg(F.max("seq").alias("m")).collect()}
    first_position = {r.t: r.m for r in positions.groupBy("t").agg(F.min("seq").alias("m")).collect()}
    early, late = sorted(last_report)
    assert last_report[early] < first_position[early] < last_report[late] < first_position[late]
