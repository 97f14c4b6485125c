"""The whole-chain stream against a sequential model, and tables kept as changes."""

import random

import pytest
from pyspark.sql import functions as F

from skyhazard.operators import flights as FL
from skyhazard.operators import pireps as P
from skyhazard.sinks import changes as L
from skyhazard.sources import read_responses_stream, read_table
from skyhazard.streaming import feed
from tests.conftest import data_dir


def model(positions, reports):
    """Hazards of each position, one arrival after the other."""
    arrivals = [((r.ingestion_timestamp, 0, r.response_seq, r.item_index), r) for r in reports]
    arrivals += [((p.ingestion_timestamp, 1, p.response_seq, p.vector_index), p) for p in positions]
    zones, tags = {}, {}
    for (_, is_position, *key), row in sorted(arrivals, key=lambda a: a[0]):
        if not is_position:
            zones[f"{row.turbulence_type}_{row.time_observed}"] = row
        elif row.icao24 is not None:
            lon, lat = row.longitude, row.latitude
            tags[tuple(key)] = [z.turbulence_intensity for z in zones.values() if lon and lat
                                and z.longitude - 0.5 < lon < z.longitude + 0.5
                                and z.latitude - 0.5 < lat < z.latitude + 0.5]
    return tags


def tags_of(df):
    return {(r.response_seq, r.vector_index): r.active_hazards for r in df.collect()}


@pytest.fixture(scope="module")
def responses(spark):
    """Stored responses, and made-up reports fetched at the very moment of some positions."""
    root = data_dir("sf0.01")
    states, pireps = (read_table(spark, root, n) for n in ("state_responses", "pirep_responses"))
    item = ('{"properties": {"turb": 1, "turb_int": "%s", "turb_type": "CAT", "obs_time": "%d"}, '
            '"geometry": {"coordinates": [%f, %f]}}')
    rng, rows = random.Random(6), []
    for k, r in enumerate(states.select("fetched_at").distinct().orderBy("fetched_at").collect()):
        items = [item % (rng.choice("ABC"), rng.randrange(60), rng.uniform(-120, -70), rng.uniform(25, 49)) for _ in range(30)]
        rows.append((k, r.fetched_at, "[" + ", ".join(items) + "]"))
    return states, pireps.unionByName(spark.createDataFrame(rows, pireps.schema))


@pytest.fixture(scope="module")
def expected(responses):
    states, pireps = responses
    positions = FL.flights_in_box(FL.normalize_state_vectors(states)).collect()
    tags = model(positions, P.pilot_reports(pireps, **FL.US_BOX).collect())
    assert sum(map(bool, tags.values())) > 100
    return tags


@pytest.mark.parametrize("split", ["one batch", "positions first", "mixed"])
def test_chain_equals_a_sequential_model(spark, scratch, responses, expected, split):
    states, pireps = (df.withColumn("feed", F.lit(n)) for df, n in zip(responses, ("states", "pireps")))
    both = FL.distinct_responses(states).unionByName(pireps)
    batches = {"one batch": [both], "positions first": [both.filter("feed = 'states'"), both.filter("feed = 'pireps'")],
               "mixed": [both.filter(F.pmod(F.hash("seq", "feed"), F.lit(3)) == k) for k in range(3)]}[split]
    process = feed.feed_batch(scratch)
    for k, batch in enumerate(batches):
        process(batch, k)
    process(batches[-1], len(batches) - 1)  # a repeated batch changes nothing
    assert tags_of(feed.tagged_positions(spark, scratch)) == expected
    published = spark.read.text(f"{scratch}/telemetry_messages").count()
    assert published == spark.read.parquet(f"{scratch}/ingested_states/flights").count() >= len(expected)


def test_chain_resumes_after_a_stop(spark, scratch, responses):
    """The second run sees files that landed after the first one stopped."""
    root, out = f"{scratch}/landed", f"{scratch}/out"
    for start, stop in ((0, 1), (1, 2)):
        for name, df in zip(("state_responses", "pirep_responses"), responses):
            part = df.filter(F.pmod(F.hash("seq"), F.lit(2)) == start)
            part.coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        feed.run_feed(spark, *[read_responses_stream(spark, root, n) for n in ("state_responses", "pirep_responses")], out)
    states, pireps = responses
    want = model(FL.flights_in_box(FL.normalize_state_vectors(states)).collect(),
                 P.pilot_reports(pireps, **FL.US_BOX).collect())
    assert tags_of(feed.tagged_positions(spark, out)) == want


def test_readers_open_only_what_came_after_the_last_merged_table(spark, scratch):
    schema = "k long, n long"

    def add_up(changes):
        return changes.groupBy("k").agg(F.sum("n").alias("n"))

    for b in range(47):
        L.write_changes(spark.range(b % 3, b % 3 + 1).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n"))
                        .coalesce(1), f"{scratch}/t", b, schema, add_up, merge_every=10)
    got = L.read_merged(spark, f"{scratch}/t", schema, add_up)
    assert sorted(map(tuple, got.collect())) == [(0, 16), (1, 16), (2, 15)]
    opened = {f.split("/")[-2] for f in got.inputFiles()}
    assert opened == {f"batch={b}" for b in range(39, 47)}
    early = L.read_merged(spark, f"{scratch}/t", schema, add_up, before=3)
    assert sorted(map(tuple, early.collect())) == [(0, 1), (1, 1), (2, 1)]


def test_a_batch_without_reports_reads_no_old_reports(spark, scratch, responses, monkeypatch):
    states, pireps = responses
    process = feed.feed_batch(scratch)
    process(pireps.withColumn("feed", F.lit("pireps")), 0)
    monkeypatch.setattr(feed.SE, "_touched_reports", None)
    process(FL.distinct_responses(states).withColumn("feed", F.lit("states")), 1)
    assert feed.tagged_positions(spark, scratch).filter("size(active_hazards) > 0").count() > 100
