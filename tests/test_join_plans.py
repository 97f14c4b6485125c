"""Joins whose rows multiply beyond what a table's size tells: what they hold in memory and compare."""

import pyarrow as pa
from pyspark.sql import functions as F

from skyhazard.operators import advisories as A
from skyhazard.operators import areas as AR
from skyhazard.operators import enrich as E
from skyhazard.operators import spatial as S
from skyhazard.sources import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbouring_cells_are_not_broadcast(spark):
    bounds = "lat_lo double, lat_hi double, lon_lo double, lon_hi double, time_lo long, time_hi long"
    rows = [(1, 40.0, 40.2, -90.0, -89.9, 0, 60), (2, 41.1, 41.15, -90.9, -90.85, 3660, 3700),
            (3, 41.2, 41.3, -90.0, -90.0, 0, 0), (4, 40.1, 40.1, -90.0, -90.0, 3661, 3700)]
    met = AR._neighbours(spark.createDataFrame(rows, "id long, " + bounds))
    assert "Broadcast" not in plan(met)
    assert {(r.a, r.b, r.sure) for r in met.collect()} == {(1, 2, False)}


def test_cells_of_rings_are_not_broadcast_and_hold_only_their_own_edges(spark):
    ring = [(0.5, 0.5), (9.5, 0.5), (9.5, 9.5), (0.5, 9.5)]
    cells = S.ring_cells(spark.createDataFrame([(1, ring)], "id long, ring array<struct<lon:double,lat:double>>"))
    assert {r.n for r in cells.filter("cx = 5 AND cy = 5").select(F.size("__edges").alias("n")).collect()} == {1}
    points = S.point_cells(spark.createDataFrame([(5.5, 5.5), (0.2, 5.5), (9.7, 5.5), (9.5, 5.5), (5.5, 0.6)], "x double, y double"), "x", "y")
    met = S.join_points_in_rings(points, cells, "x", "y")
    assert "Broadcast" not in plan(met)
    assert {(r.x, r.y) for r in met.collect()} == {(5.5, 5.5), (5.5, 0.6)}


def test_stored_texts_are_not_broadcast(spark, scratch):
    rows = spark.range(400).selectExpr("id AS seq", "'TS' AS type", "'null' AS geometry", "concat('{\"a\": ', id % 3, '}') AS properties",
                                       "'ISIGMET' AS source", "cast(id AS double) AS ingested_at")
    rows.coalesce(1).write.parquet(f"{scratch}/advisories")
    distinct = A.advisory_dedup(spark.read.parquet(f"{scratch}/advisories"))
    assert "BuildRight" in plan(distinct) and "BuildLeft" not in plan(distinct)
    assert {(r.first_seq, r.polls) for r in distinct.collect()} == {(0, 134), (1, 133), (2, 133)}


def test_positions_meet_only_advisories_of_their_time(spark):
    ring = [(0.5, 0.5), (3.5, 0.5), (3.5, 3.5), (0.5, 3.5)]
    areas = spark.createDataFrame([(k, ring, k * 86400.0, k * 86400.0 + 3600) for k in range(9)],
                                  "id long, ring array<struct<lon:double,lat:double>>, valid_from double, valid_to double")
    points = spark.createDataFrame([(2.0, 2.0, 3 * 86400.0 + 3600), (2.0, 2.0, 3 * 86400.0 + 3601)],
                                   "longitude double, latitude double, at double")
    met = A.points_in_areas(points, areas, "at")
    keys = plan(met).split("SortMergeJoin [")[1].split("]")[0]
    assert "slot" in keys and "cx" in keys
    assert [(r.id, r.at) for r in met.collect()] == [(3, 3 * 86400.0 + 3600)]


def test_positions_meet_only_zone_versions_of_their_time(spark):
    positions = spark.createDataFrame([(k, 1.0, 1.0) for k in range(1, 201)], "seq long, lon double, lat double")
    rows = [("a", f"a{k}", 1.0, 1.0, k, k + 1 if k < 150 else None, 0) for k in range(0, 151)] + [("b", None, 1.2, 1.2, 90, None, 90)]
    versions = spark.createDataFrame(rows, "zone_id string, hazard_type string, latitude double, longitude double, "
                                           "valid_from long, valid_to long, first_seq long")
    tagged = E.enrich_with_hazards(positions, versions)
    lines = plan(tagged).splitlines()
    join = next(k for k, x in enumerate(lines) if "SortMergeJoin [cx" in x)
    assert "slot" in lines[join]
    # The matches are gathered where they were made.
    assert not any("Exchange" in x for x in lines[next(k for k, x in enumerate(lines) if "collect_list" in x):join])
    want = {k: [f"a{min(k - 1, 150)}"] + [None] * (k > 90) for k in range(1, 201)}
    assert {r.seq: r.active_hazards for r in tagged.collect()} == want


def test_an_outline_is_split_into_tokens_once(spark):
    text = spark.createDataFrame([("1 2 3 4 5 6", "1,2 3,4 5,6")], "pairs string, points string")
    for outline in (A.latlonpairs_polygon(F.col("pairs")), A.points_polygon(F.col("points"))):
        ring = text.select(outline.alias("ring"))
        assert plan(ring.filter("pairs IS NOT NULL")).count("regexp_extract_all(") == 1
        assert ring.first().ring == [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]]


def test_a_response_is_decoded_once_and_documents_of_one_row_group_are_dealt_out(spark, scratch):
    items = '[{"hazard": "TURB", "points": "1,2\\u00a03,4\\u20295,6"}, 7]'
    rows = spark.range(200).selectExpr("id AS seq", "0D AS fetched_at", "if(id % 2 = 0, 'ISIGMET', 'GAIRMET') AS source",
                                       f"r'{items}' AS payload")
    rows.coalesce(1).write.parquet(f"{scratch}/advisory_responses.parquet")
    # Many splits, of which one holds the file's only row group.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        responses = read_table(spark, scratch, "advisory_responses")
        held = [r["count"] for r in responses.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(held) > 1 and max(held) < 200
    found = A.classified_items(responses)
    assert "Union" not in plan(found)
    assert {(r.source, r.outcome, r.geometry, r["count"]) for r in found.groupBy("source", "outcome", "geometry").count().collect()} == {
        (s, o, g, 100) for s, bad in (("ISIGMET", "skipped"), ("GAIRMET", "not_object"))
        for o, g in (("accepted", '{"type":"Polygon","coordinates":[[[1.0,2.0],[3.0,4.0],[5.0,6.0]]]}'), (bad, "null"))}


def test_tasks_of_the_hazard_join_grow_with_the_positions(spark, monkeypatch):
    monkeypatch.setattr(E, "POSITIONS_PER_TASK", 10)
    positions = spark.range(1, 401).selectExpr("id AS seq", "-90.5D AS lon", "40.5D AS lat")
    versions = spark.createDataFrame([("CAT_1", "MOD", 40.4, -90.4, 0, None, 0)], "zone_id string, hazard_type string, "
                                     "latitude double, longitude double, valid_from long, valid_to long, first_seq long")
    met = E.hazard_matches(positions, versions)
    assert plan(met).count(", 40), REPARTITION_BY_NUM") == 2
    assert met.count() == 400


def test_encounters_carry_no_lists_of_all_hazards(spark, scratch):
    rows = [(1, "a", []), (2, "a", ["MOD", "LGT", "MOD", None]), (3, "a", ["SEV"]), (4, "a", []), (5, "a", [None]), (6, "b", ["LGT"] * 3)]
    spark.createDataFrame(rows, "seq long, icao24 string, active_hazards array<string>").write.parquet(f"{scratch}/enriched")
    runs = E.hazard_encounters(spark.read.parquet(f"{scratch}/enriched"), 2.0)
    assert "array_distinct(active_hazards" in plan(runs)
    assert {(r.icao24, r.first_seq, r.last_seq, r.positions, r.entries, tuple(r.hazards)) for r in runs.collect()} == {
        ("a", 2, 3, 2, 5, ("LGT", "MOD", "SEV")), ("a", 5, 5, 1, 1, ()), ("b", 6, 6, 1, 3, ("LGT",))}


def test_positions_and_zone_versions_of_a_cell_are_compared_as_lists(spark):
    positions = spark.range(1, 301).selectExpr("id AS seq", "-90.5D + id % 20 / 10 AS lon", "40.5D + id % 7 / 10 AS lat")
    positions = positions.unionByName(positions.filter("seq % 50 = 0"))
    versions = spark.range(60).selectExpr(
        "concat('z', id % 30) AS zone_id", "if(id % 9 = 0, NULL, concat('h', id % 4)) AS hazard_type", "40.1D + id % 11 / 10 AS latitude",
        "-90.9D + id % 17 / 10 AS longitude", "id * 4 AS valid_from", "if(id < 30, id * 4 + 120, NULL) AS valid_to", "id % 30 AS first_seq")
    for ties_count in (False, True):
        tagged = E.enrich_with_hazards(positions, versions, ties_count=ties_count)
        # No row of the join stands for a single match.
        assert "x_lo" not in next(x for x in plan(tagged).splitlines() if "SortMergeJoin [cx" in x)
        want = {k: [] for k in range(1, 301)}
        for r in sorted(E.hazard_matches(positions, versions, ties_count=ties_count).collect(),
                        key=lambda r: (r.first_seq, r.hazard_type or "")):
            want[r.seq].append(r.hazard_type)
        got = tagged.collect()
        assert len(got) == 306 and max(map(len, want.values())) > 5
        assert all(r.active_hazards == want[r.seq] for r in got)


def test_long_lists_of_a_cell_are_compared_in_pieces(monkeypatch):
    monkeypatch.setattr(E, "PAIRS_AT_ONCE", 7)
    monkeypatch.setattr(E, "LABELS_AT_ONCE", 4)
    positions = [{"key": k, "at": k, "x": 0.5, "y": 0.5} for k in (1, 2, 2, 3, 4, 9)]
    zones = [{"hazard_type": h, "valid_from": a, "valid_to": b, "x_lo": 0.0, "x_hi": x, "y_lo": 0.0, "y_hi": 1.0}
             for h, a, b, x in (("a", 1, 3, 1.0), (None, 0, None, 1.0), ("c", 0, 9, 0.5))]
    batch = pa.RecordBatch.from_pydict({"positions": [positions[:4], positions[4:]], "zones": [zones, zones[:2]]})
    found = [b.to_pylist() for b in E._labels([batch], "seq", False)]
    assert len(found) > 1
    assert [(r["seq"], r["active_hazards"]) for rows in found for r in rows] == [
        (1, [None]), (2, ["a", "a", None, None]), (3, ["a", None]), (4, [None]), (9, [None])]
