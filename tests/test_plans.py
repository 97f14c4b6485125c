"""Physical plan checks: no nested-loop or Cartesian joins, no Python UDFs, pushed-down filters."""

from skyhazard.plans import ingest, messages
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_is_an_equi_join_without_python(spark):
    plan = _plan(messages.enriched_positions(spark, data_dir("sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan
    assert "Join" in plan


def test_box_filter_reaches_the_scan(spark):
    plan = _plan(ingest.flights_in_box(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), " \
           "GreaterThanOrEqual(latitude,24.4)" in plan


def test_ordered_scans_split_hot_keys(spark):
    import re
    plan = _plan(messages.previous_contact(spark, data_dir("sf0.001")))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
    assert specs
    # Every window over the rows is partitioned by (icao24, bucket); only the
    # small per-bucket summary is windowed by icao24 alone, ordered by bucket.
    for spec in specs:
        assert "__bucket" in spec.split("specifiedwindowframe")[0]


def test_latest_state_aggregates_before_the_shuffle(spark):
    plan = _plan(messages.latest_aircraft_state(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan


def test_latest_and_distinct_rows_are_found_without_sorting(spark):
    for query in (messages.latest_aircraft_state, ingest.flight_dedup):
        assert "SortAggregate" not in _plan(query(spark, data_dir("sf0.001")))
