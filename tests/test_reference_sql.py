"""Queries compared row by row with their DuckDB reference SQL over the test tables."""

import json
import math

import duckdb
import pytest

from skyhazard.plans import hazards, ingest, messages, quality
from skyhazard.streaming import enrich as stream_enrich
from skyhazard.streaming import ingest as stream_ingest
from skyhazard.streaming import tracking as stream_tracking
from skyhazard.streaming import zones as stream_zones
from skyhazard.plans.reference_sql import reference_sql, value_reference_sql
from tests.conftest import data_dir

QUERIES = {
    "decode_telemetry": messages.decode_telemetry,
    "telemetry_rejects": messages.telemetry_rejects,
    "decode_reports": messages.decode_reports,
    "report_rejects": messages.report_rejects,
    "message_quality_counts": messages.message_quality_counts,
    "latest_aircraft_state": messages.latest_aircraft_state,
    "previous_contact": messages.previous_contact,
    "out_of_order_positions": messages.out_of_order_positions,
    "zone_versions": messages.zone_versions,
    "enrich_positions_batch": messages.enrich_positions_batch,
    "hazard_exposure_by_aircraft": messages.hazard_exposure_by_aircraft,
    "hazard_encounters": messages.hazard_encounters,
    "flights_in_box": ingest.flights_in_box,
    "current_positions": ingest.current_positions,
    "flight_dedup": ingest.flight_dedup,
    "aircraft_states": messages.aircraft_states,
    "report_zones": messages.report_zones,
    "current_zones": messages.current_zones,
    "zones_as_of": messages.zones_as_of,
    "compact_zone_versions": messages.compact_zone_versions,
    "zone_hits": messages.zone_hits,
    "hazard_counts_by_intensity": messages.hazard_counts_by_intensity,
    "aircraft_in_current_zones": messages.aircraft_in_current_zones,
    "report_dedup": ingest.report_dedup,
    "fresh_reports": ingest.fresh_reports,
    "normalize_state_vectors": ingest.normalize_state_vectors,
    "ingest_flight_snapshots": ingest.ingest_flight_snapshots,
    "state_vector_rejects": ingest.state_vector_rejects,
    "publish_pilot_reports": ingest.publish_pilot_reports,
    "pirep_rejects": ingest.pirep_rejects,
    "advisory_rejects": ingest.advisory_rejects,
    "advisory_response_shapes": ingest.advisory_response_shapes,
    "advisory_rings": ingest.advisory_rings,
    "ingest_counts": quality.ingest_counts,
    "enrich_flights_asof": hazards.enrich_flights_asof,
    "advisory_dedup": ingest.advisory_dedup,
    "enrich_positions_stream": stream_enrich.enrich_positions_stream,
    "hazard_exposure_stream": stream_enrich.hazard_exposure_stream,
    "maintain_zones_stream": stream_zones.maintain_zones_stream,
    "track_aircraft_stream": stream_tracking.track_aircraft_stream,
    "ingest_flight_snapshots_stream": stream_ingest.ingest_flight_snapshots_stream,
    "publish_pilot_reports_stream": stream_ingest.publish_pilot_reports_stream,
}
VALUE_QUERIES = {
    "state_vectors": ingest.state_vectors,
    "ingest_advisories": ingest.ingest_advisories,
    "ingest_advisories_stream": stream_ingest.ingest_advisories_stream,
    "publish_telemetry": ingest.publish_telemetry,
    "pilot_report_items": ingest.pilot_report_items,
}
TABLES = ["flights", "telemetry", "report_messages", "state_responses", "pirep_responses",
          "advisory_responses", "advisories"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _numbers(x):
    if isinstance(x, bool) or x is None:
        return x
    if isinstance(x, (int, float)):
        return round(float(x), 6) + 0.0
    if isinstance(x, list):
        return [_numbers(e) for e in x]
    if isinstance(x, dict):
        return {k: _numbers(e) for k, e in x.items()}
    return x


def _value(v):
    """Like _norm, but JSON text is compared as a value with every number as a float."""
    if isinstance(v, str):
        try:
            return json.dumps(_numbers(json.loads(v)), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return _norm(v)


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def test_every_reference_has_a_query():
    assert set(reference_sql()) == set(QUERIES)
    assert set(value_reference_sql()) == set(VALUE_QUERIES)


def _compare(spark, fn, sql, root, norm):
    df = fn(spark, root)
    cols = df.columns
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    rel = _duck(root).execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    exp = sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, name, scale):
    _compare(spark, QUERIES[name], reference_sql()[name], data_dir(scale), _norm)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(VALUE_QUERIES))
def test_query_matches_reference_by_value(spark, name, scale):
    _compare(spark, VALUE_QUERIES[name], value_reference_sql()[name], data_dir(scale), _value)
