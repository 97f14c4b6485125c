"""Declared schemas of the stored tables, landed responses and message topics."""

from __future__ import annotations

# The 14 fields of a flight row and telemetry message, with their SQL types,
# in table order.
FLIGHT_FIELDS = (
    ("icao24", "string"), ("callsign", "string"), ("origin_country", "string"),
    ("time_position", "bigint"), ("last_contact", "bigint"), ("longitude", "double"),
    ("latitude", "double"), ("baro_altitude", "double"), ("on_ground", "boolean"),
    ("velocity", "double"), ("true_track", "double"), ("vertical_rate", "double"),
    ("geo_altitude", "double"), ("ingestion_timestamp", "double"),
)
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]

# The nine fields of a turbulence report message, with their SQL types.
REPORT_FIELDS = (
    ("raw_text", "string"), ("aircraft_type", "string"), ("time_observed", "string"),
    ("latitude", "double"), ("longitude", "double"), ("altitude_ft_msl", "double"),
    ("turbulence_intensity", "string"), ("turbulence_type", "string"),
    ("ingestion_timestamp", "double"),
)
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS]

# State-vector slot of each flight column (slot 12, sensors, is not stored).
FLIGHT_SLOTS = tuple(list(range(12)) + [13])


def _ddl(fields) -> str:
    return ", ".join(f"{n} {t}" for n, t in fields)


# Table schemas as DDL strings, accepted by DataFrameReader.schema().
FLIGHTS = "seq bigint, " + _ddl(FLIGHT_FIELDS)
MESSAGES = "seq bigint, value string"
RESPONSES = "seq bigint, fetched_at double, payload string"
ADVISORY_RESPONSES = "seq bigint, fetched_at double, source string, payload string"
ADVISORIES = ("seq bigint, type string, geometry string, properties string, source string, "
              "ingested_at double")

TABLES = {
    "flights": FLIGHTS,
    "telemetry": MESSAGES,
    "report_messages": MESSAGES,
    "state_responses": RESPONSES,
    "pirep_responses": RESPONSES,
    "advisory_responses": ADVISORY_RESPONSES,
    "advisories": ADVISORIES,
}
