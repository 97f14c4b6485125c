"""Reference SQL (DuckDB) stating what several queries return, used by the tests.

Each constant is a complete query over the tables registered as views under
their own names.  They restate the rules independently of the Spark code:
message outcomes from DuckDB's JSON functions, zone versions from window
functions, and the as-of enrichment as an inequality join.
"""

from __future__ import annotations

# JSON types (as DuckDB's json_type names them) that fit each column type.
_FITS = {
    "string": "('NULL', 'VARCHAR')",
    "bigint": "('NULL', 'BIGINT', 'UBIGINT')",
    "double": "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')",
    "boolean": "('NULL', 'BOOLEAN')",
}

_FLIGHT = [("icao24", "string"), ("callsign", "string"), ("origin_country", "string"),
           ("time_position", "bigint"), ("last_contact", "bigint"), ("longitude", "double"),
           ("latitude", "double"), ("baro_altitude", "double"), ("on_ground", "boolean"),
           ("velocity", "double"), ("true_track", "double"), ("vertical_rate", "double"),
           ("geo_altitude", "double"), ("ingestion_timestamp", "double")]
_REPORT = [("raw_text", "string"), ("aircraft_type", "string"), ("time_observed", "string"),
           ("latitude", "double"), ("longitude", "double"), ("altitude_ft_msl", "double"),
           ("turbulence_intensity", "string"), ("turbulence_type", "string"),
           ("ingestion_timestamp", "double")]
_SQL_TYPE = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}


def _kinds_ok(fields):
    return " AND ".join(f"coalesce(json_type(value, '$.{n}'), 'NULL') IN {_FITS[t]}"
                        for n, t in fields)


def _typed(fields):
    return ", ".join(f"CAST(json_extract_string(value, '$.{n}') AS {_SQL_TYPE[t]}) AS {n}"
                     for n, t in fields)


# Outcome of every telemetry message, with its typed fields.
TELEMETRY_OUTCOMES = f"""
tel_valid AS (
  SELECT seq, value FROM telemetry WHERE value IS NOT NULL AND json_valid(value)
),
tel AS (
  SELECT seq, value,
    CASE WHEN json_type(value) = 'NULL' THEN 'dropped'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(value, '$.icao24'), 'NULL') = 'NULL' THEN 'no_icao24'
         WHEN NOT ({_kinds_ok(_FLIGHT)}) THEN 'bad_type'
         ELSE 'accepted' END AS outcome
  FROM tel_valid
),
tel_all AS (
  SELECT t.seq, t.value, coalesce(o.outcome, 'dropped') AS outcome
  FROM telemetry t LEFT JOIN tel o ON t.seq = o.seq
),
flights_decoded AS (
  SELECT seq, {_typed(_FLIGHT[:-1])},
    CASE WHEN json_type(value, '$.ingestion_timestamp') IS NULL THEN 0.0
         ELSE CAST(json_extract_string(value, '$.ingestion_timestamp') AS DOUBLE) END
      AS ingestion_timestamp
  FROM tel WHERE outcome = 'accepted'
),
states AS (
  SELECT seq, icao24, latitude AS lat, longitude AS lon, baro_altitude AS alt, velocity,
         ingestion_timestamp AS last_contact
  FROM flights_decoded
)"""

# Outcome of every report message, with its typed fields.
def _report_outcomes(fields):
    return f"""
rep_valid AS (
  SELECT seq, value FROM report_messages WHERE value IS NOT NULL AND json_valid(value)
),
rep AS (
  SELECT seq, value,
    CASE WHEN json_type(value) = 'NULL' THEN 'dropped'
         WHEN json_type(value) = 'OBJECT' AND json_keys(value) = [] THEN 'dropped'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(value, '$.latitude'), 'NULL') = 'NULL'
           OR coalesce(json_type(value, '$.longitude'), 'NULL') = 'NULL' THEN 'no_position'
         WHEN NOT ({_kinds_ok(fields)}) THEN 'bad_type'
         ELSE 'accepted' END AS outcome
  FROM rep_valid
),
rep_all AS (
  SELECT r.seq, r.value, coalesce(o.outcome, 'dropped') AS outcome
  FROM report_messages r LEFT JOIN rep o ON r.seq = o.seq
),
reports_decoded AS (
  SELECT seq, {_typed(_REPORT)} FROM rep WHERE outcome = 'accepted'
),
zone_rows AS (
  SELECT seq, coalesce(turbulence_type, 'None') || '_' || coalesce(time_observed, 'None')
           AS zone_id,
         turbulence_intensity AS hazard_type, latitude, longitude
  FROM reports_decoded
)"""


REPORT_OUTCOMES = _report_outcomes(_REPORT)
# The enrichment only requires numeric coordinates; other fields are taken as given.
ENRICH_REPORT_OUTCOMES = _report_outcomes(
    [f for f in _REPORT if f[0] in ("latitude", "longitude")])

DECODE_TELEMETRY_SQL = f"WITH {TELEMETRY_OUTCOMES}\nSELECT * FROM flights_decoded"

TELEMETRY_REJECTS_SQL = (f"WITH {TELEMETRY_OUTCOMES}\n"
                         "SELECT seq, value, outcome AS reason FROM tel "
                         "WHERE outcome NOT IN ('accepted', 'dropped')")

DECODE_REPORTS_SQL = f"WITH {REPORT_OUTCOMES}\nSELECT * FROM reports_decoded"

REPORT_REJECTS_SQL = (f"WITH {REPORT_OUTCOMES}\n"
                      "SELECT seq, value, outcome AS reason FROM rep "
                      "WHERE outcome NOT IN ('accepted', 'dropped')")

MESSAGE_QUALITY_COUNTS_SQL = f"""WITH {TELEMETRY_OUTCOMES}, {REPORT_OUTCOMES}
SELECT 'telemetry' AS topic, outcome, count(*) AS messages FROM tel_all GROUP BY outcome
UNION ALL
SELECT 'reports' AS topic, outcome, count(*) AS messages FROM rep_all GROUP BY outcome"""

LATEST_AIRCRAFT_STATE_SQL = f"""WITH {TELEMETRY_OUTCOMES}
SELECT icao24, seq, lat, lon, alt, velocity, last_contact,
       count(*) OVER (PARTITION BY icao24) AS messages
FROM states
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1"""

PREVIOUS_CONTACT_SQL = f"""WITH {TELEMETRY_OUTCOMES}
SELECT seq, icao24, last_contact,
       CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE lag(last_contact) OVER w END
         AS previous_contact
FROM states WINDOW w AS (PARTITION BY icao24 ORDER BY seq)"""

OUT_OF_ORDER_POSITIONS_SQL = f"""WITH {TELEMETRY_OUTCOMES},
run AS (
  SELECT seq, icao24, last_contact,
         max(last_contact) OVER (PARTITION BY icao24 ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before
  FROM flights_decoded
)
SELECT seq, icao24, last_contact, newest_before, newest_before - last_contact AS lag_s
FROM run WHERE last_contact < newest_before"""

ZONE_VERSIONS_SQL = f"""WITH {REPORT_OUTCOMES}
SELECT seq AS valid_from, zone_id, hazard_type, latitude, longitude,
       lead(seq) OVER (PARTITION BY zone_id ORDER BY seq) AS valid_to,
       min(seq) OVER (PARTITION BY zone_id) AS first_seq
FROM zone_rows"""

ENRICHED_POSITIONS = f"""{TELEMETRY_OUTCOMES}, {ENRICH_REPORT_OUTCOMES},
z AS (
  SELECT *, lead(seq) OVER w AS valid_to, min(seq) OVER w AS first_seq
  FROM zone_rows WINDOW w AS (PARTITION BY zone_id ORDER BY seq)
),
hits AS (
  SELECT s.seq, list(z.hazard_type ORDER BY z.first_seq) AS hazards
  FROM states s JOIN z
    ON s.lon > z.longitude - 0.5 AND s.lon < z.longitude + 0.5
   AND s.lat > z.latitude - 0.5 AND s.lat < z.latitude + 0.5
   AND z.seq < s.seq AND (z.valid_to IS NULL OR s.seq <= z.valid_to)
  WHERE s.lat <> 0 AND s.lon <> 0
  GROUP BY s.seq
),
enriched AS (
  SELECT s.seq, s.icao24, s.lat, s.lon, s.alt, s.velocity, s.last_contact,
         'spark' AS processed_by, coalesce(h.hazards, []) AS active_hazards
  FROM states s LEFT JOIN hits h ON s.seq = h.seq
)"""

ENRICH_POSITIONS_BATCH_SQL = f"WITH {ENRICHED_POSITIONS}\nSELECT * FROM enriched"

HAZARD_EXPOSURE_BY_AIRCRAFT_SQL = f"""WITH {ENRICHED_POSITIONS}
SELECT icao24, count(*) AS positions, count(*) FILTER (WHERE len(active_hazards) > 0) AS exposed,
       sum(len(active_hazards)) AS entries
FROM enriched GROUP BY icao24"""

HAZARD_ENCOUNTERS_SQL = f"""WITH {ENRICHED_POSITIONS},
f AS (
  SELECT seq, icao24, active_hazards, len(active_hazards) > 0 AS ex,
         coalesce(lag(len(active_hazards) > 0) OVER (PARTITION BY icao24 ORDER BY seq), false)
           AS pex
  FROM enriched
),
g AS (
  SELECT *, sum(CASE WHEN ex AND NOT pex THEN 1 ELSE 0 END)
              OVER (PARTITION BY icao24 ORDER BY seq) AS grp
  FROM f
)
SELECT icao24, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS positions,
       sum(len(active_hazards)) AS entries,
       list_sort(list_distinct(flatten(list(active_hazards)))) AS hazards
FROM g WHERE ex GROUP BY icao24, grp"""

FLIGHTS_IN_BOX_SQL = """SELECT * FROM flights
WHERE latitude BETWEEN 24.40 AND 49.38 AND longitude BETWEEN -124.85 AND -66.89"""

CURRENT_POSITIONS_SQL = """SELECT * FROM flights
WHERE icao24 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1"""

FLIGHT_DEDUP_SQL = """SELECT * EXCLUDE (n) FROM (
  SELECT *, count(*) OVER g AS copies, row_number() OVER (g ORDER BY seq) AS n
  FROM flights
  WINDOW g AS (PARTITION BY icao24, callsign, origin_country, time_position, last_contact,
               longitude, latitude, baro_altitude, on_ground, velocity, true_track,
               vertical_rate, geo_altitude)
) WHERE n = 1"""


AIRCRAFT_STATES_SQL = f"""WITH {TELEMETRY_OUTCOMES}
SELECT seq, icao24, lat, lon, alt, velocity, last_contact, 'spark' AS processed_by FROM states"""

REPORT_ZONES_SQL = f"""WITH {REPORT_OUTCOMES}
SELECT seq, zone_id, hazard_type,
       [{{'lon': longitude - 0.5, 'lat': latitude - 0.5}},
        {{'lon': longitude + 0.5, 'lat': latitude - 0.5}},
        {{'lon': longitude + 0.5, 'lat': latitude + 0.5}},
        {{'lon': longitude - 0.5, 'lat': latitude + 0.5}}] AS geometry
FROM zone_rows"""

def _current_zones(outcomes):
    return f"""WITH {outcomes},
last AS (
  SELECT *, min(seq) OVER (PARTITION BY zone_id) AS first_seq,
         count(*) OVER (PARTITION BY zone_id) AS versions
  FROM zone_rows
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY seq DESC) = 1
)
SELECT zone_id, hazard_type,
       [{{'lon': longitude - 0.5, 'lat': latitude - 0.5}},
        {{'lon': longitude + 0.5, 'lat': latitude - 0.5}},
        {{'lon': longitude + 0.5, 'lat': latitude + 0.5}},
        {{'lon': longitude - 0.5, 'lat': latitude + 0.5}}] AS geometry,
       first_seq, seq AS last_seq, versions
FROM last"""


CURRENT_ZONES_SQL = _current_zones(REPORT_OUTCOMES)
# The zone stream only requires a numeric position of a report.
MAINTAIN_ZONES_SQL = _current_zones(ENRICH_REPORT_OUTCOMES)

ZONES_AS_OF_SQL = f"""WITH {REPORT_OUTCOMES},
cut AS (SELECT (min(seq) + max(seq)) // 2 AS at_seq FROM report_messages),
before AS (SELECT z.* FROM zone_rows z, cut WHERE z.seq < cut.at_seq)
SELECT zone_id, hazard_type, latitude, longitude,
       min(seq) OVER (PARTITION BY zone_id) AS first_seq, seq AS last_seq
FROM before
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY seq DESC) = 1"""

COMPACT_ZONE_VERSIONS_SQL = f"""WITH {REPORT_OUTCOMES},
v AS (
  SELECT seq AS valid_from, zone_id, hazard_type, latitude, longitude,
         lead(seq) OVER (PARTITION BY zone_id ORDER BY seq) AS valid_to,
         min(seq) OVER (PARTITION BY zone_id) AS first_seq,
         lag(hazard_type) OVER w AS p_h, lag(latitude) OVER w AS p_lat,
         lag(longitude) OVER w AS p_lon, row_number() OVER w AS rn
  FROM zone_rows WINDOW w AS (PARTITION BY zone_id ORDER BY seq)
),
flagged AS (
  SELECT *, CASE WHEN rn > 1 AND p_h IS NOT DISTINCT FROM hazard_type
                  AND p_lat IS NOT DISTINCT FROM latitude
                  AND p_lon IS NOT DISTINCT FROM longitude THEN 0 ELSE 1 END AS starts
  FROM v
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY zone_id ORDER BY valid_from) AS run FROM flagged
)
SELECT min(valid_from) AS valid_from, zone_id,
       list(valid_to ORDER BY valid_from DESC)[1] AS valid_to,
       any_value(hazard_type) AS hazard_type, any_value(latitude) AS latitude,
       any_value(longitude) AS longitude, count(*) AS reports, min(first_seq) AS first_seq
FROM runs GROUP BY zone_id, run"""

ZONE_MATCHES = f"""{ENRICHED_POSITIONS},
matches AS (
  SELECT s.seq, s.icao24, z.zone_id, z.hazard_type
  FROM states s JOIN z
    ON s.lon > z.longitude - 0.5 AND s.lon < z.longitude + 0.5
   AND s.lat > z.latitude - 0.5 AND s.lat < z.latitude + 0.5
   AND z.seq < s.seq AND (z.valid_to IS NULL OR s.seq <= z.valid_to)
  WHERE s.lat <> 0 AND s.lon <> 0
)"""

ZONE_HITS_SQL = f"""WITH {ZONE_MATCHES}
SELECT zone_id, count(DISTINCT seq) AS positions, count(DISTINCT icao24) AS aircraft
FROM matches GROUP BY zone_id"""

HAZARD_COUNTS_BY_INTENSITY_SQL = f"""WITH {ZONE_MATCHES}
SELECT hazard_type AS hazard, count(*) AS entries, count(DISTINCT seq) AS positions
FROM matches GROUP BY hazard_type"""

AIRCRAFT_IN_CURRENT_ZONES_SQL = f"""WITH {TELEMETRY_OUTCOMES}, {REPORT_OUTCOMES},
latest AS (
  SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1
),
cur AS (
  SELECT * FROM zone_rows QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY seq DESC) = 1
)
SELECT l.icao24, c.zone_id, c.hazard_type
FROM latest l JOIN cur c
  ON l.lon > c.longitude - 0.5 AND l.lon < c.longitude + 0.5
 AND l.lat > c.latitude - 0.5 AND l.lat < c.latitude + 0.5
WHERE l.lat <> 0 AND l.lon <> 0"""

REPORT_DEDUP_SQL = f"""WITH {REPORT_OUTCOMES}
SELECT min(seq) AS first_seq, raw_text, aircraft_type, time_observed, latitude, longitude,
       altitude_ft_msl, turbulence_intensity, turbulence_type, max(seq) AS last_seq,
       count(*) AS sends, min(ingestion_timestamp) AS first_sent,
       max(ingestion_timestamp) AS last_sent
FROM reports_decoded
GROUP BY raw_text, aircraft_type, time_observed, latitude, longitude, altitude_ft_msl,
         turbulence_intensity, turbulence_type"""

FRESH_REPORTS_SQL = f"""WITH {REPORT_OUTCOMES},
t AS (
  SELECT seq, time_observed, ingestion_timestamp,
         epoch(try_strptime(time_observed, '%Y-%m-%dT%H:%M:%SZ')) AS obs
  FROM reports_decoded
  WHERE regexp_full_match(time_observed,
                          '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
)
SELECT seq, time_observed, ingestion_timestamp, ingestion_timestamp - obs AS age_s
FROM t WHERE obs BETWEEN ingestion_timestamp - 3600 AND ingestion_timestamp"""


# Slot kinds of a state vector: (column, slot, column type).
_SLOTS = [(n, i, t) for (n, t), i in zip(_FLIGHT[:-1], list(range(12)) + [13])]


def _slot(i):
    return f"'$[{i}]'"


# Every element of every distinct state response's states array, classified and typed.
STATE_VECTORS = f"""
sv_resp AS (
  SELECT DISTINCT ON (seq) seq, fetched_at, payload FROM state_responses
),
sv_valid AS (
  SELECT seq, fetched_at, payload FROM sv_resp
  WHERE json_valid(payload) AND json_type(payload, '$.states') = 'ARRAY'
),
sv_idx AS (
  SELECT seq, fetched_at, payload,
         unnest(range(CAST(json_array_length(payload, '$.states') AS BIGINT))) AS vector_index
  FROM sv_valid
),
sv_vec AS (
  SELECT seq AS response_seq, fetched_at, CAST(vector_index AS INTEGER) AS vector_index,
         json_extract(payload, '$.states[' || vector_index || ']') AS v
  FROM sv_idx
),
sv_classified AS (
  SELECT response_seq, fetched_at, vector_index, v,
    CASE WHEN json_type(v) = 'ARRAY' THEN CAST(json_array_length(v) AS INTEGER) END AS slot_count,
    CASE WHEN json_type(v) <> 'ARRAY' THEN 'not_array'
         WHEN json_array_length(v) < 14 THEN 'short'
         WHEN NOT ({" AND ".join(f"coalesce(json_type(v, {_slot(i)}), 'NULL') IN {_FITS[t]}"
                              for _, i, t in _SLOTS)}) THEN 'bad_type'
         ELSE 'accepted' END AS outcome
  FROM sv_vec
),
sv_normalized AS (
  SELECT response_seq, vector_index,
    {", ".join(
        (f"CASE WHEN json_extract_string(v, {_slot(i)}) IS NULL "
         f"OR json_extract_string(v, {_slot(i)}) = '' THEN NULL "
         f"ELSE regexp_replace(json_extract_string(v, {_slot(i)}), '^\\s+|\\s+$', '', 'g') "
         f"END AS {n}") if n == "callsign" else
        f"CAST(json_extract_string(v, {_slot(i)}) AS {_SQL_TYPE[t]}) AS {n}"
        for n, i, t in _SLOTS)},
    fetched_at AS ingestion_timestamp
  FROM sv_classified WHERE outcome = 'accepted'
)"""

STATE_VECTORS_SQL = f"""WITH {STATE_VECTORS}
SELECT response_seq, fetched_at, vector_index, slot_count,
  CASE WHEN json_type(v) = 'ARRAY' THEN
    [CASE WHEN json_type(v, '$[' || j || ']') = 'VARCHAR'
            THEN json_extract_string(v, '$[' || j || ']')
          WHEN json_type(v, '$[' || j || ']') = 'NULL' THEN NULL
          ELSE CAST(json_extract(v, '$[' || j || ']') AS VARCHAR) END
     FOR j IN range(CAST(json_array_length(v) AS BIGINT))] END AS slots
FROM sv_classified"""

NORMALIZE_STATE_VECTORS_SQL = f"WITH {STATE_VECTORS}\nSELECT * FROM sv_normalized"

INGEST_FLIGHT_SNAPSHOTS_SQL = f"""WITH {STATE_VECTORS}
SELECT * FROM sv_normalized
WHERE latitude BETWEEN 24.40 AND 49.38 AND longitude BETWEEN -124.85 AND -66.89"""

STATE_VECTOR_REJECTS_SQL = f"""WITH {STATE_VECTORS}
SELECT response_seq, vector_index, slot_count, outcome AS reason
FROM sv_classified WHERE outcome <> 'accepted'"""

# Every item of every array pilot-report response, classified, with report fields.
PIREP_ITEMS = """
pr_arr AS (
  SELECT seq, fetched_at, payload FROM pirep_responses
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
),
pr_idx AS (
  SELECT seq, fetched_at, payload,
         unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS item_index
  FROM pr_arr
),
pr_items AS (
  SELECT seq AS response_seq, fetched_at, CAST(item_index AS INTEGER) AS item_index,
         json_extract(payload, '$[' || item_index || ']') AS item
  FROM pr_idx
),
pr_withp AS (
  SELECT *, CASE WHEN json_type(item, '$.properties') IS NOT NULL
                 THEN json_extract(item, '$.properties') ELSE item END AS p
  FROM pr_items
),
pr_classified AS (
  SELECT *,
    CASE WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(item, '$.properties') = 'NULL' THEN 'null_properties'
         WHEN NOT (coalesce(json_type(p) = 'OBJECT', false)
                   AND (json_type(p, '$.turb') IS NOT NULL
                        OR json_type(p, '$."turb-int"') IS NOT NULL)) THEN 'skipped'
         WHEN json_type(item, '$.geometry') = 'NULL' THEN 'null_geometry'
         ELSE 'accepted' END AS outcome
  FROM pr_withp
),
pr_reports AS (
  SELECT response_seq, item_index,
    json_extract_string(p, '$.raw_text') AS raw_text,
    json_extract_string(p, '$.ac_type') AS aircraft_type,
    json_extract_string(p, '$.obs_time') AS time_observed,
    CASE WHEN json_type(item, '$.geometry.coordinates') IS NULL THEN 0.0
         ELSE TRY_CAST(json_extract_string(item, '$.geometry.coordinates[1]') AS DOUBLE) END
      AS latitude,
    CASE WHEN json_type(item, '$.geometry.coordinates') IS NULL THEN 0.0
         ELSE TRY_CAST(json_extract_string(item, '$.geometry.coordinates[0]') AS DOUBLE) END
      AS longitude,
    TRY_CAST(json_extract_string(p, '$.alt_ft_msl') AS DOUBLE) AS altitude_ft_msl,
    CASE WHEN json_type(p, '$.turb_int') IS NULL THEN 'Unknown'
         ELSE json_extract_string(p, '$.turb_int') END AS turbulence_intensity,
    CASE WHEN json_type(p, '$.turb_type') IS NULL THEN 'Unknown'
         ELSE json_extract_string(p, '$.turb_type') END AS turbulence_type,
    fetched_at AS ingestion_timestamp
  FROM pr_classified WHERE outcome = 'accepted'
)"""

PUBLISH_PILOT_REPORTS_SQL = f"""WITH {PIREP_ITEMS}
SELECT * FROM pr_reports
WHERE latitude BETWEEN 45.83 AND 47.80 AND longitude BETWEEN 5.99 AND 10.49"""

PIREP_REJECTS_SQL = f"""WITH {PIREP_ITEMS}
SELECT response_seq, item_index, outcome AS reason FROM pr_classified
WHERE outcome NOT IN ('accepted', 'skipped')
UNION ALL
SELECT seq, CAST(NULL AS INTEGER), 'object_response' FROM pirep_responses
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_keys(payload) <> []"""


# A plain decimal number token.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Advisory responses: shape, items and classification of every item or feature.
ADVISORY_ITEMS = f"""
ad_valid AS (
  SELECT seq, fetched_at, source, payload FROM advisory_responses WHERE json_valid(payload)
),
ad_arr_idx AS (
  SELECT seq, fetched_at, source, payload,
         unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS item_index
  FROM ad_valid WHERE json_type(payload) = 'ARRAY'
),
ad_feat_idx AS (
  SELECT seq, fetched_at, source, payload,
         unnest(range(CAST(json_array_length(payload, '$.features') AS BIGINT))) AS item_index
  FROM ad_valid
  WHERE json_type(payload) = 'OBJECT' AND source = 'GAIRMET'
    AND json_type(payload, '$.features') = 'ARRAY'
),
ad_arr_items AS (
  SELECT seq AS response_seq, CAST(item_index AS INTEGER) AS item_index, source,
         fetched_at AS ingested_at, json_extract(payload, '$[' || item_index || ']') AS item
  FROM ad_arr_idx
),
ad_feat_items AS (
  SELECT seq AS response_seq, CAST(item_index AS INTEGER) AS item_index, source,
         fetched_at AS ingested_at,
         json_extract(payload, '$.features[' || item_index || ']') AS item
  FROM ad_feat_idx
),
ad_arr_tokens AS (
  SELECT *,
    CASE WHEN json_type(item, '$.points') = 'VARCHAR' THEN 'points'
         WHEN json_type(item, '$.latlonpairs') = 'VARCHAR' THEN 'latlonpairs' END AS outline,
    regexp_split_to_array(trim(coalesce(
      CASE WHEN json_type(item, '$.points') = 'VARCHAR' THEN json_extract_string(item, '$.points')
           ELSE json_extract_string(item, '$.latlonpairs') END, ''),
      E' \t\n\r'), '[ \t\n\r]+') AS toks
  FROM ad_arr_items WHERE json_type(item) = 'OBJECT'
),
ad_arr_rings AS (
  SELECT *,
    CASE
      WHEN outline = 'points' AND len(toks) >= 3 AND list_bool_and(
             [len(string_split(t, ',')) = 2
              AND regexp_full_match(string_split(t, ',')[1], '{_NUMBER}')
              AND regexp_full_match(string_split(t, ',')[2], '{_NUMBER}') FOR t IN toks])
        THEN [[CAST(string_split(t, ',')[1] AS DOUBLE), CAST(string_split(t, ',')[2] AS DOUBLE)]
              FOR t IN toks]
      WHEN outline = 'latlonpairs' AND len(toks) // 2 >= 3 AND list_bool_and(
             [regexp_full_match(toks[i], '{_NUMBER}') FOR i IN range(1, 2 * (len(toks) // 2) + 1)])
        THEN [[CAST(toks[2 * i + 1] AS DOUBLE), CAST(toks[2 * i + 2] AS DOUBLE)]
              FOR i IN range(CAST(len(toks) // 2 AS BIGINT))]
    END AS ring
  FROM ad_arr_tokens
),
ad_accepted AS (
  SELECT response_seq, item_index,
    CASE WHEN json_type(item, '$.hazard') IS NULL THEN 'UNKNOWN'
         ELSE json_extract_string(item, '$.hazard') END AS type,
    CASE WHEN ring IS NULL THEN 'null'
         ELSE CAST(to_json({{'type': 'Polygon', 'coordinates': [ring]}}) AS VARCHAR) END
      AS geometry,
    CAST(item AS VARCHAR) AS properties, source, ingested_at
  FROM ad_arr_rings
  UNION ALL
  SELECT response_seq, item_index,
    CASE WHEN json_type(item, '$.properties') IS NULL
           OR json_type(item, '$.properties.hazard') IS NULL THEN 'UNKNOWN'
         ELSE json_extract_string(item, '$.properties.hazard') END AS type,
    coalesce(CAST(json_extract(item, '$.geometry') AS VARCHAR), 'null') AS geometry,
    coalesce(CAST(json_extract(item, '$.properties') AS VARCHAR), 'null') AS properties,
    source, ingested_at
  FROM ad_feat_items
  WHERE json_type(item) = 'OBJECT' AND coalesce(json_type(item, '$.properties'), '') <> 'NULL'
),
ad_rejected AS (
  SELECT response_seq, item_index, 'not_object' AS reason FROM ad_arr_items
  WHERE source = 'GAIRMET' AND json_type(item) <> 'OBJECT'
  UNION ALL
  SELECT response_seq, item_index, 'not_object' FROM ad_feat_items WHERE json_type(item) <> 'OBJECT'
  UNION ALL
  SELECT response_seq, item_index, 'null_properties' FROM ad_feat_items
  WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.properties') = 'NULL'
)"""

INGEST_ADVISORIES_SQL = f"WITH {ADVISORY_ITEMS}\nSELECT * FROM ad_accepted"

ADVISORY_REJECTS_SQL = f"WITH {ADVISORY_ITEMS}\nSELECT * FROM ad_rejected"

ADVISORY_RESPONSE_SHAPES_SQL = """WITH v AS (
  SELECT seq, json_type(payload) AS t,
         CASE WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)
              WHEN json_type(payload) = 'OBJECT' THEN
                CASE WHEN json_type(payload, '$.features') = 'ARRAY'
                     THEN json_array_length(payload, '$.features') ELSE 0 END END AS n
  FROM advisory_responses WHERE json_valid(payload)
)
SELECT a.seq, a.source, a.fetched_at,
       CASE WHEN v.seq IS NULL THEN 'invalid' WHEN v.t = 'ARRAY' THEN 'array'
            WHEN v.t = 'OBJECT' THEN 'object' ELSE 'other' END AS shape,
       CAST(v.n AS INTEGER) AS items
FROM advisory_responses a LEFT JOIN v ON a.seq = v.seq"""

ADVISORY_RINGS_SQL = """WITH g AS (
  SELECT seq, source, type, geometry, properties,
         json_type(properties, '$.points') IS NOT NULL
           OR json_type(properties, '$.latlonpairs') IS NOT NULL AS swapped,
         json_valid(geometry) AND json_type(geometry, '$.type') = 'VARCHAR'
           AND json_extract_string(geometry, '$.type') = 'Polygon'
           AND json_type(geometry, '$.coordinates') = 'ARRAY'
           AND json_array_length(geometry, '$.coordinates') = 1
           AND json_type(geometry, '$.coordinates[0]') = 'ARRAY'
           AND json_array_length(geometry, '$.coordinates[0]') >= 3 AS shape_ok
  FROM advisories
),
v AS (
  SELECT *, CASE WHEN shape_ok THEN
    [json_extract(geometry, '$.coordinates[0][' || i || ']')
     FOR i IN range(CAST(json_array_length(geometry, '$.coordinates[0]') AS BIGINT))] END AS verts
  FROM g
),
ok AS (
  SELECT *, shape_ok AND list_bool_and(
      [json_type(x) = 'ARRAY' AND json_array_length(x) = 2
       AND json_type(x, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       AND json_type(x, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       AND isfinite(CAST(json_extract_string(x, '$[0]') AS DOUBLE))
       AND isfinite(CAST(json_extract_string(x, '$[1]') AS DOUBLE)) FOR x IN verts]) AS good
  FROM v
)
SELECT seq, source, type,
  CASE WHEN coalesce(good, false) THEN
    [CASE WHEN swapped
          THEN {'lon': CAST(json_extract_string(x, '$[1]') AS DOUBLE),
                'lat': CAST(json_extract_string(x, '$[0]') AS DOUBLE)}
          ELSE {'lon': CAST(json_extract_string(x, '$[0]') AS DOUBLE),
                'lat': CAST(json_extract_string(x, '$[1]') AS DOUBLE)} END FOR x IN verts]
  END AS ring
FROM ok"""


INGEST_COUNTS_SQL = f"""WITH {STATE_VECTORS}, {PIREP_ITEMS}, {ADVISORY_ITEMS},
states AS (
  SELECT 'states' AS feed, r.seq, r.fetched_at,
    CASE WHEN json_valid(r.payload) AND json_type(r.payload, '$.states') = 'ARRAY'
         THEN json_array_length(r.payload, '$.states') ELSE 0 END AS items,
    (SELECT count(*) FROM sv_classified c
     WHERE c.response_seq = r.seq AND c.outcome = 'accepted') AS accepted,
    (SELECT count(*) FROM sv_classified c
     WHERE c.response_seq = r.seq AND c.outcome <> 'accepted') AS rejected
  FROM sv_resp r
),
pireps AS (
  SELECT 'pireps' AS feed, r.seq, r.fetched_at,
    CASE WHEN json_valid(r.payload) AND json_type(r.payload) = 'ARRAY'
         THEN json_array_length(r.payload) ELSE 0 END AS items,
    (SELECT count(*) FROM pr_reports p WHERE p.response_seq = r.seq
       AND p.latitude BETWEEN 45.83 AND 47.80 AND p.longitude BETWEEN 5.99 AND 10.49) AS accepted,
    (SELECT count(*) FROM pr_classified c WHERE c.response_seq = r.seq
       AND c.outcome NOT IN ('accepted', 'skipped'))
    + CASE WHEN json_valid(r.payload) AND json_type(r.payload) = 'OBJECT'
                AND json_keys(r.payload) <> [] THEN 1 ELSE 0 END AS rejected
  FROM pirep_responses r
),
advisories AS (
  SELECT r.source AS feed, r.seq, r.fetched_at,
    CASE WHEN NOT json_valid(r.payload) THEN 0
         WHEN json_type(r.payload) = 'ARRAY' THEN json_array_length(r.payload)
         WHEN json_type(r.payload, '$.features') = 'ARRAY'
           THEN json_array_length(r.payload, '$.features')
         ELSE 0 END AS items,
    (SELECT count(*) FROM ad_accepted a WHERE a.response_seq = r.seq) AS accepted,
    (SELECT count(*) FROM ad_rejected a WHERE a.response_seq = r.seq) AS rejected
  FROM advisory_responses r
)
SELECT feed, seq, fetched_at, CAST(items AS BIGINT) AS items, accepted, rejected FROM states
UNION ALL SELECT feed, seq, fetched_at, CAST(items AS BIGINT), accepted, rejected FROM pireps
UNION ALL SELECT feed, seq, fetched_at, CAST(items AS BIGINT), accepted, rejected FROM advisories"""

ENRICH_FLIGHTS_ASOF_SQL = f"""WITH {ENRICH_REPORT_OUTCOMES},
zr AS (
  SELECT seq, coalesce(turbulence_type, 'None') || '_' || coalesce(time_observed, 'None')
           AS zone_id,
         turbulence_intensity AS hazard_type, latitude, longitude, ingestion_timestamp AS ts
  FROM reports_decoded WHERE ingestion_timestamp IS NOT NULL
),
z AS (
  SELECT *, lead(ts) OVER (PARTITION BY zone_id ORDER BY ts, seq) AS valid_to,
         first_value(ts) OVER (PARTITION BY zone_id ORDER BY ts, seq) AS f_ts,
         first_value(seq) OVER (PARTITION BY zone_id ORDER BY ts, seq) AS f_seq
  FROM zr
),
hits AS (
  SELECT f.seq, list(z.hazard_type ORDER BY z.f_ts, z.f_seq) AS hazards
  FROM flights f JOIN z
    ON f.longitude > z.longitude - 0.5 AND f.longitude < z.longitude + 0.5
   AND f.latitude > z.latitude - 0.5 AND f.latitude < z.latitude + 0.5
   AND z.ts < f.ingestion_timestamp
   AND (z.valid_to IS NULL OR f.ingestion_timestamp <= z.valid_to)
  WHERE f.latitude <> 0 AND f.longitude <> 0
  GROUP BY f.seq
)
SELECT f.seq, f.icao24, coalesce(h.hazards, []) AS active_hazards
FROM flights f LEFT JOIN hits h ON f.seq = h.seq"""

ADVISORY_DEDUP_SQL = """WITH c AS (
  SELECT *, CAST(json(geometry) AS VARCHAR) AS g, CAST(json(properties) AS VARCHAR) AS p
  FROM advisories
)
SELECT min(seq) AS first_seq, source, type, arg_min(geometry, seq) AS geometry,
       arg_min(properties, seq) AS properties, count(*) AS polls,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM c GROUP BY source, type, g, p"""


TRACK_AIRCRAFT_SQL = f"""WITH {TELEMETRY_OUTCOMES},
p AS (
  SELECT seq, icao24, lat, lon, alt, velocity, last_contact,
         CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE lag(last_contact) OVER w END
           AS previous_contact
  FROM states WINDOW w AS (PARTITION BY icao24 ORDER BY seq)
)
SELECT icao24, seq, lat, lon, alt, velocity, last_contact, 'spark' AS processed_by,
       previous_contact
FROM p QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY seq DESC) = 1"""


PUBLISH_TELEMETRY_SQL = ("SELECT seq, CAST(to_json({"
                         + ", ".join(f"'{n}': {n}" for n, _ in _FLIGHT)
                         + "}) AS VARCHAR) AS value FROM flights")

PILOT_REPORT_ITEMS_SQL = f"""WITH {PIREP_ITEMS}
SELECT response_seq, fetched_at, item_index, CAST(item AS VARCHAR) AS item FROM pr_items"""


def value_reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL whose JSON text and number spelling compare by value only."""
    return {
        "state_vectors": STATE_VECTORS_SQL,
        "ingest_advisories": INGEST_ADVISORIES_SQL,
        "ingest_advisories_stream": INGEST_ADVISORIES_SQL,
        "publish_telemetry": PUBLISH_TELEMETRY_SQL,
        "pilot_report_items": PILOT_REPORT_ITEMS_SQL,
    }


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for the queries whose result SQL can state exactly."""
    return {
        "decode_telemetry": DECODE_TELEMETRY_SQL,
        "telemetry_rejects": TELEMETRY_REJECTS_SQL,
        "decode_reports": DECODE_REPORTS_SQL,
        "report_rejects": REPORT_REJECTS_SQL,
        "message_quality_counts": MESSAGE_QUALITY_COUNTS_SQL,
        "latest_aircraft_state": LATEST_AIRCRAFT_STATE_SQL,
        "previous_contact": PREVIOUS_CONTACT_SQL,
        "out_of_order_positions": OUT_OF_ORDER_POSITIONS_SQL,
        "zone_versions": ZONE_VERSIONS_SQL,
        "enrich_positions_batch": ENRICH_POSITIONS_BATCH_SQL,
        "hazard_exposure_by_aircraft": HAZARD_EXPOSURE_BY_AIRCRAFT_SQL,
        "hazard_encounters": HAZARD_ENCOUNTERS_SQL,
        "flights_in_box": FLIGHTS_IN_BOX_SQL,
        "current_positions": CURRENT_POSITIONS_SQL,
        "flight_dedup": FLIGHT_DEDUP_SQL,
        "aircraft_states": AIRCRAFT_STATES_SQL,
        "report_zones": REPORT_ZONES_SQL,
        "current_zones": CURRENT_ZONES_SQL,
        "zones_as_of": ZONES_AS_OF_SQL,
        "compact_zone_versions": COMPACT_ZONE_VERSIONS_SQL,
        "zone_hits": ZONE_HITS_SQL,
        "hazard_counts_by_intensity": HAZARD_COUNTS_BY_INTENSITY_SQL,
        "aircraft_in_current_zones": AIRCRAFT_IN_CURRENT_ZONES_SQL,
        "report_dedup": REPORT_DEDUP_SQL,
        "fresh_reports": FRESH_REPORTS_SQL,
        "normalize_state_vectors": NORMALIZE_STATE_VECTORS_SQL,
        "ingest_flight_snapshots": INGEST_FLIGHT_SNAPSHOTS_SQL,
        "state_vector_rejects": STATE_VECTOR_REJECTS_SQL,
        "publish_pilot_reports": PUBLISH_PILOT_REPORTS_SQL,
        "pirep_rejects": PIREP_REJECTS_SQL,
        "advisory_rejects": ADVISORY_REJECTS_SQL,
        "advisory_response_shapes": ADVISORY_RESPONSE_SHAPES_SQL,
        "advisory_rings": ADVISORY_RINGS_SQL,
        "ingest_counts": INGEST_COUNTS_SQL,
        "enrich_flights_asof": ENRICH_FLIGHTS_ASOF_SQL,
        "advisory_dedup": ADVISORY_DEDUP_SQL,
        "enrich_positions_stream": ENRICH_POSITIONS_BATCH_SQL,
        "hazard_exposure_stream": HAZARD_EXPOSURE_BY_AIRCRAFT_SQL,
        "maintain_zones_stream": MAINTAIN_ZONES_SQL,
        "track_aircraft_stream": TRACK_AIRCRAFT_SQL,
        "ingest_flight_snapshots_stream": INGEST_FLIGHT_SNAPSHOTS_SQL,
        "publish_pilot_reports_stream": PUBLISH_PILOT_REPORTS_SQL,
    }
