"""State vectors and stored flight rows.

A state-vector response is ``{"time": n, "states": [[slot 0, ...], ...]}``.
Slots 0-11 give icao24 .. vertical_rate and slot 13 gives geo_altitude;
slot 12 (sensors) and later slots are ignored.  A vector is rejected as
``not_array``, ``short`` (under 14 slots) or ``bad_type`` (a non-null kept
slot of the wrong JSON kind).  Landed responses stored twice under the same
seq are exact copies and count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import json as J
from skyhazard.functions.columns import with_settled_column
from skyhazard.functions import text as X
from skyhazard.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS, FLIGHT_SLOTS

MIN_SLOTS = 14
REJECT_REASONS = ("not_array", "short", "bad_type")
ACCEPTED = "accepted"

# The contiguous-US box polled by the flight feed, in degrees (inclusive).
US_BOX = {"min_lat": 24.40, "max_lat": 49.38, "min_lon": -124.85, "max_lon": -66.89}

# (column, slot, sql type) for every stored slot; ingestion_timestamp comes
# from the response's fetch time instead of a slot.
_SLOT_FIELDS = [(n, s, t) for (n, t), s in zip(FLIGHT_FIELDS[:-1], FLIGHT_SLOTS)]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response seq (rows sharing a seq are exact copies)."""
    return responses.dropDuplicates(["seq"])


def explode_state_vectors(responses: DataFrame) -> DataFrame:
    """One row per element of ``states``: response_seq, fetched_at, vector_index, vector.

    Invalid JSON, or ``states`` absent, null, empty or not an array, gives no
    rows.  ``vector`` is the element as a variant.
    """
    document = J.document("payload", "states")
    states = F.when(document["kind"] == J.OBJECT, document["items"])
    return (responses.select(F.col("seq").alias("response_seq"), "fetched_at",
                             F.posexplode(states).alias("vector_index", "vector"))
            .withColumn("vector_index", F.col("vector_index").cast("int")))


def _slot_text(e: Column) -> Column:
    t = J.type_name(e)
    return (F.when(F.is_variant_null(e), F.lit(None).cast("string"))
            .when(t == "STRING", F.try_variant_get(e, "$", "string"))
            .otherwise(F.to_json(e)))


def state_vectors(responses: DataFrame) -> DataFrame:
    """Raw vectors with their slots as text (strings unquoted, JSON null as NULL)."""
    slots = J.array_items(F.col("vector"))
    return (explode_state_vectors(distinct_responses(responses))
            .select("response_seq", "fetched_at", "vector_index",
                    F.when(slots.isNotNull(), F.size(slots)).cast("int").alias("slot_count"),
                    F.transform(slots, _slot_text).alias("slots")))


def classify_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``slot_count``, ``outcome`` and the typed flight columns to exploded vectors."""
    vec = F.col("vector")
    slots = J.array_items(vec)
    d = vectors.withColumn("slot_count", F.when(slots.isNotNull(), F.size(slots)).cast("int"))
    d = d.select("*", *[J.type_name(F.try_variant_get(vec, f"$[{s}]", "variant"))
                        .alias(f"__t{s}") for _, s, _ in _SLOT_FIELDS])
    kinds_ok = reduce(lambda a, b: a & b,
                      [J.type_fits(F.col(f"__t{s}"), t) for _, s, t in _SLOT_FIELDS])
    outcome = (F.when(F.col("slot_count").isNull(), "not_array")
               .when(F.col("slot_count") < MIN_SLOTS, "short")
               .when(~kinds_ok, "bad_type")
               .otherwise(ACCEPTED))
    cols = []
    for name, slot, sql_type in _SLOT_FIELDS:
        c = F.try_variant_get(vec, f"$[{slot}]", sql_type)
        if name == "callsign":
            c = clean_callsign(c)
        cols.append(c.alias(name))
    d = with_settled_column(d, "outcome", outcome)
    return (d.select("*", *cols, F.col("fetched_at").alias("ingestion_timestamp"))
            .drop(*[f"__t{s}" for _, s, _ in _SLOT_FIELDS]))


def clean_callsign(c: Column) -> Column:
    """Strip surrounding whitespace; null or empty becomes null, all-blank becomes ``""``."""
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(X.py_strip(c))


NORMALIZED_COLUMNS = ["response_seq", "vector_index", *FLIGHT_COLUMNS]
REJECT_COLUMNS = ["response_seq", "vector_index", "slot_count", "reason"]


def classified_vectors(responses: DataFrame) -> DataFrame:
    """Every vector of the distinct responses, classified and typed."""
    return classify_vectors(explode_state_vectors(distinct_responses(responses)))


def normalize_state_vectors(responses: DataFrame) -> DataFrame:
    """Accepted vectors as typed flight rows keyed by (response_seq, vector_index)."""
    return (classified_vectors(responses).filter(F.col("outcome") == ACCEPTED)
            .select(*NORMALIZED_COLUMNS))


def state_vector_rejects(responses: DataFrame) -> DataFrame:
    """Vectors that cannot become flight rows, with slot count and reason."""
    return (classified_vectors(responses).filter(F.col("outcome").isin(*REJECT_REASONS))
            .select("response_seq", "vector_index", "slot_count", F.col("outcome").alias("reason")))


def in_box(lat: Column, lon: Column, min_lat: float, max_lat: float, min_lon: float,
           max_lon: float) -> Column:
    """Inclusive box test; null coordinates fail."""
    return (lat.between(F.lit(min_lat), F.lit(max_lat))
            & lon.between(F.lit(min_lon), F.lit(max_lon)))


def flights_in_box(flights: DataFrame, min_lat: float = US_BOX["min_lat"],
                   max_lat: float = US_BOX["max_lat"], min_lon: float = US_BOX["min_lon"],
                   max_lon: float = US_BOX["max_lon"]) -> DataFrame:
    """Rows whose position lies in the box, edges included (a plain, pushed-down filter)."""
    return flights.filter(in_box(F.col("latitude"), F.col("longitude"),
                                 min_lat, max_lat, min_lon, max_lon))


def flight_dedup(flights: DataFrame) -> DataFrame:
    """Collapse rows that agree on everything but seq and ingestion time, with a copy count.

    Keeps the lowest-seq row of each group.  Grouping is null-safe and
    partially aggregated before the shuffle.
    """
    content = [c for c in FLIGHT_COLUMNS if c != "ingestion_timestamp"]
    return (flights.groupBy(*content)
            .agg(F.min_by("ingestion_timestamp", "seq").alias("ingestion_timestamp"),
                 F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"))
            .select("seq", *FLIGHT_COLUMNS, "copies"))


def telemetry_messages(flights: DataFrame) -> DataFrame:
    """Each flights row as a telemetry message ``(seq, value)``, nulls written as JSON null.

    Range-partitioned and sorted on seq so that files and topic partitions
    hold the messages in seq order.
    """
    value = F.to_json(F.struct(*FLIGHT_COLUMNS), {"ignoreNullFields": "false"})
    return (flights.select("seq", value.alias("value"))
            .repartitionByRange("seq").sortWithinPartitions("seq"))


def hour_start(ts: Column) -> Column:
    return (F.floor(ts / 3600) * 3600).cast("long")


def distinct_aircraft_per_hour(flights: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows and estimated distinct aircraft per hour of ingestion.

    Uses mergeable HLL sketches (``hll_sketch_agg``), so per-hour state is a
    few kilobytes whatever the data size; small hours are counted exactly by
    the sketch's list mode.  The sketch skips empty text, hence the prefix.
    """
    return (flights.groupBy(hour_start(F.col("ingestion_timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("_"), "icao24"), lg_k))
                 .cast("double").alias("aircraft")))


def contact_lag_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: row count and approximate 50th, 90th and 99th percentile of ingestion lag.

    ``percentile_approx`` returns values present in the data with rank error
    at most n / accuracy.
    """
    lag = F.col("ingestion_timestamp") - F.col("last_contact").cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (flights.filter(F.col("last_contact").isNotNull())
            .groupBy((F.floor(F.col("ingestion_timestamp") / 86400) * 86400).cast("long")
                     .alias("day_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("day_start", "n", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))
