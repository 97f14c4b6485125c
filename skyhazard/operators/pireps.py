"""Pilot-report (PIREP) responses: explode, filter to turbulence reports, normalize.

A response payload is a JSON array of items, either GeoJSON-style features
(``properties`` plus ``geometry.coordinates`` as ``[lon, lat]``) or flat
objects.  For each item, ``p`` is its ``properties`` if that key exists, else
the item itself.  The item is a turbulence report when ``p`` has the key
``turb`` or ``turb-int`` (whatever the value; ``turb_int`` alone does not
count).  The position always comes from the item's ``geometry``; flat
``lat``/``lon`` fields are never read.

Rejects: a whole response that is a non-empty JSON object
(``object_response``); an item that is not an object (``not_object``); an item
whose ``properties`` is null (``null_properties``); a turbulence report whose
``geometry`` is null (``null_geometry``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import json as J
from skyhazard.functions.columns import with_settled_column
from skyhazard.operators.flights import in_box

ACCEPTED = "accepted"
SKIPPED = "skipped"
ITEM_REJECT_REASONS = ("not_object", "null_properties", "null_geometry")

# The polled report box over Switzerland, in degrees (inclusive).
REPORT_BOX = {"min_lat": 45.83, "max_lat": 47.80, "min_lon": 5.99, "max_lon": 10.49}

REPORT_OUTPUT = ["response_seq", "item_index", "raw_text", "aircraft_type", "time_observed",
                 "latitude", "longitude", "altitude_ft_msl", "turbulence_intensity",
                 "turbulence_type", "ingestion_timestamp"]
REJECT_COLUMNS = ["response_seq", "item_index", "reason"]


def _parsed(responses: DataFrame) -> DataFrame:
    return with_settled_column(responses, "__d", J.document("payload", "properties"))


def explode_items(responses: DataFrame) -> DataFrame:
    """One row per element of each JSON-array payload.

    Columns: response_seq, fetched_at, item_index and item (a variant).
    """
    d = _parsed(responses).filter(F.col("__d.kind") == J.ARRAY)
    return (d.select(F.col("seq").alias("response_seq"), "fetched_at",
                     F.posexplode("__d.items").alias("item_index", "item"))
            .withColumn("item_index", F.col("item_index").cast("int")))


def pilot_report_items(responses: DataFrame) -> DataFrame:
    """Raw items as JSON text, tagged with their response."""
    return explode_items(responses).select("response_seq", "fetched_at", "item_index",
                                           J.to_text(F.col("item")).alias("item"))


def response_rejects(responses: DataFrame) -> DataFrame:
    """Responses whose payload is a JSON object with at least one key."""
    d = _parsed(responses).filter((F.col("__d.kind") == J.OBJECT) & ~J.is_empty_object("payload"))
    return d.select(F.col("seq").alias("response_seq"), F.lit(None).cast("int").alias("item_index"),
                    F.lit("object_response").alias("reason"))


def classify_items(items: DataFrame, lenient_keys: bool = False,
                   default_position: float | None = 0.0) -> DataFrame:
    """Add ``outcome`` (accepted, skipped or a reject reason) and the report fields.

    By default the turbulence test looks for ``turb``/``turb-int`` while the
    intensity is read from ``turb_int``, and a report without coordinates
    lands at (0, 0).  ``lenient_keys`` also accepts ``turb_int`` for the test
    and ``turb-int`` for the intensity; ``default_position=None`` leaves the
    position null instead of 0.
    """
    it = F.col("item")
    props = J.field(it, "properties")
    p = F.when(props.isNotNull(), props).otherwise(it)
    d = items.select("*", J.type_name(it).alias("__t"), p.alias("__p"))
    pp = F.col("__p")
    is_object = F.col("__t").startswith("OBJECT")
    null_props = props.isNotNull() & F.is_variant_null(props)
    turb = J.has_key(pp, "turb") | J.has_key(pp, "turb-int")
    if lenient_keys:
        turb = turb | J.has_key(pp, "turb_int")
    geometry = J.field(it, "geometry")
    null_geometry = geometry.isNotNull() & F.is_variant_null(geometry)
    outcome = (F.when(~is_object, "not_object")
               .when(null_props, "null_properties")
               .when(~turb, SKIPPED)
               .when(null_geometry, "null_geometry")
               .otherwise(ACCEPTED))
    has_coords = J.has_key(geometry, "coordinates")

    def coord(i):
        value = F.try_variant_get(it, f"$.geometry.coordinates[{i}]", "double")
        return F.when(geometry.isNull() | ~has_coords,
                      F.lit(default_position).cast("double")).otherwise(value)

    def defaulted(key, alias=None):
        f = J.field(pp, key)
        v = J.get(pp, key, "string")
        if alias is not None:
            f = F.coalesce(f, J.field(pp, alias))
            v = F.when(J.field(pp, key).isNotNull(), v).otherwise(J.get(pp, alias, "string"))
        return F.when(f.isNull(), F.lit("Unknown")).otherwise(v)

    d = with_settled_column(d, "outcome", outcome)
    return d.select(
        "*",
        J.get(pp, "raw_text", "string").alias("raw_text"),
        J.get(pp, "ac_type", "string").alias("aircraft_type"),
        J.get(pp, "obs_time", "string").alias("time_observed"),
        coord(1).alias("latitude"), coord(0).alias("longitude"),
        J.get(pp, "alt_ft_msl", "double").alias("altitude_ft_msl"),
        defaulted("turb_int", "turb-int" if lenient_keys else None).alias("turbulence_intensity"),
        defaulted("turb_type").alias("turbulence_type"),
        F.col("fetched_at").alias("ingestion_timestamp")).drop("__t", "__p")


def report_box_filter(reports: DataFrame, min_lat: float = REPORT_BOX["min_lat"],
                      max_lat: float = REPORT_BOX["max_lat"],
                      min_lon: float = REPORT_BOX["min_lon"],
                      max_lon: float = REPORT_BOX["max_lon"]) -> DataFrame:
    """Keep reports inside the polled box, edges included; null positions fail."""
    return reports.filter(in_box(F.col("latitude"), F.col("longitude"),
                                 min_lat, max_lat, min_lon, max_lon))


def pilot_reports(responses: DataFrame, lenient_keys: bool = False,
                  default_position: float | None = 0.0, **box) -> DataFrame:
    """Turbulence report rows ready to publish, inside the report box."""
    c = (classify_items(explode_items(responses), lenient_keys, default_position)
         .filter(F.col("outcome") == ACCEPTED))
    return report_box_filter(c, **box).select(*REPORT_OUTPUT)


def pirep_rejects(responses: DataFrame) -> DataFrame:
    """Rejected responses and items with the reason."""
    items = (classify_items(explode_items(responses))
             .filter(~F.col("outcome").isin(ACCEPTED, SKIPPED))
             .select("response_seq", "item_index", F.col("outcome").alias("reason")))
    return response_rejects(responses).unionByName(items)
