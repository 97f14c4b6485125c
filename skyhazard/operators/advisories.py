"""Weather advisories (ISIGMET and G-AIRMET): normalize, reject, rings, de-duplicate.

Responses are JSON arrays of advisory objects (ISIGMET, and G-AIRMET at
times) or, for G-AIRMET, a GeoJSON FeatureCollection.  Array items carry
their outline as ``points`` ("lat,lon lat,lon ...") or ``latlonpairs``
("lat lon lat lon ..."), parsed into ``{"type": "Polygon", "coordinates":
[ring]}`` with vertices kept as ``[lat, lon]``; features keep their GeoJSON
geometry (``[lon, lat]``) unchanged.  ``geometry`` and ``properties`` are
stored as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import geometry as G
from skyhazard.functions import json as J
from skyhazard.functions.columns import with_settled_column, with_value
from skyhazard.functions import slots as L
from skyhazard.functions import text as X
from skyhazard.operators import spatial as S
from skyhazard.operators.components import settled

ISIGMET, GAIRMET = "ISIGMET", "GAIRMET"
ACCEPTED = "accepted"
REJECT_REASONS = ("not_object", "null_properties")
MIN_VERTICES = 3
# Shortest slot of time in which reports and advisories are brought together.
SLOT_S = 21_600.0

OUTPUT = ["response_seq", "item_index", "type", "geometry", "properties", "source",
          "ingested_at"]
REJECT_COLUMNS = ["response_seq", "item_index", "reason"]


def _parsed(responses: DataFrame) -> DataFrame:
    return with_settled_column(responses, "__d", J.document("payload", "features"))


def response_shapes(responses: DataFrame) -> DataFrame:
    """Per response: shape (invalid, array, object or other) and the number of items."""
    d = _parsed(responses)
    k, size = F.col("__d.kind"), F.size("__d.items")
    shape = (F.when(k.isNull(), "invalid").when(k == J.ARRAY, "array")
             .when(k == J.OBJECT, "object").otherwise("other"))
    items = F.when(k == J.ARRAY, size).when(k == J.OBJECT, F.coalesce(size, F.lit(0)))
    return d.select("seq", "source", "fetched_at", shape.alias("shape"),
                    items.cast("int").alias("items"))


def points_polygon(s: Column) -> Column:
    """Vertices ``[lat, lon]`` from ``"lat,lon lat,lon ..."``.

    NULL when a token is bad or there are fewer than 3 vertices.
    """
    vertices = F.transform(X.py_split(s), lambda t: F.transform(F.split(t, ",", -1), X.to_number))
    return with_value(vertices, lambda ps: F.when(
        (F.size(ps) >= MIN_VERTICES) & F.forall(ps, lambda p: (F.size(p) == 2) & F.get(p, 0).isNotNull()
                                                & F.get(p, 1).isNotNull()), ps))


def latlonpairs_polygon(s: Column) -> Column:
    """Vertices ``[lat, lon]`` from paired tokens; an odd last token is ignored unparsed."""
    def ring(tokens: Column) -> Column:
        pairs = F.floor(F.size(tokens) / 2).cast("int")
        idx = F.sequence(F.lit(0), F.greatest(pairs - 1, F.lit(0)))
        vertices = F.transform(idx, lambda i: F.array(X.to_number(F.get(tokens, 2 * i)),
                                                      X.to_number(F.get(tokens, 2 * i + 1))))
        return with_value(vertices, lambda ps: F.when(
            (pairs >= MIN_VERTICES) & F.forall(ps, lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()), ps))

    return with_value(X.py_split(s), ring)


def item_geometry(item: Column) -> Column:
    """Polygon JSON text from ``points`` (when a string), else from ``latlonpairs``.

    The text ``null`` when neither gives a ring.
    """
    pts = J.field(item, "points")
    llp = J.field(item, "latlonpairs")
    is_str_pts = J.type_name(pts) == "STRING"
    is_str_llp = J.type_name(llp) == "STRING"
    ring = (F.when(F.coalesce(is_str_pts, F.lit(False)),
                   points_polygon(J.get(item, "points", "string")))
            .when(F.coalesce(is_str_llp, F.lit(False)),
                  latlonpairs_polygon(J.get(item, "latlonpairs", "string"))))
    return with_value(ring, lambda r: F.when(r.isNotNull(), F.to_json(F.struct(
        F.lit("Polygon").alias("type"), F.array(r).alias("coordinates")))).otherwise(F.lit("null")))


def _hazard(obj: Column) -> Column:
    return F.when(J.field(obj, "hazard").isNull(), F.lit("UNKNOWN")).otherwise(
        J.get(obj, "hazard", "string"))


def classified_items(responses: DataFrame) -> DataFrame:
    """Every advisory item of every response with ``outcome`` and its normalized fields."""
    d = _parsed(responses)
    is_array = F.col("__d.kind") == J.ARRAY
    has_features = (F.col("__d.kind") == J.OBJECT) & (F.col("source") == GAIRMET)
    items = (d.filter(is_array | has_features)
             .select("seq", "fetched_at", "source", is_array.alias("__is_item"),
                     F.posexplode("__d.items").alias("item_index", "item")))
    it = F.col("item")
    is_object = F.coalesce(J.type_name(it).startswith("OBJECT"), F.lit(False))
    is_item = F.col("__is_item")
    props = J.field(it, "properties")
    outcome = (F.when(~is_object & is_item & (F.col("source") != GAIRMET), "skipped")
               .when(~is_object, "not_object")
               .when(~is_item & props.isNotNull() & F.is_variant_null(props), "null_properties")
               .otherwise(ACCEPTED))
    typ = F.when(is_item, _hazard(it)).otherwise(
        F.when(props.isNull(), F.lit("UNKNOWN")).otherwise(_hazard(props)))
    geometry = F.when(is_item, item_geometry(it)).otherwise(J.to_text(J.field(it, "geometry")))
    properties = F.when(is_item, J.to_text(it)).otherwise(J.to_text(props))
    d = with_settled_column(items, "outcome", outcome)
    return d.select(F.col("seq").alias("response_seq"),
                    F.col("item_index").cast("int").alias("item_index"),
                    "outcome", typ.alias("type"), geometry.alias("geometry"),
                    properties.alias("properties"), "source",
                    F.col("fetched_at").alias("ingested_at"))


def normalize_advisories(responses: DataFrame) -> DataFrame:
    """Advisory rows keyed by (response_seq, item_index)."""
    return classified_items(responses).filter(F.col("outcome") == ACCEPTED).select(*OUTPUT)


def advisory_rejects(responses: DataFrame) -> DataFrame:
    """G-AIRMET items that would stop ingestion, with the reason."""
    return (classified_items(responses)
            .filter(F.col("outcome").isin("not_object", "null_properties"))
            .select("response_seq", "item_index", F.col("outcome").alias("reason")))


def single_ring() -> Column:
    """An advisory's single polygon ring as ``(lon, lat)`` vertices, or NULL.

    A ring needs a ``Polygon`` geometry with exactly one ring of at least 3
    vertices, each exactly two finite numbers.  Vertices parsed from
    ``points``/``latlonpairs`` (the properties hold either key) are stored
    ``[lat, lon]`` and are swapped.
    """
    g = J.parse("geometry")
    p = J.parse("properties")
    coords = F.try_variant_get(g, "$.coordinates", "array<array<array<variant>>>")
    ring = F.get(coords, 0)
    swapped = J.has_key(p, "points") | J.has_key(p, "latlonpairs")

    def num(e):
        t = J.type_name(e)
        return F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.try_variant_get(e, "$", "double"))

    def vertex_ok(vx):
        return ((F.size(vx) == 2) & G.is_finite(num(F.get(vx, 0)))
                & G.is_finite(num(F.get(vx, 1))))

    ok = ((F.try_variant_get(g, "$.type", "string") == "Polygon") & (F.size(coords) == 1)
          & (F.size(ring) >= MIN_VERTICES) & F.forall(ring, vertex_ok))
    as_lonlat = F.transform(ring, lambda vx: F.when(
        swapped, F.struct(num(F.get(vx, 1)).alias("lon"), num(F.get(vx, 0)).alias("lat")))
        .otherwise(F.struct(num(F.get(vx, 0)).alias("lon"), num(F.get(vx, 1)).alias("lat"))))
    return F.when(F.coalesce(ok, F.lit(False)), as_lonlat).cast(G.RING_TYPE)


def advisory_rings(advisories: DataFrame) -> DataFrame:
    """Each stored advisory with its ring (see ``single_ring``)."""
    return advisories.select("seq", "source", "type", single_ring().alias("ring"))


def advisory_dedup(advisories: DataFrame) -> DataFrame:
    """One row per distinct advisory (source, type and JSON-equal geometry and properties).

    Grouped on canonical JSON text with partial aggregation.  The lowest seqs are
    found first and joined back, so the stored texts are neither sorted nor carried
    through the aggregation.  They are written in between: with its size known, this
    small table is the one to be broadcast, and not the texts, whose files are far
    smaller than what they hold.
    """
    found = settled(advisories
             .groupBy("source", "type", J.canonical("geometry").alias("__g"),
                      J.canonical("properties").alias("__p"))
             .agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("polls"),
                  F.min("ingested_at").alias("first_ingested"),
                  F.max("ingested_at").alias("last_ingested"))
             .select("seq", "polls", "first_ingested", "last_ingested"), "distinct_advisories")
    return (advisories.join(found, "seq").dropDuplicates(["seq"])
            .select(F.col("seq").alias("first_seq"), "source", "type", "geometry", "properties", "polls",
                    "first_ingested", "last_ingested"))


def with_validity(advisories: DataFrame) -> DataFrame:
    """Add ``valid_from`` and ``valid_to``, as the top level of ``properties`` states them.

    ``validTimeFrom`` or else ``validTime`` starts the window and
    ``validTimeTo`` ends it.  What isn't a JSON number counts as missing.
    """
    df = with_settled_column(advisories, "__p", J.parse("properties"))

    def number(key: str) -> Column:
        v = J.field(F.col("__p"), key)
        kind = J.type_name(v)
        return F.when(~kind.isin("VOID", "STRING", "BOOLEAN") & J.type_fits(kind, "double"),
                      J.get(F.col("__p"), key, "double"))

    return (df.withColumn("valid_from", F.coalesce(number("validTimeFrom"), number("validTime")))
            .withColumn("valid_to", number("validTimeTo")).drop("__p"))


def warned_areas(advisories: DataFrame) -> DataFrame:
    """Distinct advisories that have a ring, with the ring and the window in which they hold.

    A window without a stated start or end takes the first or last poll that returned the advisory.
    """
    return with_validity(advisory_dedup(advisories)).select(
        "first_seq", "source", "type", single_ring().alias("ring"),
        F.coalesce("valid_from", "first_ingested").alias("valid_from"),
        F.coalesce("valid_to", "last_ingested").alias("valid_to")).filter("ring IS NOT NULL")


def points_in_areas(points: DataFrame, areas: DataFrame, time: str, cell_deg: float = 1.0) -> DataFrame:
    """Pairs of a point and an area that contains it while the area holds.

    ``points`` hold longitude, latitude and ``time`` (epoch seconds); ``areas`` hold ring,
    valid_from and valid_to, both included.  Boundary points are outside.  The join is on a
    grid cell and a slot of time that fits the window's length.  ``areas`` are read twice, so
    pass a written table.
    """
    points = S.point_cells(points.filter(F.col(time).isNotNull()), "longitude", "latitude", cell_deg)
    *span, first, last = (float(v or 0) for v in points.agg(
        F.min("longitude"), F.max("longitude"), F.min("latitude"), F.max("latitude"), F.min(time), F.max(time)).first())
    # Only the part of a window in which there are points needs slots.
    start, end = F.greatest("valid_from", F.lit(first)), F.least("valid_to", F.lit(last))
    held = areas.filter(start <= end).withColumn("level", L.level_of(end - start, SLOT_S))
    levels = L.levels_in_use(held)
    rings = S.ring_cells(held, "ring", cell_deg, span).drop("ring").withColumn(
        "slot", F.explode(L.slots_between(start, end, F.col("level"), SLOT_S)))
    points = L.at_levels(points, levels).withColumn("slot", L.slot_of(F.col(time), F.col("level"), SLOT_S))
    return S.join_points_in_rings(points, rings, "longitude", "latitude",
                                  F.col(time).between(F.col("valid_from"), F.col("valid_to")), also=("level", "slot"))


def confirmed_by_reports(areas: DataFrame, reports: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Each of the ``areas`` with the number of ``reports`` in it and their distinct intensities.

    ``areas`` come from ``warned_areas``; ``reports`` hold longitude, latitude,
    turbulence_intensity and ``time`` (epoch seconds).  A report counts if its time is
    in the window, ends included, and its point strictly inside the ring.
    """
    inside = points_in_areas(reports, areas.select("first_seq", "ring", "valid_from", "valid_to"), "time", cell_deg)
    found = inside.groupBy("first_seq").agg(F.count("*").alias("n"),
                                            F.array_sort(F.collect_set("turbulence_intensity")).alias("seen"))
    return (areas.join(found, "first_seq", "left")
            .select("first_seq", "source", "type", "valid_from", "valid_to",
                    F.coalesce("n", F.lit(0)).alias("reports"),
                    F.coalesce("seen", F.array().cast("array<string>")).alias("intensities")))
