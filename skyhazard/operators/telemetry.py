"""Telemetry messages: decode, reject and project into aircraft states.

A telemetry message is JSON text carrying one flight row.  Every message
gets exactly one outcome:

* ``dropped``: SQL NULL, empty or invalid text, or JSON ``null``;
* ``not_object``: valid JSON that is not an object;
* ``no_icao24``: an object whose ``icao24`` is absent or null;
* ``bad_type``: a present, non-null field of the wrong JSON kind (string for
  text, integer for BIGINT, any number for DOUBLE, boolean for ``on_ground``);
* ``accepted``.

Accepted messages keep every field as given.  ``ingestion_timestamp`` is 0
when the key is absent and null when it is explicitly null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import json as J
from skyhazard.functions.columns import with_settled_column
from skyhazard.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS

DROPPED, ACCEPTED = "dropped", "accepted"
REJECT_REASONS = ("not_object", "no_icao24", "bad_type")

# The constant tag the aircraft tracker stamps on every state row.
DEFAULT_TAG = "spark"


def classify_telemetry(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``outcome`` and the 14 typed flight columns to each message.

    The message is parsed once; typed columns are only meaningful for
    accepted messages.
    """
    vv = F.col("__v")
    d = messages.withColumn("__v", J.parse(value_col))
    d = d.select("*", J.top_kind(value_col, vv).alias("__k"),
                 *[J.type_name(J.field(vv, n)).alias("__t_" + n) for n, _ in FLIGHT_FIELDS])
    kinds_ok = reduce(lambda a, b: a & b,
                      [J.type_fits(F.col("__t_" + n), t) for n, t in FLIGHT_FIELDS])
    icao = F.col("__t_icao24")
    outcome = (F.when(vv.isNull() | (F.col("__k") == J.NULL), DROPPED)
               .when(F.col("__k") != J.OBJECT, "not_object")
               .when(icao.isNull() | (icao == "VOID"), "no_icao24")
               .when(~kinds_ok, "bad_type")
               .otherwise(ACCEPTED))
    cols = []
    for name, sql_type in FLIGHT_FIELDS:
        c = J.get(vv, name, sql_type)
        if name == "ingestion_timestamp":
            c = F.when(J.field(vv, name).isNull(), F.lit(0.0)).otherwise(c)
        cols.append(c.alias(name))
    drop = ["__v", "__k", *["__t_" + n for n, _ in FLIGHT_FIELDS]]
    d = with_settled_column(d, "outcome", outcome)
    return d.select("*", *cols).drop(*drop)


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """Accepted telemetry as flight rows: ``seq`` and the 14 flight columns."""
    return (classify_telemetry(messages).filter(F.col("outcome") == ACCEPTED)
            .select("seq", *FLIGHT_COLUMNS))


def telemetry_rejects(messages: DataFrame) -> DataFrame:
    """Messages that decode as JSON but cannot become aircraft states, with the reason."""
    return (classify_telemetry(messages).filter(F.col("outcome").isin(*REJECT_REASONS))
            .select("seq", "value", F.col("outcome").alias("reason")))


def state_columns(tag: str = DEFAULT_TAG) -> list:
    """The aircraft-state record as expressions over decoded flight columns.

    ``last_contact`` is the ingestion time, not the message's own
    ``last_contact``; ``processed_by`` is a constant tag.
    """
    return ["seq", "icao24", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
            F.col("baro_altitude").alias("alt"), "velocity",
            F.col("ingestion_timestamp").alias("last_contact"), F.lit(tag).alias("processed_by")]


def aircraft_states(flights: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Project decoded flight rows into the aircraft-state record, one row per row."""
    return flights.select(*state_columns(tag))
