"""Turbulence report messages: decode, reject, freshness and de-duplication.

Outcomes of a report message:

* ``dropped``: SQL NULL, empty or invalid text, JSON ``null``, or ``{}``;
* ``not_object``: valid JSON that is not an object;
* ``no_position``: ``latitude`` or ``longitude`` absent or null;
* ``bad_type``: a present, non-null field of the wrong JSON kind (string for
  the text fields, any number for the numeric ones);
* ``accepted``.

Accepted reports keep their nine fields as given, with no defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import json as J
from skyhazard.functions.columns import with_settled_column
from skyhazard.schemas import REPORT_COLUMNS, REPORT_FIELDS

DROPPED, ACCEPTED = "dropped", "accepted"
REJECT_REASONS = ("not_object", "no_position", "bad_type")

# Observation times are UTC text such as 2026-06-03T14:22:00Z.
OBSERVED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
OBSERVED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


# The fields the zone geometry needs; the only ones checked when ``position_only``.
POSITION_FIELDS = ("latitude", "longitude")


def classify_reports(messages: DataFrame, value_col: str = "value",
                     position_only: bool = False) -> DataFrame:
    """Add ``outcome`` and the nine typed report columns to each message.

    With ``position_only`` (the enrichment's rule) only latitude and
    longitude must be numbers; other fields are taken as given, a number in
    a text field becoming its text.
    """
    d = messages.withColumn("__v", J.parse(value_col))
    vv = F.col("__v")
    d = d.select("*", J.top_kind(value_col, vv).alias("__k"),
                 *[J.type_name(J.field(vv, n)).alias("__t_" + n) for n, _ in REPORT_FIELDS])
    checked = [(n, t) for n, t in REPORT_FIELDS if not position_only or n in POSITION_FIELDS]
    kinds_ok = reduce(lambda a, b: a & b, [J.type_fits(F.col("__t_" + n), t) for n, t in checked])

    def missing(key):
        t = F.col("__t_" + key)
        return t.isNull() | (t == "VOID")

    outcome = (F.when(vv.isNull() | (F.col("__k") == J.NULL) | J.is_empty_object(value_col),
                      DROPPED)
               .when(F.col("__k") != J.OBJECT, "not_object")
               .when(missing("latitude") | missing("longitude"), "no_position")
               .when(~kinds_ok, "bad_type")
               .otherwise(ACCEPTED))
    cols = [J.get(vv, n, t).alias(n) for n, t in REPORT_FIELDS]
    drop = ["__v", "__k", *["__t_" + n for n, _ in REPORT_FIELDS]]
    d = with_settled_column(d, "outcome", outcome)
    return d.select("*", *cols).drop(*drop)


def decode_reports(messages: DataFrame, position_only: bool = False) -> DataFrame:
    """Accepted reports as typed rows: ``seq`` and the nine report columns."""
    return (classify_reports(messages, position_only=position_only)
            .filter(F.col("outcome") == ACCEPTED).select("seq", *REPORT_COLUMNS))


def report_rejects(messages: DataFrame) -> DataFrame:
    """Report messages that decode but cannot become zones, with the reason."""
    return (classify_reports(messages).filter(F.col("outcome").isin(*REJECT_REASONS))
            .select("seq", "value", F.col("outcome").alias("reason")))


def observed_epoch(time_observed) -> F.Column:
    """Epoch seconds of an observation time text; NULL when it does not parse.

    The trailing ``Z`` is read as the UTC offset, so the session time zone
    plays no part.
    """
    return F.when(F.regexp_like(time_observed, F.lit(OBSERVED_SHAPE)),
                  F.unix_seconds(F.try_to_timestamp(time_observed, F.lit(OBSERVED_FORMAT))))


def fresh_reports(reports: DataFrame, hours: float = 1.0) -> DataFrame:
    """Reports observed within ``hours`` before they were sent, both ends inclusive.

    Adds ``age_s``, the send time minus the observation time in seconds.
    Reports whose times are null or do not parse are left out.
    """
    obs = observed_epoch(F.col("time_observed")).cast("double")
    age = F.col("ingestion_timestamp") - obs
    return (reports.withColumn("age_s", age)
            .filter(F.col("age_s").isNotNull()
                    & (F.col("age_s") >= 0) & (F.col("age_s") <= F.lit(hours * 3600.0))))


def report_dedup(reports: DataFrame) -> DataFrame:
    """One row per distinct report content (send time ignored), with send counts.

    Grouping is null-safe and runs with partial aggregation, so a report
    re-sent many times does not load one task.
    """
    content = [c for c in REPORT_COLUMNS if c != "ingestion_timestamp"]
    return (reports.groupBy(*content)
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("sends"),
                 F.min("ingestion_timestamp").alias("first_sent"),
                 F.max("ingestion_timestamp").alias("last_sent"))
            .select("first_seq", *content, "last_seq", "sends", "first_sent", "last_sent"))


def observations(distinct_reports: DataFrame) -> DataFrame:
    """One row per turbulence observation, however often and in which wording of its other fields it was sent.

    ``distinct_reports`` come from ``report_dedup``.  Those without a position (0 counts as
    missing) or a valid ``time_observed`` are left out.  ``time`` is the observation time in
    epoch seconds and ``delay_s`` how long the first report took to be sent.
    """
    timed = (distinct_reports.withColumn("time", observed_epoch(F.col("time_observed")))
             .filter((F.col("latitude") != 0) & (F.col("longitude") != 0) & F.col("time").isNotNull()))
    return (timed.groupBy("raw_text", "time_observed", "latitude", "longitude", "time")
            .agg(F.min(F.struct("first_seq", "turbulence_intensity")).alias("first"), F.min("first_sent").alias("sent"))
            .select("first.first_seq", "time_observed", "latitude", "longitude", "first.turbulence_intensity", "time",
                    (F.col("sent") - F.col("time")).alias("delay_s")))
