"""Aircraft tracking: latest state per aircraft, previous contact, late positions.

The tracker remembers, per ``icao24`` (case matters), the state from the
last-arrived message (highest seq), replaced whole, nulls included, even when
it is older by ``last_contact`` than what came before.  Latest-per-key is an
aggregate (``max_by``) and so runs with partial aggregation; the
ordered scans (previous contact, running newest contact) use the skew-safe
bucketed helpers because one aircraft can hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.functions import ordered as O
from skyhazard.schemas import FLIGHT_COLUMNS

STATE_COLUMNS = ["lat", "lon", "alt", "velocity", "last_contact"]


def latest_aircraft_state(states: DataFrame) -> DataFrame:
    """One row per icao24 from its highest-seq state, with the number of messages.

    One ``max_by`` per number keeps this a hash aggregate; over a struct it would sort all rows.
    """
    return states.groupBy("icao24").agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in STATE_COLUMNS],
        F.count(F.lit(1)).alias("messages"))


def current_positions(flights: DataFrame) -> DataFrame:
    """The highest-seq flights row of every non-null icao24, all columns taken whole.

    The highest seqs are found from two columns and joined back; of rows stored
    twice under one seq, one stays.
    """
    last = (flights.filter(F.col("icao24").isNotNull()).groupBy("icao24")
            .agg(F.max("seq").alias("seq")))
    return (flights.join(last, ["icao24", "seq"]).dropDuplicates(["icao24", "seq"])
            .select("seq", *FLIGHT_COLUMNS))


def previous_contact(states: DataFrame, width: float) -> DataFrame:
    """Each state with the same aircraft's previous ``last_contact`` in seq order (0 if none)."""
    return O.previous_value(states, ["icao24"], ["seq"], "last_contact", "previous_contact",
                            width, default=0.0)


def out_of_order_positions(flights: DataFrame, width: float) -> DataFrame:
    """Messages whose own ``last_contact`` is below the newest earlier one of the same aircraft.

    Null contacts are ignored on both sides.  ``lag_s`` is how far behind.
    """
    d = O.max_before(flights.select("seq", "icao24", "last_contact"), ["icao24"], ["seq"],
                     "last_contact", "newest_before", width)
    return (d.filter(F.col("last_contact") < F.col("newest_before"))
            .select("seq", "icao24", "last_contact", "newest_before",
                    (F.col("newest_before") - F.col("last_contact")).alias("lag_s")))
