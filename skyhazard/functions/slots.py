"""Slots of fitting size for ranges of any length, to join ranges by equality.

A range is given the smallest slot size (``base`` times a power of two, the
``level``) that it covers with a few slots, so even an absurdly long range makes
few rows.  The other side of a join looks its values up once per level in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_of(length: Column, base: float) -> Column:
    """The lowest level, from 0, whose slots are at least ``length`` long."""
    return F.greatest(F.ceil(F.log2(length / F.lit(float(base)))), F.lit(0)).cast("int")


def slot_of(value: Column, level: Column, base: float) -> Column:
    """The slot of ``value`` at ``level``."""
    return F.floor(value / (F.lit(float(base)) * F.pow(F.lit(2.0), level))).cast("long")


def slots_between(low: Column, high: Column, level: Column, base: float) -> Column:
    """All slots that the closed range from ``low`` to ``high`` touches."""
    return F.sequence(slot_of(low, level, base), slot_of(high, level, base))


def levels_in_use(ranges: DataFrame, column: str = "level") -> list[int]:
    """The distinct levels of ``ranges``, of which there are at most about a thousand."""
    return [r[0] for r in ranges.select(column).distinct().collect()]


def at_levels(values: DataFrame, levels: list[int], column: str = "level") -> DataFrame:
    """Each row once for every level."""
    return values.withColumn(column, F.explode(F.array(*map(F.lit, levels)) if levels else F.expr("array(cast(null as int))")))
