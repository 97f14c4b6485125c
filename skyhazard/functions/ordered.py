"""Skew-safe ordered scans within groups: previous value, next value, running max.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key that holds a third of the table becomes a third of the
job on one core.  These helpers split each key's rows into ranges of the
ordering column (buckets), run the window inside each (key, bucket), and then
fix up the rows at bucket edges from a small per-bucket summary that is
itself windowed per key.  Results are exact; only the bucket count bounds
the per-key summary, never the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# At least this many ranges per key, and about this many rows per range overall.
MIN_BUCKETS = 256
ROWS_PER_BUCKET = 1_000_000

_B = "__bucket"


def bucket_width(df: DataFrame, col: str, min_buckets: int = MIN_BUCKETS,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> float:
    """Width of the ordering ranges used to split keys.

    The range of ``col`` is cut into ``max(min_buckets, rows / rows_per_bucket)``
    ranges, so that even a key holding a large share of all rows contributes
    at most about ``rows_per_bucket`` rows to one (key, range) task as the data
    grows.  The middle 98 percent of the rows bound the width, so a few stray
    values do not stretch it.  Runs one aggregate over ``df``; pass a table with
    only the ordering column for a cheap scan.
    """
    ends, lo, hi, n = df.agg(F.percentile_approx(col, [0.01, 0.99], 1000), F.min(col), F.max(col),
                             F.count(F.lit(1))).first()
    if lo is None or hi <= lo:
        return 1.0
    span = hi - lo
    if ends[1] > ends[0]:
        span, hi = min(span, (ends[1] - ends[0]) / 0.98), ends[1]
    buckets = max(min_buckets, -(-n // rows_per_bucket))
    return float(span) / buckets + 1e-9 * abs(float(hi))


def _with_bucket(df: DataFrame, order: Sequence[str], width: float) -> DataFrame:
    return df.withColumn(_B, F.floor(F.col(order[0]) / F.lit(float(width))).cast("long"))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str,
                   out: str, width: float, default=None) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``.

    The first row of each key gets ``default``; a null previous value stays null.
    ``order`` must be unique within a key and its first column numeric.
    """
    value = F.col(value) if isinstance(value, str) else value
    d = _with_bucket(df, order, width).withColumn("__o_v", value)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = (d.withColumn(out, F.lag("__o_v").over(w))
          .withColumn("__o_first", F.row_number().over(w) == 1))
    tails = (d.groupBy(*keys, _B)
              .agg(F.max_by("__o_v", F.struct(*order)).alias("__o_tail")))
    wb = Window.partitionBy(*keys).orderBy(_B)
    tails = (tails.withColumn("__o_prev", F.lag("__o_tail").over(wb))
                  .withColumn("__o_has_prev", F.lag(_B).over(wb).isNotNull())
                  .select(*keys, _B, "__o_prev", "__o_has_prev"))
    d = d.join(tails, [*keys, _B], "left")
    fallback = F.when(F.col("__o_has_prev"), F.col("__o_prev")).otherwise(F.lit(default))
    return (d.withColumn(out, F.when(F.col("__o_first"), fallback).otherwise(F.col(out)))
             .drop(_B, "__o_v", "__o_first", "__o_prev", "__o_has_prev"))


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str,
               out: str, width: float) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order`` (null for the last)."""
    value = F.col(value) if isinstance(value, str) else value
    d = _with_bucket(df, order, width).withColumn("__o_v", value)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).desc() for c in order])
    wa = Window.partitionBy(*keys, _B).orderBy(*order)
    d = (d.withColumn(out, F.lead("__o_v").over(wa))
          .withColumn("__o_last", F.row_number().over(w) == 1))
    heads = (d.groupBy(*keys, _B)
              .agg(F.min_by("__o_v", F.struct(*order)).alias("__o_head")))
    wb = Window.partitionBy(*keys).orderBy(_B)
    heads = (heads.withColumn("__o_next", F.lead("__o_head").over(wb))
                  .select(*keys, _B, "__o_next"))
    d = d.join(heads, [*keys, _B], "left")
    return (d.withColumn(out, F.when(F.col("__o_last"), F.col("__o_next")).otherwise(F.col(out)))
             .drop(_B, "__o_v", "__o_last", "__o_next"))


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str,
               out: str, width: float) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over earlier rows of the same key."""
    value = F.col(value) if isinstance(value, str) else value
    d = _with_bucket(df, order, width).withColumn("__o_v", value)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__o_in", F.max("__o_v").over(w))
    sums = d.groupBy(*keys, _B).agg(F.max("__o_v").alias("__o_bmax"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("__o_before", F.max("__o_bmax").over(wb)).select(*keys, _B, "__o_before")
    d = d.join(sums, [*keys, _B], "left")
    return (d.withColumn(out, F.greatest("__o_in", "__o_before"))
             .drop(_B, "__o_v", "__o_in", "__o_before"))
