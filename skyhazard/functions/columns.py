"""Column helpers that shape how Catalyst plans expensive per-row expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_settled_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated once per row.

    A filter on a plain projected column is pushed below the projection with
    the column's expression substituted, so a filter on a JSON outcome would
    re-parse the message once per reference.  A column produced by a
    one-element ``explode`` is a new attribute that filters cannot be pushed
    beneath, so the expression runs once and later filters read its value.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once however often ``body`` reads it.

    An expression that a lambda function refers to would otherwise be evaluated again
    for every element.
    """
    return F.get(F.transform(F.array(value), body), 0)
