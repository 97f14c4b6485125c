"""Text helpers that follow Python's string rules where the feeds rely on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.split() treat as whitespace: ASCII
# tab to carriage return, the file/group/record/unit separators, space, and
# the Unicode space separators, line and paragraph separators.
PY_WHITESPACE = ("\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680"
                 "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000")

_WS = "[" + PY_WHITESPACE + "]"
# Testing a character against all of these is slow, so runs of visible ASCII are taken first.
_TOKEN = "((?:[!-~]++|[^" + PY_WHITESPACE + "]++)++)"

# A plain decimal number, as accepted by float(): optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def py_strip(s: Column) -> Column:
    """``s.strip()`` with Python's whitespace set."""
    return F.regexp_replace(s, "^" + _WS + "+|" + _WS + "+$", "")


def py_split(s: Column) -> Column:
    """``s.split()``: the non-blank tokens of ``s`` in order."""
    return F.regexp_extract_all(s, F.lit(_TOKEN), 1)


def to_number(token: Column) -> Column:
    """A decimal token as DOUBLE; NULL when the token is not a plain number."""
    return F.when(F.regexp_like(token, F.lit(DECIMAL_NUMBER)), token.try_cast("double"))
