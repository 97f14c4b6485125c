"""JSON helpers over Spark's VARIANT type.

Messages and landed responses arrive as JSON text.  They are parsed once with
``parse`` (invalid text gives SQL NULL) and fields are read with
``try_variant_get``.  An absent key gives SQL NULL while an explicit JSON
``null`` gives a variant null, so the two stay distinguishable, which the
"default only when the key is absent" rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts from this size on may not fit into a VARIANT.
MOST_BYTES = 128 << 20

# Kinds reported by top_kind().
STRING, INTEGER, NUMBER, BOOLEAN, NULL, OBJECT, ARRAY = (
    "string", "integer", "number", "boolean", "null", "object", "array")

# Spark type names that schema_of_variant gives for JSON integers written
# without a fraction or exponent.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL for NULL, empty or invalid text.

    Spark's parser stops after the first value and ignores what follows, so the
    text is parsed as the first item of an array that a mark closes: anything
    after the value makes the array invalid or moves the mark.  A document too
    large for a VARIANT stops the job instead of counting as invalid.
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(t)
    both = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(both, "$[1]", "bigint") == mark
    return (F.when(whole, F.try_variant_get(both, "$[0]", "variant"))
            .when(both.isNull() & (F.octet_length(t) >= MOST_BYTES),
                  F.raise_error(F.lit("a JSON document is too large to parse")).cast("variant")))


# Readers of whole documents refuse what the JSON grammar doesn't know, as ``parse`` does.
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def document(text: Column | str, member: str) -> Column:
    """A landed document of any size as ``struct(kind, items)``.

    ``items`` holds the elements of a top-level array, or of the array ``member`` of a
    top-level object (NULL if it has none).  Each element is a VARIANT of its own, so
    only an element and not the document must fit into one.  ``kind`` is as in
    ``top_kind``, NULL for NULL, empty or invalid text.  As in ``parse``, a mark behind
    the text shows that nothing follows the value.
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(t)
    array = F.from_json(F.concat(F.lit("["), t, F.lit(",["), mark.cast("string"), F.lit("]]")),
                        "array<array<variant>>", _STRICT)
    object_ = F.from_json(F.concat(F.lit("["), t, F.lit(',{"__mark":'), mark.cast("string"), F.lit("}]")),
                          f"array<struct<`{member}`:array<variant>,__mark:bigint>>", _STRICT)

    def opened(kind: str, items: Column | None = None) -> Column:
        items = F.lit(None) if items is None else items
        return F.struct(F.lit(kind).alias("kind"), items.cast("array<variant>").alias("items"))

    # One-element transforms read each parsed document once.
    from_array = F.transform(F.array(array), lambda d: F.when(
        (F.size(d) == 2) & (F.try_variant_get(F.get(F.get(d, 1), 0), "$", "bigint") == mark), opened(ARRAY, F.get(d, 0))))
    from_object = F.transform(F.array(object_), lambda d: F.when(
        (F.size(d) == 2) & (F.get(d, 1)["__mark"] == mark), opened(OBJECT, F.get(d, 0)[member])))
    first = F.regexp_extract(t, r"^[ \t\n\r]*(.)", 1)
    other = top_kind(t, parse(t))
    return (F.when(first == "[", F.get(from_array, 0)).when(first == "{", F.get(from_object, 0))
            .otherwise(F.when(other.isNotNull(), F.struct(other.alias("kind"), F.lit(None).cast("array<variant>").alias("items")))))


def path(key: str) -> str:
    """JSON path of a top-level key, quoted so keys such as ``turb-int`` work."""
    return '$["' + key.replace('"', '\\"') + '"]'


def field(v: Column, key: str) -> Column:
    """The raw variant under ``key``: SQL NULL if absent, variant null if null."""
    return F.try_variant_get(v, path(key), "variant")


def get(v: Column, key: str, sql_type: str) -> Column:
    """The value under ``key`` cast to ``sql_type``; NULL if absent, null or not castable."""
    return F.try_variant_get(v, path(key), sql_type)


def has_key(v: Column, key: str) -> Column:
    """True when ``v`` is an object holding ``key``, whatever its value."""
    return F.coalesce(field(v, key).isNotNull(), F.lit(False))


def top_kind(text: Column | str, v: Column) -> Column:
    """Kind of a whole JSON document from its first non-blank character.

    Cheaper than ``schema_of_variant`` for large documents; only meaningful
    where ``v`` (the parsed text) is not NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    c = F.regexp_extract(t, r"^[ \t\n\r]*(.)", 1)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(c == "{", OBJECT).when(c == "[", ARRAY).when(c == '"', STRING)
            .when(c.isin("t", "f"), BOOLEAN).when(c == "n", NULL)
            .otherwise(NUMBER))


def is_empty_object(text: Column | str) -> Column:
    """True for the text of an object without keys, such as ``{}`` or ``{ }``."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_like(t, F.lit(r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$"))


# Variant type names of the JSON values that fit each column type.
_FITS = {"string": ("STRING",), "bigint": _INTEGER_TYPES,
         "double": _INTEGER_TYPES + ("DOUBLE", "FLOAT"), "boolean": ("BOOLEAN",)}


def type_name(v: Column) -> Column:
    """Spark's type name of a variant value (``BIGINT``, ``STRING``, ``VOID`` ...).

    NULL when the value is absent.
    """
    return F.schema_of_variant(v)


def type_fits(name: Column, sql_type: str) -> Column:
    """Whether a value with variant type ``name`` fits a column of ``sql_type``.

    Absent values and JSON nulls fit every type; strings fit text, integers
    fit BIGINT, any number fits DOUBLE and booleans fit BOOLEAN.
    """
    ok = name.isNull() | name.isin("VOID", *_FITS[sql_type])
    if sql_type == "double":
        ok = ok | name.startswith("DECIMAL")
    return ok


def array_items(v: Column, json_path: str = "$") -> Column:
    """The elements of the array at ``json_path`` as variants; NULL if it is not an array."""
    return F.try_variant_get(v, json_path, "array<variant>")


def to_text(v: Column) -> Column:
    """Variant as JSON text, with JSON null written as ``null`` (never SQL NULL)."""
    return F.coalesce(F.to_json(v), F.lit("null"))


# The tokens of JSON text: a string, a number, or what stands between them.
_TOKENS = r'''("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++)'''


def _plain_number(token: Column) -> Column:
    """One spelling for each number: whole ones without fraction or exponent, others as a DOUBLE prints."""
    value = token.try_cast("double")
    whole = F.regexp_like(token, F.lit("^-?[0-9]+$"))
    short = (value == F.floor(value)) & (F.abs(value) < F.lit(1e18))
    return (F.when(token == "-0", "0").when(whole, token)
            .when(short, F.floor(value).cast("string")).otherwise(value.cast("string")))


def canonical(text: Column | str) -> Column:
    """Canonical JSON text for comparing documents by value.

    Keys are sorted, spacing is dropped and equal numbers are spelled alike
    (``100``, ``100.0`` and ``1e2``); text that is not JSON is kept as given, so
    it still compares exactly.
    """
    t = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.to_json(parse(t)), F.lit(_TOKENS), 1)
    plain = F.transform(tokens, lambda k: F.when(F.regexp_like(k, F.lit("^-?[0-9]")), _plain_number(k)).otherwise(k))
    return F.coalesce(F.array_join(plain, ""), t)
