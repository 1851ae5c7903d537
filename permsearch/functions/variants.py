"""JSON handling on Spark's VARIANT type, with the tool's decoding rules.

``try_parse_json`` is strict (duplicate keys, NaN and Infinity give null),
which is the validation the stored responses need.  JSON values are tested for
Python truthiness before they are cast, because ``0`` casts to the non-empty
string '0'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FALSY_JSON = ("null", "false", '""', "[]", "{}")


def strict_json(text: Column) -> Column:
    """``text`` as VARIANT if it is one JSON value and nothing else, else null.

    The parser ignores what follows a value.  As the first of two entries of an
    array whose second entry is the text's own digest, nothing can follow it.
    """
    mark = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    # In an array, so that the text is parsed once for both uses.
    return F.get(F.transform(F.array(pair), lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == mark,
                                                             F.try_variant_get(p, "$[0]", "variant"))), F.lit(0))


def vget(v: Column, path: str) -> Column:
    """Sub-value at a JSONPath, as VARIANT (SQL null when absent)."""
    return F.try_variant_get(v, path, "variant")


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(vtype(v), F.lit("OBJECT")), F.lit(False))


def is_json_null(v: Column) -> Column:
    """True when ``v`` is absent or JSON null."""
    return v.isNull() | (F.to_json(v) == F.lit("null"))


def truthy(v: Column) -> Column:
    """Python truthiness of a decoded JSON value; absent counts as falsy."""
    j = F.to_json(v)
    zero = j.rlike(r"^-?[0-9]") & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
    return F.coalesce(~(j.isin(*_FALSY_JSON) | zero), F.lit(False))


def as_text(v: Column, source: Column | None = None) -> Column:
    """A string value as itself, any other value as compact JSON; null stays null.

    VARIANT sorts keys and shortens numbers.  ``source``, the JSON text that
    ``v`` was parsed from, keeps both as they were; it is looked at only for
    values that aren't strings.
    """
    j = F.to_json(v)
    return (F.when(v.isNull() | (j == F.lit("null")), F.lit(None).cast("string"))
            .when(F.startswith(j, F.lit('"')), F.try_variant_get(v, "$", "string"))
            .otherwise(j if source is None else source))


def truthy_text(v: Column, source: Column | None = None) -> Column:
    """``as_text`` for truthy values, null for falsy or absent ones."""
    return F.when(truthy(v), as_text(v, source))


def first_object(v: Column, array_path: str) -> Column:
    """Element 0 of the array at ``array_path`` when it is an object, else null."""
    first = vget(v, array_path + "[0]")
    return F.when(is_object(first), first)


def json_kind(text: Column) -> Column:
    """First significant character of a JSON text: '{' object, '[' array, ..."""
    return F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
