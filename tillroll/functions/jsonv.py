"""Helpers for JSON held as ``VARIANT``.

Landed JSON is parsed once with ``try_parse_json`` (strict: NaN, repeated keys and
cut text give null) and then probed field by field. ``schema_of_variant`` on a
scalar tells apart ``2``, ``2.0``, ``"2"``, ``true``, JSON null and an absent key,
which a typed ``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def field(v: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when the key is absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    """True for JSON numbers (booleans are not numbers)."""
    t = json_type(v)
    return t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def is_integer(v: Column) -> Column:
    """True for JSON integers written without a fraction (``2`` yes, ``2.0`` no)."""
    return json_type(v).isin(*INTEGER_TYPES)


def is_string(v: Column) -> Column:
    return json_type(v) == "STRING"


def as_string(v: Column, path: str) -> Column:
    """The text at ``path`` when it is a JSON string, else null."""
    f = field(v, path)
    return F.when(is_string(f), F.try_variant_get(f, "$", "string"))


def as_bool(v: Column, path: str) -> Column:
    """The boolean at ``path`` when it is a JSON boolean, else null."""
    f = field(v, path)
    return F.when(json_type(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def as_text(v: Column, path: str) -> Column:
    """Any scalar at ``path`` as text (numbers keep their written form); null for JSON null."""
    f = field(v, path)
    return F.when(~F.is_variant_null(f), F.try_variant_get(f, "$", "string"))


def is_object_text(text: Column) -> Column:
    """The text starts with ``{``: once it parses, it is a JSON object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def is_array_text(text: Column) -> Column:
    return text.rlike(r"^[ \t\r\n]*\[")
