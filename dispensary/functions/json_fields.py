"""Typed access to fields of JSON request bodies parsed into VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_object(body: Column) -> Column:
    """VARIANT of a body that is a JSON object; NULL for anything else.

    A body parses when it is valid JSON; it is an object when its first
    non-blank character is ``{``.
    """
    v = F.try_parse_json(body)
    return F.when(body.rlike(r"^[ \t\n\r]*\{"), v)


def json_string(v: Column, path: str) -> Column:
    """Field that is a JSON string, unchanged; NULL when absent or of another type."""
    item = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.variant_get(v, path, "string"))


def json_absent(v: Column, path: str) -> Column:
    """Whether a field is missing or a JSON null."""
    item = F.variant_get(v, path, "variant")
    return item.isNull() | (F.schema_of_variant(item) == "VOID")


def json_text(v: Column, path: str) -> Column:
    """Field that is a JSON string or number, as text; NULL otherwise.

    A number written with an exponent is spelled out: ``1e7`` is ``10000000``.
    """
    item = F.variant_get(v, path, "variant")
    kind = F.schema_of_variant(item)
    scalar = (kind == "STRING") | kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    text = F.try_variant_get(v, path, "string")
    spelled = F.regexp_replace(F.format_string("%.10f", F.try_variant_get(v, path, "double")), r"\.?0+$", "")
    return F.when(scalar, F.when(kind.isin("DOUBLE", "FLOAT"), spelled).otherwise(text))


def json_is_number(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def json_array(v: Column, path: str) -> Column:
    """Field that is a JSON array, as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(v, path, "array<variant>")
