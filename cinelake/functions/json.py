"""JSON column expressions over Spark's variant type.

Records are parsed once with ``try_parse_json`` (NULL for bad text) and fields
are read with ``try_variant_get``, so numbers and nested objects keep their
JSON type until a field is asked for as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.text import col_of

_OBJECT_START = r"^\s*\{"


def parse_object(text: Column | str) -> Column:
    """The text parsed as a variant when it is a JSON object; NULL for bad JSON,
    ``null``, arrays, scalars and empty text."""
    text = col_of(text)
    # The parser ignores what follows a value; inside a list and an object nothing may follow.
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull())
    return F.when(text.rlike(_OBJECT_START) & alone, F.try_parse_json(text))


def field_text(v: Column, name: str) -> Column:
    """A top-level field as text; NULL when absent or JSON null."""
    return F.try_variant_get(v, f"$.{name}", "string")


def field_type(v: Column, name: str) -> Column:
    """JSON type name of a top-level field (STRING, BIGINT, OBJECT<...>, VOID), NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def field_is_string(v: Column, name: str) -> Column:
    return F.coalesce(field_type(v, name) == "STRING", F.lit(False))


def field_is_truthy(v: Column, name: str) -> Column:
    """False when a field is absent, JSON null, false, 0 or "" (JavaScript truthiness)."""
    kind = field_type(v, name)
    as_text = field_text(v, name)
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    falsy = (
        kind.isNull()
        | (kind == "VOID")
        | ((kind == "BOOLEAN") & (as_text == "false"))
        | (numeric & (as_text.try_cast("double") == 0))
        | ((kind == "STRING") & (as_text == ""))
    )
    return ~F.coalesce(falsy, F.lit(False))
