"""Column expressions: text normalisation, percent-decoding, JSON field access."""

from cinelake.functions.json import field_is_string, field_text, parse_object
from cinelake.functions.text import (
    decimal_or_null,
    empty_to_null,
    finite_or_null,
    is_blank,
    norm_text,
    percent_decode,
    shortest_decimal,
    split_list,
    strip_ws,
)

__all__ = [
    "decimal_or_null",
    "empty_to_null",
    "field_is_string",
    "field_text",
    "finite_or_null",
    "is_blank",
    "norm_text",
    "parse_object",
    "percent_decode",
    "shortest_decimal",
    "split_list",
    "strip_ws",
]
