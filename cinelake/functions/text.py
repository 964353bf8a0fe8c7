"""Text column expressions shared by the operators. All run JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "unknown" in the raw catalog files.
NA_SPELLINGS = ["N/A", "n/a", "NA", "na"]
# Key values the series cleaning rejects (case-sensitive, so "na" passes).
SERIES_BAD_KEYS = ["", "N/A", "n/a", "NA"]

_OUTER_WS = r"(?U)^\s+|\s+$"
_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(col_of(c), _OUTER_WS, "")


def norm_text(c: Column | str) -> Column:
    """Outer white space removed, then Unicode lower case: the search key of a title."""
    return F.lower(strip_ws(c))


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text with no non-white-space character."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def decimal_or_null(c: Column | str) -> Column:
    """Decimal text as a double; anything else (N/A, "", NaN, Infinity, NULL) is NULL."""
    c = col_of(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become NULL; finite doubles pass."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def shortest_decimal(c: Column | str) -> Column:
    """A double as the shortest plain text that reads back to it (8.1, 7.0, 10000000.0); NULL or non-finite as ""."""
    text = F.coalesce(finite_or_null(col_of(c)).cast("string"), F.lit(""))
    # Very large and very small numbers come as 1.25E-4; there the point moves by the exponent.
    parts = F.split(text, "E")
    digits = F.regexp_replace(F.regexp_replace(parts[0], r"\.0$", ""), r"[-.]", "")
    point = F.get(parts, 1).cast("int") + 1
    zeros = F.repeat(F.lit("0"), F.greatest(-point, point - F.length(digits), F.lit(0)))
    plain = (F.when(point <= 0, F.concat(F.lit("0."), zeros, digits))
             .when(point >= F.length(digits), F.concat(digits, zeros, F.lit(".0")))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))))
    return F.when(F.contains(text, F.lit("E")), F.concat(F.regexp_extract(text, "^-", 0), plain)).otherwise(text)


def percent_decode(c: Column | str) -> Column:
    """Decode %XX sequences as UTF-8 while keeping ``+`` and stray ``%`` literal."""
    c = col_of(c)
    escaped = F.regexp_replace(
        F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B"
    )
    return F.coalesce(F.try_url_decode(escaped), c)


def split_list(c: Column | str) -> Column:
    """A comma list as an array of trimmed parts, dropping "" and N/A; case kept."""
    parts = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), ","), lambda p: strip_ws(p))
    return F.filter(parts, lambda p: (p != "") & (p != "N/A"))
