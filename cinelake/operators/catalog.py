"""Catalog cleaning: raw title files to a table keyed by title id.

Movies and series share one implementation; the differences (which key test,
which numeric columns, which text columns get "" for NULL) are settings in
:data:`SPECS`. Every step is a column expression or one aggregation, so the
whole cleaning is a single scan plus one shuffle on ``imdbID``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import (
    NA_SPELLINGS,
    SERIES_BAD_KEYS,
    decimal_or_null,
    shortest_decimal,
)
from cinelake.sources.tables import FILE_ORDER

# Field order of the fixed movie record (23 fields).
MOVIE_FIELDS = [
    "Title", "imdbID", "Year", "Rated", "Released", "Runtime", "Genre", "Director",
    "Writer", "Actors", "Plot", "Language", "Country", "Awards", "Poster", "Metascore",
    "imdbRating", "imdbVotes", "Type", "DVD", "BoxOffice", "Production", "Website",
]
# Field order of the fixed series record (14 fields).
SERIES_FIELDS = [
    "Title", "imdbID", "Year", "Actors", "Country", "Director", "Genre", "imdbRating",
    "imdbVotes", "ITEM_ID", "Language", "Plot", "Poster", "TotalSeasons",
]
# Series text columns whose NULL becomes "".
SERIES_FILLED = [
    "Title", "Year", "Genre", "Director", "Actors", "Plot", "Language", "Country",
    "imdbVotes", "Poster",
]


@dataclass(frozen=True)
class CatalogSpec:
    content_type: str
    fields: list[str]           # output column order (ITEM_ID appended when absent)
    numeric: list[str]          # columns cast to double
    filled: list[str] | None    # text columns with NULL -> ""; None means every text column
    strict_keys: bool           # series: both ids non-NULL and not a sentinel
    drop: list[str]             # raw columns dropped


SPECS = {
    "movie": CatalogSpec("movie", MOVIE_FIELDS + ["ITEM_ID"], ["imdbRating", "Metascore"],
                         None, False, []),
    "series": CatalogSpec("series", SERIES_FIELDS, ["imdbRating", "TotalSeasons"],
                          SERIES_FILLED, True, ["Error"]),
}


def reconcile_item_id(raw: DataFrame) -> DataFrame:
    """If only one of ``ITEM_ID`` and ``imdbID`` exists, copy it to the other."""
    cols = set(raw.columns)
    if "imdbID" in cols and "ITEM_ID" not in cols:
        return raw.withColumn("ITEM_ID", F.col("imdbID"))
    if "ITEM_ID" in cols and "imdbID" not in cols:
        return raw.withColumn("imdbID", F.col("ITEM_ID"))
    if "ITEM_ID" not in cols and "imdbID" not in cols:
        raise ValueError("catalog has neither imdbID nor ITEM_ID")
    return raw


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != FILE_ORDER]


def non_empty(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True unless every listed column is NULL."""
    columns = columns or data_columns(df)
    return reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNotNull() for c in columns])


def key_test(spec: CatalogSpec) -> Column:
    """The content type's key filter, applied after all-NULL rows are gone."""
    if not spec.strict_keys:
        return F.col("imdbID").isNotNull()
    ok = [F.col(c).isNotNull() & ~F.col(c).isin(SERIES_BAD_KEYS) for c in ("ITEM_ID", "imdbID")]
    return ok[0] & ok[1]


def _typed(df: DataFrame, spec: CatalogSpec) -> DataFrame:
    types = dict(df.dtypes)
    out = []
    for c in spec.fields:
        if c not in types:
            if c in spec.numeric:
                out.append(F.lit(None).cast("double").alias(c))
            else:
                out.append(F.lit("").alias(c))
            continue
        col = F.col(c)
        if c in spec.numeric:
            col = decimal_or_null(col) if types[c] == "string" else col.cast("double")
            col = F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
        else:
            col = col.cast("string")
            if spec.filled is None or c in spec.filled:
                col = F.coalesce(col, F.lit(""))
        out.append(col.alias(c))
    return df.select(*out, F.col(FILE_ORDER))


def clean_catalog(raw: DataFrame, content_type: str) -> DataFrame:
    """Clean a raw catalog read with :func:`cinelake.sources.tables.read_ordered`.

    Drops all-NULL rows and rows failing the key test, casts the numeric
    columns, fills text defaults and keeps the last line per ``imdbID`` in file
    order. The dedup is a ``max_by`` aggregation, which combines map-side, so a
    title re-scraped many times never moves more than one row per task.
    """
    spec = SPECS[content_type]
    if FILE_ORDER not in raw.columns:
        raise ValueError("raw catalog needs its file order; read it with read_ordered")
    df = reconcile_item_id(raw)
    df = df.filter(non_empty(raw)).filter(key_test(spec))
    df = df.drop(*[c for c in spec.drop if c in df.columns])
    typed = _typed(df, spec)
    latest = typed.groupBy("imdbID").agg(
        F.max_by(F.struct(*[F.col(c) for c in spec.fields]), F.col(FILE_ORDER)).alias("r")
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in spec.fields])


def clean_movies(raw: DataFrame) -> DataFrame:
    return clean_catalog(raw, "movie")


def clean_series(raw: DataFrame) -> DataFrame:
    return clean_catalog(raw, "series")


def stage_counts(raw: DataFrame, content_type: str) -> DataFrame:
    """Rows surviving each cleaning stage, in one pass plus a distinct-key count.

    The three row counts are conditional counts of one aggregation; the
    distinct-key count is a grouped count so it stays exact and combines
    map-side.
    """
    spec = SPECS[content_type]
    df = reconcile_item_id(raw)
    flags = df.select(
        non_empty(raw).alias("ne"),
        (non_empty(raw) & key_test(spec)).alias("vk"),
        F.col("imdbID"),
    )
    per_key = flags.groupBy(F.when(F.col("vk"), F.col("imdbID")).alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ne").alias("ne"), F.count_if("vk").alias("vk")
    )
    return per_key.agg(
        F.lit(content_type).alias("content_type"),
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.sum("ne").cast("bigint").alias("non_empty_rows"),
        F.sum("vk").cast("bigint").alias("valid_key_rows"),
        F.count("k").cast("bigint").alias("distinct_keys"),
    )


def missing_value_profile(raw: DataFrame, content_type: str) -> DataFrame:
    """Per column: NULLs, "", N/A spellings and blank text, over all raw rows.

    One aggregation over the table: each column contributes four conditional
    counts, then a ``stack`` turns the single wide row into one row per column.
    """
    cols = data_columns(raw)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("string")
        aggs += [
            F.count_if(x.isNull()).alias(f"n{i}"),
            F.count_if(x == "").alias(f"e{i}"),
            F.count_if(x.isin(NA_SPELLINGS)).alias(f"a{i}"),
            F.count_if((x != "") & x.rlike(r"(?U)^\s+$")).alias(f"b{i}"),
        ]
    wide = raw.agg(*aggs)
    pieces = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', n{i}, e{i}, a{i}, b{i}" for i, c in enumerate(cols)
    )
    return wide.selectExpr(
        f"'{content_type}' AS content_type",
        f"stack({len(cols)}, {pieces}) AS (column_name, null_count, empty_count, na_count, blank_count)",
        "total_rows",
    ).select(
        "content_type", "column_name",
        *[F.col(c).cast("bigint").alias(c)
          for c in ("null_count", "empty_count", "na_count", "blank_count", "total_rows")],
    )


def duplicate_ids(raw: DataFrame, content_type: str) -> DataFrame:
    """Raw ids on two or more lines, with their distinct versions (NULL equals NULL).

    Whole rows are hashed to a 128-bit fingerprint (two xxhash64 values over
    the columns' text with NULL markers), grouped per (id, fingerprint) and
    then per id, so both shuffles carry fixed-size rows.
    """
    cols = data_columns(raw)
    cells = [F.coalesce(F.concat(F.lit("v"), F.col(f"`{c}`").cast("string")), F.lit("n"))
             for c in cols]
    fp = F.struct(F.xxhash64(*cells).alias("h1"), F.hash(*cells).alias("h2"),
                  F.md5(F.concat_ws("\u0001", *cells)).alias("h3"))
    versions = (
        raw.filter(F.col("imdbID").isNotNull())
        .groupBy("imdbID", fp.alias("fp"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("imdbID")
        .agg(F.sum("n").cast("bigint").alias("line_count"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .filter(F.col("line_count") >= 2)
        .select(F.lit(content_type).alias("content_type"), "imdbID", "line_count", "versions")
    )


def catalog_records(catalog: DataFrame, content_type: str) -> DataFrame:
    """Each cleaned title as the fixed all-text record (23 movie or 14 series fields).

    NULL and non-finite numbers render as ""; finite doubles as their shortest
    round-tripping decimal; absent columns as "".
    """
    fields = MOVIE_FIELDS if content_type == "movie" else SERIES_FIELDS
    types = dict(catalog.dtypes)
    entries = []
    for f in fields:
        if f not in types:
            v = F.lit("")
        elif types[f] in ("double", "float"):
            v = shortest_decimal(F.col(f))
        else:
            v = F.coalesce(F.col(f).cast("string"), F.lit(""))
        entries += [F.lit(f), v]
    return catalog.select(
        F.lit(content_type).alias("content_type"), "imdbID", F.create_map(*entries).alias("record")
    )


def sample_rows(catalog: DataFrame, content_type: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``imdbID``, ranked.

    ``row_number`` over a window with no partition would funnel every row into
    one task; instead the catalog is cut to its ``n`` smallest ids with a
    top-k (``TakeOrderedAndProject`` keeps ``n`` rows per task), then ranked.
    """
    head = catalog.select("imdbID", "Title", "Genre").orderBy("imdbID").limit(n)
    w = Window.orderBy("imdbID")
    return head.select(
        F.lit(content_type).alias("content_type"),
        F.row_number().over(w).alias("rank"),
        "imdbID", "Title", "Genre",
    )


def item_features(catalog: DataFrame, content_type: str) -> DataFrame:
    """Recommender item features: ``ITEM_ID, Title, Genre``, plus ``Year`` for movies."""
    year = F.col("Year") if content_type == "movie" else F.lit(None).cast("string")
    return catalog.select(
        F.lit(content_type).alias("content_type"), "ITEM_ID", "Title", "Genre", year.alias("Year")
    )


def keyed_upsert(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-row put by key: an updates row replaces the base row of its key.

    A full outer join on the keys (both sides shuffle once on the keys), taking
    every column from the updates side when it has the key. ``change`` tells
    whether a key was inserted, replaced, or left unchanged.
    """
    cols = [c for c in base.columns]
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    u = updates.select(*[F.col(c).alias(f"u_{c}") for c in cols], F.lit(True).alias("_u"))
    cond = reduce(lambda a, x: a & x, [F.col(f"b_{k}") == F.col(f"u_{k}") for k in keys])
    joined = b.join(u, cond, "full_outer")
    has_u = F.col("_u").isNotNull()
    same = reduce(
        lambda a, x: a & x, [F.col(f"b_{c}").eqNullSafe(F.col(f"u_{c}")) for c in cols]
    )
    change = (
        F.when(~has_u, F.lit("unchanged"))
        .when(F.col("_b").isNull(), F.lit("inserted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return joined.select(
        *[F.when(has_u, F.col(f"u_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in cols],
        change.alias("change"),
    )
