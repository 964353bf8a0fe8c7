"""Catalog jobs: the cleaning ETL and the reports on raw and cleaned catalogs.

Each public function takes ``(spark, data_dir)``, reads the raw tables of that
folder and returns a DataFrame. Jobs that write (the ETL, exports, upserts)
write under a fresh folder below the session's shared root and return what
they wrote, read back.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.operators import catalog as cat
from cinelake.sources import files
from cinelake.sources.tables import read_ordered, read_ordered_csv, read_table, table_path

RAW_TABLES = {"movie": "movie_titles", "series": "series_titles"}


def raw_catalog(spark: SparkSession, data_dir: str, content_type: str) -> DataFrame:
    return read_ordered(spark, table_path(data_dir, RAW_TABLES[content_type]))


_TABLES: dict[tuple[str, str, str], str] = {}


def cleaned_catalog(spark: SparkSession, data_dir: str, content_type: str) -> DataFrame:
    """The cleaned catalog table of one content type.

    Downstream jobs read the cleaned table, as they would read the ETL's
    output: it is cleaned from the raw table once per shared root and state of its files and
    written under it, so lookups, search, favorites and the knowledge base
    scan a small keyed table instead of repeating the dedup shuffle.
    """
    session.prepare(spark)
    raw = table_path(data_dir, RAW_TABLES[content_type])
    key = (session.shared_root(spark), session.input_version(spark, raw), content_type)
    if key not in _TABLES:
        path = session.run_folder(spark, f"{content_type}_catalog_table")
        cleaned = cat.clean_catalog(raw_catalog(spark, data_dir, content_type), content_type)
        cleaned.write.mode("overwrite").parquet(path)
        _TABLES[key] = path
    return spark.read.parquet(_TABLES[key])


def run_catalog_etl(spark: SparkSession, raw_path: str, out_dir: str, content_type: str, raw_format: str = "parquet") -> dict:
    """The catalog ETL job: clean, write the keyed table, export, load the store.

    The cleaned table is written once and every later step reads it back, so
    the raw scan and the dedup shuffle run once for four outputs. Every run
    writes a new version folder and leaves earlier ones as they are; the
    report names the paths. ``raw_format`` is ``parquet`` or ``csv`` (header
    files, every column text).
    """
    session.prepare(spark)
    out = files.new_version(spark, out_dir)
    if raw_format == "csv":
        # Written once, as a quoted line break keeps a CSV file in one task on every read.
        raw = session.materialize(read_ordered_csv(spark, raw_path), f"{content_type}_raw")
    else:
        raw = read_ordered(spark, raw_path)
    cleaned = cat.clean_catalog(raw, content_type)
    table = f"{out}/catalog"
    cleaned.sortWithinPartitions("imdbID").write.mode("overwrite").parquet(table)
    catalog = spark.read.parquet(table)

    features = cat.item_features(catalog, content_type).drop("content_type")
    if content_type != "movie":
        features = features.drop("Year")
    items = files.write_csv(features, f"{out}/items_{content_type}.csv")
    corpus = files.write_csv(catalog, f"{out}/knowledge_base")

    store_root = f"{out_dir.rstrip('/')}/store"
    snapshot = load_keyed_store(catalog, store_root)
    load = spark.read.parquet(snapshot).groupBy(F.col("_change").alias("change")).agg(
        F.count(F.lit(1)).alias("keys")
    )
    load.write.mode("overwrite").parquet(f"{out}/load_report")
    cat.stage_counts(raw, content_type).write.mode("overwrite").parquet(f"{out}/stage_counts")
    outcomes = {r["change"]: r["keys"] for r in spark.read.parquet(f"{out}/load_report").collect()}
    stages = spark.read.parquet(f"{out}/stage_counts").first().asDict()
    return {"table": table, "items": items, "knowledge_base": corpus, "store": store_root, "load": outcomes, "stages": stages}


def load_keyed_store(rows: DataFrame, store_root: str, keys: tuple[str, ...] = ("imdbID",)) -> str:
    """Upsert ``rows`` into the keyed store as a new snapshot; returns its path.

    Each snapshot row carries ``_change`` (inserted, replaced or unchanged in
    this load), so the load report is a one-column read of what was written
    and the merge runs once.
    """
    spark = rows.sparkSession
    current = files.current_snapshot(spark, store_root)
    if current is None:
        current = spark.createDataFrame([], rows.schema)
    current = current.drop("_change")
    merged = cat.keyed_upsert(current, rows, list(keys)).withColumnRenamed("change", "_change")
    return files.commit_snapshot(merged, store_root)


def _etl_query(spark: SparkSession, data_dir: str, content_type: str) -> DataFrame:
    out = session.run_folder(spark, f"{content_type}_catalog_etl")
    report = run_catalog_etl(spark, table_path(data_dir, RAW_TABLES[content_type]), out, content_type)
    return spark.read.parquet(report["table"])


def movie_catalog_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw movie catalog into a table keyed by imdbID, export and load it."""
    return _etl_query(spark, data_dir, "movie")


def series_catalog_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw series catalog into a table keyed by imdbID, export and load it."""
    return _etl_query(spark, data_dir, "series")


def etl_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each cleaning stage, per content type."""
    session.prepare(spark)
    return cat.stage_counts(raw_catalog(spark, data_dir, "movie"), "movie").unionByName(
        cat.stage_counts(raw_catalog(spark, data_dir, "series"), "series")
    )


def catalog_item_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write item features of both catalogs as header CSVs and return them read back.

    The read-back rows are compared with the written ones (both directions of
    ``exceptAll``); a difference fails the job.
    """
    session.prepare(spark)
    out = session.run_folder(spark, "catalog_item_export")
    schema = "content_type string, ITEM_ID string, Title string, Genre string, Year string"
    parts = []
    for ct in ("movie", "series"):
        rows = cat.item_features(cleaned_catalog(spark, data_dir, ct), ct)
        folder = f"{out}/{ct}"
        files.write_csv(rows, folder)
        back = files.read_csv_text(spark, folder, schema)
        diff = rows.exceptAll(back).limit(1).count() + back.exceptAll(rows).limit(1).count()
        if diff:
            raise RuntimeError(f"{ct} item export does not read back unchanged")
        parts.append(back)
    return parts[0].unionByName(parts[1])


def catalog_record_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned title as the fixed all-text record the services return."""
    return cat.catalog_records(cleaned_catalog(spark, data_dir, "movie"), "movie").unionByName(
        cat.catalog_records(cleaned_catalog(spark, data_dir, "series"), "series")
    )


def catalog_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cleaned titles with the smallest ids, per content type."""
    return cat.sample_rows(cleaned_catalog(spark, data_dir, "movie"), "movie").unionByName(
        cat.sample_rows(cleaned_catalog(spark, data_dir, "series"), "series")
    )


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ids on more than one line, with their number of distinct versions."""
    session.prepare(spark)
    return cat.duplicate_ids(read_table(spark, data_dir, "movie_titles"), "movie").unionByName(
        cat.duplicate_ids(read_table(spark, data_dir, "series_titles"), "series")
    )


def catalog_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column, counts of NULL, "", N/A spellings and blank values."""
    session.prepare(spark)
    return cat.missing_value_profile(read_table(spark, data_dir, "movie_titles"), "movie").unionByName(
        cat.missing_value_profile(read_table(spark, data_dir, "series_titles"), "series")
    )


def with_line_number(raw: DataFrame) -> DataFrame:
    """Add ``_line``, the 0-based position of each row across all files in file order.

    Rows per file are counted (one row per file), turned into file offsets,
    and joined back; no row ever moves to a single task.
    """
    from pyspark.sql import Window

    per_file = raw.groupBy(F.col("_file_order.file").alias("_f")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_f", (F.sum("_n").over(Window.orderBy("_f")) - F.col("_n")).alias("_off")
    )
    return raw.join(offsets, raw["_file_order.file"] == offsets["_f"]).select(
        *[F.col(f"`{c}`") for c in raw.columns],
        (F.col("_off") + F.col("_file_order.row")).alias("_line"),
    )


UPSERT_COLUMNS = ["imdbID", "Title", "Genre", "Year", "imdbRating", "Metascore", "Plot", "Poster"]


def catalog_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a later batch of cleaned movie rows into a stored keyed catalog.

    The raw file is split in file order: the first half is cleaned and stored
    as the base snapshot, the rest is cleaned as the update batch. The merge
    is written as a new snapshot; the base snapshot is left as it was.
    """
    session.prepare(spark)
    raw = raw_catalog(spark, data_dir, "movie")
    ordered = with_line_number(raw)
    half = ordered.agg(F.count(F.lit(1))).first()[0] // 2
    base_raw = ordered.filter(F.col("_line") < half).drop("_line")
    upd_raw = ordered.filter(F.col("_line") >= half).drop("_line")
    root = session.run_folder(spark, "catalog_keyed_upsert")
    load_keyed_store(cat.clean_catalog(base_raw, "movie"), root)
    path = load_keyed_store(cat.clean_catalog(upd_raw, "movie"), root)
    spark.read.parquet(path).groupBy(F.col("_change").alias("change")).agg(
        F.count(F.lit(1)).alias("keys")
    ).write.mode("overwrite").parquet(f"{root}_load_report")
    return spark.read.parquet(path).select(*UPSERT_COLUMNS)


def catalog_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, replaced and left unchanged when the later half of each
    raw catalog (file order) is loaded into a store holding the earlier half."""
    session.prepare(spark)
    parts = []
    for ct in ("movie", "series"):
        ordered = with_line_number(raw_catalog(spark, data_dir, ct))
        half = ordered.agg(F.count(F.lit(1))).first()[0] // 2
        root = session.run_folder(spark, f"{ct}_load_outcomes")
        load_keyed_store(cat.clean_catalog(ordered.filter(F.col("_line") < half).drop("_line"), ct), root)
        path = load_keyed_store(cat.clean_catalog(ordered.filter(F.col("_line") >= half).drop("_line"), ct), root)
        parts.append(
            spark.read.parquet(path).groupBy(F.col("_change").alias("change")).agg(
                F.count(F.lit(1)).alias("keys")
            ).select(F.lit(ct).alias("content_type"), "change", "keys")
        )
    return parts[0].unionByName(parts[1])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean a raw title catalog and load it.")
    parser.add_argument("--content-type", choices=["movie", "series"], required=True)
    parser.add_argument("--input", required=True, help="raw catalog, read in file order")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the raw catalog")
    parser.add_argument("--output", required=True, help="output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"{args.content_type}-catalog-etl").getOrCreate()
    print(run_catalog_etl(spark, args.input, args.output, args.content_type, args.format))


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB dialect) for the reports that do not depend on file order.
ETL_STAGE_COUNTS_SQL = """
SELECT 'movie' AS content_type, count(*) AS raw_rows,
       count(*) FILTER (WHERE NOT all_null) AS non_empty_rows,
       count(*) FILTER (WHERE NOT all_null AND imdbID IS NOT NULL) AS valid_key_rows,
       count(DISTINCT imdbID) FILTER (WHERE NOT all_null AND imdbID IS NOT NULL) AS distinct_keys
FROM (SELECT *, coalesce(Title, imdbID, Year, Rated, Released, Runtime, Genre, Director, Writer, Actors,
                         Plot, Language, Country, Awards, Poster, Metascore, imdbRating, imdbVotes, Type,
                         DVD, BoxOffice, Production, Website) IS NULL AS all_null FROM movie_titles)
UNION ALL
SELECT 'series', count(*),
       count(*) FILTER (WHERE NOT all_null),
       count(*) FILTER (WHERE NOT all_null AND ok),
       count(DISTINCT imdbID) FILTER (WHERE NOT all_null AND ok)
FROM (SELECT *, coalesce(Title, imdbID, Year, Actors, Country, Director, Genre, imdbRating, imdbVotes,
                         ITEM_ID, Language, Plot, Poster, TotalSeasons, Error) IS NULL AS all_null,
             coalesce(imdbID NOT IN ('', 'N/A', 'n/a', 'NA') AND ITEM_ID NOT IN ('', 'N/A', 'n/a', 'NA'),
                      false) AS ok
      FROM series_titles)
"""

DUPLICATE_CATALOG_IDS_SQL = """
SELECT 'movie' AS content_type, imdbID, count(*) AS line_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_titles d WHERE d.imdbID = m.imdbID)) AS versions
FROM movie_titles m WHERE imdbID IS NOT NULL GROUP BY imdbID HAVING count(*) >= 2
UNION ALL
SELECT 'series', imdbID, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM series_titles d WHERE d.imdbID = s.imdbID))
FROM series_titles s WHERE imdbID IS NOT NULL GROUP BY imdbID HAVING count(*) >= 2
"""


def _missing_values_sql(content_type: str, table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{content_type}' AS content_type, '{c}' AS column_name, "
            f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE \"{c}\" = '') AS empty_count, "
            f"count(*) FILTER (WHERE \"{c}\" IN ('N/A', 'n/a', 'NA', 'na')) AS na_count, "
            f"count(*) FILTER (WHERE \"{c}\" <> '' AND regexp_matches(\"{c}\", '^\\s+$')) AS blank_count, "
            f"count(*) AS total_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


CATALOG_MISSING_VALUES_SQL = (
    _missing_values_sql("movie", "movie_titles", cat.MOVIE_FIELDS)
    + "\nUNION ALL\n"
    + _missing_values_sql("series", "series_titles", cat.SERIES_FIELDS + ["Error"])
)
