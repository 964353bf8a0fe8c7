"""Favorites jobs: initial load, ordered changes (batch and stream), and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.operators import favorites as fav
from cinelake.operators.activity import event_json
from cinelake.operators.users import normalize_emails
from cinelake.plans.catalog import cleaned_catalog
from cinelake.sources import files
from cinelake.sources.tables import read_table
from cinelake.streaming.favorites import current_favorites, start_favorite_changes
from cinelake.streaming.replay import replay

SEED_COLUMNS = {"email", "imdbID", "Title"}


def both_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned movie and series catalogs with a ``content_type`` column."""
    cols = ["imdbID", "Title", "Year", "Genre", "imdbRating", "Poster"]
    movies = cleaned_catalog(spark, data_dir, "movie").select(F.lit("movie").alias("content_type"), *cols)
    series = cleaned_catalog(spark, data_dir, "series").select(F.lit("series").alias("content_type"), *cols)
    return movies.unionByName(series)


def title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return fav.lowest_id_per_title(cleaned_catalog(spark, data_dir, "movie"), "movie").unionByName(
        fav.lowest_id_per_title(cleaned_catalog(spark, data_dir, "series"), "series")
    )


def load_initial(spark: SparkSession, seed: DataFrame, out: str) -> dict:
    """The initial favorites load: check the file, write the keyed snapshot,
    set aside rejected lines and report the load."""
    missing = SEED_COLUMNS - set(seed.columns)
    if missing:
        raise ValueError(f"favorites file lacks columns: {sorted(missing)}")
    if seed.isEmpty():
        raise ValueError("favorites file is empty")
    judged = fav.judge_seed_lines(seed)
    snapshot = files.commit_snapshot(fav.initial_favorites(seed), f"{out}/favorites")
    judged.filter(~F.col("ok")).write.mode("overwrite").parquet(f"{out}/rejected")
    fav.load_summary(judged).write.mode("overwrite").parquet(f"{out}/load_summary")
    return {"favorites": snapshot, "rejected": f"{out}/rejected", "summary": f"{out}/load_summary"}


def favorites_csv_load(spark: SparkSession, csv_path: str, content_type: str, out: str) -> dict:
    """Load one favorites CSV file (``email, imdbID, Title``) of a content type.

    Lines are ordered by (file name, position): each file is read whole in
    one task (quoted line breaks make it unsplittable), where the generated
    id grows with the line, so a later line replaces an earlier one.
    """
    from cinelake.sources.files import catalog_csv_scan

    raw = catalog_csv_scan(spark, csv_path)
    numbered = raw.select(
        "*", F.lit(content_type).alias("content_type"),
        F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("line"))
        .alias("row_no"),
    )
    return load_initial(spark, numbered, out)


def _initial(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return fav.initial_favorites(read_table(spark, data_dir, "favorite_seed"))


def favorites_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the favorites file into a keyed snapshot and return the snapshot."""
    session.prepare(spark)
    seed = read_table(spark, data_dir, "favorite_seed")
    report = load_initial(spark, seed, session.run_folder(spark, "favorites_initial_load"))
    return spark.read.parquet(report["favorites"])


def favorites_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded and failed per content type, and overall."""
    session.prepare(spark)
    return fav.load_summary(fav.judge_seed_lines(read_table(spark, data_dir, "favorite_seed")))


def favorites_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ordered add/delete calls to the loaded favorites; write the new snapshot."""
    session.prepare(spark)
    changes = read_table(spark, data_dir, "favorite_requests")
    final, status = fav.apply_changes(_initial(spark, data_dir), changes, title_ids(spark, data_dir))
    out = session.run_folder(spark, "favorites_change_apply")
    status.write.mode("overwrite").parquet(f"{out}/call_status")
    return spark.read.parquet(files.commit_snapshot(final, f"{out}/favorites"))


def favorite_call_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per favorite call: applied, or failed with the reason (missing email or
    title, a title no catalog row has, no favorite left to delete)."""
    session.prepare(spark)
    changes = read_table(spark, data_dir, "favorite_requests")
    _, status = fav.apply_changes(_initial(spark, data_dir), changes, title_ids(spark, data_dir))
    return status


def favorite_like_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A like event for every title that a user adds with success, published by user."""
    session.prepare(spark)
    events = session.materialize(
        fav.add_events(read_table(spark, data_dir, "favorite_requests"), title_ids(spark, data_dir)), "favorite_like_events")
    value = event_json(events, ["event_type", "user_id", "imdbID", "title", "action", "source", "time"])
    files.publish_keyed(events.withColumn("value", value), "user_id", "value", session.run_folder(spark, "favorite_like_stream"))
    return events


def streaming_favorite_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the favorites table current while the calls arrive as a stream, with a stop and a restart on the way."""
    session.prepare(spark)
    run = session.run_folder(spark, "streaming_favorite_changes")
    initial, ids = _initial(spark, data_dir), session.materialize(title_ids(spark, data_dir), "title_ids")
    replay(read_table(spark, data_dir, "favorite_requests"), "change_id",
           lambda calls: start_favorite_changes(calls, initial, ids, f"{run}/store", f"{run}/_checkpoint"))
    return current_favorites(spark, f"{run}/store")


def title_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each favorite call's title resolved to the lowest catalog id with that exact Title."""
    session.prepare(spark)
    changes = read_table(spark, data_dir, "favorite_requests")
    resolved = fav.resolve_titles(changes.select("change_id", "content_type", "title"), title_ids(spark, data_dir))
    return resolved.select(
        "change_id", F.col("resolved_id").alias("imdbID"), F.col("resolved_id").isNotNull().alias("found")
    )


def favorites_with_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded favorites with their catalog poster, when there is one."""
    return fav.with_posters(_initial(spark, data_dir), both_catalogs(spark, data_dir))


def user_favorite_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's favorites per content type, sorted by id."""
    return fav.favorite_lists(_initial(spark, data_dir))


def favorite_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie and series favorite counts per user."""
    return fav.favorite_counts(_initial(spark, data_dir))


def user_email_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised email keys for every raw user value seen in favorites and history."""
    session.prepare(spark)
    raw = (
        read_table(spark, data_dir, "favorite_seed").select(F.col("email").alias("raw_email"))
        .unionByName(read_table(spark, data_dir, "favorite_requests").select(F.col("email").alias("raw_email")))
        .unionByName(read_table(spark, data_dir, "watch_history").select(F.col("user_id").alias("raw_email")))
    )
    return normalize_emails(raw)


# Reference SQL (DuckDB dialect) for tests.
FAVORITES_INITIAL_LOAD_SQL = """
SELECT content_type, email, imdbID, arg_max(Title, row_no) AS Title
FROM favorite_seed
WHERE email IS NOT NULL AND email <> '' AND imdbID IS NOT NULL AND imdbID <> ''
GROUP BY content_type, email, imdbID
"""

FAVORITES_LOAD_SUMMARY_SQL = """
WITH j AS (
    SELECT content_type, email IS NOT NULL AND email <> '' AND imdbID IS NOT NULL AND imdbID <> '' AS ok
    FROM favorite_seed
)
SELECT content_type, count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) AS total
FROM j GROUP BY ROLLUP (content_type)
"""

FAVORITE_COUNTS_PER_USER_SQL = f"""
WITH f AS ({FAVORITES_INITIAL_LOAD_SQL})
SELECT email, count(*) FILTER (WHERE content_type = 'movie') AS movie_favorites,
       count(*) FILTER (WHERE content_type = 'series') AS series_favorites
FROM f GROUP BY email
"""

USER_EMAIL_NORMALIZATION_SQL = """
WITH raw AS (
    SELECT email AS raw_email FROM favorite_seed
    UNION SELECT email FROM favorite_requests
    UNION SELECT user_id FROM watch_history
), n AS (
    SELECT raw_email, lower(regexp_replace(raw_email, '^\\s+|\\s+$', '', 'g')) AS email
    FROM raw WHERE raw_email IS NOT NULL
)
SELECT raw_email, email, contains(email, '@') AND contains(email, '.') AS valid,
       split_part(email, '@', 1) AS username
FROM n
"""
