"""Search and lookup jobs: one answer row per request, computed as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions.text import norm_text
from cinelake.operators import search as srch
from cinelake.operators.activity import record_fields
from cinelake.operators.favorites import checked_calls, identified_adds
from cinelake.operators.spelling import closest_titles
from cinelake.plans.activity import activity_lake
from cinelake.plans.favorites import both_catalogs, title_ids
from cinelake.sources.lake import read_lake
from cinelake.sources.tables import read_table


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "title_searches")


def title_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """External hit, then exact, prefix and substring catalog tiers, else not found."""
    batch = srch.search_batch(_searches(spark, data_dir), both_catalogs(spark, data_dir))
    return batch.select("request_id", "source", "match_tier", "imdbID", "Title")


def title_exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog title equal to the query after trimming and lower-casing both."""
    return srch.single_tier(_searches(spark, data_dir), both_catalogs(spark, data_dir), "exact")


def title_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog title starting with the normalised query."""
    return srch.single_tier(_searches(spark, data_dir), both_catalogs(spark, data_dir), "prefix")


def title_substring_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog title containing the normalised query anywhere."""
    return srch.single_tier(_searches(spark, data_dir), both_catalogs(spark, data_dir), "contains")


def title_lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-title lookup ignoring case but not white space."""
    return srch.lookup_by_name(_searches(spark, data_dir), both_catalogs(spark, data_dir))


def title_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog record of each seed like's title id, in its like type's catalog."""
    session.prepare(spark)
    seed = read_table(spark, data_dir, "seed_likes").select(
        "line_no",
        F.when(F.col("event_type") == "movies_likes", F.lit("movie"))
        .when(F.col("event_type") == "series_likes", F.lit("series")).alias("content_type"),
        F.nullif(F.col("imdbID"), F.lit("")).alias("imdbID"),
    )
    found = srch.lookup_by_id(seed, both_catalogs(spark, data_dir))
    return found.select(
        "line_no", "found", F.col("hit.Title").alias("Title"), F.col("hit.Year").alias("Year"),
        F.col("hit.Genre").alias("Genre"), F.col("hit.imdbRating").alias("imdbRating"),
    )


def unmatched_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-found searches grouped by normalised query, to show catalog gaps."""
    batch = srch.search_batch(_searches(spark, data_dir), both_catalogs(spark, data_dir))
    return srch.unmatched_queries(batch)


def search_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests per content type, answer source and match tier."""
    batch = srch.search_batch(_searches(spark, data_dir), both_catalogs(spark, data_dir))
    return srch.source_counts(batch)


def search_tier_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct queries reach each search tier and how many titles they match there, to size the substring tier."""
    catalogs = both_catalogs(spark, data_dir)
    return srch.tier_profile(srch.search_batch(_searches(spark, data_dir), catalogs), catalogs)


def search_favorite_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of search answer lead users to add the found title to their favorites."""
    searches = _searches(spark, data_dir)
    found = srch.search_batch(searches, both_catalogs(spark, data_dir)).join(searches.select("request_id", "requested_at"), "request_id")
    calls = checked_calls(read_table(spark, data_dir, "favorite_requests"), "requested_at")
    return srch.favorite_conversion(found, identified_adds(calls, title_ids(spark, data_dir)).filter("imdbID IS NOT NULL"))


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three titles closest in spelling to every search on the activity stream that no title contains."""
    records = read_lake(spark, activity_lake(spark, data_dir), ["movies_search", "series_search"])
    kind = F.when(F.col("event_type") == "movies_search", F.lit("movie")).otherwise(F.lit("series"))
    asked = record_fields(records.select(kind.alias("content_type"), "line"), ["query"]).select("content_type", norm_text("query").alias("q"))
    queries = session.materialize(asked.filter("q != ''").distinct(), "activity_queries")
    titles = srch.searchable_titles(both_catalogs(spark, data_dir)).filter("key != ''")
    unmet = queries.join(srch.start_matches(queries, titles).select("content_type", "q").distinct().hint("merge"), ["content_type", "q"], "left_anti")
    distinct = titles.groupBy("content_type", F.col("key").alias("title")).agg(F.min("imdbID").alias("imdbID"))
    return closest_titles(unmet.withColumnRenamed("q", "query"), distinct)
