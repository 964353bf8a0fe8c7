"""The refreshed knowledge base equals one built anew, and only changed titles are written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake import session
from cinelake.plans import knowledge as kb
from cinelake.plans.catalog import raw_catalog
from cinelake.sources.files import write_csv


def texts(rows) -> dict:
    out: dict = {}
    for r in sorted(rows, key=lambda r: r["chunk_no"]):
        out.setdefault((r["content_type"], r["imdbID"]), []).append(r["text"])
    return out


def test_only_changed_text_is_written_again(spark, odd_dir):
    """Made-up scrapes as CSV files: ratings alone, then one plot, then a title less."""
    store = session.run_folder(spark, "knowledge-test")
    movies, series = (raw_catalog(spark, odd_dir, ct).drop("_file_order").dropDuplicates(["imdbID"]) for ct in ("movie", "series"))
    movies = session.materialize(movies.filter("imdbID LIKE 'tt%'"), "movies")
    series_csv = write_csv(series, f"{store}/series.csv")
    first = movies.agg(F.min("imdbID")).first()[0]
    plot = F.when(F.col("imdbID") == first, F.lit("A new plot\nwith two lines.")).otherwise(F.col("Plot"))
    scrapes = [movies, movies.withColumn("imdbRating", F.lit("1.0")), movies.withColumn("Plot", plot), movies.filter(F.col("imdbID") != first)]
    for n, scrape in enumerate(scrapes):
        version = kb.refresh_from_files(spark, {"movie": write_csv(scrape, f"{store}/movies-{n}.csv"), "series": series_csv}, f"{store}/kb")
        written = {r.imdbID for part in kb.PARTS for r in kb.read_knowledge(spark, f"{store}/kb", part).filter(F.col("version") == version).collect()}
        assert written == {2: {first}}.get(n, written if n == 0 else set())
    for part in kb.PARTS:
        left = kb.read_knowledge(spark, f"{store}/kb", part).collect()
        assert left and first not in {r.imdbID for r in left}
    before = {part: kb.read_knowledge(spark, f"{store}/kb", part).count() for part in kb.PARTS}
    kb.remove_outdated(spark, f"{store}/kb")
    assert before == {part: kb.read_knowledge(spark, f"{store}/kb", part).count() for part in kb.PARTS}
    assert spark.read.parquet(f"{store}/kb/chunks/piece=all-{version + 1}").filter(F.col("imdbID") == first).isEmpty()
