"""A knowledge base that follows the catalogs and rewrites only what changed.

The store keeps a version per title. ``titles`` lists, refresh by refresh, the
titles whose text changed, with a digest of it, or without one where the title
went away; ``chunks``, ``vectors`` and ``edges`` hold what was written for
them, under the same version. Only a title's newest version counts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.operators import catalog as cat
from cinelake.operators import retrieval as rtv
from cinelake.plans.catalog import raw_catalog, with_line_number
from cinelake.sources.batches import last_batch, merge_batches, read_batches, write_batch
from cinelake.sources.tables import read_ordered, read_ordered_csv

TITLE = ["content_type", "imdbID"]
TITLES = "content_type string, imdbID string, digest string, version int"
PARTS = {
    "chunks": "content_type string, imdbID string, Title string, persons array<string>, genres array<string>, chunk_no int, n_tokens int, text string, version int",
    "vectors": "content_type string, imdbID string, chunk_no int, embedding array<float>, version int",
    "edges": "content_type string, imdbID string, chunk_no int, entity_type string, entity string, version int",
}


def _newest_titles(spark: SparkSession, store: str) -> DataFrame:
    titles = read_batches(spark, f"{store}/titles", TITLES)
    return titles.groupBy(*TITLE).agg(F.max_by(F.struct("digest", "version"), "version").alias("t")).select(*TITLE, "t.*").filter("digest IS NOT NULL")


def read_knowledge(spark: SparkSession, store: str, part: str = "chunks") -> DataFrame:
    """The current ``chunks``, ``vectors`` or ``edges``, with the version that wrote them."""
    return read_batches(spark, f"{store}/{part}", PARTS[part]).join(_newest_titles(spark, store).select(*TITLE, "version"), [*TITLE, "version"], "left_semi")


def refresh_knowledge(catalogs: dict[str, DataFrame], store: str) -> int:
    """Bring the knowledge base in ``store`` in line with cleaned ``catalogs`` (content type to table); returns the new version.

    A title is chunked, embedded and linked to its entities only if it is new
    or the words of its text changed. What was stored for changed and removed
    titles no longer counts. The list of titles is written last, so that a
    refresh cut short leaves the earlier state, and the next one repeats it.
    """
    parts = [rtv.catalog_documents(table, content_type) for content_type, table in catalogs.items()]
    spark = parts[0].sparkSession
    docs = parts[0]
    for more in parts[1:]:
        docs = docs.unionByName(more)
    version = last_batch(spark, f"{store}/titles") + 1
    # Chunks are made of a text's words, so they change exactly when the words do.
    words = F.array_join(F.regexp_extract_all("text", F.lit(r"(?U)\S+"), 0), " ")
    docs = docs.withColumn("digest", F.sha2(F.nullif(words, F.lit("")), 256)).filter("digest IS NOT NULL")
    stored = _newest_titles(spark, store).select(*TITLE, F.col("digest").alias("old"))
    compared = docs.select(*TITLE, "digest").join(stored, TITLE, "full").filter(~F.col("digest").eqNullSafe(F.col("old")))
    changed = session.materialize(compared.select(*TITLE, "digest", F.lit(version).alias("version")), "changed-titles")

    fresh = docs.drop("digest").join(changed.filter("digest IS NOT NULL").select(*TITLE, "version"), TITLE)
    write_batch(rtv.chunk_documents(fresh), f"{store}/chunks", version)
    chunks = read_batches(spark, f"{store}/chunks", PARTS["chunks"], version + 1, version - 1)
    write_batch(rtv.embed_chunks(chunks).select(*TITLE, "chunk_no", "embedding", "version"), f"{store}/vectors", version)
    write_batch(rtv.entity_edges(chunks).withColumn("version", F.lit(version)), f"{store}/edges", version)
    write_batch(changed, f"{store}/titles", version)
    return version


def remove_outdated(spark: SparkSession, store: str) -> None:
    """Write every table anew without what no longer counts, so that it takes no space and later reads open fewer files."""
    for part in PARTS:
        merge_batches(read_knowledge(spark, store, part), f"{store}/{part}")
    merge_batches(_newest_titles(spark, store), f"{store}/titles")


def refresh_from_files(spark: SparkSession, raw: dict[str, str], store: str, raw_format: str = "csv") -> int:
    """Clean raw catalogs (content type to path) and refresh the knowledge base. CSV files have a header and only text."""
    session.prepare(spark)
    read = read_ordered_csv if raw_format == "csv" else read_ordered
    # Stored, as a quoted line break keeps a CSV file in one task on every read.
    return refresh_knowledge({ct: session.materialize(cat.clean_catalog(read(spark, path), ct), f"{ct}_catalog") for ct, path in raw.items()}, store)


def knowledge_base_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the knowledge base from the earlier half of each raw catalog, refresh it to the whole, and tell which chunks that rewrote."""
    session.prepare(spark)
    store = session.run_folder(spark, "knowledge_base_refresh")
    whole = {ct: raw_catalog(spark, data_dir, ct) for ct in ("movie", "series")}
    half = {ct: with_line_number(raw).filter(F.col("_line") < raw.count() // 2).drop("_line") for ct, raw in whole.items()}
    for scrape in (half, whole):
        version = refresh_knowledge({ct: session.materialize(cat.clean_catalog(raw, ct), f"{ct}_scrape") for ct, raw in scrape.items()}, store)
    return read_knowledge(spark, store).select(*TITLE, "chunk_no", "n_tokens", "text", (F.col("version") == version).alias("rewritten"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh the knowledge base after a new catalog scrape.")
    parser.add_argument("--movies", required=True, help="raw movie catalog")
    parser.add_argument("--series", required=True, help="raw series catalog")
    parser.add_argument("--format", choices=["parquet", "csv"], default="csv", help="format of the raw catalogs")
    parser.add_argument("--store", required=True, help="folder of the knowledge base")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("knowledge-base-refresh").getOrCreate()
    print(refresh_from_files(spark, {"movie": args.movies, "series": args.series}, args.store, args.format))


if __name__ == "__main__":
    main()
