"""Readers and writers, and the idempotence laws of the keyed loads."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from cinelake.operators import catalog as cat
from cinelake.operators import favorites as fav
from cinelake.plans import activity, catalog
from cinelake.sources import files
from cinelake.sources.lake import scan_prefixes, type_folders


def test_csv_round_trip_keeps_text(spark):
    rows = [
        ("tt1", 'Say "Hi", Bob', "Drama, Comedy", "line one\nline two"),
        ("tt2", "  padded  ", "", None),
        ("tt3", "Zürich İris Øre ß", "N/A", "x"),
    ]
    df = spark.createDataFrame(rows, "ITEM_ID string, Title string, Genre string, Plot string")
    folder = os.path.join(tempfile.mkdtemp(prefix="cinelake-csv-"), "out")
    files.write_csv(df, folder)
    back = files.read_csv_text(spark, folder, "ITEM_ID string, Title string, Genre string, Plot string")
    assert sorted(back.collect()) == sorted(df.collect())
    raw = files.catalog_csv_scan(spark, folder)
    assert raw.columns == df.columns and raw.count() == 3
    assert {r["Plot"] for r in raw.collect()} >= {"line one\nline two", "x"}


def test_lake_reader_accepts_bare_type_folders(spark, sf_dir):
    lake = activity.activity_lake(spark, sf_dir)
    bare = tempfile.mkdtemp(prefix="cinelake-bare-")
    for src, t in zip(type_folders(lake, ["movies_likes", "series_likes"]), ["movies_likes", "series_likes"]):
        shutil.copytree(src.replace("file:", ""), os.path.join(bare, t))
    by_partition = scan_prefixes(spark, type_folders(lake, ["movies_likes", "series_likes"]))
    by_bare = scan_prefixes(spark, [os.path.join(bare, "movies_likes"), os.path.join(bare, "series_likes")])
    assert by_partition.exceptAll(by_bare).count() == 0 and by_bare.exceptAll(by_partition).count() == 0


def test_upsert_twice_changes_nothing(spark, sf_dir):
    cleaned = catalog.cleaned_catalog(spark, sf_dir, "movie")
    half = cleaned.filter(F.col("imdbID") < "tt0000200")
    once = cat.keyed_upsert(half, cleaned, ["imdbID"]).drop("change")
    twice = cat.keyed_upsert(once, cleaned, ["imdbID"])
    assert twice.filter(F.col("change") != "unchanged").count() == 0
    assert twice.drop("change").exceptAll(once).count() == 0


def test_favorites_reload_changes_nothing(spark, sf_dir):
    from cinelake.sources.tables import read_table

    seed = read_table(spark, sf_dir, "favorite_seed")
    loaded = fav.initial_favorites(seed)
    again = fav.initial_favorites(
        loaded.withColumn("row_no", F.monotonically_increasing_id())
    )
    assert again.exceptAll(loaded).count() == 0 and loaded.exceptAll(again).count() == 0


def test_favorites_csv_load_later_line_wins(spark):
    from cinelake.plans.favorites import favorites_csv_load

    root = tempfile.mkdtemp(prefix="cinelake-favcsv-")
    path = os.path.join(root, "favorites.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up favorites lines for the test: a repeated key, a missing id.
        fh.write('email,imdbID,Title\na@x.io,tt1,"First, title"\nb@x.io,,Gone\na@x.io,tt1,Second\n')
    report = favorites_csv_load(spark, path, "movie", os.path.join(root, "out"))
    rows = spark.read.parquet(report["favorites"]).collect()
    assert [(r["email"], r["imdbID"], r["Title"]) for r in rows] == [("a@x.io", "tt1", "Second")]
    summary = {r["content_type"]: (r["succeeded"], r["failed"]) for r in spark.read.parquet(report["summary"]).collect()}
    assert summary["movie"] == (2, 1)


def test_manifest_scan(spark, sf_dir):
    from cinelake.sources.lake import manifest_scan

    lake = activity.activity_lake(spark, sf_dir)
    root = tempfile.mkdtemp(prefix="cinelake-manifest-")
    manifest = os.path.join(root, "manifest.json")
    with open(manifest, "w") as fh:
        fh.write('{"fileLocations": [{"URIPrefixes": ["%s"]}], "globalUploadSettings": {"format": "PARQUET"}}'
                 % type_folders(lake, ["movies_likes"])[0])
    got = manifest_scan(spark, manifest)
    want = scan_prefixes(spark, type_folders(lake, ["movies_likes"]))
    assert got.count() == want.count() > 0
    # The same records as files of one JSON record a line, under a folder named by the type.
    want.select("line").write.text(os.path.join(root, "movies_likes/2024/03"))
    with open(os.path.join(root, "lines.json"), "w") as fh:
        fh.write('{"fileLocations": [{"URIPrefixes": ["%s", "%s"]}], "globalUploadSettings": {"format": "JSON"}}'
                 % (os.path.join(root, "movies_likes"), os.path.join(root, "absent")))
    lines = manifest_scan(spark, os.path.join(root, "lines.json")).select("line")
    assert lines.exceptAll(want.select("line")).isEmpty() and lines.count() == want.count()


def test_catalog_etl_job_outputs(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cinelake-etl-"), "movie")
    report = catalog.run_catalog_etl(spark, os.path.join(sf_dir, "movie_titles.parquet"), out, "movie")
    table = spark.read.parquet(report["table"])
    n = table.count()
    assert report["stages"]["distinct_keys"] == n
    assert report["load"] == {"inserted": n}
    items = files.read_csv_text(spark, report["items"],
                                "ITEM_ID string, Title string, Genre string, Year string")
    assert items.exceptAll(table.select("ITEM_ID", "Title", "Genre", "Year")).count() == 0
    assert items.count() == n
    corpus = files.read_csv_text(spark, report["knowledge_base"],
                                 ", ".join(f"{c} string" for c in table.columns))
    assert corpus.count() == n
    again = catalog.load_keyed_store(table, report["store"])
    changes = {r["_change"] for r in spark.read.parquet(again).select("_change").collect()}
    assert changes == {"unchanged"}
