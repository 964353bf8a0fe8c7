"""Jobs see changed inputs within one session; odd records and reruns are handled."""

import json

import numpy as np
from pyspark.sql import functions as F

from cinelake.functions.json import parse_object
from cinelake.plans import activity, catalog, favorites
from cinelake.session import run_folder
from cinelake.sources.files import catalog_csv_scan, write_csv


def test_type_counts_follow_the_log(spark):
    """A record (made up) that arrives after the first report is in the second."""
    folder = run_folder(spark, "changing")
    row = "(1L, 's', 'p', timestamp'2024-03-01 10:00:00', '{\"event_type\": \"user_login\", \"user_id\": \"a@b.c\"}')"
    for seq_no, expected in ((1, 1), (2, 2)):
        log = spark.sql(f"select * from values {row} as t(seq_no, shard_id, partition_key, arrived_at, data)").withColumn("seq_no", F.lit(seq_no).cast("long"))
        log.write.mode("append").parquet(f"{folder}/activity_log.parquet")
        assert activity.event_type_counts(spark, folder).first()[1] == expected


def test_text_after_an_object_is_no_json(spark):
    texts = ['{"a": 1}', '{"a": 1} junk', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2', ' {"a": [1, {}]} ', "[1]"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_object("t").isNotNull()).collect()
    assert [r[0] for r in found] == [True, False, False, False, True, False]


def test_catalog_job_reads_csv_and_follows_changes(spark, sf_dir):
    out = run_folder(spark, "catalog_job")
    raw = spark.read.parquet(f"{sf_dir}/series_titles.parquet").coalesce(1)
    write_csv(raw, f"{out}/raw.csv")
    report = catalog.run_catalog_etl(spark, f"{out}/raw.csv", f"{out}/series", "series", "csv")
    expected = catalog.run_catalog_etl(spark, f"{sf_dir}/series_titles.parquet", f"{out}/other", "series")
    first, same = spark.read.parquet(report["table"]), spark.read.parquet(expected["table"])
    assert first.exceptAll(same).isEmpty() and first.count() == same.count() > 0
    write_csv(raw.withColumn("Title", F.lit("Renamed")), f"{out}/changed.csv")
    again = catalog.run_catalog_etl(spark, f"{out}/changed.csv", f"{out}/series", "series", "csv")
    for path in (again["items"], again["knowledge_base"]):
        assert {r.Title for r in catalog_csv_scan(spark, path).select("Title").collect()} == {"Renamed"}
    assert {r.Title for r in spark.read.parquet(again["table"]).select("Title").collect()} == {"Renamed"}


def test_odd_event_types_reach_the_lake(spark):
    """Made-up records: an empty type, a very long one and one of signs; no series is liked."""
    types = ["", "x" * 300, "a/b=c %", "movies_likes"]
    folder = run_folder(spark, "odd_types")
    rows = [(i, "s", "p", json.dumps({"event_type": t, "title": "T"})) for i, t in enumerate(types)]
    log = spark.createDataFrame(rows, "seq_no long, shard_id string, partition_key string, data string")
    log.withColumn("arrived_at", F.lit("2024-03-01 10:00:00").cast("timestamp")).write.parquet(f"{folder}/activity_log.parquet")
    expected = {t: 1 for t in types}
    assert {r.event_type: r.events for r in activity.event_type_counts(spark, folder).collect()} == expected
    assert {r.event_type: r.events for r in activity.streaming_event_type_counts(spark, folder).collect()} == expected
    assert {r.event_type for r in activity.activity_lake_routing(spark, folder).collect()} == set(types)
    assert [r.title for r in activity.report_dataset_import(spark, folder).collect()] == ["T"]


def test_like_events_are_the_applied_adds(spark, sf_dir):
    events = favorites.favorite_like_events(spark, sf_dir)
    calls = spark.read.parquet(f"{sf_dir}/favorite_requests.parquet").filter("action = 'add'").select("change_id")
    applied = favorites.favorite_call_status(spark, sf_dir).filter("status = 'applied'").join(calls, "change_id").select("change_id")
    assert events.select("change_id").exceptAll(applied).isEmpty() and events.count() == applied.count() > 0
    assert events.filter("imdbID is null or time not rlike '^[0-9-]{10}T[0-9:]{8}[.][0-9]{3}Z$'").isEmpty()
