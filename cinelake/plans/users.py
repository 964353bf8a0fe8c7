"""Jobs on users' own data: their visits, their lost likes, one key per account, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions.json import field_text, parse_object
from cinelake.functions.text import norm_text
from cinelake.operators import activity as act
from cinelake.operators import users as own
from cinelake.operators import visits
from cinelake.operators.favorites import add_events
from cinelake.plans.activity import activity_lake, liked_records
from cinelake.plans.favorites import favorites_change_apply, title_ids
from cinelake.sources import files
from cinelake.sources.lake import LAKE_PARTITIONS, read_lake
from cinelake.sources.tables import read_table


def user_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, from the lake; every record is written with its session for the recommender's event feed."""
    routed = read_lake(spark, activity_lake(spark, data_dir)).filter(~F.col("dead_letter")).select("event_type", "line")
    records = act.record_fields(routed, ["user_id", "time"])
    seen = session.materialize(
        visits.with_visits(records).withColumn("session_id", visits.session_id("user", "started")), "visit_records")
    return visits.visits(seen)


def lost_like_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes of successful adds that never reached the activity stream, sent again; each user's latest add of a title counts."""
    fields = ["event_type", "user_id", "imdbID"]
    received = liked_records(spark, data_dir, fields[1:]).select(*fields).distinct()
    expected = add_events(read_table(spark, data_dir, "favorite_requests"), title_ids(spark, data_dir))
    latest = expected.groupBy(*fields).agg(F.max_by(F.struct(*expected.columns), "change_id").alias("event"))
    lost = session.materialize(latest.join(received, fields, "left_anti").select("event.*"), "lost_likes")
    value = act.event_json(lost, ["event_type", "user_id", "imdbID", "title", "action", "source", "time"])
    files.publish_keyed(lost.withColumn("value", value), "user_id", "value", session.run_folder(spark, "recovered_like_stream"))
    return lost


def account_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move favorites and watch history to the account's email key, so that differently typed addresses share one list."""
    merged, aside = own.merge_spellings(favorites_change_apply(spark, data_dir))
    history, strangers = own.with_account_key(read_table(spark, data_dir, "watch_history"), "user_id")
    out = session.run_folder(spark, "account_key_migration")
    for name, rows in {"watch_history": history, "favorites_set_aside": aside, "watch_history_set_aside": strangers}.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(files.commit_snapshot(merged, f"{out}/favorites"))


def user_tables() -> dict[str, list[Column]]:
    """Every table with users' data, and where its rows name their user."""
    in_record = field_text(parse_object("data"), "user_id")
    return {"seed_likes": [F.col("user_id")], "activity_log": [F.col("partition_key"), in_record], "favorite_seed": [F.col("email")],
            "favorite_requests": [F.col("email")], "watch_history": [F.col("user_id")], "title_searches": [F.col("user_id")]}


def erase_users(spark: SparkSession, data_dir: str, requests: DataFrame, out: str) -> DataFrame:
    """Write every table of ``data_dir``, and its activity lake, to ``out`` without the users who ask for erasure.

    ``requests`` has one column, user_id, in any spelling; missing, empty and
    anonymous ones are nobody. Returns per dataset its rows and how many were
    erased. The requests are stored first and each dataset is complete once
    its ``_SUCCESS`` marker exists, so a run on the same ``out`` after a stop
    carries on with the same requests where the last one ended. The tables
    themselves stay as they are, for the caller to swap.
    """
    def once(name: str, rows, partitions: tuple[str, ...] = ()) -> DataFrame:
        if not session.folder_exists(spark, f"{out}/{name}/_SUCCESS"):
            rows().write.mode("overwrite").partitionBy(*partitions).parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    session.prepare(spark)
    users = once("requests", lambda: requests.select(norm_text("user_id").alias("user")).filter(~F.col("user").isin("", "anonymous")).distinct())
    counts = []
    for name, owners in user_tables().items():
        table = read_table(spark, data_dir, name)
        kept = once(f"{name}.parquet", lambda: own.owned_by(table, owners, users).filter(~F.col("erased")).drop("erased"))
        total = table.count()
        counts.append((name, total, total - kept.count()))
    # The lake holds one copy of every record of the log and goes by the log's decision.
    left = spark.read.parquet(f"{out}/activity_log.parquet").select("seq_no").distinct()
    once("lake", lambda: spark.read.parquet(activity_lake(spark, data_dir)).join(left, "seq_no", "left_semi"), tuple(LAKE_PARTITIONS))
    return spark.createDataFrame(counts, "dataset string, total_rows bigint, erased_rows bigint")
