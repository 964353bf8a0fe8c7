"""Activity jobs: landing the stream in the lake, and the reports read from it.

The lake is the hand-off between the stream and the reports: the routing job
writes it once, with each record exactly once, and every report reads only
the event-type folders it needs (partition pruning) and only the columns it
needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.operators import activity as act
from cinelake.plans.catalog import cleaned_catalog
from cinelake.sources import files
from cinelake.sources.lake import read_lake, scan_prefixes, type_folders, write_lake
from cinelake.sources.tables import read_table, table_path
from cinelake.streaming import activity as stream_jobs
from cinelake.streaming.replay import replay

_LAKES: dict[tuple[str, str], str] = {}


def build_lake(spark: SparkSession, log_path: str, lake_root: str) -> str:
    """Batch form of the routing job: dedup, route and write the whole log."""
    log = spark.read.parquet(log_path)
    return write_lake(act.route_records(act.dedup_records(log)), lake_root)


def activity_lake(spark: SparkSession, data_dir: str) -> str:
    """The lake of a data folder's activity log, built anew when the log's files change."""
    session.prepare(spark)
    log_path = table_path(data_dir, "activity_log")
    key = (session.shared_root(spark), session.input_version(spark, log_path))
    if key not in _LAKES:
        _LAKES[key] = build_lake(spark, log_path, session.run_folder(spark, "activity_lake"))
    return _LAKES[key]


def liked_records(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    lake = activity_lake(spark, data_dir)
    likes = read_lake(spark, lake, act.LIKE_TYPES).select("event_type", "line")
    return act.record_fields(likes, fields).drop("line")


def run_stream_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def activity_lake_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the activity stream into the lake, then read the lake back.

    Runs the streaming routing job until the log is drained; a second run on
    the same checkpoint would find nothing new.
    """
    session.prepare(spark)
    run = session.run_folder(spark, "activity_lake_routing")
    stream = stream_jobs.parquet_stream(spark, table_path(data_dir, "activity_log"))
    run_stream_to_end(stream_jobs.start_lake_routing(stream, f"{run}/lake", f"{run}/_checkpoint"))
    return read_lake(spark, f"{run}/lake").select(
        "seq_no", "event_type", "dead_letter", "reason", "line"
    )


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each activity record on exactly once, dropping redelivered copies."""
    session.prepare(spark)
    run = session.run_folder(spark, "stream_redelivery_dedup")
    stream = stream_jobs.parquet_stream(spark, table_path(data_dir, "activity_log"))
    run_stream_to_end(stream_jobs.start_dedup(stream, f"{run}/out", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/out")


def streaming_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-type counts of distinct routed records, maintained by a stream."""
    session.prepare(spark)
    run = session.run_folder(spark, "streaming_event_type_counts")
    replay(read_table(spark, data_dir, "activity_log"), "seq_no",
           lambda stream: stream_jobs.start_type_counts(stream, f"{run}/out", f"{run}/_checkpoint"))
    return stream_jobs.latest_snapshot(spark, f"{run}/out")


def streaming_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten liked titles per like type, maintained by a stream."""
    session.prepare(spark)
    run = session.run_folder(spark, "streaming_top_titles")
    replay(read_table(spark, data_dir, "activity_log"), "seq_no",
           lambda stream: stream_jobs.start_top_titles(stream, f"{run}/out", f"{run}/_checkpoint"))
    return stream_jobs.latest_snapshot(spark, f"{run}/out")


def activity_stream_consume(spark: SparkSession, data_dir: str, event_type: str | None = None) -> DataFrame:
    """Everything on the stream that parses as a JSON object, once per seq_no."""
    session.prepare(spark)
    log = read_table(spark, data_dir, "activity_log")
    return act.consume_records(act.dedup_records(log.select("seq_no", "arrived_at", "data")), event_type)


def top_liked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten titles liked by the most distinct users, per like type, from the lake."""
    return act.top_titles(liked_records(spark, data_dir, ["title", "user_id"]), 10)


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users per liked title, from the lake."""
    return act.approx_viewers(liked_records(spark, data_dir, ["title", "user_id"]))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed records per event type, from the lake."""
    lake = activity_lake(spark, data_dir)
    return act.type_counts(read_lake(spark, lake).select("event_type", "dead_letter"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: likes, searches, logins and sign-ups, from the lake."""
    lake = activity_lake(spark, data_dir)
    routed = read_lake(spark, lake, event_types=None).filter(~F.col("dead_letter"))
    users = act.record_fields(routed.select("event_type", "line"), ["user_id"])
    return act.user_activity(users)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late routed records land after their event time, per event type, from the lake."""
    lake = activity_lake(spark, data_dir)
    routed = read_lake(spark, lake).filter(~F.col("dead_letter"))
    return act.arrival_lag(act.record_fields(routed.select("event_type", "arrived_at", "line"), ["time"]))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each sign-up week come back in the weeks after, from the lake."""
    routed = read_lake(spark, activity_lake(spark, data_dir)).filter(~F.col("dead_letter"))
    return act.cohort_retention(act.record_fields(routed.select("event_type", "line"), ["user_id", "time"]))


def orphan_like_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked ids the cleaned catalog of their content type does not know."""
    likes = liked_records(spark, data_dir, ["imdbID", "user_id"])
    return act.orphan_likes(
        likes, cleaned_catalog(spark, data_dir, "movie"), cleaned_catalog(spark, data_dir, "series")
    )


def report_dataset_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's five-column like datasets, read from the lake's like folders.

    Every file under the folder prefixes is read recursively, deduplicated by
    ``seq_no`` and snapshotted for the report. Folders named by the bare type
    count as well; a like type without records has no folder.
    """
    lake = activity_lake(spark, data_dir)
    fields = ["event_type", "user_id", "imdbID", "time", "title"]
    folders = type_folders(lake, act.LIKE_TYPES) + [f"{lake}/{t}" for t in act.LIKE_TYPES]
    records = scan_prefixes(spark, folders).dropDuplicates(["seq_no"])
    dataset = act.record_fields(records, fields).select(*fields)
    snap = files.commit_snapshot(dataset, session.run_folder(spark, "report_dataset"))
    return spark.read.parquet(snap)


SEND_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def like_events_backfill(spark: SparkSession, data_dir: str, send_time: dt.datetime = SEND_TIME) -> DataFrame:
    """Replay the seed like lines as five-field events stamped with ``send_time``.

    Sendable events are published as JSON under their partition key; the
    returned rows report every line, with ``sent`` telling which went out.
    """
    session.prepare(spark)
    seed = read_table(spark, data_dir, "seed_likes")
    events = act.backfill_events(seed, F.lit(send_time).cast("timestamp"))
    value = act.event_json(events, ["event_type", "user_id", "imdbID", "title", "time"])
    out = session.run_folder(spark, "like_events_backfill")
    files.publish_keyed(events.filter("sent").withColumn("value", value), "partition_key", "value", f"{out}/stream")
    events.agg(F.count_if("sent").alias("sent"), F.count(F.lit(1)).alias("total")).write.mode(
        "overwrite"
    ).parquet(f"{out}/report")
    return events


def event_envelope_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate producer requests; publish accepted records, quarantine the rest."""
    session.prepare(spark)
    built = act.build_envelopes(read_table(spark, data_dir, "produce_requests"))
    out = session.run_folder(spark, "event_envelope_publish")
    built.write.mode("overwrite").parquet(f"{out}/_all")
    result = spark.read.parquet(f"{out}/_all")
    files.publish_keyed(result.filter("accepted"), "partition_key", "value", f"{out}/stream")
    result.filter(~F.col("accepted")).select("request_id", "missing").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return result


def search_activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request as the search event the front end sends, published by user."""
    session.prepare(spark)
    events = act.search_events(read_table(spark, data_dir, "title_searches"))
    out = session.run_folder(spark, "search_activity_events")
    value = act.event_json(events, ["event_type", "user_id", "time", "query", "type", "source"])
    files.publish_keyed(events.withColumn("value", value), "user_id", "value", out)
    return events


# Reference SQL (DuckDB dialect) over the raw tables, for tests: what each
# report returns, stated without the lake.
ROUTED_RECORDS_SQL = """
WITH rec AS (
    SELECT seq_no, any_value(arrived_at) AS arrived_at, any_value(data) AS data
    FROM activity_log GROUP BY seq_no
), obj AS (
    SELECT seq_no, arrived_at, data,
           CASE WHEN json_valid(data) THEN
               CASE WHEN json_type(data::JSON) = 'OBJECT' THEN data::JSON END
           END AS j
    FROM rec
)
SELECT seq_no, arrived_at, data, j,
       CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN j->>'$.event_type' END AS event_type
FROM obj
"""

ACTIVITY_LAKE_ROUTING_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL})
SELECT seq_no, event_type, event_type IS NULL AS dead_letter,
       CASE WHEN j IS NULL THEN 'not_json_object'
            WHEN event_type IS NULL THEN 'no_event_type' END AS reason,
       data AS line
FROM r
"""

EVENT_TYPE_COUNTS_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL})
SELECT event_type, count(*) AS events FROM r WHERE event_type IS NOT NULL GROUP BY event_type
"""

TOP_LIKED_TITLES_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL}),
g AS (
    SELECT event_type, j->>'$.title' AS title, count(DISTINCT j->>'$.user_id') AS unique_viewers
    FROM r
    WHERE event_type IN ('movies_likes', 'series_likes') AND j->>'$.title' IS NOT NULL
    GROUP BY 1, 2
)
SELECT event_type, CAST(rank AS INTEGER) AS rank, title, unique_viewers
FROM (SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY unique_viewers DESC, title) AS rank FROM g)
WHERE rank <= 10
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL})
SELECT j->>'$.user_id' AS user_id,
       count(*) FILTER (WHERE event_type = 'movies_likes') AS movie_likes,
       count(*) FILTER (WHERE event_type = 'series_likes') AS series_likes,
       count(*) FILTER (WHERE event_type IN ('movies_search', 'series_search')) AS searches,
       count(*) FILTER (WHERE event_type = 'user_login') AS logins,
       count(*) FILTER (WHERE event_type = 'user_signup') AS signups
FROM r WHERE event_type IS NOT NULL AND j->>'$.user_id' IS NOT NULL
GROUP BY 1
"""

ACTIVITY_STREAM_CONSUME_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL})
SELECT seq_no, arrived_at, j->>'$.event_type' AS event_type, j->>'$.user_id' AS user_id,
       j->>'$.imdbID' AS imdbID, j->>'$.title' AS title, j->>'$.time' AS time,
       j->>'$.query' AS query, j->>'$.type' AS type
FROM r WHERE j IS NOT NULL
"""

STREAM_REDELIVERY_DEDUP_SQL = """
SELECT seq_no, any_value(shard_id) AS shard_id, any_value(partition_key) AS partition_key,
       any_value(arrived_at) AS arrived_at, any_value(data) AS data
FROM activity_log GROUP BY seq_no
"""

ORPHAN_LIKE_IDS_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL}),
movie_ids AS (
    SELECT DISTINCT imdbID FROM movie_titles
    WHERE imdbID IS NOT NULL
),
series_ids AS (
    SELECT DISTINCT imdbID FROM series_titles
    WHERE imdbID IS NOT NULL AND imdbID NOT IN ('', 'N/A', 'n/a', 'NA')
      AND ITEM_ID IS NOT NULL AND ITEM_ID NOT IN ('', 'N/A', 'n/a', 'NA')
),
likes AS (
    SELECT event_type, j->>'$.imdbID' AS imdbID, j->>'$.user_id' AS user_id
    FROM r WHERE event_type IN ('movies_likes', 'series_likes') AND j->>'$.imdbID' IS NOT NULL
)
SELECT event_type, imdbID, count(*) AS records, count(DISTINCT user_id) AS users
FROM likes l
WHERE NOT EXISTS (
    SELECT 1 FROM movie_ids m WHERE l.event_type = 'movies_likes' AND m.imdbID = l.imdbID
) AND NOT EXISTS (
    SELECT 1 FROM series_ids s WHERE l.event_type = 'series_likes' AND s.imdbID = l.imdbID
)
GROUP BY 1, 2
"""

LIKE_EVENTS_BACKFILL_SQL = """
SELECT line_no,
       CASE WHEN user_id IS NULL OR user_id = '' THEN imdbID ELSE user_id END AS partition_key,
       event_type, user_id, imdbID, title,
       '2024-07-01T00:00:00.000Z' AS time,
       coalesce(CASE WHEN user_id IS NULL OR user_id = '' THEN imdbID ELSE user_id END, '') <> '' AS sent
FROM seed_likes
"""

SEARCH_ACTIVITY_EVENTS_SQL = """
SELECT request_id,
       CASE WHEN type = 'movie' THEN 'movies_search' ELSE 'series_search' END AS event_type,
       CASE WHEN user_id IS NULL OR user_id = '' THEN 'anonymous' ELSE user_id END AS user_id,
       title AS query, type, 'search_page' AS source,
       strftime(timezone('UTC', requested_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS time
FROM title_searches
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL}),
t AS (
    SELECT event_type, arrived_at,
           TRY_CAST(regexp_replace(j->>'$.time', 'Z$', '') AS TIMESTAMP) AS et
    FROM r WHERE event_type IS NOT NULL
),
l AS (SELECT event_type, et, (epoch_us(arrived_at) - epoch_us(et)) / 1e6 AS lag FROM t)
SELECT event_type,
       CASE WHEN et IS NULL THEN 'no_time' WHEN lag < 0 THEN 'negative' WHEN lag < 60 THEN 'under_1m'
            WHEN lag < 3600 THEN '1m_to_1h' WHEN lag < 86400 THEN '1h_to_1d' ELSE 'over_1d' END AS lag_bucket,
       count(*) AS records
FROM l GROUP BY 1, 2
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH r AS ({ROUTED_RECORDS_SQL}),
t AS (
    SELECT event_type, lower(regexp_replace(j->>'$.user_id', '^\\s+|\\s+$', '', 'g')) AS u,
           CASE WHEN regexp_full_match(j->>'$.time', '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d+)?Z?')
                THEN CAST(date_trunc('week', TRY_CAST(left(j->>'$.time', 19) AS TIMESTAMP)) AS DATE) END AS week
    FROM r WHERE event_type IS NOT NULL
),
s AS (SELECT DISTINCT event_type, u, week FROM t WHERE u NOT IN ('', 'anonymous') AND week IS NOT NULL),
c AS (SELECT u, min(week) AS cohort_week FROM s WHERE event_type = 'user_signup' GROUP BY u)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no,
       (SELECT count(*) FROM c d WHERE d.cohort_week = c.cohort_week) AS cohort_users, count(DISTINCT u) AS active_users
FROM c JOIN s USING (u) WHERE week >= cohort_week GROUP BY 1, 2
"""
