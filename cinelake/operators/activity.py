"""Activity records: parsing, routing, dead letters and the reports built on them.

Every function accepts a batch or a streaming DataFrame unless it ranks or
counts distinct values; the streaming jobs in :mod:`cinelake.streaming` reuse
the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.json import field_is_string, field_is_truthy, field_text, field_type, parse_object
from cinelake.functions.text import norm_text

# The activity event types the front end emits.
EVENT_TYPES = [
    "movies_likes", "series_likes", "movies_search", "series_search", "user_login", "user_signup",
]
LIKE_TYPES = ["movies_likes", "series_likes"]
# Top-level fields exposed when a record is consumed.
CONSUMED_FIELDS = ["event_type", "user_id", "imdbID", "title", "time", "query", "type"]
# Required envelope fields of a produce request, in reporting order.
ENVELOPE_FIELDS = ["streamName", "partitionKey", "region", "event_type", "data"]
# ISO text with milliseconds and a literal Z, the format the stream uses for time.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


#: ISO times of the stream's records: to the second or finer, with or without a final Z, always UTC.
_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"


def event_seconds(time: Column | str) -> Column:
    """Epoch seconds of a record's ``time``, rounded down; NULL for text of another form and for impossible times."""
    time = F.col(time) if isinstance(time, str) else time
    return F.when(time.rlike(_EVENT_TIME), F.unix_seconds(F.try_to_timestamp(F.substring(time, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))))


def dedup_records(log: DataFrame) -> DataFrame:
    """One row per ``seq_no``: redelivered copies of a record are identical."""
    return log.dropDuplicates(["seq_no"])


def route_records(log: DataFrame) -> DataFrame:
    """Classify records: routed by their string ``event_type``, else dead-lettered.

    Output: ``seq_no, arrived_at, event_type, dead_letter, reason, line``.
    ``reason`` is ``not_json_object`` (bad JSON, null, arrays, empty text) or
    ``no_event_type`` (an object whose ``event_type`` is absent or not a string).
    """
    v = parse_object(F.col("data"))
    is_obj = v.isNotNull()
    has_type = is_obj & field_is_string(v, "event_type")
    reason = (
        F.when(~is_obj, F.lit("not_json_object"))
        .when(~has_type, F.lit("no_event_type"))
    )
    return log.select(
        "seq_no",
        "arrived_at",
        F.when(has_type, field_text(v, "event_type")).alias("event_type"),
        (~has_type).alias("dead_letter"),
        reason.alias("reason"),
        F.col("data").alias("line"),
    )


def consume_records(log: DataFrame, event_type: str | None = None) -> DataFrame:
    """Records whose data is a JSON object, with their top-level fields as text.

    Unparseable records are skipped silently; ``event_type`` keeps one type.
    """
    v = parse_object(F.col("data"))
    out = log.select(
        "seq_no", "arrived_at", v.alias("_v")
    ).filter(F.col("_v").isNotNull()).select(
        "seq_no", "arrived_at", *[field_text(F.col("_v"), f).alias(f) for f in CONSUMED_FIELDS]
    )
    if event_type is not None:
        out = out.filter(F.col("event_type") == F.lit(event_type))
    return out


def record_fields(lines: DataFrame, fields: list[str], line_col: str = "line") -> DataFrame:
    """Add top-level fields of the JSON ``line`` as text columns (NULL when absent)."""
    v = F.try_parse_json(F.col(line_col))
    return lines.select("*", *[field_text(v, f).alias(f"_f_{f}") for f in fields]).select(
        *[c for c in lines.columns if c not in fields],
        *[F.col(f"_f_{f}").alias(f) for f in fields],
    )


def type_counts(routed: DataFrame) -> DataFrame:
    """Routed records per ``event_type``; dead letters are not counted."""
    return (
        routed.filter(~F.col("dead_letter"))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def top_titles(likes: DataFrame, k: int = 10) -> DataFrame:
    """Per like type, the ``k`` titles liked by the most distinct users.

    ``likes`` has ``event_type, title, user_id``. The distinct count is planned
    as a two-level aggregation (title and user first), so a very popular title
    spreads over many tasks; the ranking filter lets Spark insert a per-task
    group limit before the window's shuffle, so only ``k`` rows per task and
    type move.
    """
    counts = (
        likes.filter(F.col("title").isNotNull())
        .groupBy("event_type", "title")
        .agg(F.countDistinct("user_id").alias("unique_viewers"))
    )
    w = Window.partitionBy("event_type").orderBy(F.desc("unique_viewers"), F.asc("title"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_type", F.col("rank").cast("int"), "title",
                F.col("unique_viewers").cast("bigint"))
    )


def approx_viewers(likes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per (event_type, title) from HyperLogLog sketches.

    The sketch (2^lg_k registers at most, sparse while a group is small) bounds
    memory per group; sketches merge map-side and could be stored and unioned
    across days.
    """
    return (
        likes.filter(F.col("title").isNotNull())
        .groupBy("event_type", "title")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).alias("est"))
        .select("event_type", "title", F.col("est").cast("double").alias("estimated_viewers"))
    )


def user_activity(records: DataFrame) -> DataFrame:
    """Per non-NULL ``user_id``: likes, searches, logins and sign-ups."""
    t = F.col("event_type")
    return (
        records.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if(t == "movies_likes").alias("movie_likes"),
            F.count_if(t == "series_likes").alias("series_likes"),
            F.count_if(t.isin("movies_search", "series_search")).alias("searches"),
            F.count_if(t == "user_login").alias("logins"),
            F.count_if(t == "user_signup").alias("signups"),
        )
    )


def orphan_likes(likes: DataFrame, movie_catalog: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Liked ids missing from their content type's catalog, with record and user counts.

    The likes are aggregated per (type, id) first, so the anti-join moves one
    row per id, not one per like.
    """
    known = movie_catalog.select(F.lit("movies_likes").alias("event_type"), "imdbID").unionByName(
        series_catalog.select(F.lit("series_likes").alias("event_type"), "imdbID")
    )
    per_id = (
        likes.filter(F.col("imdbID").isNotNull())
        .groupBy("event_type", "imdbID")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("user_id").alias("users"))
    )
    return per_id.join(known, ["event_type", "imdbID"], "left_anti").select(
        "event_type", "imdbID", F.col("records").cast("bigint"), F.col("users").cast("bigint")
    )


def backfill_events(seed: DataFrame, send_time: Column) -> DataFrame:
    """Seed like lines as five-field events stamped with ``send_time``.

    The key is ``user_id``, else ``imdbID``; lines without a key cannot be sent.
    """
    user = F.col("user_id")
    key = F.when(user.isNull() | (user == ""), F.col("imdbID")).otherwise(user)
    return seed.select(
        "line_no",
        key.alias("partition_key"),
        "event_type", "user_id", "imdbID", "title",
        F.date_format(send_time, ISO_MILLIS).alias("time"),
        (key.isNotNull() & (key != "")).alias("sent"),
    )


def event_json(df: DataFrame, fields: list[str]) -> Column:
    """The listed columns as one JSON object text (NULL fields as null)."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def build_envelopes(requests: DataFrame) -> DataFrame:
    """Validate produce requests and flatten accepted ones into keyed records.

    ``missing`` lists required fields that are absent, null, false, 0 or "";
    a body that is not a JSON object has ``missing`` NULL. The value is
    ``event_type`` followed by the fields of ``data``; an ``event_type`` inside
    ``data`` wins. ``data`` is spliced as JSON text, so numbers and nested
    objects keep their types.
    """
    v = parse_object(F.col("body"))
    missing = F.when(
        v.isNotNull(),
        F.filter(
            F.array(*[F.when(~field_is_truthy(v, f), F.lit(f)) for f in ENVELOPE_FIELDS]),
            lambda x: x.isNotNull(),
        ),
    )
    data = F.try_variant_get(v, "$.data", "variant")
    data_is_obj = F.coalesce(F.schema_of_variant(data).startswith("OBJECT"), F.lit(False))
    data_text = F.to_json(data)
    inner_type = F.try_variant_get(data, "$.event_type", "variant")
    inner_present = data_is_obj & F.schema_of_variant(inner_type).isNotNull()
    outer_json = F.to_json(F.try_variant_get(v, "$.event_type", "variant"))
    body_rest = F.regexp_replace(data_text, r"^\{", "")
    value = (
        F.when(inner_present, data_text)
        .when(data_is_obj & (data_text != "{}"), F.concat(F.lit('{"event_type":'), outer_json, F.lit(","), body_rest))
        .otherwise(F.concat(F.lit('{"event_type":'), outer_json, F.lit("}")))
    )
    event_type = F.when(inner_present, F.try_variant_get(data, "$.event_type", "string")).otherwise(
        field_text(v, "event_type")
    )
    accepted = F.coalesce(F.size(missing) == 0, F.lit(False))
    staged = requests.select("request_id", missing.alias("missing"), accepted.alias("accepted"),
                             field_text(v, "partitionKey").alias("pk"), value.alias("val"),
                             event_type.alias("et"))
    return staged.select(
        "request_id", "accepted", "missing",
        F.when(F.col("accepted"), F.col("pk")).alias("partition_key"),
        F.when(F.col("accepted"), F.col("et")).alias("event_type"),
        F.when(F.col("accepted"), F.col("val")).alias("value"),
    )


def search_events(searches: DataFrame) -> DataFrame:
    """Each search request as the ``movies_search`` / ``series_search`` event the UI sends."""
    user = F.col("user_id")
    return searches.select(
        "request_id",
        F.when(F.col("type") == "movie", F.lit("movies_search")).otherwise(F.lit("series_search")).alias("event_type"),
        F.when(user.isNull() | (user == ""), F.lit("anonymous")).otherwise(user).alias("user_id"),
        F.col("title").alias("query"),
        "type",
        F.lit("search_page").alias("source"),
        F.date_format(F.col("requested_at"), ISO_MILLIS).alias("time"),
    )


#: Upper bounds (seconds) of the arrival-lag buckets, with their names.
LAG_BUCKETS = [(60, "under_1m"), (3600, "1m_to_1h"), (86400, "1h_to_1d")]


def arrival_lag(records: DataFrame) -> DataFrame:
    """Routed records per (event_type, lag bucket), lag = arrival time - event time.

    ``time`` is ISO text with a ``Z`` or zone-less (read as UTC); records
    whose time does not parse fall in ``no_time``, records stamped after
    their arrival in ``negative``.
    """
    event_time = F.col("time").try_cast("timestamp")
    lag = (F.unix_micros("arrived_at") - F.unix_micros(event_time)) / F.lit(1e6)
    bucket = F.when(event_time.isNull(), F.lit("no_time")).when(lag < 0, F.lit("negative"))
    for bound, name in LAG_BUCKETS:
        bucket = bucket.when(lag < bound, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_1d"))
    return records.groupBy("event_type", bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("records")
    )


def cohort_retention(records: DataFrame) -> DataFrame:
    """Per week of sign-up: how many of its users were active in each week since.

    ``records`` has event_type, user_id and time, one row per routed record.
    Users are told apart without regard to letter case and outer white space.
    A user's weeks are gathered as a set, which stays small however active
    they are. Signed-out visitors and records without a valid time are left out.
    """
    week = F.to_date(F.date_trunc("week", F.timestamp_seconds(event_seconds("time"))))
    seen = records.select("event_type", norm_text("user_id").alias("user"), week.alias("week")).filter(
        ~F.col("user").isin("", "anonymous") & F.col("week").isNotNull())
    users = seen.groupBy("user").agg(F.min(F.when(F.col("event_type") == "user_signup", F.col("week"))).alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = users.filter("cohort_week IS NOT NULL").select("cohort_week", F.explode("weeks").alias("week"))
    counts = active.filter("week >= cohort_week").groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count("*").alias("active_users"))
    # All users of a cohort are active in the week they signed up.
    sizes = counts.filter("week_no = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_no", "cohort_users", "active_users")
