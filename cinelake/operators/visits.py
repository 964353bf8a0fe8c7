"""Visits: a user's activity records, grouped wherever they pause for long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import norm_text
from cinelake.operators.activity import LIKE_TYPES, event_seconds

#: A user who pauses longer than this starts a new visit.
PAUSE_SECONDS = 30 * 60


def event_micros(time: str) -> Column:
    """Epoch microseconds of a record's ``time``, further digits dropped; NULL where :func:`event_seconds` is."""
    digits = F.rpad(F.regexp_extract(time, r"\.(\d{1,6})", 1), 6, "0")
    return event_seconds(time) * 1_000_000 + digits.cast("long")


def with_visits(records: DataFrame) -> DataFrame:
    """Every distinct record of a signed-in user with the start of its visit.

    ``records`` has event_type, user_id, time and line; rows with equal lines
    are retries and count once. Adds user, at and started (both microseconds)
    and slot. Records without a valid time are left out.

    Records of one user within the same half hour always share a visit. So
    each user's half hours are summed up first, and only those sums are put
    in order: a user with a third of all records costs no task more than one
    row per half hour.
    """
    pause = PAUSE_SECONDS * 1_000_000
    seen = records.dropDuplicates(["line"]).select(
        "event_type", "line", norm_text("user_id").alias("user"), event_micros("time").alias("at"))
    seen = seen.filter(~F.col("user").isin("", "anonymous") & F.col("at").isNotNull()).withColumn("slot", F.expr(f"at div {pause}") - (F.col("at") < 0).cast("int"))
    slots = seen.groupBy("user", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("user").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    begun = slots.withColumn("begun", F.when(starts, F.col("first"))).withColumn("started", F.last("begun", ignorenulls=True).over(in_order))
    return seen.join(begun.select("user", "slot", "started"), ["user", "slot"])


def session_id(user: str, started: str) -> Column:
    return F.concat(F.lit("session_"), F.col(user), F.lit("_"), F.unix_seconds(F.timestamp_micros(started)).cast("string"))


def visits(seen: DataFrame) -> DataFrame:
    """One row per visit of :func:`with_visits`'s records, with what the user did in it."""
    return seen.groupBy("user", "started").agg(
        F.max("at").alias("ended"), F.count("*").alias("events"), F.count_if(F.col("event_type").isin(LIKE_TYPES)).alias("likes"),
        F.count_if(F.col("event_type").isin("movies_search", "series_search")).alias("searches"),
    ).select(session_id("user", "started").alias("session_id"), F.col("user").alias("user_id"), F.timestamp_micros("started").alias("started_at"),
             F.timestamp_micros("ended").alias("ended_at"), "events", "likes", "searches")
