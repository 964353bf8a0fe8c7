"""Infrastructure lifecycle events: how long each resource took to create."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "CREATE_IN_PROGRESS"
ENDS = ["CREATE_COMPLETE", "CREATE_FAILED"]


def lifecycle_durations(events: DataFrame) -> DataFrame:
    """Per resource (stack, logical id; the stack itself excluded): seconds from
    the earliest start to the earliest end at or after it, and whether it
    succeeded. A failure at the same instant as a completion counts as failed.
    """
    res = ["stack_name", "LogicalResourceId"]
    rows = events.filter(F.col("LogicalResourceId") != F.col("stack_name"))
    starts = rows.filter(F.col("ResourceStatus") == START).groupBy(*res).agg(
        F.min(F.struct("Timestamp", "event_id", "ResourceType")).alias("s")
    )
    ends = rows.filter(F.col("ResourceStatus").isin(ENDS)).select(
        *res, "Timestamp", (F.col("ResourceStatus") == "CREATE_COMPLETE").alias("ok")
    )
    paired = ends.join(starts, res).filter(F.col("Timestamp") >= F.col("s.Timestamp"))
    # Earliest end; at equal times a failure (ok = false) sorts first.
    first_end = paired.groupBy(*res).agg(
        F.min(F.struct("Timestamp", "ok")).alias("e"), F.first("s").alias("s")
    )
    seconds = (F.unix_micros(F.col("e.Timestamp")) - F.unix_micros(F.col("s.Timestamp"))) / F.lit(1e6)
    return first_end.select(
        *res, F.col("s.ResourceType").alias("ResourceType"), seconds.alias("seconds"),
        F.col("e.ok").alias("success"),
    ).orderBy(F.desc("seconds"))
