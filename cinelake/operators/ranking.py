"""Number the rows of a large table in order, without sending them to one task."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, counted from 1 in the given order. Rows are dealt by ranges, and each range only needs the sizes of those before it."""
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    sizes = sorted(placed.groupBy("_range").count().collect())  # one row per task
    before = itertools.accumulate((n for _, n in sizes), initial=0)
    starts = rows.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)], "_range long, _before long")
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(starts), "_range").withColumn("rank", F.col("_before") + place + 1).drop("_range", "_place", "_before")
