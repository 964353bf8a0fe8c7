"""What one task holds does not grow with the table."""

import re
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cinelake import session


def test_python_gets_few_rows_at_a_time(spark):
    session.prepare(spark)

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [len(batch)]})

    found = [r["n"] for r in spark.range(0, 3000, 1, 1).mapInPandas(sizes, "n int").collect()]
    assert sum(found) == 3000 and max(found) <= 500


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))

    before = shuffled()
    session.materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    # They are removed in the background.
    until = time.monotonic() + 10
    while shuffled() > before and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffled() <= before
