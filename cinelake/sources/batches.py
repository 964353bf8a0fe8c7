"""Tables that a stream extends batch by batch.

Under a table's root, ``piece=batch-<n>`` holds what batch ``n`` added, and
``piece=all-<n>`` holds everything before batch ``n``, so that readers don't
open ever more small files. A folder counts once its ``_SUCCESS`` marker
exists; a batch that is run again replaces its own folder. Folders older than
the newest ``piece=all-<n>`` are no longer read, except ``piece=all-0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _committed(spark: SparkSession, root: str, kind: str) -> list[int]:
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(p.getName().split("-")[1]) for p in found if p.getName().startswith(f"piece={kind}-") and fs.exists(Path(p, "_SUCCESS")))


def write_batch(rows: DataFrame, root: str, number: int, kind: str = "batch", by: str | None = None) -> None:
    """Write batch ``number``, or with ``kind="all"`` everything before it; ``by`` names a column that gets a folder per value."""
    if by:  # few files for each value, but several tasks for one that holds many rows
        rows = rows.hint("rebalance", by)
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{root}/piece={kind}-{number}")


def has_merged(spark: SparkSession, root: str, number: int) -> bool:
    return number in _committed(spark, root, "all")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None, after: int | None = None) -> DataFrame:
    """The rows of all batches below ``before`` (all without it), or only of those above ``after``."""
    folders, start = [], -1 if after is None else after + 1
    if after is None:
        merged = [n for n in _committed(spark, root, "all") if before is None or n <= before]
        if merged:
            start = merged[-1]
            folders.append(f"{root}/piece=all-{start}")
    folders += [f"{root}/piece=batch-{n}" for n in _committed(spark, root, "batch") if n >= start and (before is None or n < before)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).drop("piece")


def last_batch(spark: SparkSession, root: str) -> int:
    """The number of the newest batch, -1 without one."""
    return max(_committed(spark, root, "batch"), default=-1)


def merge_batches(rows: DataFrame, root: str, by: str | None = None) -> None:
    """Store ``rows``, made from all batches so far, in their place."""
    write_batch(rows, root, last_batch(rows.sparkSession, root) + 1, "all", by)
