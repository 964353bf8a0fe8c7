"""File readers and writers: header CSV, keyed snapshots, keyed publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that make text survive a write and a read unchanged: doubled
# quotes inside quoted fields, embedded line breaks, outer spaces kept.
# Two noncharacters, which Unicode bars from text, stand for NULL when a file is read.
NULL_MARK = "\uffff\ufffe"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, p


def catalog_csv_scan(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a raw header CSV with every column as text; unquoted empty fields are NULL, quoted ones "".

    ``multiLine`` keeps quoted line breaks inside one record but makes a file
    unsplittable; turn it off for large files known to have none.
    """
    opts = dict(CSV_OPTIONS, multiLine=str(multiline).lower(), inferSchema="false", nullValue=NULL_MARK)
    return spark.read.options(**opts).csv(path)


def write_csv(df: DataFrame, folder: str) -> str:
    """Write a header CSV folder in parallel; every part file has the header."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return folder


def new_version(spark: SparkSession, root: str) -> str:
    """A folder ``v=<n>`` of ``root`` that no earlier run has written to."""
    jvm, fs, p = _hadoop(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    last = max((int(n[2:]) for n in names if n.startswith("v=")), default=-1)
    return f"{root.rstrip('/')}/v={last + 1:010d}"


def read_csv_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`.

    The writer quotes empty text (``""``) and leaves NULL fields empty; a
    ``nullValue`` that never occurs keeps the two apart on the way back.
    """
    return spark.read.options(**CSV_OPTIONS, nullValue=NULL_MARK).schema(schema).csv(path)


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Committed snapshot folders (``v=<n>`` holding ``_SUCCESS``), oldest first."""
    jvm, fs, p = _hadoop(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")):
            names.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


def current_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    snaps = list_snapshots(spark, root)
    return spark.read.parquet(snaps[-1]) if snaps else None


def commit_snapshot(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as the next snapshot; the previous one is never modified.

    Readers switch to the new snapshot once its ``_SUCCESS`` marker exists.
    A fixed ``version`` (a stream's batch id) makes a retried write harmless.
    """
    spark = df.sparkSession
    if version is None:
        snaps = list_snapshots(spark, root)
        version = int(snaps[-1].rsplit("v=", 1)[1]) + 1 if snaps else 0
    path = f"{root.rstrip('/')}/v={version:010d}"
    df.write.mode("overwrite").parquet(path)
    return path


def publish_keyed(df: DataFrame, key: str, value: str, folder: str, shards: int = 4) -> str:
    """Append (key, value) records to a sharded log folder, as a keyed stream would.

    Like the stream, a key always lands in the same shard (a hash of the key),
    so a consumer reading one shard sees all records of its keys. No shuffle:
    every task writes its own file per shard, so a hot key costs no skew.
    """
    (
        df.select(F.col(key).alias("key"), F.col(value).alias("value"))
        .withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
        .write.mode("append")
        .partitionBy("shard")
        .parquet(folder)
    )
    return folder


ITEMS_SCHEMA = ["ITEM_ID", "Title", "Genre"]
INTERACTIONS_SCHEMA = ["USER_ID", "ITEM_ID", "TIMESTAMP"]


def training_data_import(spark: SparkSession, items_path: str, interactions_path: str) -> tuple[DataFrame, DataFrame]:
    """Read recommender training CSVs under their fixed schemas.

    Columns are taken by header name (a positional schema would silently
    bind the wrong columns); ``TIMESTAMP`` is parsed with ``try_cast`` and rows
    it cannot parse keep a NULL for the validator to quarantine.
    """
    items = spark.read.options(**CSV_OPTIONS).csv(items_path)
    interactions = spark.read.options(**CSV_OPTIONS).csv(interactions_path)
    for df, cols, name in ((items, ITEMS_SCHEMA, "items"), (interactions, INTERACTIONS_SCHEMA, "interactions")):
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"{name} file lacks columns: {missing}")
    return (
        items.select(*ITEMS_SCHEMA),
        interactions.select(
            "USER_ID", "ITEM_ID", F.col("TIMESTAMP").try_cast("bigint").alias("TIMESTAMP")
        ),
    )
