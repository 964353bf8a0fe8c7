"""The activity lake: routed records in one folder per event type, dead letters apart.

Layout under a lake root (Hive-style partition folders, Parquet files)::

    kind=events/folder=<type>/   seq_no, arrived_at, event_type, line
    kind=errors/folder=unusable/   seq_no, arrived_at, line, reason

An event type that cannot name a folder (empty, or too long for a file
system) gets one named by its hash; the column in the files keeps it exactly.

Both the batch writer and the streaming file sink write this layout; reading
through the root honours the streaming sink's commit log, so files of failed
attempts are never seen, and asking for event types reads only their folders.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import folder_exists

LAKE_PARTITIONS = ["kind", "folder"]
LONGEST_NAME = 60


def folder_name(event_type: Column) -> Column:
    """The lake folder of an event type: its name, or the name's hash where that is no safe folder name."""
    plain = event_type.rlike(f"^[A-Za-z_][A-Za-z0-9_-]{{0,{LONGEST_NAME - 1}}}$") & ~event_type.startswith("_")
    return F.when(plain, event_type).otherwise(F.concat(F.lit("type-"), F.sha2(event_type, 256)))


def lake_rows(routed: DataFrame) -> DataFrame:
    """Routed/dead-lettered records in the lake's column layout."""
    return routed.select(
        "seq_no", "arrived_at", "line", "reason",
        F.when(F.col("dead_letter"), F.lit("errors")).otherwise(F.lit("events")).alias("kind"),
        "event_type",
        F.when(F.col("dead_letter"), F.lit("unusable")).otherwise(folder_name(F.col("event_type"))).alias("folder"),
    )


def write_lake(routed: DataFrame, root: str) -> str:
    """Batch-write routed records; every task writes its own files into each folder."""
    (
        lake_rows(routed)
        .write.mode("append")
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(root)
    )
    return root


def read_lake(spark: SparkSession, root: str, event_types: list[str] | None = None,
              errors: bool = False) -> DataFrame:
    """Lake records as ``seq_no, arrived_at, event_type, dead_letter, reason, line``."""
    df = spark.read.parquet(root)
    if errors:
        df = df.filter(F.col("kind") == "errors")
    elif event_types is not None:
        folders = [folder_name(F.lit(t)) for t in event_types]
        df = df.filter((F.col("kind") == "events") & F.col("folder").isin(folders) & F.col("event_type").isin(event_types))
    return df.select(
        "seq_no", "arrived_at", "event_type",
        (F.col("kind") == "errors").alias("dead_letter"), "reason", "line",
    )


def type_folders(root: str, event_types: list[str]) -> list[str]:
    """Folder prefixes of the given types, as a report manifest would list them."""
    base = root.rstrip("/")
    return [f"{base}/kind=events/folder={t}" for t in event_types]


def scan_prefixes(spark: SparkSession, prefixes: list[str], format: str = "parquet") -> DataFrame:
    """Every lake record under the prefixes as ``seq_no, line``, recursively, whatever the folder naming.

    The event type is taken from the record, not from the path. Prefixes
    without a folder are passed over, as a type that no record has yet gets
    none. ``format`` is ``parquet``, or ``json`` for files of one JSON record
    a line, as a delivery stream writes them; those have no ``seq_no`` (NULL).
    """
    found = [p for p in prefixes if folder_exists(spark, p)]
    if not found:
        return spark.createDataFrame([], "seq_no bigint, line string")
    reader = spark.read.option("recursiveFileLookup", "true")
    if format == "json":
        return reader.text(found).select(F.lit(None).cast("bigint").alias("seq_no"), F.col("value").alias("line"))
    return reader.parquet(*found).select("seq_no", "line")


def manifest_prefixes(spark: SparkSession, manifest_path: str) -> list[str]:
    """Folder prefixes listed by a report manifest (``fileLocations[].URIPrefixes[]``).

    A manifest is one small JSON document; its prefix list is the only thing
    brought to the driver.
    """
    doc = spark.read.option("multiLine", "true").json(manifest_path)
    rows = doc.select(F.explode("fileLocations").alias("loc")).select(
        F.explode("loc.URIPrefixes").alias("prefix")
    ).collect()
    return [r["prefix"] for r in rows]


def manifest_scan(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Every lake record under a manifest's prefixes, read recursively.

    The manifest's ``globalUploadSettings.format`` says whether the files are
    ``JSON`` lines; without it they are Parquet.
    """
    doc = spark.read.option("multiLine", "true").json(manifest_path)
    settings = doc.schema["globalUploadSettings"].dataType.names if "globalUploadSettings" in doc.columns else []
    named = doc.select(F.lower("globalUploadSettings.format")).first()[0] if "format" in settings else None
    return scan_prefixes(spark, manifest_prefixes(spark, manifest_path), named or "parquet")


def deliver_json_lines(records: DataFrame, root: str, event_types: list[str]) -> str:
    """Write the records' ``line`` as files of one JSON record a line, in a folder per type, and a manifest that lists the folders.

    Returns the manifest's path, which :func:`manifest_scan` takes. Line
    breaks between a record's fields are dropped.
    """
    spark = records.sparkSession
    lines = records.filter(F.col("event_type").isin(event_types)).select("event_type", F.to_json(F.parse_json("line")).alias("value"))
    lines.write.partitionBy("event_type").text(f"{root}/records")
    manifest = {"fileLocations": [{"URIPrefixes": [f"{root}/records/event_type={t}" for t in event_types]}], "globalUploadSettings": {"format": "JSON"}}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.text(f"{root}/manifest")
    return f"{root}/manifest"
