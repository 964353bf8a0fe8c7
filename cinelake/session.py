"""Session settings and shared work folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # A JSON object repeating a key keeps its last value, as JSON parsers of
    # the producers do, instead of failing to parse.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Rows sent to Python may hold long texts and vectors: few at a time, or a
    # batch grows with the table until it has ten thousand of them.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    # Jobs cut long lineages with checkpoint(), which needs the shared folder.
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local session without that setting a private temporary folder is
    created and registered, so tests and single-machine runs work; a cluster
    session must name a shared folder, because executors may be lost and
    everything written here has to outlive them.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running cinelake jobs"
            )
        root = tempfile.mkdtemp(prefix="cinelake-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    root = shared_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}{job}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def input_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file of these tables is added, removed or rewritten."""
    jvm, seen = spark.sparkContext._jvm, []
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts lineage the way a checkpoint does (the data outlives lost
    executors), in a columnar, compressed form that later stages read with
    column pruning. What was shuffled for it is of no more use then and leaves
    the disk at once, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path, cleanup = run_folder(spark, name), spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, cleanup)
    return spark.read.parquet(path)
