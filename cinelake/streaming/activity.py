"""Structured Streaming jobs over the activity stream.

All jobs read the stream as files (``readStream``), keep their progress in a
checkpoint folder and run until the source is drained with an
``availableNow`` trigger, or continuously with a processing-time trigger.
Redelivered copies share a ``seq_no``; they are dropped exactly, with one
state entry per ``seq_no`` on the RocksDB state store. When the source
guarantees arrival order, passing ``retention`` bounds that state with a
watermark on ``arrived_at`` (a copy cannot arrive after the original has left
the stream); without that guarantee a watermark could drop late originals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.json import field_text, parse_object
from cinelake.operators.activity import LIKE_TYPES, route_records
from cinelake.sources.lake import LAKE_PARTITIONS, lake_rows

#: Longest time a record stays on the stream, hence the longest gap between copies.
STREAM_RETENTION = "24 hours"
#: State store for stateful streams: RocksDB keeps large state on local disk
#: and snapshots it to the checkpoint, instead of holding it all in the heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Select the RocksDB state store for streams started from now on."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def parquet_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet folder (or a single file) as a stream, e.g. the activity log."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source treats a plain path as a folder; a single file is given as a
    glob that matches only itself.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def without_redeliveries(stream: DataFrame, retention: str | None = None) -> DataFrame:
    """Drop redelivered copies (same ``seq_no``).

    Exact by default. With ``retention`` (e.g. :data:`STREAM_RETENTION`) the
    state is bounded by a watermark on ``arrived_at``; use it only for
    sources that deliver in arrival order.
    """
    if retention is None:
        return stream.dropDuplicates(["seq_no"])
    return stream.withWatermark("arrived_at", retention).dropDuplicatesWithinWatermark(["seq_no"])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_lake_routing(stream: DataFrame, lake_root: str, checkpoint: str,
                       available_now: bool = True, interval: str = "60 seconds",
                       retention: str | None = None) -> StreamingQuery:
    """Land every record once: routed ones in their type folder, dead letters apart.

    A single file sink partitioned by (kind, event_type) commits each batch
    atomically through its log, so a restart neither repeats nor loses records.
    """
    use_rocksdb(stream.sparkSession)
    routed = route_records(without_redeliveries(stream, retention))
    writer = (
        lake_rows(routed).writeStream.format("parquet")
        .partitionBy(*LAKE_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(lake_root)


def start_dedup(stream: DataFrame, out: str, checkpoint: str,
                available_now: bool = True, interval: str = "60 seconds",
                retention: str | None = None) -> StreamingQuery:
    """Pass each record on exactly once into a Parquet table."""
    use_rocksdb(stream.sparkSession)
    writer = (
        without_redeliveries(stream, retention)
        .select("seq_no", "shard_id", "partition_key", "arrived_at", "data")
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(out)


def _snapshot_writer(out: str, shape=None):
    """foreachBatch body writing the current result under its batch id.

    Overwriting ``batch_id=<n>`` makes a retried batch harmless; readers take
    the highest committed batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        df = shape(batch) if shape else batch
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id:010d}")

    return write


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The result written by the last batch of a snapshot-writing stream."""
    df = spark.read.parquet(out)
    last = df.agg(F.max("batch_id")).first()[0]
    return df.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def start_type_counts(stream: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True, interval: str = "60 seconds",
                      retention: str | None = None) -> StreamingQuery:
    """Per event type, the count of distinct routed records, kept current."""
    use_rocksdb(stream.sparkSession)
    routed = route_records(without_redeliveries(stream, retention)).filter(~F.col("dead_letter"))
    counts = routed.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(out))
    )
    return _trigger(writer, available_now, interval).start()


def start_top_titles(stream: DataFrame, out: str, checkpoint: str, k: int = 10,
                     available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """The top liked titles kept current over the stream.

    State holds one entry per distinct (type, title, user), so a like repeated
    in a later batch or redelivered counts once; per-title counts are a
    streaming aggregation emitted in update mode (only titles whose count
    changed). Counts never decrease, so the new top ``k`` lies within the
    previous top ``k`` plus this batch's updated titles: each batch ranks that
    small set, not every title.
    """
    use_rocksdb(stream.sparkSession)
    spark = stream.sparkSession
    routed = route_records(stream).filter(F.col("event_type").isin(LIKE_TYPES))
    v = parse_object(F.col("line"))
    likes = routed.select(
        "event_type", field_text(v, "title").alias("title"), field_text(v, "user_id").alias("user_id")
    ).filter(F.col("title").isNotNull())
    pairs = likes.dropDuplicates(["event_type", "title", "user_id"])
    counts = pairs.groupBy("event_type", "title").agg(F.count("user_id").alias("unique_viewers"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = _previous_snapshot(spark, out, batch_id)
        changed = batch.select("event_type", "title", "unique_viewers")
        if prev is not None:
            changed = changed.unionByName(prev.select("event_type", "title", "unique_viewers"))
        current = changed.groupBy("event_type", "title").agg(F.max("unique_viewers").alias("unique_viewers"))
        _rank_counts(current, k).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id:010d}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return _trigger(writer, available_now, interval).start()


def _previous_snapshot(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The newest committed ``batch_id=<n>`` snapshot with ``n`` below ``batch_id``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if n < batch_id:
                done.append(n)
    if not done:
        return None
    return spark.read.parquet(f"{out.rstrip('/')}/batch_id={max(done):010d}")


def _rank_counts(counts: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy("event_type").orderBy(F.desc("unique_viewers"), F.asc("title"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_type", F.col("rank").cast("int"), "title", F.col("unique_viewers").cast("bigint"))
    )
