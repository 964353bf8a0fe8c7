"""Favorites kept current while add and delete calls arrive as a stream, in any order.

The store has three tables, each in folders by a hash of the user, and
written batch by batch: ``calls`` keeps every call, ``favorites`` the state of
the users that a batch touched, and ``status`` the outcome of every call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators.favorites import INITIAL_SEQ, KEY, apply_changes
from cinelake.session import materialize
from cinelake.sources.batches import has_merged, read_batches, write_batch

USER = ["content_type", "email"]
BUCKETS = 32
CALLS = "change_id bigint, content_type string, email string, action string, title string, imdb_id string, bucket int"
# A row without imdbID stands for the user: it names the newest batch that touched them and their last call.
STATE = "content_type string, email string, imdbID string, Title string, last_change bigint, batch int, bucket int"
STATUS = "change_id bigint, status string, reason string, batch int"


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.hash(*USER), F.lit(BUCKETS)))


def _state(favorites: DataFrame, users: DataFrame, batch: int) -> DataFrame:
    """Rows to store for ``users`` (with their last_change) and what they have in ``favorites``."""
    none = F.lit(None).cast("string")
    rows = favorites.select(*KEY, "Title", F.lit(None).cast("bigint").alias("last_change")).unionByName(
        users.select(*USER, none.alias("imdbID"), none.alias("Title"), "last_change"))
    return _dealt(rows.withColumn("batch", F.lit(batch)))


def _newest(stored: DataFrame) -> DataFrame:
    """Of everything stored, each user's rows from the newest batch that touched them."""
    newest = stored.filter("imdbID IS NULL").groupBy(*USER).agg(F.max("batch").alias("batch"))
    return stored.join(newest, [*USER, "batch"], "left_semi")


def current_favorites(spark: SparkSession, store: str) -> DataFrame:
    """The favorites after every finished batch."""
    return _newest(read_batches(spark, f"{store}/favorites", STATE)).filter("imdbID IS NOT NULL").select(*KEY, "Title")


def call_status(spark: SparkSession, store: str) -> DataFrame:
    """Every call's outcome. A late call can change that of the user's calls after it, so the newest one counts."""
    status = read_batches(spark, f"{store}/status", STATUS)
    return status.groupBy("change_id").agg(F.max_by(F.struct("status", "reason"), "batch").alias("s")).select("change_id", "s.status", "s.reason")


def merge_store(spark: SparkSession, store: str, batch: int) -> None:
    """Write everything before ``batch`` in one piece per table, so that later batches open fewer files."""
    if not has_merged(spark, f"{store}/calls", batch):
        write_batch(_newest(read_batches(spark, f"{store}/favorites", STATE, batch)), f"{store}/favorites", batch, "all", "bucket")
        status = read_batches(spark, f"{store}/status", STATUS, batch).groupBy("change_id").agg(F.max_by(F.struct("status", "reason", "batch"), "batch").alias("s"))
        write_batch(status.select("change_id", "s.*"), f"{store}/status", batch, "all")
        write_batch(read_batches(spark, f"{store}/calls", CALLS, batch).dropDuplicates(["change_id"]), f"{store}/calls", batch, "all", "bucket")


def fold_calls(calls: DataFrame, store: str, title_ids: DataFrame, batch: int) -> None:
    """Apply one batch of calls to the store.

    Calls that are newer than everything known of their user continue from the
    user's current favorites. A user with an older or repeated call starts over:
    all their calls are applied again, in ``change_id`` order and each once, to
    the favorites they had at first. Users without calls in this batch are
    neither read in full nor written.
    """
    spark = calls.sparkSession
    write_batch(_dealt(calls.select(*[c.split()[0] for c in CALLS.split(", ")[:-1]])), f"{store}/calls", batch, by="bucket")
    new = read_batches(spark, f"{store}/calls", CALLS, batch + 1, batch - 1)

    def state(before: int, buckets: list[int]) -> DataFrame:
        return read_batches(spark, f"{store}/favorites", STATE, before).filter(F.col("bucket").isin(buckets))

    buckets = [r[0] for r in new.select("bucket").distinct().collect()]
    current = _newest(state(batch, buckets))
    touched = new.filter("email IS NOT NULL").groupBy(*USER, "bucket").agg(F.min("change_id").alias("first"), F.max("change_id").alias("last"))
    known = current.filter("imdbID IS NULL").select(*USER, "last_change")
    users = materialize(touched.join(known, USER, "left").select(
        *USER, "bucket", F.coalesce(F.col("first") <= F.col("last_change"), F.lit(False)).alias("late"),
        F.greatest("last", "last_change").alias("last_change")), "touched-users")

    late, prompt = users.filter("late").select(*USER), users.filter("NOT late").select(*USER)
    start = current.join(prompt, USER, "left_semi")
    again = [r[0] for r in users.filter("late").select("bucket").distinct().collect()]
    if again:
        earlier = read_batches(spark, f"{store}/calls", CALLS, batch).filter(F.col("bucket").isin(again)).join(late, USER, "left_semi")
        new = new.unionByName(earlier)
        start = start.unionByName(state(0, again).join(late, USER, "left_semi"))
    favorites, status = apply_changes(start.filter("imdbID IS NOT NULL"), new.dropDuplicates(["change_id"]), title_ids)
    write_batch(status.select("change_id", "status", "reason", F.lit(batch).alias("batch")), f"{store}/status", batch)
    write_batch(_state(favorites, users, batch), f"{store}/favorites", batch, by="bucket")


def start_favorite_changes(calls: DataFrame, initial: DataFrame, title_ids: DataFrame, store: str, checkpoint: str,
                           available_now: bool = True, interval: str = "60 seconds", merge_every: int = 50) -> StreamingQuery:
    """Keep the favorites in ``store`` current while ``calls`` arrive; :func:`current_favorites` reads them.

    Gives the same favorites whatever the order and size of the batches: see
    :func:`fold_calls`. ``initial`` are the favorites before the first call.
    The checkpoint records finished batches, so a restart resumes after the last
    one, and a batch cut short is run again from the same state and replaces its
    own rows. Store and checkpoint belong together. Every ``merge_every``
    batches the store's files are merged.
    """
    spark = calls.sparkSession
    if not has_merged(spark, f"{store}/favorites", 0):
        users = initial.select(*USER).distinct().withColumn("last_change", F.lit(INITIAL_SEQ).cast("bigint"))
        write_batch(_state(initial, users, -1), f"{store}/favorites", 0, "all", "bucket")

    def fold(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % merge_every == 0:
            merge_store(spark, store, batch_id)
        fold_calls(batch, store, title_ids, batch_id)

    writer = calls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
