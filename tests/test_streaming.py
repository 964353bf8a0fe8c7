"""Streams give the batch answer across several micro-batches and one restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cinelake.plans import activity, favorites
from cinelake.sources.lake import read_lake
from cinelake.streaming import activity as jobs
from cinelake.streaming.favorites import call_status, current_favorites, fold_calls, start_favorite_changes
from tests import brute
from tests.compare import assert_same

PARTS = 6


def split_table(src: str, dest: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write the table as ``parts`` files in row order (or ``sort_by`` order)."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_source(src: str, sort_by: str | None = None, parts: int = PARTS) -> tuple[str, list[str]]:
    """A stream folder holding the first half of the parts; the rest wait in a side folder."""
    root = tempfile.mkdtemp(prefix="cinelake-stream-")
    pending = os.path.join(root, "pending")
    source = os.path.join(root, "source")
    os.makedirs(pending)
    os.makedirs(source)
    paths = split_table(src, pending, parts, sort_by)
    for p in paths[: parts // 2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    return source, paths[parts // 2:]


def release(source: str, rest: list[str]) -> None:
    for p in rest:
        os.rename(p, os.path.join(source, os.path.basename(p)))


def run_twice(spark, source, rest, start):
    """Run to the end of the first half, stop, add the rest, restart from the checkpoint."""
    for _ in range(2):
        stream = jobs.parquet_stream(spark, source, max_files=1)
        q = start(stream)
        q.awaitTermination()
        assert q.exception() is None
        release(source, rest)
        rest = []


@pytest.fixture()
def run_dir(spark):
    from cinelake import session

    return session.run_folder(spark, "stream-test")


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_lake_routing_restart(spark, request, folder, run_dir):
    sf_dir = request.getfixturevalue(folder)
    duck = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    source, rest = staged_source(os.path.join(sf_dir, "activity_log.parquet"))
    run_twice(spark, source, rest,
              lambda s: jobs.start_lake_routing(s, f"{run_dir}/lake", f"{run_dir}/ck"))
    got = read_lake(spark, f"{run_dir}/lake").select("seq_no", "event_type", "dead_letter", "reason", "line")
    assert_same(got, duck, activity.ACTIVITY_LAKE_ROUTING_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_redelivery_dedup_restart(spark, request, folder, run_dir):
    sf_dir = request.getfixturevalue(folder)
    duck = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    source, rest = staged_source(os.path.join(sf_dir, "activity_log.parquet"))
    run_twice(spark, source, rest, lambda s: jobs.start_dedup(s, f"{run_dir}/out", f"{run_dir}/ck"))
    assert_same(spark.read.parquet(f"{run_dir}/out"), duck, activity.STREAM_REDELIVERY_DEDUP_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_type_counts_restart(spark, request, folder, run_dir):
    sf_dir = request.getfixturevalue(folder)
    duck = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    source, rest = staged_source(os.path.join(sf_dir, "activity_log.parquet"))
    run_twice(spark, source, rest, lambda s: jobs.start_type_counts(s, f"{run_dir}/out", f"{run_dir}/ck"))
    assert_same(jobs.latest_snapshot(spark, f"{run_dir}/out"), duck, activity.EVENT_TYPE_COUNTS_SQL)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_top_titles_restart(spark, request, folder, run_dir):
    sf_dir = request.getfixturevalue(folder)
    duck = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    source, rest = staged_source(os.path.join(sf_dir, "activity_log.parquet"))
    run_twice(spark, source, rest, lambda s: jobs.start_top_titles(s, f"{run_dir}/out", f"{run_dir}/ck"))
    assert_same(jobs.latest_snapshot(spark, f"{run_dir}/out"), duck, activity.TOP_LIKED_TITLES_SQL)


def check_favorites(spark, folder, store):
    expected, outcomes = brute.fold_changes(folder)
    got = {(r["content_type"], r["email"], r["imdbID"]): r["Title"] for r in current_favorites(spark, store).collect()}
    assert got == expected
    assert {r["change_id"]: (r["status"], r["reason"]) for r in call_status(spark, store).collect()} == outcomes


@pytest.mark.parametrize("folder, order", [("odd_dir", "as sent"), ("sf_dir", "reversed")])
def test_favorite_changes_restart(spark, request, folder, order, run_dir):
    """The order in which files arrive does not matter, nor whether their times tell it."""
    d = request.getfixturevalue(folder)
    source, rest = staged_source(os.path.join(d, "favorite_requests.parquet"), sort_by="change_id", parts=4)
    if order == "reversed":
        early = [os.path.join(source, name) for name in sorted(os.listdir(source))]
        late = [os.path.join(os.path.dirname(rest[0]), os.path.basename(p)) for p in early]
        for now, then in zip(early, late):
            os.rename(now, then)
        release(source, rest)
        rest = late
    for path in [*rest, *(os.path.join(source, name) for name in os.listdir(source))]:
        os.utime(path, (1.7e9, 1.7e9))
    initial, ids, store = favorites._initial(spark, d), favorites.title_ids(spark, d), f"{run_dir}/store"
    run_twice(spark, source, rest, lambda s: start_favorite_changes(s, initial, ids, store, f"{run_dir}/ck", merge_every=2))
    check_favorites(spark, d, store)


def test_favorite_batches_write_only_the_users_they_touch(spark, run_dir):
    """Made-up calls: the second batch is late, repeats a call of the first and is run twice."""
    schema = "change_id long, email string, action string, title string, imdb_id string, content_type string"
    initial = spark.createDataFrame([("movie", u, "tt1", "Old") for u in ("ann", "bob", "cy")], "content_type string, email string, imdbID string, Title string")
    ids = spark.createDataFrame([("movie", "New", "tt2")], "content_type string, Title string, imdbID string")
    first = [(5, "ann", "delete", "New", None, "movie"), (6, "bob", "add", "New", "", "movie")]
    second = [(2, "ann", "add", "New", None, "movie"), (5, "ann", "delete", "New", None, "movie"), (7, None, "add", "New", None, "movie")]
    source, store = f"{run_dir}/calls", f"{run_dir}/store"
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        start_favorite_changes(jobs.parquet_stream(spark, source), initial, ids, store, f"{run_dir}/ck").awaitTermination()
        got = {(r.email, r.imdbID) for r in current_favorites(spark, store).collect()}
        assert got == {("ann", "tt1"), ("bob", "tt1"), ("bob", "tt2"), ("cy", "tt1")}
    fold_calls(spark.createDataFrame(second, schema), store, ids, 1)
    assert {(r.email, r.imdbID) for r in current_favorites(spark, store).collect()} == got
    assert [r.email for r in spark.read.parquet(f"{store}/favorites/piece=batch-1").select("email").distinct().collect()] == ["ann"]
    assert {r.change_id: r.status for r in call_status(spark, store).collect()} == {2: "applied", 5: "applied", 6: "applied", 7: "failed"}


def test_bounded_dedup_on_ordered_source(spark, sf_dir, duck, run_dir):
    source, rest = staged_source(os.path.join(sf_dir, "activity_log.parquet"))
    run_twice(spark, source, rest, lambda s: jobs.start_dedup(
        s, f"{run_dir}/out", f"{run_dir}/ck", retention=jobs.STREAM_RETENTION))
    assert_same(spark.read.parquet(f"{run_dir}/out"), duck, activity.STREAM_REDELIVERY_DEDUP_SQL)


def test_replayed_favorites_equal_the_batch_answer(spark, odd_dir):
    live, batch = favorites.streaming_favorite_changes(spark, odd_dir), favorites.favorites_change_apply(spark, odd_dir)
    assert live.columns == batch.columns
    assert sorted(live.collect(), key=repr) == sorted(batch.collect(), key=repr)
