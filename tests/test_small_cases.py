"""Hand-built small inputs for the behaviours each operator pins down."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cinelake.operators import activity as act
from cinelake.operators import catalog as cat
from cinelake.operators import deploy, favorites as fav, search as srch
from cinelake.operators.users import normalize_emails
from cinelake.sources.tables import FILE_ORDER


def _ordered(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn(FILE_ORDER, F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))


def test_key_filters(spark):
    ids = [None, "", "N/A", "n/a", "NA", "na"]
    movies = _ordered(spark, [(i, "T", "8.1") for i in ids], "imdbID string, Title string, imdbRating string")
    got = {r["imdbID"] for r in cat.clean_catalog(movies, "movie").collect()}
    assert got == {"", "N/A", "n/a", "NA", "na"}
    series = _ordered(spark, [(i, i, "T") for i in ids], "imdbID string, ITEM_ID string, Title string")
    assert [r["imdbID"] for r in cat.clean_catalog(series, "series").collect()] == ["na"]


def test_numeric_parsing_and_last_line_wins(spark):
    raw = _ordered(spark, [("tt1", "8.1"), ("tt2", "N/A"), ("tt3", "NaN"), ("tt4", "Infinity"), ("tt1", "7.0")],
                   "imdbID string, imdbRating string")
    got = {r["imdbID"]: r["imdbRating"] for r in cat.clean_catalog(raw, "movie").collect()}
    assert got == {"tt1": 7.0, "tt2": None, "tt3": None, "tt4": None}
    rec_ = {r["imdbID"]: r["record"]["imdbRating"]
            for r in cat.catalog_records(cat.clean_catalog(raw, "movie"), "movie").collect()}
    assert rec_ == {"tt1": "7.0", "tt2": "", "tt3": "", "tt4": ""}


def test_delete_removes_only_the_lowest_id(spark):
    base = spark.createDataFrame([("movie", "a@x.io", "tt2", "Same"), ("movie", "a@x.io", "tt1", "Same")],
                                 "content_type string, email string, imdbID string, Title string")
    calls = spark.createDataFrame([(1, "a@x.io", "delete", "Same", None, "movie")],
                                  "change_id long, email string, action string, title string, imdb_id string, content_type string")
    ids = spark.createDataFrame([], "content_type string, Title string, imdbID string")
    final, status = fav.apply_changes(base, calls, ids)
    assert [r["imdbID"] for r in final.collect()] == ["tt2"]
    assert [r["status"] for r in status.collect()] == ["applied"]


def test_add_delete_add_keeps_last(spark):
    base = spark.createDataFrame([], "content_type string, email string, imdbID string, Title string")
    calls = spark.createDataFrame(
        [(1, "a@x.io", "add", "The%20Film", "tt2", "movie"), (2, "a@x.io", "delete", "The Film", None, "movie"),
         (3, "a@x.io", "add", "The Film", "tt1", "movie"), (4, "a@x.io", "add", "Nowhere", "", "movie"),
         (5, "", "add", "The Film", "tt9", "movie")],
        "change_id long, email string, action string, title string, imdb_id string, content_type string")
    ids = spark.createDataFrame([("movie", "Known", "tt7")], "content_type string, Title string, imdbID string")
    final, status = fav.apply_changes(base, calls, ids)
    assert [(r["imdbID"], r["Title"]) for r in final.collect()] == [("tt1", "The Film")]
    assert {r["change_id"]: r["reason"] for r in status.collect()} == {
        1: None, 2: None, 3: None, 4: "unknown_title", 5: "missing_email_or_title"}


def test_search_tiers_in_order(spark):
    catalogs = spark.createDataFrame(
        [("movie", "tt1", "Star"), ("movie", "tt2", "Stardust"), ("movie", "tt3", "Lone Star"),
         ("movie", "tt4", "100% Pure")],
        "content_type string, imdbID string, Title string")
    reqs = spark.createDataFrame(
        [(1, " STAR ", "movie"), (2, "stard", "movie"), (3, "ne st", "movie"), (4, "%", "movie"),
         (5, "x%y", "movie"), (6, "   ", "movie")],
        "request_id long, title string, type string").withColumn("user_id", F.lit("u")).withColumn(
        "external", F.lit(None).cast("struct<Response:string,Title:string,imdbID:string>"))
    got = {r["request_id"]: (r["source"], r["match_tier"], r["imdbID"])
           for r in srch.search_batch(reqs, catalogs).collect()}
    assert got == {1: ("catalog", "exact", "tt1"), 2: ("catalog", "prefix", "tt2"),
                   3: ("catalog", "contains", "tt3"), 4: ("catalog", "contains", "tt4"),
                   5: ("not_found", None, None), 6: ("invalid", None, None)}


def test_top_titles_ties_and_repeats(spark):
    likes = [("movies_likes", f"T{k:02d}", "u1") for k in range(12)]
    likes += [("movies_likes", "T00", "u1"), ("movies_likes", "T00", "u2"), ("movies_likes", None, "u3")]
    df = spark.createDataFrame(likes, "event_type string, title string, user_id string")
    got = [(r["rank"], r["title"], r["unique_viewers"]) for r in act.top_titles(df, 10).orderBy("rank").collect()]
    assert got[0] == (1, "T00", 2)
    assert [t for _, t, _ in got] == ["T00"] + [f"T{k:02d}" for k in range(1, 10)]


def test_routing_reasons_and_inner_event_type(spark):
    # Made-up stream records for the test, including broken ones.
    log = spark.createDataFrame(
        [(1, '{"event_type": "movies_likes", "user_id": "a"', ), (2, "null"), (3, '{"user_id": "a"}'),
         (4, '{"event_type": "page_view"}'), (5, "[1, 2]"), (6, "")],
        "seq_no long, data string").withColumn("arrived_at", F.current_timestamp())
    got = {r["seq_no"]: (r["event_type"], r["reason"]) for r in act.route_records(log).collect()}
    assert got == {1: (None, "not_json_object"), 2: (None, "not_json_object"), 3: (None, "no_event_type"),
                   4: ("page_view", None), 5: (None, "not_json_object"), 6: (None, "not_json_object")}
    assert [r["seq_no"] for r in act.consume_records(log).collect()] == [3, 4]
    reqs = spark.createDataFrame(
        [(1, '{"streamName": "s", "partitionKey": "k", "region": "r", "event_type": "outer",'
             ' "data": {"event_type": "inner", "n": 1}}'),
         (2, '{}'), (3, '{"streamName": "s", "partitionKey": "k", "region": "r", "event_type": "e", "data": {}}')],
        "request_id long, body string")
    env = {r["request_id"]: r for r in act.build_envelopes(reqs).collect()}
    assert env[1]["event_type"] == "inner" and env[1]["accepted"]
    assert env[2]["missing"] == ["streamName", "partitionKey", "region", "event_type", "data"]
    assert env[3]["accepted"] and env[3]["value"] == '{"event_type":"e"}'


def test_deploy_durations_edges(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    ev = [
        ("1", "st", "A", "T", "CREATE_IN_PROGRESS", t0 + dt.timedelta(seconds=10)),
        ("2", "st", "A", "T", "CREATE_IN_PROGRESS", t0),
        ("3", "st", "A", "T", "CREATE_COMPLETE", t0 + dt.timedelta(seconds=30)),
        ("4", "st", "B", "T", "CREATE_IN_PROGRESS", t0),
        ("5", "st", "st", "Stack::Root", "CREATE_IN_PROGRESS", t0),
        ("6", "st", "st", "Stack::Root", "CREATE_COMPLETE", t0 + dt.timedelta(seconds=99)),
        ("7", "st", "C", "T", "CREATE_IN_PROGRESS", t0),
        ("8", "st", "C", "T", "CREATE_COMPLETE", t0 + dt.timedelta(seconds=5)),
        ("9", "st", "C", "T", "CREATE_FAILED", t0 + dt.timedelta(seconds=5)),
    ]
    df = spark.createDataFrame(ev, "event_id string, stack_name string, LogicalResourceId string, "
                                   "ResourceType string, ResourceStatus string, Timestamp timestamp")
    got = {r["LogicalResourceId"]: (r["seconds"], r["success"]) for r in deploy.lifecycle_durations(df).collect()}
    assert got == {"A": (30.0, True), "C": (5.0, False)}


def test_email_normalisation(spark):
    # Made-up account emails for the test.
    df = spark.createDataFrame([(" Ana.B@Example.COM ",), ("invalid-email",), ("no-dot@host",)], "raw_email string")
    got = {r["raw_email"]: (r["email"], r["valid"], r["username"]) for r in normalize_emails(df).collect()}
    assert got == {" Ana.B@Example.COM ": ("ana.b@example.com", True, "ana.b"),
                   "invalid-email": ("invalid-email", False, "invalid-email"),
                   "no-dot@host": ("no-dot@host", False, "no-dot")}


def _simulate(initial, calls):
    state = dict(initial)
    for cid, email, action, title, iid in sorted(calls):
        if action == "add":
            state[(email, iid)] = title
        else:
            hits = sorted(k[1] for k, t in state.items() if k[0] == email and t == title)
            if hits:
                del state[(email, hits[0])]
    return state


def test_favorites_fold_matches_simulation_on_random_calls(spark):
    import random

    rnd = random.Random(7)
    users, titles, ids = ["a", "b", "hot"], ["T1", "T2", "T3"], ["tt1", "tt2", "tt3", "tt4"]
    initial = {(u, i): rnd.choice(titles) for u in users for i in ids if rnd.random() < 0.3}
    calls = []
    for cid in range(1, 400):
        u = "hot" if rnd.random() < 0.5 else rnd.choice(users)
        action = "add" if rnd.random() < 0.55 else "delete"
        calls.append((cid, u, action, rnd.choice(titles), rnd.choice(ids) if action == "add" else None))
    # The hot user also cycles add and delete of one id under one title.
    for k in range(400, 600, 2):
        calls += [(k, "hot", "add", "T9", "tt9"), (k + 1, "hot", "delete", "T9", None)]
    base = spark.createDataFrame([("movie", u, i, t) for (u, i), t in initial.items()],
                                 "content_type string, email string, imdbID string, Title string")
    ch = spark.createDataFrame([(c, u, a, t, i, "movie") for c, u, a, t, i in calls],
                               "change_id long, email string, action string, title string, imdb_id string, content_type string")
    ids_df = spark.createDataFrame([], "content_type string, Title string, imdbID string")
    final, _ = fav.apply_changes(base, ch, ids_df)
    got = {(r["email"], r["imdbID"]): r["Title"] for r in final.collect()}
    assert got == _simulate(initial, calls)


def test_searches_of_every_length(spark):
    rng = random.Random(4)
    titles = {f"t{i:03}": "".join(rng.choice("ab") for _ in range(rng.randint(1, 90))) for i in range(60)}
    asked = {t[a:a + n] for t in titles.values() for a in (0, rng.randint(0, len(t) - 1)) for n in (1, 3, 8, 9, 16, 17, 40, 64, 70)}
    rows = spark.createDataFrame([("movie", i, t, t) for i, t in titles.items()], "content_type string, imdbID string, Title string, key string")
    found = srch.start_hits(spark.createDataFrame([("movie", q) for q in asked | {"c", "abc"}], "content_type string, q string"), rows).collect()
    assert {r["q"] for r in found} == asked
    for r in found:
        assert r["contains"]["imdbID"] == min(i for i, t in titles.items() if r["q"] in t)
        assert (r["prefix"] and r["prefix"]["imdbID"]) == min((i for i, t in titles.items() if t.startswith(r["q"])), default=None)


def test_doubles_as_plain_text(spark):
    from decimal import Decimal

    from cinelake.functions.text import shortest_decimal

    values = [8.1, 7.0, 0.0, 1e7, -1e7, 12345678.9, 1.5e300, 1e-4, -2.5e-4, 0.001, 1.25e-310, None, float("nan"), float("inf")]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_decimal("v").alias("t")).collect()
    for v, text in rows[:11]:
        plain = format(Decimal(repr(v)), "f")
        assert text == (plain if "." in plain else plain + ".0")
    assert [r.t for r in rows[11:]] == ["", "", ""]
