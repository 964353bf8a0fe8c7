"""Queries without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from cinelake.operators.catalog import MOVIE_FIELDS, SERIES_FIELDS
from cinelake.plans import activity, catalog, favorites, search
from tests import brute

FOLDERS = ["sf_dir", "odd_dir"]


def _folder(request, name):
    return request.getfixturevalue(name)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_movie_catalog_etl(spark, request, folder):
    d = _folder(request, folder)
    want = brute.clean_movies(brute.rows(d, "movie_titles"))
    got = {r["imdbID"]: r.asDict() for r in catalog.movie_catalog_etl(spark, d).collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        for c in MOVIE_FIELDS + ["ITEM_ID"]:
            assert _close(got[k][c], rec[c]), (k, c, got[k][c], rec[c])


@pytest.mark.parametrize("folder", FOLDERS)
def test_series_catalog_etl(spark, request, folder):
    d = _folder(request, folder)
    want = brute.clean_series(brute.rows(d, "series_titles"))
    got = {r["imdbID"]: r.asDict() for r in catalog.series_catalog_etl(spark, d).collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        for c in SERIES_FIELDS:
            assert _close(got[k][c], rec[c]), (k, c, got[k][c], rec[c])


def test_cleaning_is_idempotent(spark, sf_dir):
    from cinelake.operators.catalog import clean_catalog
    from cinelake.sources.tables import read_ordered

    first = catalog.cleaned_catalog(spark, sf_dir, "movie")
    path = catalog.session.run_folder(spark, "idempotence")
    first.write.mode("overwrite").parquet(path)
    again = clean_catalog(read_ordered(spark, path), "movie")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_record_listing(spark, request, folder):
    sf_dir = _folder(request, folder)
    cats = brute.catalogs(sf_dir)
    got = {(r["content_type"], r["imdbID"]): r["record"] for r in catalog.catalog_record_listing(spark, sf_dir).collect()}
    assert len(got) == sum(len(c) for c in cats.values())
    for ct, fields in (("movie", MOVIE_FIELDS), ("series", SERIES_FIELDS)):
        for k, rec in cats[ct].items():
            record = got[(ct, k)]
            assert sorted(record) == sorted(fields)
            for f in fields:
                v = rec[f]
                want = "" if v is None else (repr(v) if isinstance(v, float) else v)
                assert record[f] == want, (ct, k, f, record[f], want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_sample_rows(spark, request, folder):
    sf_dir = _folder(request, folder)
    cats = brute.catalogs(sf_dir)
    got = sorted((r["content_type"], r["rank"], r["imdbID"]) for r in catalog.catalog_sample_rows(spark, sf_dir).collect())
    want = []
    for ct, cat in cats.items():
        ids = sorted(cat, key=lambda s: s.encode("utf-8"))[:5]
        want += [(ct, i + 1, x) for i, x in enumerate(ids)]
    assert got == sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyed_upsert_equals_full_clean(spark, request, folder):
    sf_dir = _folder(request, folder)
    merged = catalog.catalog_keyed_upsert(spark, sf_dir)
    full = catalog.movie_catalog_etl(spark, sf_dir).select(*catalog.UPSERT_COLUMNS)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_item_export(spark, request, folder):
    sf_dir = _folder(request, folder)
    cats = brute.catalogs(sf_dir)
    got = sorted(tuple(r) for r in catalog.catalog_item_export(spark, sf_dir).collect())
    want = sorted(
        [("movie", r["ITEM_ID"], r["Title"], r["Genre"], r["Year"]) for r in cats["movie"].values()]
        + [("series", r["ITEM_ID"], r["Title"], r["Genre"], None) for r in cats["series"].values()]
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_load_outcomes(spark, request, folder):
    d = _folder(request, folder)
    want = defaultdict(int)
    for ct, table, clean in (("movie", "movie_titles", brute.clean_movies), ("series", "series_titles", brute.clean_series)):
        raw = brute.rows(d, table)
        first, second = clean(raw[: len(raw) // 2]), clean(raw[len(raw) // 2:])
        for k in set(first) | set(second):
            if k not in second:
                want[(ct, "unchanged")] += 1
            elif k not in first:
                want[(ct, "inserted")] += 1
            else:
                same = all(_close(first[k][c], second[k][c]) for c in second[k])
                want[(ct, "unchanged" if same else "replaced")] += 1
    got = {(r["content_type"], r["change"]): r["keys"] for r in catalog.catalog_load_outcomes(spark, d).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_favorites_change_apply(spark, request, folder):
    d = _folder(request, folder)
    want = brute.apply_changes(d)
    got = {(r["content_type"], r["email"], r["imdbID"]): r["Title"]
           for r in favorites.favorites_change_apply(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_favorite_call_status(spark, request, folder):
    d = _folder(request, folder)
    want = brute.fold_changes(d)[1]
    got = {r["change_id"]: (r["status"], r["reason"]) for r in favorites.favorite_call_status(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_id_resolution(spark, request, folder):
    sf_dir = _folder(request, folder)
    cats = brute.catalogs(sf_dir)
    low = {}
    for ct, cat in cats.items():
        for rec in cat.values():
            k = (ct, rec["Title"])
            low[k] = min(low.get(k, rec["imdbID"]), rec["imdbID"])
    got = {r["change_id"]: (r["imdbID"], r["found"]) for r in favorites.title_id_resolution(spark, sf_dir).collect()}
    for r in brute.rows(sf_dir, "favorite_requests"):
        iid = low.get((r["content_type"], r["title"]))
        assert got[r["change_id"]] == (iid, iid is not None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_favorites_with_posters_and_lists(spark, request, folder):
    sf_dir = _folder(request, folder)
    cats = brute.catalogs(sf_dir)
    fav = brute.initial_favorites(sf_dir)
    got = {(r["content_type"], r["email"], r["imdbID"]): r["poster"]
           for r in favorites.favorites_with_posters(spark, sf_dir).collect()}
    assert set(got) == set(fav)
    for (ct, e, i), p in got.items():
        rec = cats[ct].get(i)
        want = None if rec is None or rec["Poster"] in ("", "N/A") else rec["Poster"]
        assert p == want
    lists = {(r["content_type"], r["email"]): [(x["imdbID"], x["Title"]) for x in r["favorites"]]
             for r in favorites.user_favorite_lists(spark, sf_dir).collect()}
    want_lists = defaultdict(list)
    for (ct, e, i), t in fav.items():
        want_lists[(ct, e)].append((i, "Unknown" if t is None else t))
    assert lists == {k: sorted(v) for k, v in want_lists.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_tiers(spark, request, folder):
    d = _folder(request, folder)
    want = brute.search(d)
    for tier, fn in (("exact", search.title_exact_search), ("prefix", search.title_prefix_search),
                     ("contains", search.title_substring_search)):
        got = {r["request_id"]: r["imdbID"] for r in fn(spark, d).collect()}
        assert len(got) == len(want)
        for rid, w in want.items():
            hit = w["tiers"].get(tier)
            assert got[rid] == (hit["imdbID"] if hit else None), (tier, rid, w["q"])
    batch = {r["request_id"]: r for r in search.title_search_batch(spark, d).collect()}
    for rid, w in want.items():
        r = w["row"]
        b = batch[rid]
        if r["title"] is None or r["type"] is None or not w["q"]:
            assert b["source"] == "invalid"
        elif r["external"] is not None and r["external"]["Response"] == "True":
            assert (b["source"], b["imdbID"]) == ("external", r["external"]["imdbID"])
        else:
            tier = next((t for t in ("exact", "prefix", "contains") if w["tiers"].get(t)), None)
            if tier is None:
                assert b["source"] == "not_found" and b["imdbID"] is None
            else:
                assert (b["source"], b["match_tier"], b["imdbID"]) == ("catalog", tier, w["tiers"][tier]["imdbID"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_reports(spark, request, folder):
    sf_dir = _folder(request, folder)
    batch = {r["request_id"]: r for r in search.title_search_batch(spark, sf_dir).collect()}
    want = brute.search(sf_dir)
    counts = defaultdict(int)
    unmatched = defaultdict(lambda: [0, set()])
    for rid, b in batch.items():
        ct = want[rid]["ct"]
        counts[(ct, b["source"], b["match_tier"])] += 1
        if b["source"] == "not_found":
            u = unmatched[(ct, want[rid]["q"])]
            u[0] += 1
            u[1].add(want[rid]["row"]["user_id"])
    got = {(r["content_type"], r["source"], r["match_tier"]): r["requests"]
           for r in search.search_source_counts(spark, sf_dir).collect()}
    assert got == dict(counts)
    got_u = {(r["content_type"], r["query"]): (r["requests"], r["users"])
             for r in search.unmatched_search_queries(spark, sf_dir).collect()}
    assert got_u == {k: (v[0], len(v[1])) for k, v in unmatched.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_title_lookups(spark, request, folder):
    sf_dir = _folder(request, folder)
    cats = brute.catalogs(sf_dir)
    by_name = {r["request_id"]: r for r in search.title_lookup_by_name(spark, sf_dir).collect()}
    for r in brute.rows(sf_dir, "title_searches"):
        ct = "movie" if r["type"] == "movie" else "series"
        hits = sorted((x for x in cats[ct].values() if r["title"] is not None and x["Title"].lower() == r["title"].lower()),
                      key=lambda x: x["imdbID"])
        assert by_name[r["request_id"]]["imdbID"] == (hits[0]["imdbID"] if hits else None)
    by_id = {r["line_no"]: r for r in search.title_lookup_by_id(spark, sf_dir).collect()}
    for r in brute.rows(sf_dir, "seed_likes"):
        ct = {"movies_likes": "movie", "series_likes": "series"}.get(r["event_type"])
        rec = cats[ct].get(r["imdbID"]) if ct and r["imdbID"] else None
        got = by_id[r["line_no"]]
        assert got["found"] == (rec is not None)
        assert got["Title"] == (rec["Title"] if rec else None)


def brute_history(spark, d):
    from cinelake.sources.tables import read_table

    return read_table(spark, d, "watch_history")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_unique_viewers_error_bound(spark, request, folder):
    sf_dir = _folder(request, folder)
    duck = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    from tests.compare import duck_rows

    exact = duck_rows(duck, activity.TOP_LIKED_TITLES_SQL.replace("WHERE rank <= 10", "WHERE true"))
    want = {(r.event_type, r.title): r.unique_viewers for r in exact.itertuples()}
    got = {(r["event_type"], r["title"]): r["estimated_viewers"]
           for r in activity.approx_unique_viewers(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= (1 if n <= 20 else 0.05 * n), (k, got[k], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_envelope_publish(spark, request, folder):
    d = _folder(request, folder)
    got = {r["request_id"]: r for r in activity.event_envelope_publish(spark, d).collect()}
    for r in brute.rows(d, "produce_requests"):
        g = got[r["request_id"]]
        parsed = brute.envelope(r["body"])
        if parsed is None:
            assert g["missing"] is None and not g["accepted"]
            continue
        obj, missing = parsed
        assert g["missing"] == missing, (r["body"], g["missing"], missing)
        assert g["accepted"] == (not missing)
        if not missing:
            data = obj["data"] if isinstance(obj["data"], dict) else {}
            want = {"event_type": obj["event_type"], **data}
            assert json.loads(g["value"]) == want
            assert g["partition_key"] == obj["partitionKey"]
            assert g["event_type"] == (want["event_type"] if isinstance(want["event_type"], str)
                                       else json.dumps(want["event_type"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_dataset_import(spark, request, folder):
    sf_dir = _folder(request, folder)
    duck = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    from tests.compare import assert_same

    sql = f"""
    WITH r AS ({activity.ROUTED_RECORDS_SQL})
    SELECT event_type, j->>'$.user_id' AS user_id, j->>'$.imdbID' AS imdbID, j->>'$.time' AS time,
           j->>'$.title' AS title
    FROM r WHERE event_type IN ('movies_likes', 'series_likes')
    """
    assert_same(activity.report_dataset_import(spark, sf_dir), duck, sql)


def test_percent_decoding(spark):
    from pyspark.sql import functions as F

    from cinelake.functions.text import percent_decode

    df = spark.createDataFrame(
        [("The%20Lord%20of%20the%20Rings",), ("a+b",), ("100% Wolf",), ("Caf%C3%A9",)], "t string"
    )
    got = [r[0] for r in df.select(percent_decode(F.col("t"))).collect()]
    assert got == ["The Lord of the Rings", "a+b", "100% Wolf", "Café"]
