"""Search and recommendation reports against plain versions written from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from cinelake.plans import search
from tests import brute

FOLDERS = pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])


@FOLDERS
def test_tier_profile(spark, request, folder):
    d = request.getfixturevalue(folder)
    answers = {r.request_id: r.source for r in search.title_search_batch(spark, d).collect()}
    queries = {("movie" if r["type"] == "movie" else "series", r["title"].strip().lower())
               for r in brute.rows(d, "title_searches") if answers[r["request_id"]] in ("catalog", "not_found")}
    titles = defaultdict(list)
    for ct, table in brute.catalogs(d).items():
        titles[ct] = [r["Title"].strip().lower() for r in table.values() if r["Title"] is not None]
    expected = {(ct, tier): [0, 0, 0] for ct in ("movie", "series") for tier in ("exact", "prefix", "contains")}
    for ct, q in queries:
        for tier, test in (("exact", q.__eq__), ("prefix", lambda t: t.startswith(q)), ("contains", lambda t: q in t)):
            matches = sum(map(test, titles[ct]))
            row = expected[ct, tier]
            row[0], row[1], row[2] = row[0] + 1, row[1] + bool(matches), row[2] + matches
            if matches:
                break
    found = search.search_tier_latency_profile(spark, d).collect()
    assert {(r.content_type, r.tier): [r.reached, r.answered, r.candidates] for r in found} == expected


@FOLDERS
def test_searches_that_lead_to_favorites(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, status = brute.fold_changes(d)
    lowest = {}
    for ct, table in brute.catalogs(d).items():
        for i, r in sorted(table.items()):
            lowest.setdefault((ct, r["Title"]), i)
    adds = defaultdict(list)
    for r in brute.rows(d, "favorite_requests"):
        if r["action"] == "add" and status[r["change_id"]][0] == "applied":
            item = r["imdb_id"] or lowest[r["content_type"], brute.percent_decode(r["title"])]
            adds[r["content_type"], r["email"], item].append(r["requested_at"])
    answers = {r.request_id: r for r in search.title_search_batch(spark, d).collect()}
    searches, converted = Counter(), Counter()
    for r in brute.rows(d, "title_searches"):
        a, ct = answers[r["request_id"]], "movie" if r["type"] == "movie" else "series"
        if a.imdbID is not None and r["user_id"] != "anonymous":
            searches[ct, a.source, a.match_tier] += 1
            converted[ct, a.source, a.match_tier] += any(t >= r["requested_at"] for t in adds[ct, r["user_id"], a.imdbID])
    found = search.search_favorite_conversion(spark, d).collect()
    assert {(r.content_type, r.source, r.match_tier): (r.searches, r.converted) for r in found} == {k: (n, converted[k]) for k, n in searches.items()}
