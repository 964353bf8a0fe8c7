"""Plain-Python versions of the queries, written straight from their definitions.

They read the Parquet tables with pyarrow (file order preserved) and loop over
rows; fine for the small test tables, and independent of Spark.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import urllib.parse
from collections import defaultdict

import pyarrow.parquet as pq

from cinelake.operators.catalog import MOVIE_FIELDS, SERIES_FIELDS, SERIES_FILLED

DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
BAD_SERIES_KEYS = {"", "N/A", "n/a", "NA"}


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def decimal(v):
    if isinstance(v, float):
        return v if math.isfinite(v) else None
    if v is None or not DECIMAL.match(v):
        return None
    x = float(v)
    return x if math.isfinite(x) else None


def clean_movies(raw: list[dict]) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for r in raw:
        if all(v is None for v in r.values()) or r["imdbID"] is None:
            continue
        rec = {}
        for c in MOVIE_FIELDS:
            v = r.get(c)
            rec[c] = decimal(v) if c in ("imdbRating", "Metascore") else ("" if v is None else v)
        rec["ITEM_ID"] = r["imdbID"]
        out[r["imdbID"]] = rec
    return out


def clean_series(raw: list[dict]) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for r in raw:
        if all(v is None for v in r.values()):
            continue
        if any(r.get(k) is None or r.get(k) in BAD_SERIES_KEYS for k in ("imdbID", "ITEM_ID")):
            continue
        rec = {}
        for c in SERIES_FIELDS:
            v = r.get(c)
            if c in ("imdbRating", "TotalSeasons"):
                rec[c] = decimal(v)
            elif c in SERIES_FILLED:
                rec[c] = "" if v is None else v
            else:
                rec[c] = v
        out[r["imdbID"]] = rec
    return out


def catalogs(folder: str) -> dict[str, dict[str, dict]]:
    return {
        "movie": clean_movies(rows(folder, "movie_titles")),
        "series": clean_series(rows(folder, "series_titles")),
    }


def initial_favorites(folder: str) -> dict[tuple, str | None]:
    best: dict[tuple, tuple] = {}
    for r in rows(folder, "favorite_seed"):
        if not r["email"] or not r["imdbID"]:
            continue
        k = (r["content_type"], r["email"], r["imdbID"])
        if k not in best or r["row_no"] > best[k][0]:
            best[k] = (r["row_no"], r["Title"])
    return {k: v[1] for k, v in best.items()}


def percent_decode(t: str) -> str:
    return urllib.parse.unquote(t, errors="replace")


def apply_changes(folder: str) -> dict[tuple, str | None]:
    return fold_changes(folder)[0]


def fold_changes(folder: str) -> tuple[dict[tuple, str | None], dict[int, tuple]]:
    """(final favorites, per change_id (status, reason))."""
    cats = catalogs(folder)
    lowest = {}
    for ct, cat in cats.items():
        for rec in cat.values():
            k = (ct, rec["Title"])
            if k not in lowest or rec["imdbID"] < lowest[k]:
                lowest[k] = rec["imdbID"]
    state = dict(initial_favorites(folder))
    status = {}
    for r in sorted(rows(folder, "favorite_requests"), key=lambda r: r["change_id"]):
        ct, email, title = r["content_type"], r["email"], r["title"]
        if not email or not title:
            status[r["change_id"]] = ("failed", "missing_email_or_title")
            continue
        title = percent_decode(title)
        if r["action"] == "add":
            iid = r["imdb_id"] if r["imdb_id"] else lowest.get((ct, title))
            if iid is None:
                status[r["change_id"]] = ("failed", "unknown_title")
                continue
            state[(ct, email, iid)] = title
            status[r["change_id"]] = ("applied", None)
        elif r["action"] == "delete":
            hits = sorted(k[2] for k, t in state.items() if k[0] == ct and k[1] == email and t == title)
            if hits:
                del state[(ct, email, hits[0])]
                status[r["change_id"]] = ("applied", None)
            else:
                status[r["change_id"]] = ("failed", "no_matching_favorite")
        else:
            status[r["change_id"]] = ("failed", "unknown_action")
    return state, status


def norm(s: str) -> str:
    return re.sub(r"^\s+|\s+$", "", s, flags=re.UNICODE).lower()


def search(folder: str) -> dict[int, dict]:
    """Per request: every tier's lowest id, external and validity."""
    cats = catalogs(folder)
    by_ct = {ct: sorted(cat.values(), key=lambda r: r["imdbID"]) for ct, cat in cats.items()}
    out = {}
    for r in rows(folder, "title_searches"):
        ct = "movie" if r["type"] == "movie" else "series"
        q = None if r["title"] is None else norm(r["title"])
        tiers = {}
        if q:
            for name, test in (("exact", lambda k: k == q), ("prefix", lambda k: k.startswith(q)),
                               ("contains", lambda k: q in k)):
                hit = next((t for t in by_ct[ct] if test(norm(t["Title"]))), None)
                tiers[name] = hit
        out[r["request_id"]] = {"row": r, "ct": ct, "q": q, "tiers": tiers}
    return out


def genre_set(g: str | None) -> frozenset:
    parts = [p.strip() for p in (g or "").split(",")]
    return frozenset(p for p in parts if p not in ("", "N/A"))


def md5_bucket(token: str, dim: int = 1536) -> int:
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % dim


def truthy(v) -> bool:
    return not (v is None or v is False or v == 0 or v == "") or isinstance(v, (dict, list))


def envelope(body: str):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    fields = ["streamName", "partitionKey", "region", "event_type", "data"]
    missing = [f for f in fields if not (f in obj and truthy(obj[f]))]
    return obj, missing


def cooccurrence(folder: str) -> dict[tuple, tuple]:
    users = defaultdict(set)
    for r in rows(folder, "watch_history"):
        if r["user_id"] and r["item_id"] and r["event_ts"] is not None:
            users[(r["content_type"], r["user_id"])].add(r["item_id"])
    n = defaultdict(int)
    co = defaultdict(int)
    for (ct, _), items in users.items():
        for i in items:
            n[(ct, i)] += 1
            for j in items:
                if i != j:
                    co[(ct, i, j)] += 1
    return {k: (c, c / math.sqrt(n[(k[0], k[1])] * n[(k[0], k[2])])) for k, c in co.items()}, users


def chunk_texts(folder: str) -> dict[tuple, str]:
    """The text of every knowledge-base chunk by (content_type, imdbID, chunk_no)."""
    out = {}
    for ct, cat in catalogs(folder).items():
        fields = ["Title", "Year", "Genre", "Director", *(["Writer"] if ct == "movie" else []), "Actors", "Plot", "Language", "Country"]
        for key, rec in cat.items():
            words = " ".join(f"{f}: {rec[f]}" for f in fields if rec.get(f) not in (None, "", "N/A")).split()
            for n in range(1 + math.ceil(max(len(words) - 800, 0) / 680) if words else 0):
                out[ct, key, n] = " ".join(words[680 * n:680 * n + 800])
    return out
