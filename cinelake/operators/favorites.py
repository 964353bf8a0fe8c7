"""Favorites: the keyed user-to-title table and the calls that change it.

Favorites are keyed by (content_type, email, imdbID). Add and delete calls
are applied in ``change_id`` order. A delete names a title and removes the
user's row with that title and the lowest id, so deletes depend on the order
of earlier calls; but only on calls of the same user and the same title. The
fold therefore runs per (content_type, email, title) group, as a JVM-side
``aggregate`` over that group's events, and groups are independent, so the
work spreads across tasks even when one user makes most of the calls. Within
a group, the sequence is further cut wherever no favorite is live across the
cut, so repeated add and delete cycles fold piece by piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import empty_to_null, percent_decode
from cinelake.operators.activity import ISO_MILLIS

KEY = ["content_type", "email", "imdbID"]
# Sequence number of rows present before the first call.
INITIAL_SEQ = -1
# "Still present at the end" marker for a row's end of life.
OPEN_END = 9223372036854775807


def _missing(cols: list[str]) -> Column:
    return F.filter(
        F.array(*[F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )


def judge_seed_lines(seed: DataFrame) -> DataFrame:
    """Each favorites line with ``ok`` and the names of its missing key fields."""
    missing = _missing(["email", "imdbID"])
    return seed.withColumn("missing", missing).withColumn("ok", F.size("missing") == 0)


def initial_favorites(seed: DataFrame) -> DataFrame:
    """Accepted lines as puts by key; the highest ``row_no`` wins, Title included.

    ``max_by`` combines map-side, so a key repeated many times moves one row
    per task.
    """
    accepted = judge_seed_lines(seed).filter("ok")
    return accepted.groupBy(*KEY).agg(
        F.max_by(F.col("Title"), F.col("row_no")).alias("Title")
    ).select(*KEY, "Title")


def load_summary(judged: DataFrame) -> DataFrame:
    """Succeeded, failed and total lines per content type, plus an overall row."""
    return (
        judged.rollup("content_type")
        .agg(
            F.count_if("ok").alias("succeeded"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.count(F.lit(1)).alias("total"),
        )
        .select("content_type", *[F.col(c).cast("bigint") for c in ("succeeded", "failed", "total")])
    )


def lowest_id_per_title(catalog: DataFrame, content_type: str) -> DataFrame:
    """One row per exact Title: its lowest ``imdbID`` (binary order)."""
    return catalog.groupBy("Title").agg(F.min("imdbID").alias("imdbID")).select(
        F.lit(content_type).alias("content_type"), "Title", "imdbID"
    )


def resolve_titles(requests: DataFrame, title_ids: DataFrame, title_col: str = "title") -> DataFrame:
    """Left-join each request to the lowest id of the catalog title equal to its title."""
    ids = title_ids.select(
        "content_type", F.col("Title").alias("_rt"), F.col("imdbID").alias("resolved_id")
    )
    return requests.join(
        ids,
        (requests["content_type"] == ids["content_type"]) & (F.col(title_col) == F.col("_rt")),
        "left",
    ).drop(ids["content_type"]).drop("_rt")


def checked_calls(changes: DataFrame, *kept: str) -> DataFrame:
    """The calls with their title decoded and ``valid``: whether they name a user and a title."""
    calls = changes.select(
        "change_id", "content_type", "email", "action", "imdb_id",
        percent_decode(F.col("title")).alias("title"), *kept,
    )
    valid = (F.col("email").isNotNull() & (F.col("email") != "") &
             F.col("title").isNotNull() & (F.col("title") != ""))
    return calls.withColumn("valid", valid)


def identified_adds(calls: DataFrame, title_ids: DataFrame) -> DataFrame:
    """The valid add calls with the ``imdbID`` they store; those without one fail."""
    adds = resolve_titles(calls.filter(F.col("valid") & (F.col("action") == "add")), title_ids)
    return adds.withColumn("imdbID", F.coalesce(empty_to_null("imdb_id"), F.col("resolved_id")))


def add_events(changes: DataFrame, title_ids: DataFrame) -> DataFrame:
    """The like event that the front end sends for every add that succeeds."""
    adds = identified_adds(checked_calls(changes, "requested_at"), title_ids).filter(F.col("imdbID").isNotNull())
    kind = F.when(F.col("content_type") == "movie", F.lit("movies_likes")).otherwise(F.lit("series_likes"))
    return adds.select(
        "change_id", kind.alias("event_type"), F.col("email").alias("user_id"), "imdbID", "title",
        F.lit("like").alias("action"), F.lit("frontend").alias("source"),
        F.date_format("requested_at", ISO_MILLIS).alias("time"),
    )


def apply_changes(favorites: DataFrame, changes: DataFrame, title_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ordered add/delete calls; return (favorites, per-call status).

    ``changes``: ``change_id, email, action, title, imdb_id, content_type``.
    ``title_ids``: ``content_type, Title, imdbID`` with one row per title
    (see :func:`lowest_id_per_title`).
    """
    calls = checked_calls(changes)
    adds = identified_adds(calls, title_ids)
    good_adds = adds.filter(F.col("imdbID").isNotNull())

    # Each put starts a life of (user, id) under one title; the next put of the
    # same (user, id) ends it. Lives are the members a delete can pick from.
    puts = favorites.select(*KEY, "Title", F.lit(INITIAL_SEQ).cast("bigint").alias("seq")).unionByName(
        good_adds.select(*KEY, F.col("title").alias("Title"), F.col("change_id").alias("seq"))
    )
    w = Window.partitionBy(*KEY).orderBy("seq")
    lives = puts.withColumn("end", F.coalesce(F.lead("seq").over(w), F.lit(OPEN_END)))

    deletes = calls.filter(F.col("valid") & (F.col("action") == "delete")).select(
        "content_type", "email", F.col("title").alias("Title"), F.col("change_id").alias("seq")
    )
    events = lives.select(
        "content_type", "email", "Title", "seq", F.lit(0).alias("kind"), "imdbID", "end"
    ).unionByName(
        deletes.select("content_type", "email", "Title", "seq", F.lit(1).alias("kind"),
                       F.lit(None).cast("string").alias("imdbID"), F.lit(None).cast("bigint").alias("end"))
    )
    # Cut each (user, title) sequence where no life spans the boundary: a
    # delete there can only see lives that start after it, so the pieces fold
    # independently. The running maximum of earlier lives' ends is computed
    # over the sorted, spillable window, and the fold then holds one piece at
    # a time instead of the whole sequence.
    group = ["content_type", "email", "Title"]
    before = Window.partitionBy(*group).orderBy("seq", "kind").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*group).orderBy("seq", "kind").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("reach", F.max("end").over(before)).withColumn(
        "piece", F.sum(F.coalesce(F.col("reach") <= F.col("seq"), F.lit(True)).cast("int")).over(upto)
    )
    groups = events.groupBy(*group, "piece").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "imdbID", "end"))).alias("ev")
    )
    # State: live members (imdbID, end) and the outcome of each delete.
    zero = F.struct(
        F.array().cast("array<struct<imdbID:string,end:bigint>>").alias("live"),
        F.array().cast("array<struct<seq:bigint,removed:string>>").alias("done"),
    )

    def step(acc, e):
        live = F.filter(acc["live"], lambda m: m["end"] > e["seq"])
        victim = F.array_min(F.transform(live, lambda m: m["imdbID"]))
        after_add = F.array_append(live, F.struct(e["imdbID"].alias("imdbID"), e["end"].alias("end")))
        after_del = F.filter(live, lambda m: m["imdbID"] != victim)
        return F.when(
            e["kind"] == 0, F.struct(after_add.alias("live"), acc["done"].alias("done"))
        ).otherwise(
            F.struct(
                F.coalesce(after_del, F.array().cast("array<struct<imdbID:string,end:bigint>>")).alias("live"),
                F.array_append(acc["done"], F.struct(e["seq"].alias("seq"), victim.alias("removed"))).alias("done"),
            )
        )

    folded = groups.select(
        "content_type", "email", "Title", F.aggregate("ev", zero, step).alias("st")
    )
    final = folded.select(
        "content_type", "email", "Title",
        F.explode(F.filter("st.live", lambda m: m["end"] == F.lit(OPEN_END))).alias("m"),
    ).select("content_type", "email", F.col("m.imdbID").alias("imdbID"), "Title")

    delete_outcomes = folded.select(F.explode("st.done").alias("d")).select(
        F.col("d.seq").alias("change_id"), F.col("d.removed").isNotNull().alias("ok")
    )
    add_outcomes = adds.select("change_id", F.col("imdbID").isNotNull().alias("ok"))
    outcomes = add_outcomes.unionByName(delete_outcomes)
    status = calls.select("change_id", "action", "valid").join(outcomes, "change_id", "left").select(
        "change_id",
        F.when(F.coalesce(F.col("ok"), F.lit(False)), F.lit("applied")).otherwise(F.lit("failed")).alias("status"),
        F.when(~F.col("valid"), F.lit("missing_email_or_title"))
        .when(F.col("action") == "add", F.when(~F.col("ok"), F.lit("unknown_title")))
        .when(F.col("action") == "delete", F.when(~F.col("ok"), F.lit("no_matching_favorite")))
        .otherwise(F.lit("unknown_action")).alias("reason"),
    )
    return final, status


def with_posters(favorites: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Add each favorite's catalog poster; "" and N/A mean none; unmatched rows stay."""
    posters = catalogs.select("content_type", "imdbID", "Poster")
    joined = favorites.join(posters, ["content_type", "imdbID"], "left")
    p = F.col("Poster")
    return joined.select(*KEY, "Title", F.when(p.isin("", "N/A"), None).otherwise(p).alias("poster"))


def favorite_lists(favorites: DataFrame) -> DataFrame:
    """Per (content_type, email): favorites as (imdbID, Title) sorted by id; NULL Title reads Unknown."""
    return favorites.groupBy("content_type", "email").agg(
        F.sort_array(
            F.collect_list(F.struct("imdbID", F.coalesce("Title", F.lit("Unknown")).alias("Title")))
        ).alias("favorites")
    )


def favorite_counts(favorites: DataFrame) -> DataFrame:
    """Per email: movie and series favorite counts, 0 when none."""
    return favorites.groupBy("email").agg(
        F.count_if(F.col("content_type") == "movie").cast("bigint").alias("movie_favorites"),
        F.count_if(F.col("content_type") == "series").cast("bigint").alias("series_favorites"),
    )
