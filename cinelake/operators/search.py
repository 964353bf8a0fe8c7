"""Title lookup and search over the cleaned catalogs, as set operations.

A batch of requests is answered by equi-joins only; there is no theta join
over (requests x titles):

* exact: join on the normalised title;
* prefix and substring: every catalog title contributes its suffixes (all of
  them for substring search, only the whole title for prefix search), each
  under its openings of ``OPENINGS`` characters. A query is joined on its
  longest such opening and checked with ``startswith``.

Only titles that a query meets are grouped. Within a tier the lowest
``imdbID`` wins; ties are impossible because ids are unique per catalog.
Every join keys on (content_type, text), so work spreads by text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import norm_text
from cinelake.session import materialize

#: Lengths of the openings that queries and suffixes are joined on.
OPENINGS = [1, 2, 3, 4, 5, 6, 7, 8, 16, 32, 64]
TIERS = ["exact", "prefix", "contains"]


def searchable_titles(catalogs: DataFrame) -> DataFrame:
    """``content_type, imdbID, Title, key`` with ``key`` the normalised Title."""
    return catalogs.select("content_type", "imdbID", "Title", norm_text("Title").alias("key"))


def request_keys(requests: DataFrame, title_col: str = "title") -> DataFrame:
    """Requests with the catalog they search (``movie`` or ``series``) and their key."""
    ct = F.when(F.col("type") == "movie", F.lit("movie")).otherwise(F.lit("series"))
    return requests.withColumn("content_type", ct).withColumn("q", norm_text(title_col))


def _lowest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest imdbID (with its Title) per key; ``min_by`` combines map-side."""
    return df.groupBy(*keys).agg(
        F.min_by(F.struct("imdbID", "Title"), F.col("imdbID")).alias("hit")
    )


def exact_hits(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Per distinct (content_type, q): lowest id whose key equals q."""
    keys = ["content_type", "q"]
    return _lowest(titles.withColumnRenamed("key", "q").join(queries, keys, "left_semi"), keys)


def _suffixes(titles: DataFrame, anchored: bool) -> DataFrame:
    """Title keys as searchable suffixes with their start ``pos`` (0 = the whole key)."""
    if anchored:
        return titles.select("content_type", "imdbID", "Title", "key", F.lit(0).alias("pos"), F.col("key").alias("s"))
    return titles.select(
        "content_type", "imdbID", "Title", "key",
        F.posexplode(
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("key"), F.lit(1))),
                        lambda i: F.substring(F.col("key"), i, 1 << 30))
        ).alias("pos", "s"),
    ).filter(F.length("s") > 0)


def start_matches(queries: DataFrame, titles: DataFrame, anchored: bool = False) -> DataFrame:
    """Every place ``pos`` of a title ``key`` where a query ``q`` starts, or only the titles' starts (``anchored``)."""
    suffixes = _suffixes(titles, anchored)
    fits = F.filter(F.array(*map(F.lit, OPENINGS)), lambda n: n <= F.length("s"))
    openings = suffixes.select("*", F.explode(F.transform(fits, lambda n: F.substring(F.col("s"), 1, n))).alias("opening"))
    longest = F.array_max(F.filter(F.array(*map(F.lit, OPENINGS)), lambda n: n <= F.length("q")))
    asked = queries.withColumn("opening", F.substring(F.col("q"), 1, longest))
    # Spark takes exploded rows for as few as the titles and would send them all to the driver for a broadcast.
    return openings.join(asked.hint("merge"), ["content_type", "opening"]).filter(F.col("s").startswith(F.col("q")))


def start_hits(queries: DataFrame, titles: DataFrame, prefix: bool = True, contains: bool = True) -> DataFrame:
    """Per distinct (content_type, q): the lowest id whose key starts with q
    (``prefix``) and the lowest id whose key contains q (``contains``).

    Both come from one suffix expansion: a prefix match is a match of the
    suffix at position 0, so ``min_by`` ordered by that suffix's id (NULL
    elsewhere) gives the prefix hit. Prefix search alone expands only the
    whole keys.
    """
    hit = F.struct("imdbID", "Title")
    aggs = []
    if prefix:
        aggs.append(F.min_by(hit, F.when(F.col("pos") == 0, F.col("imdbID"))).alias("prefix"))
    if contains:
        aggs.append(F.min_by(hit, F.col("imdbID")).alias("contains"))
    return start_matches(queries, titles, anchored=not contains).groupBy("content_type", "q").agg(*aggs)


def tier_hits(requests: DataFrame, catalogs: DataFrame, tiers: list[str] = TIERS) -> DataFrame:
    """Per distinct (content_type, q): the best hit of each tier (NULL when none)."""
    titles = searchable_titles(catalogs)
    # Stored, so Spark knows their size and joins accordingly.
    queries = materialize(requests.filter(F.col("q").isNotNull() & (F.col("q") != "")).select(
        "content_type", "q"
    ).distinct(), "search_queries")
    keys = ["content_type", "q"]
    out = queries
    if "exact" in tiers:
        out = out.join(exact_hits(queries, titles).withColumnRenamed("hit", "exact"), keys, "left")
    if "prefix" in tiers or "contains" in tiers:
        out = out.join(start_hits(queries, titles, "prefix" in tiers, "contains" in tiers), keys, "left")
    return out


def single_tier(requests: DataFrame, catalogs: DataFrame, tier: str) -> DataFrame:
    """``request_id, found, imdbID, Title`` for one tier, every request kept."""
    keyed = request_keys(requests)
    hits = tier_hits(keyed, catalogs, [tier]).select("content_type", "q", F.col(tier).alias("hit"))
    joined = keyed.join(hits, ["content_type", "q"], "left")
    return joined.select(
        "request_id",
        F.col("hit").isNotNull().alias("found"),
        F.col("hit.imdbID").alias("imdbID"),
        F.col("hit.Title").alias("Title"),
    )


def search_batch(requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """External hit first, then exact, prefix and contains tiers, else not found.

    Requests with NULL title or type, or a blank title, are ``invalid``.
    """
    keyed = request_keys(requests)
    hits = tier_hits(keyed, catalogs)
    joined = keyed.join(hits, ["content_type", "q"], "left")
    invalid = F.col("title").isNull() | F.col("type").isNull() | (F.col("q") == "")
    external = F.col("external.Response") == "True"
    best = F.coalesce(F.col("exact"), F.col("prefix"), F.col("contains"))
    tier = (F.when(F.col("exact").isNotNull(), F.lit("exact"))
            .when(F.col("prefix").isNotNull(), F.lit("prefix"))
            .when(F.col("contains").isNotNull(), F.lit("contains")))
    source = (F.when(invalid, F.lit("invalid"))
              .when(F.coalesce(external, F.lit(False)), F.lit("external"))
              .when(best.isNotNull(), F.lit("catalog"))
              .otherwise(F.lit("not_found")))
    return joined.select(
        "request_id", "content_type", "q", "user_id", source.alias("source"),
        F.when(source == "catalog", tier).alias("match_tier"),
        F.when(source == "external", F.col("external.imdbID"))
        .when(source == "catalog", best["imdbID"]).alias("imdbID"),
        F.when(source == "external", F.col("external.Title"))
        .when(source == "catalog", best["Title"]).alias("Title"),
    )


def lookup_by_name(requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Whole-title lookup ignoring case but not white space; lowest id wins."""
    keyed = requests.withColumn(
        "content_type", F.when(F.col("type") == "movie", F.lit("movie")).otherwise(F.lit("series"))
    ).withColumn("k", F.lower("title"))
    best = catalogs.groupBy("content_type", F.lower("Title").alias("k")).agg(
        F.min_by(F.struct("imdbID", "Title", "Year"), F.col("imdbID")).alias("hit")
    )
    joined = keyed.join(best, ["content_type", "k"], "left")
    return joined.select(
        "request_id", F.col("hit").isNotNull().alias("found"),
        F.col("hit.imdbID").alias("imdbID"), F.col("hit.Title").alias("Title"), F.col("hit.Year").alias("Year"),
    )


def lookup_by_id(requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Exact id lookup in the request's content type; found tells whether a row exists."""
    cat = catalogs.select(
        "content_type", "imdbID", F.struct("Title", "Year", "Genre", "imdbRating").alias("hit")
    )
    joined = requests.join(cat, ["content_type", "imdbID"], "left")
    return joined.select(
        "*", F.col("hit").isNotNull().alias("found"),
    )


def unmatched_queries(batch: DataFrame) -> DataFrame:
    """Not-found searches per (content_type, normalised query), with distinct users."""
    return (
        batch.filter(F.col("source") == "not_found")
        .groupBy("content_type", F.col("q").alias("query"))
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("users"))
    )


def source_counts(batch: DataFrame) -> DataFrame:
    """Requests per (content_type, source, match_tier)."""
    return batch.groupBy("content_type", "source", "match_tier").agg(
        F.count(F.lit(1)).alias("requests")
    )


def tier_profile(batch: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Per content type and tier: distinct queries that reach it, that it answers, and the titles they match there.

    ``batch`` is the result of :func:`search_batch`. Matches are counted where
    they are found, each title at its first match only, so that short queries,
    which match most titles, leave one count per task and not a row per title.
    """
    queries = materialize(batch.filter(F.col("source").isin("catalog", "not_found")).select("content_type", "q").distinct(), "profiled_queries")
    first = F.instr(F.col("key"), F.col("q")) == F.col("pos") + 1
    at_start = F.col("pos") == 0
    matches = start_matches(queries, searchable_titles(catalogs)).groupBy("content_type", "q").agg(
        F.count_if(at_start & (F.col("key") == F.col("q"))).alias("exact"), F.count_if(at_start).alias("prefix"), F.count_if(first).alias("contains"))
    counted = queries.join(matches, ["content_type", "q"], "left")
    left, rows = F.lit(True), []
    for tier in TIERS:
        found = F.coalesce(F.col(tier), F.lit(0))
        rows.append((tier, F.count_if(left), F.count_if(left & (found > 0)), F.sum(F.when(left, found).otherwise(0))))
        left = left & (found == 0)
    totals = counted.groupBy("content_type").agg(*[F.struct(reached.alias("reached"), answered.alias("answered"), matched.alias("candidates")).alias(tier)
                                                   for tier, reached, answered, matched in rows])
    kinds = batch.sparkSession.createDataFrame([("movie",), ("series",)], "content_type string").join(totals, "content_type", "left")
    tiers = F.array(*[F.struct(F.lit(t).alias("tier"), *[F.coalesce(F.col(t)[c], F.lit(0)).alias(c) for c in ("reached", "answered", "candidates")]) for t in TIERS])
    return kinds.select("content_type", F.inline(tiers))


def favorite_conversion(searches: DataFrame, adds: DataFrame) -> DataFrame:
    """Per kind of answer: searches that found a title, and those whose user added that title to their favorites afterwards.

    ``searches`` has request_id, user_id, requested_at, content_type, source,
    match_tier and imdbID; ``adds`` the successful adds. An add follows a
    search exactly when the user's last add of the title does, so each search
    meets one row, however often the title was added.
    """
    last = adds.groupBy("content_type", F.col("email").alias("user_id"), "imdbID").agg(F.max("requested_at").alias("added_at"))
    found = searches.filter(F.col("imdbID").isNotNull() & (F.col("user_id") != "anonymous"))
    return found.join(last, ["content_type", "user_id", "imdbID"], "left").groupBy("content_type", "source", "match_tier").agg(
        F.count("*").alias("searches"), F.count_if(F.col("added_at") >= F.col("requested_at")).alias("converted"))
