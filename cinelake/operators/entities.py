"""Named-entity extraction from chunk text with a model learned from the catalog.

The model is a token-level naive-Bayes estimate of P(person | token) with
add-one smoothing: tokens of the catalog's person lists are positive
examples, tokens of titles and genres negative ones. Candidate spans are runs
of two or more capitalised words; a span is a person when the mean
probability of its tokens is at least ``threshold``. Training and scoring are
aggregations and joins on the token, so both scale with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPAN = r"(?U)\b\p{Lu}[\p{L}'\-]+(?:[ \t]+\p{Lu}[\p{L}'\-]+)+"
_WORD = r"(?U)[^\s]+"


def train_name_model(chunks: DataFrame) -> DataFrame:
    """``token, p_person`` from the chunks' title entity lists (one row per token)."""
    titles = chunks.select("persons", "genres", "Title").dropDuplicates(["Title", "persons", "genres"])
    pos = titles.select(F.explode("persons").alias("e")).select(
        F.explode(F.regexp_extract_all("e", F.lit(_WORD), 0)).alias("token"), F.lit(1).alias("pos")
    )
    neg = titles.select(F.explode(F.concat(F.array("Title"), F.col("genres"))).alias("e")).select(
        F.explode(F.regexp_extract_all("e", F.lit(_WORD), 0)).alias("token"), F.lit(0).alias("pos")
    )
    return pos.unionByName(neg).groupBy("token").agg(
        ((F.sum("pos") + 1) / (F.count(F.lit(1)) + 2)).alias("p_person")
    )


def extract_people(chunks: DataFrame, model: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Person names per chunk with their model score.

    Each token of a capitalised span is classified on its own; the name is
    the span's tokens rated above ``threshold`` (at least two, in order), so
    field labels and unknown words next to a name are left out.
    """
    key = ["content_type", "imdbID", "chunk_no"]
    spans = chunks.select(*key, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_SPAN), 0))).alias("span"))
    tokens = spans.select(*key, "span", F.posexplode(F.regexp_extract_all("span", F.lit(_WORD), 0)).alias("i", "token"))
    rated = tokens.join(model, "token", "left").filter(F.col("p_person") > threshold)
    names = rated.groupBy(*key, "span").agg(
        F.sort_array(F.collect_list(F.struct("i", "token"))).alias("parts"),
        F.avg("p_person").alias("score"),
    ).filter(F.size("parts") >= 2)
    return names.select(
        *key, F.lit("person").alias("entity_type"),
        F.array_join(F.transform("parts", lambda x: x["token"]), " ").alias("entity"), "score",
    ).dropDuplicates([*key, "entity"])
