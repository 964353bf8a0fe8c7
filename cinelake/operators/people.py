"""Find the people named in free text with a sequence model learned from labelled texts.

Every word of a text gets one of three tags: a name starts here, a name goes
on, or neither. A multinomial logistic regression rates the tags by what
surrounds a word: the words before and behind it and their shapes (capitals,
initials, hyphens). Words that few labelled texts share, as names are, carry
no weight of their own, so the model finds names it has never seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import strip_ws
from cinelake.session import materialize

#: A word with its inner hyphens and apostrophes but without a final 's, an initial with its full stop, or a single sign.
_WORD = r"\p{Lu}\.(?=\s+\p{Lu})|[\p{L}\p{M}\p{N}]+(?:(?:['’](?!s(?![\p{L}\p{M}\p{N}]))|-)[\p{L}\p{M}\p{N}]+)*|[^\s\p{L}\p{M}\p{N}]"
#: How far a word's surroundings reach, and in how many places a word has to stand to count as itself.
REACH, LEAST_PLACES = 3, 10
NONE, START, INSIDE = 0.0, 1.0, 2.0
#: Stand before a name and behind its last word while names are cut out; Unicode bars both from text.
_OPEN, _CLOSE = "\uffff", "\ufffe"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _shape(word: Column) -> Column:
    """``X`` for a capitalised word, ``X.`` for an initial, ``x`` for other words, signs as they are."""
    return (F.when(word.rlike(r"^\p{Lu}\.$"), F.lit("X.")).when(word.rlike(r"^\p{Lu}.*[-'’]"), F.lit("X-X"))
            .when(word.rlike(r"^\p{Lu}"), F.lit("X")).when(word.rlike(r"^[\p{L}\p{N}]"), F.lit("x")).otherwise(word))


def text_words(texts: DataFrame, text: str, *kept: str) -> DataFrame:
    """One row per capitalised word: its place ``at``, its ``features``, the text's ``words`` and the columns ``kept``."""
    split = texts.withColumn("words", words_of(F.col(text))).withColumn("shapes", F.transform("words", _shape))

    def features(at: Column) -> Column:
        parts = []
        for step in range(-REACH, REACH + 1):
            word, shape = (F.coalesce(F.get(F.col(c), at + step), F.lit("")) for c in ("words", "shapes"))
            parts += [F.concat(F.lit(f"{step}="), word), F.concat(F.lit(f"{step}~"), shape)]
        near = [F.coalesce(F.get(F.col("shapes"), at + step), F.lit("")) for step in (-2, -1, 1, 2)]
        return F.array(F.lit("any"), *parts, F.concat_ws(" ", F.lit("before"), *near[:2]), F.concat_ws(" ", F.lit("behind"), *near[2:]))

    places = F.filter(F.transform("shapes", lambda shape, at: F.when(shape.startswith("X"), at)), lambda at: at.isNotNull())
    return split.select(*kept, "words", "shapes", F.explode(places).alias("at")).withColumn("features", features(F.col("at"))).drop("shapes")


def _tag(people: Column) -> Column:
    """The true tag of the word at ``at``, given the split names of the text."""
    def covers(name: Column, first: Column) -> Column:
        return (first >= 0) & (F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size(name)) == name)

    start = F.exists(people, lambda name: covers(name, F.col("at")))
    inside = F.exists(people, lambda name: F.exists(F.sequence(F.lit(0), F.size(name)), lambda back: (back > 0) & (back < F.size(name)) & covers(name, F.col("at") - back)))
    return F.when(start, F.lit(START)).when(inside, F.lit(INSIDE)).otherwise(F.lit(NONE))


def learn_people(labelled: DataFrame, text: str, people: str = "people") -> PipelineModel | None:
    """Learn from texts whose ``people`` (full names, as written) are known; texts without a list are left out.

    Names that the text does not hold are ignored. There is no model where fewer than ``LEAST_PLACES`` names are marked.
    """
    names = F.filter(F.transform(people, words_of), lambda name: F.size(name) > 0)
    known = labelled.filter(F.col(people).isNotNull()).select(text, names.alias("names"))
    rows = materialize(text_words(known, text, "names").select("features", _tag(F.col("names")).alias("tag")), "tagged-words")
    if rows.filter(F.col("tag") == START).limit(LEAST_PLACES).count() < LEAST_PLACES:
        return None
    return Pipeline(stages=[
        CountVectorizer(inputCol="features", outputCol="vector", minDF=LEAST_PLACES, binary=True),
        LogisticRegression(featuresCol="vector", labelCol="tag", family="multinomial", regParam=1e-3, maxIter=40)]).fit(rows)


def find_people(texts: DataFrame, model: PipelineModel | None, key: str, text: str) -> DataFrame:
    """``key`` and ``person`` for every distinct name found in a text, exactly as it is written there.

    ``key`` has to be unique. Null and empty texts name nobody, and without a model no text does.
    """
    if model is None:
        return texts.select(key, F.lit("").alias("person")).limit(0)
    tagged = model.transform(text_words(texts, text, key)).filter(F.col("prediction") != NONE)
    places = tagged.groupBy(key).agg(*[F.collect_set(F.when(F.col("prediction") == tag, F.col("at"))).alias(name) for tag, name in ((START, "starts"), (INSIDE, "rest"))])
    # Words keep the white space behind them, so a name is a stretch of the text itself.
    pieces = F.regexp_extract_all(text, F.lit(f"(?:{_WORD})(?U:\\s*)"), 0)
    mark = F.transform(pieces, lambda piece, at: F.when(F.array_contains("starts", at), F.concat(F.lit(_OPEN), piece))
                       .when(F.array_contains("rest", at), piece).otherwise(F.concat(F.lit(_CLOSE), piece)))
    marked = texts.select(key, text).join(places, key).select(key, F.array_join(mark, "").alias("marked"))
    names = F.transform(F.regexp_extract_all("marked", F.lit(f"{_OPEN}([^{_OPEN}{_CLOSE}]*)"), 1), strip_ws)
    return marked.select(key, F.explode(F.array_distinct(names)).alias("person"))


def people_quality(found: DataFrame, labelled: DataFrame, key: str, text: str, *groups: Column, people: str = "people") -> DataFrame:
    """Precision and recall of ``found`` over the labelled texts, per group."""
    known = labelled.filter(F.col(people).isNotNull())
    true = known.select(key, F.explode(F.array_distinct(people)).alias("person"), F.col(text).alias("_text")).filter(F.contains("_text", "person"))
    judged = found.join(known.select(key), key, "left_semi").withColumn("found", F.lit(1)).join(true.select(key, "person", F.lit(1).alias("true")), [key, "person"], "full")
    return judged.groupBy(*groups).agg(F.count("found").alias("found"), F.count("true").alias("labelled"), F.count_if(F.col("found").isNotNull() & F.col("true").isNotNull()).alias("right")).select(
        "*", F.try_divide("right", "found").alias("precision"), F.try_divide("right", "labelled").alias("recall"))
