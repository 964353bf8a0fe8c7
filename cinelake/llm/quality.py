"""Quality rules whose limits follow the data of each language and source.

Fixed cutoffs suit one kind of text: a limit on symbols that fits news is
wrong for code or tables. Here every language and source gets its own limits,
read from quantile sketches of its documents. Sketches merge, so a large
source is summarised by many tasks and no group is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import WORD_GAP
from cinelake.session import materialize

SYMBOLS = r"[#*$%&|<>]"

#: Words in a window that counts as a repeat, and the least words a document needs.
WINDOW, LEAST_WORDS = 5, 10

#: Each measured rate with the spread it always gets, so that very uniform groups don't reject harmless documents.
RATES = {"symbol_rate": 0.1, "repeated_line_rate": 0.15, "word_length": 1.0}

#: A rate is out of line beyond so many spreads from the middle half of its group.
SPREADS = 3.0


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumns({
        "_words": F.array_remove(F.split(body, WORD_GAP), ""), "_lines": lines,
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long")})
    n = F.size("_words")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
    df = df.withColumns({
        "n_words": n.cast("long"), "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": windows}).drop("_words", "_lines")
    # Equal windows lie side by side once sorted; most texts have none and skip this.
    df = df.withColumn("_sorted", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.array_sort(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    repeated = F.filter("_sorted", lambda x, k: (F.get("_sorted", k - 1)["w"] == x["w"]) | (F.get("_sorted", k + 1)["w"] == x["w"]))
    df = df.withColumn("_starts", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    # A repeated window adds the words up to the next one's start, at most all of its own.
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, words: total + words)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows", "_sorted", "_starts")


def _rates() -> dict[str, Column]:
    return {"symbol_rate": F.col("n_symbols") / F.col("n_words"), "repeated_line_rate": F.col("n_dup_lines") / F.col("n_lines"),
            "word_length": F.col("word_chars") / F.col("n_words")}


def limits(measured: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, the range of each rate in which documents are in line with the group."""
    sketches = measured.filter(F.col("word_length").isNotNull()).groupBy(*groups).agg(*[F.kll_sketch_agg_double(rate).alias(rate) for rate in RATES])
    ranges = {}
    for rate, least in RATES.items():
        low, high = (F.kll_sketch_get_quantile_double(F.col(rate), F.lit(q)) for q in (0.25, 0.75))
        margin = SPREADS * F.greatest(high - low, F.lit(least))
        ranges |= {f"{rate}_from": low - margin, f"{rate}_to": high + margin}
    return sketches.select(*groups, *[c.alias(name) for name, c in ranges.items()])


def judge_quality(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The counts of every document of ``docs`` (doc_id, text and the group columns), and whether to keep it.

    ``base_failed`` marks documents of fewer than 10 words, or with over 20%
    of their words in repeated passages. ``kept`` also asks that symbols,
    repeated lines and word length are in line with the document's group.
    Documents whose group columns are null form groups as well. Rows that
    repeat are judged one by one, other columns are ignored.
    """
    keys = [f"_group{i}" for i in range(len(groups))]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    named = docs.select("doc_id", "text", *[F.coalesce(F.col(g).cast("string"), F.lit("\0")).alias(k) for g, k in zip(groups, keys)])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measure(named).drop("text").withColumn("base_failed", failed)
    # Only documents that pass the fixed rules shape the limits; the table is small, as it has no text.
    stored = materialize(measured.select("*", *[F.when(~failed, c).alias(name) for name, c in _rates().items()]), "quality-counts")
    judged = stored.join(materialize(limits(stored, keys), "quality-limits"), keys, "left")
    in_line = F.lit(True)
    for rate in RATES:
        in_line &= F.coalesce(F.col(rate).between(F.col(f"{rate}_from"), F.col(f"{rate}_to")), F.lit(True))
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & in_line).alias("kept"))
