"""Find credentials in texts by pattern and by how random a string looks.

Patterns catch secrets that stand behind a telling name or have a known form.
Others show as strings of high entropy: a window slides over each candidate,
and its entropy follows from the counts of the one character that enters and
the one that leaves. Known harmless forms are on an allow-list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.spans import match_spans

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Known forms; the order of kinds also orders spans with one start.
KINDS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}", "entropy": "[A-Za-z0-9+/_=-]{24,}"}

#: The fewest characters of an assigned value.
LEAST_VALUE = 8

#: Characters in the sliding window; its entropy is at most log2(20) = 4.3 bits.
WINDOW = 20

#: Least entropy in bits of the most random window, by the characters around it.
CLASS_ENTROPY = {"[0-9A-Fa-f]+": 3.2, "[A-Za-z]+": 3.5, "[A-Za-z0-9]+": 3.8, ".+": 3.9}

#: Characters that the window slides over at a time, so that a long string takes time in proportion to its length.
STRETCH = 236

#: Harmless strings: numbers, UUIDs, and alphabets or stand-ins of up to 100 characters; longer strings hold such letters by chance.
ALLOWED = r"^[0-9_=+/-]+$|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$|^(?=.{0,100}$).*(?i:abcdefgh|01234567|xxxx|example|placeholder)"

#: What words, names in code and paths consist of: words in one letter case or with a capital, short numbers behind them, and signs.
WORDS = r"[A-Z]?[a-z]{2,}|[A-Z]{2,}|[A-Za-z](?![A-Za-z0-9])|[0-9]{1,4}(?![A-Za-z0-9])|[_/=+-]"


def is_worded(text: Column) -> Column:
    """Whether a string consists of words. Over 20 letters of one case also need vowels, at least a quarter of all letters."""
    letters, vowels = (F.char_length(F.regexp_replace(text, others, "")) for others in ("[^A-Za-z]", "[^AEIOUaeiou]"))
    return (F.regexp_replace(text, WORDS, "") == "") & (~text.rlike("[a-z]{21}|[A-Z]{21}") | (4 * vowels >= letters))


def stretches(text: Column) -> Column:
    """A string in pieces of bounded length. The match moves on by a piece and the group inside it reaches into the next, so that no window is lost."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{STRETCH + WINDOW - 1}}})).{{1,{STRETCH}}}"), 1)


def peak_entropy(text: Column) -> Column:
    """The highest Shannon entropy in bits of any window of :data:`WINDOW` characters, 0 for shorter texts."""
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def count(window: Column, char: Column) -> Column:
        return F.char_length(window) - F.char_length(F.replace(window, char, F.lit("")))

    def step(state: Column, at: Column) -> Column:
        leaves, enters = F.substring(text, at - WINDOW, F.lit(1)), F.substring(text, at, F.lit(1))
        full = at > WINDOW
        shared = F.substring(text, F.greatest(at - WINDOW + 1, F.lit(1)), F.least(at - 1, F.lit(WINDOW - 1)))
        left, kept = count(shared, leaves), count(shared, enters)
        total = (state["total"] + F.when(full, weight(left) - weight(left + 1)).otherwise(0.0) + weight(kept + 1) - weight(kept))
        return F.struct(total.alias("total"), F.when(at >= WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    ceiling = WINDOW * F.log2(F.lit(float(WINDOW)))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(text)), F.struct(F.lit(0.0).alias("total"), ceiling.alias("least")), step,
                       lambda state: (ceiling - state["least"]) / WINDOW)


def looks_random(text: Column) -> Column:
    def random(part: Column) -> Column:
        needed = F.lit(0.0)
        for characters, bits in reversed(CLASS_ENTROPY.items()):
            needed = F.when(part.rlike(f"^{characters}$"), F.lit(bits)).otherwise(needed)
        return peak_entropy(part) >= needed

    # Equal pieces are rated once, and the search ends at the first random one.
    return F.when(text.rlike(ALLOWED) | is_worded(text), F.lit(False)).otherwise(F.exists(F.array_distinct(stretches(text)), random))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` to ``docs``: (start, rank, end, kind) of every finding in the whole text, in order.

    Positions count characters from 0, ``end`` is exclusive. Findings of one
    kind never overlap; an entropy finding that touches another kind's is
    left out. A null or empty text has none; all rows and columns stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_{kind}": match_spans(body, F.lit(pattern)) for kind, pattern in KINDS.items()})
    found = found.withColumn("_assign", F.filter(
        "_assign", lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= LEAST_VALUE))

    def marked(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(
            s["start"].alias("start"), F.lit([*KINDS].index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    found = found.withColumn("_known", F.concat(*[marked(kind) for kind in KINDS if kind != "entropy"]))
    found = found.withColumn("_entropy", F.filter("_entropy", lambda s: ~F.exists(
        "_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & looks_random(s["match"])))
    return found.withColumn("secrets", F.array_sort(F.concat("_known", marked("entropy")))).drop("_known", *[f"_{kind}" for kind in KINDS])


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of findings replaced by ``mark``."""
    state = F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(
                s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark))).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(secrets) > 0, state).otherwise(text)
