"""Detect licences in texts with ordered signature rules.

Texts are first brought to plain words, so that one rule covers every
spelling with signs and line breaks. A rule is a family's name in one of the
phrases that name a licence; its keyword must occur before its pattern is
tried. Where findings overlap, the rule of higher priority wins over those
that lie inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.spans import match_spans

#: What lies between words: every ASCII character that is neither a letter nor a digit.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Texts without any of these name no licence and skip the rules.
MENTIONS = ("licen", "cc0", "commons", "reserved")

#: Phrases that name a licence by themselves, whatever the rules say.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licence families: label, a word that every mention has, and the name as a pattern over plain words.
FAMILIES = [
    ("mit", "mit", "mit( x11)?"),
    ("x11", "x11", "x11"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib( libpng)?"),
    ("apache-1.1", "apache", "apache( software)?( license)?( version)? 1 1"),
    ("apache-2", "apache", "apache( software)?( license)?( version)?( v)? ?2( 0)?"),
    ("bsd-2-clause", "bsd", "(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)"),
    ("bsd-4-clause", "bsd", "(bsd 4 clause|4 clause bsd|original bsd)"),
    ("gpl-2", "general", "(gnu )?general public license( gpl)?( version)?( v)? ?2( 0)?"),
    ("gpl-3", "general", "(gnu )?general public license( gpl)?( version)?( v)? ?3( 0)?"),
    ("gpl-2", "gpl", "(gnu )?gpl( version)? ?v?2( 0)?"),
    ("gpl-2", "gplv2", "(gnu )?gplv2"),
    ("gpl-3", "gpl", "(gnu )?gpl( version)? ?v?3( 0)?"),
    ("gpl-3", "gplv3", "(gnu )?gplv3"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public license( version)? 2 1"),
    ("lgpl-3", "lesser", "(gnu )?lesser general public license( version)? 3( 0)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl( version)? ?v?2 1"),
    ("lgpl-3", "lgpl", "(gnu )?lgpl( version)? ?v?3( 0)?"),
    ("agpl-3", "affero", "(gnu )?affero general public license( version)? 3( 0)?"),
    ("agpl-3", "agpl", "(gnu )?agpl( version)? ?v?3( 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public license( version)? 1 1"),
    ("mpl-2", "mozilla", "mozilla public license( version)? 2( 0)?"),
    ("mpl-2", "mpl", "mpl( version)? 2( 0)?"),
    ("epl-1", "eclipse", "eclipse public license( version)?( v)? 1 0"),
    ("epl-2", "eclipse", "eclipse public license( version)?( v)? 2 0"),
    ("cddl-1", "cddl", "cddl( version)? 1( 0)?"),
    ("eupl-1.2", "eupl", "eupl( version)? 1 2"),
    ("artistic-2", "artistic", "artistic( license)?( version)? 2( 0)?"),
    ("boost-1", "boost", "boost software license( version)? 1 0"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "ofl", "(sil )?ofl( version)? 1 1"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python", "python software foundation"),
    ("cc0-1", "cc0", "cc0( 1 0)?"),
    ("cc-by", "cc", "cc by( [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa( [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd( [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd( [1-4] [05])?"),
    ("cc-by", "attribution", "creative commons attribution( [1-4] [05])?"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike( [1-4] [05])?"),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial( [1-4] [05])?"),
    ("proprietary", "reserved", "all rights reserved"),
]

#: Phrases around a name, the surest first, and how sure a finding is.
FRAMES = [
    ("spdx license identifier {}( only| or later)?", 1.0),
    ("(is |are )?licensed under (the )?(terms of (the )?)?{}( license| licence)?", 0.95),
    ("(released|distributed|available|published|provided|covered|redistribute it) under (the )?(terms of (the )?)?{}( license| licence)?", 0.9),
    ("under (the )?(terms of (the )?)?{}( license| licence)", 0.85),
    ("license {}", 0.7),
    ("{} (license|licence)", 0.6),
]


def rules() -> list[dict]:
    """All rules, every family in every frame, in order of priority (the surest frame and the longest name first)."""
    ordered = sorted(((i, -len(name), label, word, frame.format(f"({name})"), sure) for i, (frame, sure) in enumerate(FRAMES)
                      for label, word, name in FAMILIES))
    return [{"priority": p, "label": label, "word": f" {word} ", "pattern": f" {pattern}(?= )", "sure": sure}
            for p, (_, _, label, word, pattern, sure) in enumerate(ordered)]


def detect_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what licences each whole text names.

    Adds n_words, n_base (places of the :data:`PHRASES`), first_word and
    last_word (where the first and the last one start, counted in words, else
    null), base_labels and labels (sorted, joined by commas, empty if none)
    and score, how sure the surest finding is (0 if none). A null text counts
    as empty; all rows and columns stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lower = F.lower(body)
    named = lower.contains("cc") & lower.rlike(f"cc{GAP}+by")
    for mention in MENTIONS:
        named = lower.contains(mention) | named
    words = F.translate(F.concat(F.lit(" "), F.regexp_replace(body, f"{GAP}+", " "), F.lit(" ")),
                        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    df = docs.withColumns({
        "n_words": F.size(F.array_remove(F.split(body, f"{GAP}+"), "")).cast("long"),
        "_plain": F.when(named, F.regexp_replace(words, "^  | {2}$", " "))})

    # Each phrase is followed by the blank that the next word needs, so neighbours are both found.
    phrase = F.lit(f" (?:{'|'.join(PHRASES)})(?= )")
    df = df.withColumn("_base", match_spans(F.col("_plain"), phrase))
    # Written as SQL, the table of rules becomes one constant of the plan.
    table = F.expr("array(" + ", ".join(
        "named_struct('priority', {priority}, 'label', '{label}', 'word', '{word}', 'pattern', '{pattern}', 'sure', {sure}D)".format(**r)
        for r in rules()) + ")")
    df = df.withColumn("_rules", F.when(F.col("_plain").isNotNull(), F.filter(table, lambda r: F.contains(F.col("_plain"), r["word"]))))
    df = df.withColumn("_found", F.flatten(F.transform("_rules", lambda r: F.transform(
        match_spans(F.col("_plain"), r["pattern"]), lambda s: F.struct(
            r["priority"].alias("priority"), s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label"), r["sure"].alias("sure"))))))
    df = df.withColumn("_kept", F.filter("_found", lambda x: ~F.exists("_found", lambda y: (
        (y["priority"] < x["priority"]) & (y["start"] <= x["start"]) & (y["end"] >= x["end"])))))

    def word_at(span: Column) -> Column:
        before = F.substring(F.col("_plain"), F.lit(1), span["start"])
        return (F.char_length(before) - F.char_length(F.replace(before, F.lit(" "), F.lit("")))).cast("long")

    def joined(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))

    label_of = F.create_map(*[F.lit(x) for phrase, label in PHRASES.items() for x in (f" {phrase}", label)])
    df = df.withColumn("_labels", F.transform("_base", lambda s: label_of[s["match"]]))
    return df.withColumns({
        "n_base": F.size("_base").cast("long"),
        "first_word": F.when(F.size("_base") > 0, word_at(F.get("_base", F.lit(0)))),
        "last_word": F.when(F.size("_base") > 0, word_at(F.get("_base", F.size("_base") - 1))),
        "base_labels": joined(F.col("_labels")),
        "labels": joined(F.concat("_labels", F.coalesce(F.transform("_kept", lambda x: x["label"]), F.array().cast("array<string>")))),
        "score": F.greatest(F.coalesce(F.array_max(F.transform("_kept", lambda x: x["sure"])), F.lit(0.0)),
                            F.when(F.size("_base") > 0, 0.85).otherwise(0.0)),
    }).drop("_plain", "_base", "_rules", "_found", "_kept", "_labels")
