"""Find where patterns match in a text, with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: Column) -> Column:
    """All matches of a Java pattern, leftmost first and without overlap, as (start, end, match).

    Positions count characters from 0, ``end`` is exclusive. The texts
    between matches and the matches themselves alternate, so their lengths
    add up to the positions.
    """
    gaps = F.transform(F.split(text, pattern), F.char_length)
    parts = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    spans = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda state, part: F.struct(
            (state["at"] + part["gap"] + F.coalesce(F.char_length(part["hit"]), F.lit(0))).alias("at"),
            F.when(part["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(F.struct(
                (state["at"] + part["gap"]).alias("start"),
                (state["at"] + part["gap"] + F.char_length(part["hit"])).alias("end"), part["hit"].alias("match"))))).alias("found")),
        lambda state: state["found"])
    return F.when(F.regexp_like(text, pattern), spans).otherwise(none)
