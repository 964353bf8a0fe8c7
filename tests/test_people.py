"""People found in free text by what other texts taught."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinelake.operators.people import find_people, learn_people, people_quality


@pytest.fixture(scope="module")
def made(spark):
    """Plots and people made up for the test; every name occurs in one plot only."""
    def name(n: int) -> str:
        first, last = (f"{a}{'aeiou'[n % 5]}{b}{'aeiou'[n // 5 % 5]}{'lmnrst'[n // 25 % 6]}" for a, b in (("M", "d"), ("K", "v")))
        return [f"{first} {last}", f"{first}  {last}-{last}", f"{first} J. O'{last}", f"É{last} {last}"][n % 4]

    rows = []
    for n in range(0, 300, 2):
        a, b, town = name(n), name(n + 1), f"T{'aeiou'[n % 5]}{'bcdfg'[n // 2 % 5]}ton"
        rows.append((n, f"In {town}, {a} meets {b}. Nobody in {town} knows {a}'s secret. When {b} returns, {town} burns.", [a, b, None, "Not There"]))
    return spark.createDataFrame([*rows, (900, None, []), (901, "", None), (902, " \n", [])], "id long, text string, people array<string>")


def test_unseen_names_are_found_as_written(made):
    seen, unseen = made.filter("id < 200"), made.filter("id >= 200")
    found = find_people(unseen, learn_people(seen, "text"), "id", "text")
    expected = {(r.id, p) for r in unseen.collect() for p in r.people or [] if p and p in (r.text or "")}
    assert {tuple(r) for r in found.collect()} == expected
    quality = people_quality(found, unseen, "id", "text").first()
    assert (quality.labelled, quality.precision, quality.recall) == (len(expected), 1.0, 1.0)


def test_nothing_to_learn_from(made):
    assert learn_people(made.limit(0), "text") is None
    assert find_people(made, learn_people(made.withColumn("people", F.lit(None).cast("array<string>")), "text"), "id", "text").isEmpty()
