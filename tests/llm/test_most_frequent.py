"""The most frequent values are those of a full sort, ties included."""

import random

import pytest

from cinelake.llm.words import most_frequent


@pytest.mark.parametrize("limit", [1, 40, 150, 1000])
def test_most_frequent_match_a_full_sort(spark, limit):
    rng = random.Random(5)
    rows = [(f"w{i}", int(rng.paretovariate(0.5))) for i in range(300)] + [("one", 1)]
    found = most_frequent(spark.createDataFrame(rows, "word string, n long"), "word", limit).collect()
    assert [tuple(r) for r in found] == sorted(rows, key=lambda r: (-r[1], r[0]))[:limit]
