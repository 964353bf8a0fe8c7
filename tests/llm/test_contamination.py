"""The search for test passages against a plain version that looks at every position."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cinelake.llm.contamination import find_test_passages
from cinelake.llm.queries import contaminated_documents
from tests.llm.brute import TEXTS, plain_words


def expected(text, items, size=10):
    """(number of words, spans of words inside an occurrence, ids of the items that occur)."""
    words, hit, found = plain_words(text), set(), set()
    places = {}
    for at in range(len(words)):
        places.setdefault(words[at], []).append(at)
    for item, test in items:
        own = plain_words(test)
        n = min(size, len(own))
        for start in range(len(own) - n + 1) if own else ():
            for at in places.get(own[start], ()):
                if words[at:at + n] == own[start:start + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    starts, ends = sorted(i for i in hit if i - 1 not in hit), sorted(i + 1 for i in hit if i + 1 not in hit)
    return len(words), list(zip(starts, ends)), found - {None}


def check(docs, tests, **settings):
    items = [(r.item_id, r.text) for r in tests.collect()]
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = find_test_passages(docs, tests, **settings).collect()
    assert len(found) == len(texts)
    for row in found:
        assert len(row["items"]) == len(set(row["items"]))
        assert (row.n_words, [tuple(s) for s in row.spans], set(row["items"])) == expected(texts[row.doc_id], items, settings.get("size", 10))
    return found


@pytest.fixture(scope="module")
def made(spark):
    """Made-up texts of few different words, so that windows occur often, overlap and nearly match."""
    rng = random.Random(8)

    def text(n, kinds):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(kinds) for _ in range(n))

    few, many = ["a", "b", "É"], [f"w{i}" for i in range(30)]
    tests = [text(rng.randint(0, 30), rng.choice([few, many])) for _ in range(60)] + ["", None, "one", "...", "b a b a b", "w1 " * 14]
    docs = [text(rng.randint(0, 40), many) + " " + (rng.choice(tests) or "").upper() + " " + text(rng.randint(0, 1500), rng.choice([few, many])) for _ in range(80)]
    docs += TEXTS + [tests[3], "a b a b a"]
    rows = [(i, t, "clash", i) for i, t in enumerate(docs)]
    return (spark.createDataFrame(rows, "doc_id long, text string, items string, spans int"),
            spark.createDataFrame([*((f"t{i}", t) for i, t in enumerate(tests)), ("t1", tests[2]), ("t1", tests[2]), (None, "w4 w5")], "item_id string, text string"))


def test_all_occurrences_are_found(made):
    assert any(r.spans for r in check(*made))
    check(*made, size=3)


def test_blocks_of_test_texts_give_the_same_result(made):
    docs, tests = made
    whole, cut = (find_test_passages(docs, tests, block_bytes=n).select("doc_id", "n_words", "spans", F.sort_array("items")) for n in (1 << 20, 1500))
    assert sorted(whole.collect()) == sorted(cut.collect())


def test_given_documents(spark, odd_dir):
    docs, tests = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    rows = {r.doc_id: r for r in contaminated_documents(spark, odd_dir).collect()}
    for row in check(docs, tests):
        own = rows[row.doc_id]
        assert (own.n_words, own.n_hit, own.n_items, own.contaminated) == (
            row.n_words, sum(e - s for s, e in row.spans), len(row["items"]), bool(row.spans))


def test_empty_tables(spark, made):
    docs, tests = made
    assert find_test_passages(docs.limit(0), tests).count() == 0
    assert all(not r.spans and not r["items"] for r in find_test_passages(docs, tests.limit(0)).collect())
