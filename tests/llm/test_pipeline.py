"""The stages of the corpus pipeline on small tables made up for the tests."""

from corpus_pipeline import keep_distinct
from tests.llm.brute import shingle_set


def test_texts_four_fifths_alike_are_near_duplicates(spark):
    same = " ".join(f"word{i}" for i in range(90))
    texts = {1: same + " one end of ten words that differ from the other", 2: same + " and here is a second end which also has ten", 3: "another text"}
    a, b = shingle_set(texts[1]), shingle_set(texts[2])
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {r.doc_id for r in keep_distinct(spark, docs, "").collect()} == {1, 3}
