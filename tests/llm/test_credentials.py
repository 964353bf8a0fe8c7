"""Which strings count as random. All keys here are made up for the tests."""

import random
import string
import time

import pytest
from pyspark.sql import functions as F

from cinelake.llm.credentials import find_secrets, redact

WORDS = ["Donaudampfschifffahrtsgesellschaft", "kraftfahrzeughaftpflichtversicherung", "pneumonoultramicroscopicsilicovolcanoconiosis",
         "getUserAccountInformationFromDatabase", "AbstractSingletonProxyFactoryBean", "src/main/java/org/tools/reader_2024-01-31", "MAX_RETRY_COUNT_PER_CONNECTION_10",
         "550e8400-e29b-41d4-a716-446655440000", "to-be-or-not-to-be-that-is-the-question", "1234567890123456789012345678"]


@pytest.mark.parametrize("alphabet, least", [(string.ascii_letters, 0.98), (string.ascii_letters + string.digits, 0.98), (string.ascii_lowercase + string.digits, 0.85),
                                             (string.ascii_letters + string.digits + "+/", 0.95), (string.ascii_lowercase, 0.6)])
def test_random_keys_are_found(spark, alphabet, least):
    rng = random.Random(9)
    keys = [(f"the key {''.join(rng.choice(alphabet) for _ in range(32))} opens it",) for _ in range(300)]
    assert find_secrets(spark.createDataFrame(keys, "text string")).filter(F.size("secrets") == 1).count() >= least * len(keys)


def test_words_are_left_alone(spark):
    texts = spark.createDataFrame([(f"see {w} there",) for w in WORDS], "text string")
    assert [r.text for r in find_secrets(texts).filter(F.size("secrets") > 0).collect()] == []


@pytest.mark.parametrize("form", ["joined words", "base64", "signs", "letters", "repeated"])
def test_long_strings_end_soon(spark, form):
    rng = random.Random(3)
    text = {"joined words": "ab-" * 333_000, "signs": "=_" * 500_000, "letters": "loremipsum" * 100_000, "repeated": "aB1" * 333_000,
            "base64": "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=1_000_000))}[form]
    started = time.time()
    row = find_secrets(spark.createDataFrame([(text,)], "text string")).select(F.size("secrets").alias("n"), F.length(redact(F.col("text"), F.col("secrets"))).alias("left")).first()
    assert (row.n, row.left) == ((1, 8) if form == "base64" else (0, len(text)))
    assert time.time() - started < 60
