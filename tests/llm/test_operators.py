"""Every corpus operator against a plain version, on odd texts and tables."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import language_model
from cinelake.llm.components import connected_components
from cinelake.llm.credentials import find_secrets, peak_entropy, redact
from cinelake.llm.edited_counts import SegmentTree, cut_segments
from cinelake.llm.encode import tokenizer_file
from cinelake.llm.lexicon import encode_documents
from cinelake.llm.licenses import PHRASES, detect_licenses
from cinelake.llm.near_duplicates import near_duplicates
from cinelake.llm.near_vectors import near_vectors
from cinelake.llm.packing import pack_documents
from cinelake.llm.quality import judge_quality
from cinelake.llm.token_files import read_token_file, write_token_file
from cinelake.session import run_folder
from tests.llm.brute import TEXTS, components, quality_counts, shingle_set, words

BYTES = tokenizer_file("byte_bpe_50k.json")


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    """The odd documents and the made-up ones, with columns whose names the operators use themselves."""
    own = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    given = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).filter("doc_id < 300")
    both = given.unionByName(own, allowMissingColumns=True)
    return both.withColumns({"n": F.lit(1), "root": F.lit("x"), "key": F.lit(None), "class": F.lit(2)}).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_token_file_round_trip(spark, docs, texts):
    path, tokenizer = run_folder(spark, "test") + "/tokens", tokenizer_file("word_bpe_49k.json")
    write_token_file(docs, path, tokenizer, end_id=2)
    found, start = {r.doc_id: r for r in read_token_file(spark, path).collect()}, 0
    for doc_id in sorted(texts):
        ids = [*ids_of(tokenizer, texts[doc_id]), 2]
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)


def test_packing_keeps_every_token_once_and_pads_nothing(docs, texts):
    pieces = pack_documents(docs, BYTES, end_id=0).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids_of(BYTES, texts[doc_id]), 0]
    assert set(pieces.doc_id) == set(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()][:-1]
        total = own.length.sum()
        assert total <= 1024 and total & (total - 1) == 0


def test_packing_joins_related_texts_from_all_over_the_table(spark):
    rng, topics = random.Random(4), 60
    names = [["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(12)] for _ in range(topics)]
    rows = [(half * topics + i, " ".join(rng.choice(names[i]) for _ in range(60))) for half in (0, 1) for i in range(topics)]
    docs = spark.createDataFrame(rows[:topics], "doc_id long, text string").coalesce(1).union(
        spark.createDataFrame(rows[topics:], "doc_id long, text string").coalesce(1))
    pieces = pack_documents(docs, BYTES, end_id=0, shard_bytes=40_000).toPandas()
    windows = pieces.groupby("doc_id").sequence_id.agg(set)
    assert sum(bool(windows[i] & windows[i + topics]) for i in range(topics)) > topics / 2


def test_lexicon_encodes_like_the_library(docs, texts):
    library = Tokenizer.from_file(BYTES)
    for row in encode_documents(docs, BYTES, lexicon_pieces=500).collect():
        assert row.ids == ids_of(BYTES, texts[row.doc_id])
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_near_duplicates_match_full_comparison(docs, texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations([i for i in sets if sets[i]], 2)
             if 185 * len(sets[a] & sets[b]) >= 85 * (len(sets[a]) + len(sets[b]))]
    expected = components(sets, links)
    for row in near_duplicates(docs).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000)]
    random.Random(3).shuffle(links)
    expected = components({n for link in links for n in link}, links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: r for n, r in expected.items() if n != r}


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    made = np.concatenate([base + 0.1 * rng.normal(size=base.shape) for _ in range(8)] + [base[:5], base[:5]])
    rows = [(i, i % 2 if i % 11 else None, v.tolist()) for i, v in enumerate(made)]
    rows += [(9000, 1, None), (9001, 1, [0.0] * 16), (9002, 1, [float("nan")] * 16), (9003, 1, [None] * 16)]
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(made)), 2)
             if rows[a][1] is not None and rows[a][1] == rows[b][1] and unit[a] @ unit[b] >= 0.93]
    counts, expected = Counter(n for link in links for n in link), components([r[0] for r in rows], links)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    assert {r.vec_id: r.n_links for r in found} == {r[0]: counts[r[0]] for r in rows}


def test_quality_counts(docs, texts):
    for row in judge_quality(docs).collect():
        found = quality_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == found
        assert row.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert not (row.base_failed and row.kept)


def test_secrets_and_redaction(docs, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in find_secrets(docs).withColumn("clean", redact(F.col("text"), F.col("secrets"))).collect():
        text = texts[row.doc_id] or ""
        expected = sorted([(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
                          + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                          + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])
        assert [tuple(s)[:3] for s in row.secrets if s.kind != "entropy"] == expected
        assert row.clean == row.text if not row.secrets else all(text[s.start:s.end] not in row.clean for s in row.secrets)


def test_sliding_entropy(spark):
    def entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdefgh0123") for _ in range(n)) for n in (5, 20, 21, 70)]
    for text, peak in spark.createDataFrame([(t,) for t in texts], "t string").select("t", peak_entropy(F.col("t"))).collect():
        assert peak == pytest.approx(max([entropy(text[i:i + 20]) for i in range(len(text) - 19)], default=0))


def test_license_phrases(docs, texts):
    gap = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in detect_licenses(docs).collect():
        w = gap.findall((texts[row.doc_id] or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        at = [(i, label) for i in range(len(w)) for phrase, label in PHRASES.items() if w[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(w), len(at))
        assert (row.first_word, row.last_word) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert set(filter(None, row.base_labels.split(","))) == {label for _, label in at} <= set(row.labels.split(",")) | {""}
    assert detect_licenses(docs).filter("labels = 'gpl-3'").count() > 0


@pytest.mark.parametrize("frequent", [1 << 16, 50])
def test_scores_match_exact_counts_and_beat_them_on_held_out_texts(spark, sf_dir, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).withColumn("train", F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    tokens = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    share = counts.total() + len(counts) + 1
    for i, t in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in counts for w in t), counts.total())
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / share) for w in t))
    held_out = [r for i, r in found.items() if i % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_do_not_depend_on_how_the_filter_is_reached(spark, sf_dir, monkeypatch):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).withColumn("train", F.col("doc_id") % 5 != 0)
    sent = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "SENT_BITS", 1 << 16)
    kept = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert kept.keys() == sent.keys()
    for i, row in kept.items():
        assert tuple(row) == pytest.approx(tuple(sent[i]))


def test_edits_keep_counts_exact():
    library, rng = Tokenizer.from_file(BYTES), random.Random(1)

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for _ in range(500):
        text = "".join(rng.choice(["ab", "foo", " ", "  ", "\n", ".", "'s", "1", " ", "é", "<|endoftext|>"]) for _ in range(rng.randint(0, 12)))
        segments, _ = cut_segments(pa.array([text]))
        tree = SegmentTree(text, pc.utf8_length(segments).to_numpy(), np.array([count(s) for s in segments.to_pylist()], int), count)
        for _ in range(4):
            start, length, insert = rng.randint(0, len(text)), rng.randint(0, 6), rng.choice(["", "a", " ", "\n", "x.  "])
            text = text[:start] + insert + text[start + length:]
            tree.edit(start, length, insert)
            assert (tree.tokens, tree.characters) == (count(text), len(text))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, train boolean")
    jobs = [near_duplicates, judge_quality, find_secrets, detect_licenses, language_model.score_texts,
            lambda d: pack_documents(d, BYTES, 0), lambda d: encode_documents(d, BYTES)]
    assert [job(empty).count() for job in jobs] == [0] * len(jobs)
    assert near_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
