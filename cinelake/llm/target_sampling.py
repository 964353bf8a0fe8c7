"""Draw the documents that look most like a target collection, by importance resampling over hashed words.

Every run of words falls into a numbered bucket. How much more often the
target's words fall into a bucket than the documents' own is the bucket's
gain; a document's weight is the mean gain of its words. Random noise that
depends on the document's id alone turns the highest sums of weight and noise
into a draw without replacement, with chances in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.plain_words import plain_words
from cinelake.llm.words import bounded
from cinelake.operators.ranking import ranked
from cinelake.session import materialize

#: Cut-offs that one counting job tries at a time.
TRIED = 15


def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of all runs of 1 to ``longest`` words, in order of texts, and the number of words of each text."""
    words, first = plain_words(texts)
    counts, rows, found = np.diff(first), [], []
    row = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][row] - np.arange(len(words))
    for size in range(1, longest + 1):
        start = np.flatnonzero(left >= size)
        runs = words if size == 1 else pc.binary_join_element_wise(*[words.take(pa.array(start + k)) for k in range(size)], pa.scalar(" ", pa.large_string()))
        coded = runs.dictionary_encode()  # each distinct run is hashed once
        hashes = np.fromiter((zlib.crc32(run) % buckets for run in coded.dictionary.cast(pa.large_binary()).to_pylist()), np.int32, len(coded.dictionary))
        rows.append(row[start])
        found.append(hashes[coded.indices.to_numpy()] if len(runs) else np.zeros(0, np.int32))
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(rows)[order], np.concatenate(found)[order], counts


def _hashed(longest: int, buckets: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            row, bucket, counts = features(batch.column("text"), longest, buckets)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(counts), pa.ListArray.from_arrays(ends, bucket)],
                [*(c for c in batch.schema.names if c != "text"), "n_words", "buckets"])

    return hashed


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features lie in each bucket; every task sends one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    found = hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over its share in the source, rounded down; one is added to every count."""
    size, t_all, s_all = len(target), int(target.sum()), int(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size)))) for t, s in zip(target.tolist(), source.tolist())])


def _weighed(gains: np.ndarray):
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch.column("buckets")).to_numpy().astype(np.int64)
            sums = np.append(0, np.cumsum(gains[batch.column("buckets").flatten().to_numpy()]))
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_words"), pa.array(counts), pa.array((sums[ends] - sums[ends - counts]) // np.maximum(counts, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return weighed


def highest(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The greatest cut-off that at least ``wanted`` (one or more) rows reach, and how many rows lie above it.

    Narrows the range of ``column`` by exact counting jobs over ``rows``; no
    job sorts or moves them.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:  # at least ``wanted`` rows reach low; ``above`` rows lie above high
        tried = sorted({low + max(1, (high - low) * k // (TRIED + 1)) for k in range(1, TRIED + 1)} | {high})
        counts = [int(n) for n in rows.agg(*[F.count_if(F.col(column) >= cut) for cut in tried]).first()]
        enough = sum(n >= wanted for n in counts)
        if enough < len(tried):
            high, above = tried[enough] - 1, counts[enough]
        if enough:
            low = tried[enough - 1]
    return low, above


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents in ``docs`` (doc_id, text) that have ``least_words`` words, favouring those like ``target`` (text).

    Returns one row per row of ``docs``: doc_id, n_features (runs of 1 to
    ``longest`` words), weight (mean gain in thousandths; 0 without features),
    score (weight plus noise) and rank (1 for the highest score, ties to the
    smaller doc_id; null for documents not drawn). Null texts have no words.
    Documents without an id have no score and are never drawn. Rows that
    repeat a doc_id get the same noise; where the last place falls on several
    that also have the same score, all of them are drawn. An empty target
    favours rare words. Other columns are ignored.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    hashed = materialize(docs.select("doc_id", "text").mapInArrow(
        _hashed(longest, buckets), f"doc_id {kind}, n_words long, buckets array<int>"), "hashed-documents")
    aims = target.select("text").mapInArrow(_hashed(longest, buckets), "n_words long, buckets array<int>")
    gains = bucket_gains(bucket_counts(aims, buckets), bucket_counts(hashed, buckets))

    # The first 32 bits of the id's hash, as a number between 0 and 1.
    share = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = materialize(hashed.mapInArrow(_weighed(gains), f"doc_id {kind}, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "document-scores")

    able = scored.filter((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted = able.count() * percent // 100
    if not wanted:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    score, above = highest(able, "score", wanted)
    ties = able.filter(F.col("score") == score).select((-F.col("doc_id")).alias("id"))
    last = -highest(ties, "id", wanted - above)[0]
    drawn = F.coalesce((F.col("n_words") >= least_words) & ((F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= last)), F.lit(False))
    order = ranked(scored.filter(drawn), F.col("score").desc(), F.col("doc_id"))
    return order.unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))).select("doc_id", "n_features", "weight", "score", "rank")
