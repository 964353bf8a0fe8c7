"""Split Arrow columns of texts into words and pieces without a Python loop over words.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The same words as a Java or Python pattern.
WORD_GAP = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts in it (plus the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return (_LOWER[raw] if lower else raw), bounds - bounds[0]


def as_strings(raw: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive slices of ``raw`` as an Arrow string array."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(raw)))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and for each text the position of its first word (plus the total)."""
    raw, bounds = text_bytes(texts, lower)
    space = _IS_SPACE[raw]
    before = np.empty(len(raw), bool)
    before[:1] = True
    before[1:] = space[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(before & ~space)
    kept = np.concatenate(([0], np.cumsum(~space)))
    return as_strings(raw[~space], np.append(kept[starts], kept[-1])), np.searchsorted(starts, bounds)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return distinct[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each lower-cased text as 64-bit hashes.

    Returns (row number of the text, shingle hash), in order of rows. A text
    with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, first = split_words(texts, lower=True)
    hashes = hash_words(words)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - first[:-1][row]
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.flatnonzero(place < windows[row])
    row, length = row[starts], np.minimum(counts, size)[row[starts]]
    total = mix(length)
    for k in range(size):
        inside = length > k
        total[inside] = mix(total[inside] ^ hashes[starts[inside] + k], k)
    key = total ^ mix(row, size)
    order = np.argsort(key)
    repeated = key[order[1:]] == key[order[:-1]]
    kept = np.ones(len(row), bool)
    kept[order[1:][repeated]] = False
    return row[kept], total[kept]


def bounded(batches: Iterator[pa.RecordBatch], column: str, limit: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no group is cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            if held:
                changed[0] |= values[0] != held[-1].column(key)[-1].as_py()
        starts = np.flatnonzero(changed)
        if len(starts):
            held.append(batch.slice(0, starts[-1]))
            whole = pa.Table.from_batches([b for b in held if b.num_rows], batch.schema)
            if whole.num_rows:
                yield whole
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def most_frequent(counts: DataFrame, value: str, limit: int) -> DataFrame:
    """The ``limit`` rows of ``counts`` with the highest ``n``, ties by ``value``; ``counts`` should be stored, as it is read twice.

    A histogram of the counts' logarithms tells how high a count has to be, so
    that little more than the result leaves the executors.
    """
    size = F.floor(F.log2("n") * 16)
    cut, found = -1, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        cut, found = row["size"], found + row["count"]
        if found >= limit:
            break
    return counts.filter(size >= cut).orderBy(F.desc("n"), value).limit(limit)
