"""Find passages of test texts inside documents, by a Wu-Manber search over words.

The test texts are cut into windows of consecutive words. A document is read
from the end of a window's length: the last two words there tell, by a table,
how many words the search may skip without missing a window. Where nothing can
be skipped, those two words select a bucket of windows, the words before them
narrow it down, and a direct comparison confirms the occurrence. Long texts
are searched from many places at once, so every step is an array operation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.plain_words import plain_words
from cinelake.llm.words import bounded, mix
from cinelake.session import materialize

#: Words between two places where the search of a text starts.
STRETCH = 512


class WindowSearch:
    """The tables for windows of one length. Word numbers start at 1; 0 is any word that no test text has."""

    def __init__(self, windows: np.ndarray, owners: np.ndarray):
        self.length = windows.shape[1]
        self.tail = min(2, self.length)
        distinct, window = np.unique(windows, axis=0, return_inverse=True)
        self.mask = (1 << max(12, math.ceil(math.log2(8 * len(distinct))))) - 1
        self.skip = np.full(self.mask + 1, self.length - self.tail + 1, np.int32)
        for at in range(self.length - self.tail + 1):  # later words allow smaller skips, which replace greater ones
            self.skip[self.suffix(distinct[:, at:at + self.tail])] = self.length - self.tail - at
        keys = self.key(distinct)
        order = np.argsort(keys)
        self.keys, self.windows = keys[order], distinct[order]
        # The texts that own a window follow each other in ``owners``.
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[window.ravel()], owners]), axis=1)
        self.owners, self.first = pairs[1], np.searchsorted(pairs[0], np.arange(len(order) + 1))

    def suffix(self, words: np.ndarray) -> np.ndarray:
        """The table entry of each row's last words."""
        last = words[:, -1].astype(np.uint64)
        return (mix(last if self.tail == 1 else last << np.uint64(32) | words[:, -2].astype(np.uint64)) & np.uint64(self.mask)).astype(np.int64)

    def key(self, windows: np.ndarray) -> np.ndarray:
        """The bucket of each window in the upper bits, a hash of the words before its last two in the lower ones."""
        before = np.zeros(len(windows), np.uint64)
        for k in range(self.length - self.tail):
            before = mix(before ^ windows[:, k].astype(np.uint64), k)
        return self.suffix(windows).astype(np.uint64) << np.uint64(32) | before >> np.uint64(32)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position of the first word, number of the window) of all windows in ``words``."""
        at = np.arange(self.length - 1, len(words), STRETCH)
        end, stops = np.minimum(at + STRETCH, len(words)), [np.zeros(0, np.int64)]
        while len(at):
            skip = self.skip[self.suffix(np.stack([words[at - k] for k in range(self.tail - 1, -1, -1)], 1))]
            stops.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            at, end = at[at < end], end[at < end]
        start = np.concatenate(stops) - self.length + 1
        text = words[start[:, None] + np.arange(self.length)]
        keys = self.key(text)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        case, window = spread(low, high)
        same = (self.windows[window] == text[case]).all(1)
        return start[case[same]], window[same]


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) for every value from ``low`` up to, but without, ``high`` of each row."""
    row = np.repeat(np.arange(len(low)), high - low)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(high - low) - high, high - low)


class SoughtTexts:
    """Test texts ready for the search: their vocabulary, their ids, and one set of tables per window length."""

    def __init__(self, items: pa.Table, size: int):
        words, first = plain_words(items.column("text"))
        coded = words.dictionary_encode()
        self.vocabulary, self.ids = coded.dictionary, items.column("item_id").combine_chunks()
        numbers, counts = coded.indices.to_numpy() + 1, np.diff(first)
        lengths, self.searches = np.minimum(counts, size), []
        for length in np.unique(lengths[lengths > 0]):
            own = np.flatnonzero(lengths == length)
            owner, start = spread(first[own], first[own] + counts[own] - length + 1)
            self.searches.append(WindowSearch(np.lib.stride_tricks.sliding_window_view(numbers, length)[start], own[owner]))

    def numbers(self, words: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy() + 1


def _scan(tests, kept: list[str]):
    """Search batches of (doc_id, text, n_words, spans, items), add what is found to the last three, and return the columns ``kept``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            words, first = plain_words(batch.column("text"))
            # An unknown word after every text keeps windows from running into the next one.
            numbers = np.insert(tests.value.numbers(words), first[1:], 0)
            first = first + np.arange(len(first))

            spans, items = batch.column("spans"), batch.column("items")
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).to_numpy())
            starts = [first[row] + spans.flatten().field("start").to_numpy()]
            ends = [first[row] + spans.flatten().field("end").to_numpy()]
            owned = [np.zeros((2, 0), np.int64)]
            for search in tests.value.searches:
                start, window = search.occurrences(numbers)
                starts.append(start)
                ends.append(start + search.length)
                found = np.unique(np.stack([np.searchsorted(first, start, "right") - 1, window]), axis=1)
                case, owner = spread(search.first[found[1]], search.first[found[1] + 1])
                owned.append(np.stack([found[0][case], search.owners[owner]]))

            edges = np.bincount(np.concatenate(starts), minlength=len(numbers) + 1) - np.bincount(np.concatenate(ends), minlength=len(numbers) + 1)
            hit = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
            start, end = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
            row = np.searchsorted(first, start, "right") - 1
            merged = pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(end - first[row])], ["start", "end"])

            text, item = np.unique(np.concatenate(owned, axis=1), axis=1)
            earlier = np.repeat(np.arange(batch.num_rows), pc.list_value_length(items).to_numpy())
            text, named = np.append(earlier, text), pa.concat_arrays([items.flatten(), tests.value.ids.take(pa.array(item))])
            order = np.argsort(text, kind="stable")
            rows = np.arange(batch.num_rows + 1)
            columns = {
                "doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": pa.array(np.diff(first) - 1),
                "spans": pa.ListArray.from_arrays(np.searchsorted(row, rows).astype(np.int32), merged),
                "items": pa.ListArray.from_arrays(np.searchsorted(text[order], rows).astype(np.int32), named.take(pa.array(order)))}
            yield pa.RecordBatch.from_arrays([columns[c] for c in kept], kept)

    return scan


def find_test_passages(docs: DataFrame, tests: DataFrame, size: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """Find windows of ``size`` consecutive words of the texts in ``tests`` (item_id, text) inside ``docs`` (doc_id, text).

    A test text of fewer words is one window; one without words occurs
    nowhere. Returns one row per row of ``docs``: doc_id, n_words, spans (the
    stretches of words inside any occurrence, as start and exclusive end,
    counted from 0) and items (the ids of the test texts with occurring
    windows, each once). Null texts have no words. Test texts that share an id
    are one item; those without an id mark words, but are not listed. Other
    columns are ignored.

    ``tests`` may be of any size: at most about ``block_bytes`` of its text, or
    one longer text, are sent to the workers at a time, and ``docs`` are read
    once for each such block.
    """
    item_id, doc_id = tests.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    kinds = {"doc_id": doc_id, "n_words": "long", "spans": "array<struct<start:long,end:long>>", "items": f"array<{item_id}>", "text": "string"}
    tests = materialize(tests.select("item_id", "text").filter("text IS NOT NULL").distinct(), "test-texts")
    blocks = math.ceil((tests.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes)
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(kinds["spans"]).alias("spans"), F.array().cast(kinds["items"]).alias("items"))
    for block in range(blocks):
        own = tests.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast(SoughtTexts(own.toArrow(), size))
        more = block < blocks - 1
        kept = [c for c in kinds if more or c != "text"]
        found = found.mapInArrow(_scan(sent, kept), ", ".join(f"{c} {kinds[c]}" for c in kept))
        if more:
            found = materialize(found, "test-passages")
    return found.select("doc_id", "n_words", "spans", F.array_compact(F.array_distinct("items")).alias("items"))
