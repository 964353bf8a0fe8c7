"""Keep token counts of documents right while the documents are edited.

A document is kept as segments, a word each with the white space before it,
under a tree whose nodes hold the characters and tokens below them. An edit
finds its segments by position, encodes only those and one neighbour on each
side anew, and corrects the sums above. Tokens never cross the start of white
space, so the neighbours are all the context that a changed segment needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cinelake.llm.encode import _UNUSUAL_SPACE, encoder
from cinelake.llm.words import _IS_SPACE, as_strings, bounded, text_bytes


def cut_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The segments of all texts, and each text's first one. Texts with unusual white space stay whole."""
    raw, bounds = text_bytes(texts)
    space = _IS_SPACE[raw]
    cut = np.zeros(len(raw), bool)
    cut[1:] = space[1:] & ~space[:-1]
    filled = np.diff(bounds) > 0
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _UNUSUAL_SPACE), False).to_numpy(zero_copy_only=False)):
        cut[bounds[i]:bounds[i + 1]] = False
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    return as_strings(raw, np.append(starts, len(raw))), np.searchsorted(starts, bounds)


class SegmentTree:
    """One document's segments under sums of their characters and tokens."""

    def __init__(self, text: str, lengths: np.ndarray, tokens: np.ndarray, count_tokens):
        self.text, self.count_tokens, self.encoded = text, count_tokens, 0
        self.places = np.append(0, np.cumsum(lengths))
        self.changed: dict[int, str] = {}
        width = 1 << max(len(lengths) - 1, 0).bit_length()
        level = np.zeros((width, 2), np.int64)
        level[:len(lengths), 0], level[:len(lengths), 1] = lengths, tokens
        self.levels = [level]
        while len(level) > 1:
            level = level[::2] + level[1::2]
            self.levels.append(level)

    @property
    def characters(self) -> int:
        return int(self.levels[-1][0, 0])

    @property
    def tokens(self) -> int:
        return int(self.levels[-1][0, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place``, and where the segment starts."""
        node, start = 0, 0
        for level in reversed(self.levels[:-1]):
            node *= 2
            if place - start >= level[node, 0]:
                start += int(level[node, 0])
                node += 1
        return node, start

    def edit(self, start: int, length: int, insert: str) -> None:
        """Replace ``length`` characters from ``start`` by ``insert``; both are cut to the text's ends."""
        start = min(max(start, 0), self.characters)
        end = min(start + max(length, 0), self.characters)
        if not self.characters:
            first, last, begin = 0, 0, 0
        else:
            first, begin = self.find(min(start, self.characters - 1))
            if begin:
                first, begin = self.find(begin - 1)
            last, at = self.find(min(end, self.characters - 1))
            after = at + int(self.levels[0][last, 0])
            if after < self.characters:
                last, _ = self.find(after)
        old = "".join(self.changed[i] if i in self.changed else self.text[self.places[i]:self.places[i + 1]]
                      for i in range(first, min(last + 1, max(len(self.places) - 1, 1))) if i in self.changed or i < len(self.places) - 1)
        new = old[:start - begin] + insert + old[end - begin:]
        self.encoded += len(new)
        self.changed |= dict.fromkeys(range(first, last + 1), "") | {first: new}
        self.levels[0][first:last + 1] = 0
        self.levels[0][first] = len(new), self.count_tokens(new)
        for below, level in zip(self.levels, self.levels[1:]):
            first, last = first // 2, last // 2
            level[first:last + 1] = below[2 * first:2 * last + 2:2] + below[2 * first + 1:2 * last + 2:2]


def count_edited_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of ``docs`` (doc_id, text, edits) before and after their edits.

    ``edits`` is an array of (start, length, insert), applied in order, each
    to the text that the ones before it left; positions count characters from
    0. Returns doc_id, tokens_before, tokens_after, chars_after and
    chars_encoded, how many characters the edits made the tokenizer read. A
    null text is an empty one, null edits are none, a null insert only
    deletes; other columns are ignored and repeated rows stay.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)

        def tokens_of(text: str) -> int:
            return len(known.tokenizer.encode(text, add_special_tokens=False).ids)

        for batch in bounded(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            segments, first = cut_segments(texts)
            lengths, tokens = pc.utf8_length(segments).to_numpy(), known.counts(segments)
            rows = []
            for text, edits, a, b in zip(texts.to_pylist(), batch.column("edits").to_pylist(), first[:-1], first[1:]):
                tree = SegmentTree(text, lengths[a:b], tokens[a:b], tokens_of)
                before = tree.tokens
                for edit in edits or []:
                    tree.edit(edit["start"], edit["length"], edit["insert"] or "")
                rows.append((before, tree.tokens, tree.characters, tree.encoded))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "tokens_before", "tokens_after", "chars_after", "chars_encoded"])

    return docs.select("doc_id", "text", "edits").mapInArrow(
        count, "doc_id long, tokens_before long, tokens_after long, chars_after long, chars_encoded long")
