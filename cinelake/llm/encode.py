"""Encode whole texts with a tokenizer file, each distinct piece of text once per worker.

Byte-pair tokenizers first cut a text at white space and between letters and
punctuation, then merge inside each piece. Most pieces repeat, so a batch is
cut with array operations, only its unseen distinct pieces go through the
``tokenizers`` library, and the ids are gathered by position. Texts whose
cuts could matter (special tokens, unusual white space) are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.words import _IS_SPACE, as_strings, text_bytes

#: Most pieces remembered per worker, to bound its memory; further ones are encoded again when met.
MAX_REMEMBERED = 1_000_000

_UNUSUAL_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{180E}\\x{2000}-\\x{200F}\\x{2028}-\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}\\x{1C}-\\x{1F}]"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_POINT = np.zeros(256, bool)
_POINT[[ord(c) for c in ".,;:!?)"]] = True

#: Texts on which cutting must not change the ids; otherwise every text is encoded whole.
_PROBES = ["Two words, and  more.\n\nIt's 12 o'clock!\t(So) what?\r\n", " x.\n y ... z;\n  'll we've 3.14", "é, ü. ñ\v\f a\n"]


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces (a run of white space with what follows it, punctuation apart) and each text's first piece."""
    raw, bounds = text_bytes(texts)
    space = _IS_SPACE[raw]
    cut = np.zeros(len(raw), bool)
    letter = _LETTER[raw]
    letter[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)  # À to ÿ but for × and ÷
    cut[1:] = (space[1:] & ~space[:-1]) | (_POINT[raw[1:]] & letter[:-1])
    # A lone line break or tab before a letter is a piece by itself.
    alone = space & (raw != 0x20)
    alone[1:] &= ~space[:-1]
    cut[1:] |= alone[:-1] & letter[1:] & _LETTER[raw[1:]]
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    return as_strings(raw, np.append(starts, len(raw))), np.searchsorted(starts, bounds)


class Encoder:
    """Token ids of whole texts, equal to ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Remembered pieces: their places in one ragged table of ids.
        self.places: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        ids, bounds = self._cut(pa.array(_PROBES))
        whole, whole_bounds = self._whole(_PROBES)
        self.cuts = np.array_equal(ids, whole) and np.array_equal(bounds, whole_bounds)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for i in range(0, len(texts), 256):  # small batches stay in the processor's cache
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + 256], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.append(0, np.cumsum(lengths, dtype=np.int64))

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, first = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        place = np.fromiter((self.places.get(p, -1) for p in distinct), np.int64, len(distinct))
        unseen = np.flatnonzero(place < 0)
        fresh = [distinct[i] for i in unseen]
        new_ids, new_bounds = self._whole(fresh)
        place[unseen] = len(self.places) + np.arange(len(unseen))
        ids = np.concatenate([self.ids, new_ids])
        bounds = np.concatenate([self.bounds, self.bounds[-1] + new_bounds[1:]])
        if len(self.places) + len(fresh) <= MAX_REMEMBERED:
            self.places.update(zip(fresh, place[unseen].tolist()))
            self.ids, self.bounds = ids, bounds
        place = place[coded.indices.to_numpy()] if len(pieces) else place
        found = pa.LargeListArray.from_arrays(bounds, ids).take(pa.array(place)).flatten().to_numpy()
        return found, np.append(0, np.cumsum(np.diff(bounds)[place]))[first]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has; repeated texts are encoded once."""
        coded = texts.dictionary_encode()
        return np.diff(self.encode(coded.dictionary)[1])[coded.indices.to_numpy()] if len(texts) else np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (unsigned 32-bit), and where each text's ids start (plus the total)."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _UNUSUAL_SPACE) if self.cuts else pa.array(np.ones(len(texts), bool))
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        apart = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(apart):
            return self._cut(texts)
        ids, bounds = self._cut(pc.if_else(whole, "", texts))
        parts = np.split(ids, bounds[1:-1])
        own, own_bounds = self._whole([texts[int(i)].as_py() for i in apart])
        for i, part in zip(apart, np.split(own, own_bounds[1:-1])):
            parts[i] = part
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
