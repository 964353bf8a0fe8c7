"""Byte-pair encoding through a lexicon of the corpus's frequent words.

The frequent pieces of the corpus are compiled, with their ids, into a
minimal acyclic transducer: an automaton that shares common beginnings and
endings, and whose arcs carry numbers that add up to a piece's place in the
table of ids. It is a few flat arrays, sent once to every machine and mapped
into memory by its workers. All pieces of a batch walk it together, a
character per step; pieces it lacks are merged exactly, together as well.
"""

from __future__ import annotations

import io
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.encode import _UNUSUAL_SPACE, cut_pieces
from cinelake.llm.words import as_strings, bounded, most_frequent, text_bytes
from cinelake.session import materialize, shared_root

#: How many of the corpus's most frequent pieces the lexicon holds, which bounds its size to a few megabytes.
LEXICON_PIECES = 50_000

#: How byte-level tokenizers of this family cut a text into the words that merges stay within.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """The merges of a byte-level tokenizer file, applied to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, as_byte = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        texts = {i: bytes(as_byte[c] for c in t) for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.texts = pa.array([texts.get(i, b"") for i in range(self.size)], pa.large_binary())
        self.of_byte = np.array([vocabulary[c] for c, _ in sorted(as_byte.items(), key=lambda x: x[1])])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])

    def apply(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as consecutive slices of bytes, and where each word's ids start."""
        symbols = self.of_byte[raw]
        word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        done_word, done_symbols = [], []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], _NO_RANK), _NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = best < _NO_RANK
            done_word.append(word[~open_])
            done_symbols.append(symbols[~open_])
            symbols, word, rank, hit = symbols[open_], word[open_], rank[open_], (rank == best)[open_]
            # Of overlapping pairs (a run of one symbol) every other one merges, from the left.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place)) - 1
            hit &= run % 2 == 0
            symbols[hit] = self.merged[rank[hit]]
            kept = np.ones(len(hit), bool)
            kept[1:] = ~hit[:-1]
            symbols, word = symbols[kept], word[kept]
        if not done_word:
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        word, symbols = np.concatenate(done_word), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(bounds)))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that may hold several words each, and where each piece's ids start."""
        words = [_WORDS.findall(p) for p in pieces]
        first = np.append(0, np.cumsum([len(w) for w in words], dtype=np.int64))
        ids, bounds = self.apply(*text_bytes(pa.array([w for ws in words for w in ws], pa.large_string())))
        return ids, bounds[first]


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    return Merges(path)


def compile_lexicon(pieces: list[str], ids: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer from ``pieces`` to their ids, as flat arrays.

    ``arcs`` are sorted keys (state * 256 + byte), with the next state
    (``targets``) and the number of pieces that sort before that branch
    (``adds``). ``final`` marks states where a piece ends. The numbers along
    a piece's path add up to its place in the ragged table (``bounds``, ``ids``).
    """
    order = sorted(range(len(pieces)), key=lambda i: pieces[i].encode())
    words = [pieces[i].encode() for i in order]
    states: dict[tuple, int] = {}
    below: list[int] = []  # pieces accepted from each state

    def shared(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The one state with this finality and these arcs."""
        state = states.setdefault((final, *arcs), len(states))
        if state == len(below):
            below.append(final + sum(below[target] for _, target in arcs))
        return state

    # Words come sorted, so a path's states are complete once the next word leaves it.
    path: list[list] = [[False, []]]
    previous = b""
    for word in [*words, None]:
        common = len(os.path.commonprefix([previous, word])) if word is not None else 0
        while len(path) - 1 > common:
            final, arcs = path.pop()
            path[-1][1].append((previous[len(path) - 1], shared(final, arcs)))
        if word is not None:
            path += [[False, []] for _ in range(len(word) - common)]
            path[-1][0] = True
            previous = word
    start = shared(*path[0])

    arcs = []
    for (final, *branches), state in states.items():
        before = int(final)
        for byte, target in branches:
            arcs.append((state * 256 + byte, target, before))
            before += below[target]
    keys, targets, adds = np.array(sorted(arcs), np.int64).reshape(-1, 3).T
    lengths = np.diff(bounds)[order]
    table = [ids[bounds[i]:bounds[i + 1]] for i in order]
    return {"arcs": keys, "targets": targets, "adds": adds, "start": np.array([start]),
            "final": np.array([key[0] for key in states], bool), "bounds": np.append(0, np.cumsum(lengths)),
            "ids": np.concatenate([np.zeros(0, np.int64), *table])}


def look_up(lexicon: dict[str, np.ndarray], raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each piece's place in the lexicon's table, or -1; all pieces step through the automaton together."""
    lengths = np.diff(bounds)
    found = np.full(len(lengths), -1)
    if not len(lexicon["arcs"]):
        return found
    alive = np.flatnonzero(lengths > 0)
    state, total, step = np.full(len(alive), lexicon["start"][0]), np.zeros(len(alive), np.int64), 0
    while len(alive):
        key = state * 256 + raw[bounds[alive] + step]
        at = np.minimum(np.searchsorted(lexicon["arcs"], key), len(lexicon["arcs"]) - 1)
        on = lexicon["arcs"][at] == key
        alive, state, total = alive[on], lexicon["targets"][at[on]], total[on] + lexicon["adds"][at[on]]
        step += 1
        ended = lengths[alive] == step
        accepted = ended & lexicon["final"][state]
        found[alive[accepted]] = total[accepted]
        alive, state, total = alive[~ended], state[~ended], total[~ended]
    return found


def frequent_pieces(docs: DataFrame, count: int = LEXICON_PIECES) -> list[str]:
    """The pieces that occur most often in all of ``docs`` (text), ties by text."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = pc.value_counts(cut_pieces(batch.column("text"))[0])
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["piece", "n"])

    totals = docs.select("text").mapInArrow(counts, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r.piece for r in most_frequent(materialize(totals, "piece-counts"), "piece", count).collect()]


@lru_cache(maxsize=2)
def _mapped(name: str) -> dict[str, np.ndarray]:
    """The lexicon file of this machine, mapped into memory."""
    whole = np.load(SparkFiles.get(name), mmap_mode="r")
    parts, at = {}, 1 + 2 * int(whole[0])
    for i, key in enumerate(("arcs", "targets", "adds", "start", "final", "bounds", "ids")):
        parts[key] = whole[at:at + whole[1 + i]]
        at += int(whole[1 + i])
    return parts | {"final": parts["final"].astype(bool)}


def _send(spark, lexicon: dict[str, np.ndarray]) -> str:
    """Give every machine of the cluster the lexicon as one flat file.

    The file lies in the shared folder, from which Spark copies it to each
    executor, also to one that joins later.
    """
    keys = ("arcs", "targets", "adds", "start", "final", "bounds", "ids")
    head = np.zeros(1 + 2 * len(keys), np.int64)
    head[0], head[1:1 + len(keys)] = len(keys), [len(lexicon[k]) for k in keys]
    content = io.BytesIO()
    np.save(content, np.concatenate([head, *(lexicon[k].astype(np.int64) for k in keys)]))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(shared_root(spark), name)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    stream.write(content.getvalue())
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_documents(docs: DataFrame, tokenizer: str, lexicon_pieces: int = LEXICON_PIECES) -> DataFrame:
    """Encode and decode the whole texts of ``docs`` (doc_id, text).

    Returns doc_id, ids (as the tokenizers library gives without added
    special tokens) and decoded, the text that the ids stand for. A null text
    is an empty one; other columns are ignored; repeated rows stay.
    """
    rules = merges(tokenizer)
    pieces = frequent_pieces(docs, lexicon_pieces)
    name = _send(docs.sparkSession, compile_lexicon(pieces, *rules.encode_pieces(pieces)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, lexicon = merges(tokenizer), _mapped(name)
        special = regex.compile("(" + "|".join(map(regex.escape, rules.special)) + ")") if rules.special else None
        for batch in bounded(batches, "text"):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
            apart = pc.match_substring_regex(texts, _UNUSUAL_SPACE)
            for token in rules.special:
                apart = pc.or_(apart, pc.match_substring(texts, token))
            pieces, first = cut_pieces(pc.if_else(apart, "", texts))
            coded = pieces.dictionary_encode()
            raw, bounds = text_bytes(coded.dictionary)
            place = look_up(lexicon, raw, bounds)
            unseen = np.flatnonzero(place < 0)
            ids, ends = rules.encode_pieces(coded.dictionary.take(pa.array(unseen)).to_pylist())
            known = lexicon["bounds"]
            place[unseen] = len(known) - 1 + np.arange(len(unseen))
            bounds = np.concatenate([known, known[-1] + ends[1:]])
            place = place[coded.indices.to_numpy()] if len(pieces) else place[:0]
            table = pa.LargeListArray.from_arrays(bounds, np.concatenate([lexicon["ids"], ids]).astype(np.int32))
            ids = table.take(pa.array(place)).flatten().to_numpy()
            bounds = np.append(0, np.cumsum(np.diff(bounds)[place]))[first]
            if len(rows := np.flatnonzero(apart.to_numpy(zero_copy_only=False))):
                parts = np.split(ids, bounds[1:-1])
                for i in rows:
                    cut = special.split(texts[int(i)].as_py()) if special else [texts[int(i)].as_py()]
                    own, ends = rules.encode_pieces(cut)
                    parts[i] = np.concatenate([np.array([rules.special[c]]) if c in rules.special else own[a:b]
                                               for c, a, b in zip(cut, ends[:-1], ends[1:])])
                ids = np.concatenate(parts).astype(np.int32)
                bounds = np.append(0, np.cumsum([len(p) for p in parts]))
            text, ends = decode(rules, ids, bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.ListArray.from_arrays(bounds.astype(np.int32), ids), as_strings(text, ends).cast(pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def decode(rules: Merges, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts that ``ids`` stand for, and where each text starts.

    Bytes that are no valid UTF-8 become replacement characters, as ids cut within a character give.
    """
    found = rules.texts.take(pa.array(ids))
    sizes = pc.binary_length(found).to_numpy() if len(found) else np.zeros(0, np.int64)
    raw = np.frombuffer(found.buffers()[2], np.uint8)[:int(sizes.sum())] if len(found) else np.zeros(0, np.uint8)
    ends = np.append(0, np.cumsum(sizes))[bounds]
    try:
        as_strings(raw, ends).validate(full=True)
        return raw, ends
    except pa.ArrowInvalid:
        return text_bytes(pa.array([raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.large_string()))
