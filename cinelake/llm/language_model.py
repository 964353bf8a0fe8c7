"""Score texts with an n-gram model held in a log-frequency Bloom filter.

The filter stores counts without storing n-grams: one that was seen c times
is entered at levels 1, 2, ... up to the logarithm of c, and a reader probes
level after level until one is missing. The filter grows with the number of
n-grams and holds all of them. Every worker gets it while it is small; a larger
one stays in parts, and the n-grams of the texts are sent to them.

The model mixes each word's share after the word before it with its overall
share. The mixing weight is the share of training tokens whose word pair
occurs again, the usual estimate of how often a new text repeats known pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import bounded, hash_words, mix, most_frequent, split_words, whole_groups
from cinelake.session import materialize

#: The filter's bits per entry and hashes, and the ratio of neighbouring levels.
BITS_PER_ENTRY, HASHES, BASE = 8, 4, 1.5
LEVELS = 96

#: The most bits of a filter that every worker gets (64 MB).
SENT_BITS = 1 << 29

#: The most frequent words, whose exact counts every worker gets; the others' are joined.
FREQUENT = 1 << 16

#: The filter is built in so many parts, each from the n-grams whose hash starts alike.
PARTS = 256

END = np.uint64(0x5E4D)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (a text's lower-cased words, then an end), those before them, and each text's first."""
    words, first = split_words(texts, lower=True)
    found = np.insert(hash_words(words), first[1:], END)
    first = first + np.arange(len(first))
    before = np.append(END, found[:-1])[:len(found)]
    return found, before, first


def grams(found: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the single tokens and of the pairs with the token before."""
    return mix(found, 1), mix(mix(before, 2) ^ found, 3)


def level_of(count: np.ndarray) -> np.ndarray:
    """The quantised logarithm of a count, from 1 for a count of 1."""
    return 1 + np.floor(np.log(count) / math.log(BASE) + 1e-9).astype(np.int64)


def count_at(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    low = np.ceil(BASE ** (level - 1.0) - 1e-9)
    high = np.maximum(np.ceil(BASE ** level.astype(float) - 1e-9) - 1, low)
    return np.where(level > 0, (low + high) / 2, 0.0)


def _bits(keys: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    """The places, within a part of ``size`` bits, of n-grams at a level."""
    spread = mix((keys & np.uint64(0xFFFFFFFF)) + (np.asarray(level, np.uint64) << np.uint64(32)), 5)
    step = (spread >> np.uint64(32)) | np.uint64(1)
    return ((spread + step * np.arange(HASHES, dtype=np.uint64)[:, None]) >> np.uint64(3)) % np.asarray(size, np.uint64)


def levels_in(content: np.ndarray, keys: np.ndarray, size: np.ndarray | int, start: np.ndarray | int = 0) -> np.ndarray:
    """The highest level at which each n-gram is in the filter; its part has ``size`` bits from ``start`` on."""
    level, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
    size, start = (np.broadcast_to(np.asarray(x, np.uint64), len(keys)) for x in (size, start))
    while len(alive) and level[alive[0]] < LEVELS:
        places = start[alive] + _bits(keys[alive], int(level[alive[0]]) + 1, size[alive])
        alive = alive[(content[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(0)]
        level[alive] += 1
    return level


class CountFilter:
    """Approximate counts of n-grams, never below the quantised true ones."""

    def __init__(self, parts: dict[int, bytes]):
        # A part without n-grams gets a few bits, none of them set.
        contents = [parts.get(part, bytes(8)) for part in range(PARTS)]
        self.size = np.array([8 * len(c) for c in contents], np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(contents), np.uint8)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        part = (keys >> np.uint64(56)).astype(np.int64)
        return count_at(levels_in(self.bytes, keys, self.size[part], self.start[part]))


def by_part(keys: np.ndarray) -> np.ndarray:
    """Where each part's share of sorted keys starts, and the end."""
    return np.searchsorted(keys >> np.uint64(56), np.arange(PARTS + 1))


def _shares(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of each part's share of ``values``."""
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every batch of training texts: the n-grams by part, then (from part ``PARTS`` on) the words.

    Most n-grams occur once in a batch; they come apart, as keys without counts.
    """
    for batch in bounded(batches, "text"):
        found, before, _ = tokens(batch.column("text"))
        words, times = np.unique(found, return_counts=True)
        keys, often = np.unique(np.concatenate(grams(found, before)), return_counts=True)
        once = often == 1
        single, more, of_word = by_part(keys[once]), by_part(keys[~once]), by_part(words)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(2 * PARTS, dtype=np.int32)),
            pa.concat_arrays([_shares(keys[once].astype("<u4"), single), pa.nulls(PARTS, pa.binary())]),
            pa.concat_arrays([_shares(keys[~once].astype("<u4"), more), _shares(words, of_word)]),
            pa.concat_arrays([_shares(often[~once].astype("<u4"), more), _shares(times.astype("<u4"), of_word)])],
            ["part", "once", "keys", "counts"])


def _filled(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A part of the filter with these n-grams, each at all levels up to that of its count."""
    level = level_of(counts)
    bits = np.zeros(64 * max(1, math.ceil(int(level.sum()) * BITS_PER_ENTRY / 64)), bool)
    for at in range(1, int(level.max(initial=0)) + 1):
        keys, level = keys[level >= at], level[level >= at]
        for some in range(0, len(keys), 1 << 20):
            bits[_bits(keys[some:some + (1 << 20)].astype(np.uint64), at, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part of the filter, with how many of its n-grams occur once, and each part's words with their total counts."""
    names, none = ["part", "bits", "once", "words", "times"], pa.array([None], pa.list_(pa.int64()))
    for table in whole_groups(batches, ["part"]):
        part = table.column("part").to_numpy()
        for p in np.unique(part):
            rows = table.filter(pa.array(part == p))
            once, keys, counts = (b"".join(x for x in rows.column(c).to_pylist() if x) for c in ("once", "keys", "counts"))
            once = np.frombuffer(once, "<u4")
            keys, place = np.unique(np.concatenate([once, np.frombuffer(keys, "<u4")]) if p < PARTS else np.frombuffer(keys, "<u8"), return_inverse=True)
            counts = np.bincount(place, np.concatenate([np.ones(len(once)), np.frombuffer(counts, "<u4")])).astype(np.int64)
            if p < PARTS:
                yield pa.RecordBatch.from_arrays([pa.array([int(p)], pa.int32()), pa.array([_filled(keys, counts)], pa.binary()),
                                                  pa.array([int((counts == 1).sum())]), none, none], names)
                continue
            for i in range(0, len(keys), 1 << 16):
                some = slice(i, i + (1 << 16))
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(p)], pa.int32()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()),
                    pa.array([keys[some].view(np.int64)], none.type), pa.array([counts[some]], none.type)], names)


def learn(texts: DataFrame) -> DataFrame:
    """The filter of all n-grams of ``texts`` (text) by part (``bits``, ``once``), and all words' hashes and exact counts (``words``, ``times``).

    Counts go straight from the shuffle into the filter and are stored nowhere.
    """
    dealt = texts.select("text").mapInArrow(_counted, "part int, once binary, keys binary, counts binary")
    return materialize(dealt.repartition("part").sortWithinPartitions("part").mapInArrow(
        _merged, "part int, bits binary, once long, words array<long>, times array<long>"), "language-model")


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts in numbered, compressed groups (part -1), and the distinct n-grams of each group by part."""
    group = TaskContext.get().partitionId() << 36
    for batch in bounded(batches, "text"):
        found, before, _ = tokens(batch.column("text"))
        keys = np.unique(np.concatenate(grams(found, before)))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(PARTS + 1, group)), pa.array(np.arange(-1, PARTS, dtype=np.int32)),
            pa.concat_arrays([pa.array([_packed(batch)], pa.binary()), _shares(keys.astype("<u4"), by_part(keys))])], ["group", "part", "content"])
        group += 1


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The levels of the n-grams that reach a part, whose bits come first (group -1)."""
    at, bits = None, None
    for batch in batches:
        groups, parts, levels = [], [], []
        for group, part, content in zip(*(batch.column(c).to_pylist() for c in ("group", "part", "content"))):
            if group < 0:
                at, bits = part, np.frombuffer(content, np.uint8)
                continue
            keys = np.frombuffer(content, "<u4").astype(np.uint64)
            # Without training texts a part has no bits.
            found = levels_in(bits, keys, 8 * len(bits)) if at == part else np.zeros(len(keys), np.int64)
            groups.append(group)
            parts.append(part)
            levels.append(found.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(parts, pa.int32()), pa.array(levels, pa.binary())], ["group", "part", "content"])


def with_counts(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """The texts in groups, each followed by what the filter's parts know of its n-grams, sorted by group and part."""
    schema = "group long, part int, content binary"
    asked = materialize(docs.select("doc_id", "text").mapInArrow(_asked, schema), "asked-ngrams")
    bits = parts.select(F.lit(-1).cast("long").alias("group"), "part", F.col("bits").alias("content"))
    met = bits.union(asked.filter("part >= 0")).repartition("part").sortWithinPartitions("part", "group")
    return asked.filter("part < 0").union(met.mapInArrow(_answered, schema)).repartition("group").sortWithinPartitions("group", "part")


def _looked_up(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, Callable[[np.ndarray], np.ndarray]]]:
    """The texts of each whole group of :func:`with_counts`, and its n-grams' counts."""
    group = table.column("group").to_numpy()
    starts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
    for start, end in zip(starts[:-1], starts[1:]):
        texts, *levels = table.column("content").slice(start, end - start).to_pylist()
        batch = pa.ipc.open_stream(texts).read_next_batch()
        found, before, _ = tokens(batch.column("text"))
        keys = np.unique(np.concatenate(grams(found, before)))
        counts = count_at(np.frombuffer(b"".join(levels), np.uint8).astype(np.int64))
        yield batch, lambda wanted, keys=keys, counts=counts: counts[np.searchsorted(keys, wanted)]


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the documents of ``docs`` (doc_id, text, train) whose ``train`` is true, and score all of them.

    Returns doc_id, n_tokens (lower-cased words and an end), n_known (those
    that occur in training texts), train_tokens, base_score (the text's log10
    probability by exact single-word counts with one added to each) and score
    (by the model). A null text is an empty one: an end alone. doc_id has to
    be unique; other columns are ignored. Without training texts all counts
    are 0.
    """
    learned = learn(docs.filter("train"))
    counts = learned.filter("words IS NOT NULL").select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("n"))))
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = most_frequent(counts, "word", FREQUENT).toArrow()
    order = np.argsort(top.column("word").to_numpy().view(np.uint64))
    parts = learned.filter("bits IS NOT NULL").select("part", "bits", "once")
    size, once = (x or 0 for x in parts.agg(F.sum(F.octet_length("bits")), F.sum("once")).first())
    small = 8 * size <= SENT_BITS
    held = parts.toArrow() if small else None
    table = CountFilter(dict(zip(held.column("part").to_pylist(), held.column("bits").to_pylist()))) if small else None
    weight = 1 - min(once / total, 1.0) if total else 0.0
    model = docs.sparkSession.sparkContext.broadcast(
        (table, top.column("word").to_numpy().view(np.uint64)[order], top.column("n").to_numpy()[order]))
    share = total + distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent, exact = model.value
        known_counts = ((batch, table.counts) for batch in bounded(batches, "text")) if small else (
            pair for whole in whole_groups(batches, ["group"]) for pair in _looked_up(whole))
        for batch, counts_of in known_counts:
            found, before, first = tokens(batch.column("text"))
            single, pair = grams(found, before)
            words, at, place = np.unique(found, return_index=True, return_inverse=True)
            pairs, pair_place = np.unique(pair, return_inverse=True)
            about = counts_of(single[at])
            here, earlier = about[place], counts_of(grams(before[:1], before[:1])[0]).repeat(len(found))
            earlier[1:] = here[:-1]
            together = np.minimum(counts_of(pairs)[pair_place], np.minimum(here, earlier))
            chance = weight * together / np.maximum(earlier, 1) + (1 - weight) * (here + 1) / share
            near = np.minimum(np.searchsorted(frequent, words), max(len(frequent) - 1, 0))
            known = frequent[near] == words if len(frequent) else np.zeros(len(words), bool)
            n = np.where(known, exact[near], 0) if len(frequent) else np.zeros(len(words), np.int64)
            rare = ~known[place]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(first)), pa.array(np.add.reduceat(known[place].astype(np.int64), first[:-1])),
                pa.array(np.add.reduceat(np.log10((n + 1) / share)[place], first[:-1])),
                pa.array(np.add.reduceat(np.log10(chance), first[:-1])),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(rare))[first].astype(np.int32), found[rare].view(np.int64))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    texts = docs.select("doc_id", "text") if small else with_counts(docs, parts)
    scored = materialize(texts.mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "text-scores")
    # Words outside the frequent ones counted as unseen so far; add what their exact counts make of them.
    rest = scored.select("doc_id", F.explode("rare").alias("word")).join(counts, "word").groupBy("doc_id").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain"))
    return scored.drop("rare").join(rest, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"), "score")
