"""Pack documents into training sequences so that related texts share a window.

Documents are first put in order of a hash of their most telling tokens, by BM25
weights over the whole corpus, so that related ones tend to lie in one shard
wherever they were stored. Each Spark task then takes its documents shard by shard: it
builds a BM25 inverted index over their tokens, and fills one window after
another. A window opens with a seed document; the index returns the seed's
best unused neighbours, which fill the rest. The document that does not fit is
cut, and its remainder opens the next window. A shard's size bounds a task's
memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.encode import encoder
from cinelake.llm.words import bounded, mix
from cinelake.session import materialize

#: BM25's usual settings, and how many of a seed's most telling tokens form its query.
K1, B, QUERY_TOKENS = 1.2, 0.75, 24

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


#: Rows of :func:`_spread` that count documents and ids in place of a token's documents.
DOCUMENTS, IDS = -1, -2


def token_counts(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every document's distinct tokens and how often it has each, as (document, token, times) in order."""
    size = int(ids.max(initial=0)) + 1
    pairs, often = np.unique(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * size + ids, return_counts=True)
    return *np.divmod(pairs, size), often


class Weights:
    """BM25 weights by the statistics of a whole corpus: in how many documents each token is, their number and mean length."""

    def __init__(self, spread: np.ndarray, count: int, mean: float):
        self.spread, self.mean = spread, mean
        self.rarity = np.log1p((count - spread + 0.5) / (spread + 0.5))

    def of(self, doc: np.ndarray, token: np.ndarray, often: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.rarity[token] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[doc] / self.mean))

    def telling(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Two of each document's most telling tokens that another document has too, -1 where there is none.

        They are those of the smallest hashes, so documents agree on them as often as their telling tokens overlap.
        """
        doc, token, often = token_counts(ids, bounds)
        weight = self.of(doc, token, often, np.diff(bounds))
        shared = np.flatnonzero(self.spread[token] > 1)
        best = shared[np.lexsort((-weight[shared], doc[shared]))]
        first = np.searchsorted(doc[best], np.arange(len(bounds)))
        best = best[np.arange(len(best)) - first[doc[best]] < QUERY_TOKENS]
        best = best[np.lexsort((mix(token[best]), doc[best]))]
        first = np.searchsorted(doc[best], np.arange(len(bounds)))
        place = first[:-1, None] + np.arange(2)
        return np.where(place < first[1:, None], np.append(token[best], [-1, -1])[np.minimum(place, len(best))], -1)


class NeighbourIndex:
    """A BM25 inverted index over one shard that returns each document at most once."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, weights: Weights):
        count = len(bounds) - 1
        doc, token, often = token_counts(ids, bounds)
        spread = np.bincount(token)
        weight = weights.of(doc, token, often, np.diff(bounds))
        # Each document's query: its tokens of highest weight among those that another document has too.
        shared = np.flatnonzero(spread[token] > 1)
        best = shared[np.lexsort((-weight[shared], doc[shared]))]
        first = np.searchsorted(doc[best], np.arange(count + 1))
        self.queries = [token[best[a:min(b, a + QUERY_TOKENS)]] for a, b in zip(first[:-1], first[1:])]
        by_token = np.argsort(token, kind="stable")
        self.docs, self.weights = doc[by_token], weight[by_token]
        self.postings = np.append(0, np.cumsum(spread))
        self.unused = np.ones(count, bool)
        self.next = 0

    def take(self, doc: int) -> int:
        self.unused[doc] = False
        return doc

    def any_unused(self) -> int | None:
        """The next document in order that no window has used."""
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        return self.take(self.next) if self.next < len(self.unused) else None

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share tokens with the seed, the most related first."""
        spans = [slice(self.postings[t], self.postings[t + 1]) for t in self.queries[seed]]
        if not spans:
            return
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), len(self.unused)) * self.unused
        while scores[best := int(scores.argmax())] > 0:
            scores[best] = 0
            yield self.take(best)


def fill_order(index: NeighbourIndex, lengths: np.ndarray, window: int, filled: int) -> Iterator[int]:
    """Documents in the order in which they fill windows, the current one holding ``filled`` ids."""
    while (seed := index.any_unused()) is not None:
        yield seed
        filled = (filled + lengths[seed]) % window
        # While a document's end leaves room in its window, its neighbours follow.
        while filled:
            for doc in index.neighbours(seed):
                yield doc
                filled += lengths[doc]
                if filled >= window:  # cut here: the remainder is the next window's seed
                    seed, filled = doc, filled % window
                    break
            else:
                break


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a batch in order, and where each document's start (plus the total)."""
    column = batch.column("ids")
    return np.frombuffer(b"".join(column.to_pylist()), "<u4"), np.append(0, np.cumsum(pc.binary_length(column).to_numpy().astype(np.int64) // 4))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch have each token."""
    encoder.cache_clear()  # encoding is over; what the worker remembers of it would take memory from all that follows
    for batch in bounded(batches, "ids", 2 << 20):
        ids, bounds = _ids(batch)
        token, n = np.unique(token_counts(ids, bounds)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(token, [DOCUMENTS, IDS])), pa.array(np.append(n, [batch.num_rows, len(ids)]))], ["token", "n"])


def corpus_weights(encoded: DataFrame) -> Weights:
    """The weights of all documents of ``encoded`` (ids)."""
    found = encoded.select("ids").mapInArrow(_spread, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()  # one row per token
    n = dict(zip(found.column("token").to_pylist(), found.column("n").to_pylist()))
    count, total = n.pop(DOCUMENTS, 0), n.pop(IDS, 0)
    spread = np.zeros(max(n, default=0) + 1, np.int64)
    spread[[*n]] = [*n.values()]
    return Weights(spread, count, max(total / max(count, 1), 1))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 1024, shard_bytes: int = 16 << 20) -> DataFrame:
    """Cut and pack ``docs`` (doc_id, text) into sequences of ``window`` token ids.

    Returns one row per piece: its document, where it starts there and how
    long it is, the document's length with its ``end_id``, and its sequence
    and offset there. All sequences are full but a partition's last ids,
    which are cut into sequences of lengths that are powers of two, so that
    no sequence needs padding. A null text is an empty one; other columns
    are ignored; rows that repeat a doc_id are packed as separate documents.
    Neighbours are sought among ``shard_bytes`` of ids at a time.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            raw = np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes()
            bounds = 4 * (bounds + np.arange(len(bounds)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["doc_id", "ids"])

    encoded = materialize(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary"), "token-ids")
    weights = docs.sparkSession.sparkContext.broadcast(corpus_weights(encoded))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "ids", 2 << 20):
            first, second = weights.value.telling(*_ids(batch)).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(second)], ["doc_id", "ids", "first", "second"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 36, 0
        shards = bounded(batches, "ids", shard_bytes)
        shard = next(shards, None)
        while shard is not None:
            following = next(shards, None)
            ids, bounds = _ids(shard)
            lengths = np.diff(bounds)
            order = np.fromiter(fill_order(NeighbourIndex(ids, bounds, weights.value), lengths, window, filled), np.int64, len(lengths))
            ends = filled + np.cumsum(lengths[order])
            cuts = np.arange(0, ends[-1] + 1, window)
            if following is None:
                rest = int(ends[-1] % window)
                bits = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
                cuts = np.append(cuts, cuts[-1] + np.cumsum(bits, dtype=np.int64))
            # Pieces lie between neighbouring cuts and document ends.
            edges = np.union1d(np.append(filled, ends), cuts[cuts > filled])
            at, to = edges[:-1], edges[1:]
            place = np.searchsorted(ends, at, side="right")
            doc, inside = order[place], at - (ends - lengths[order])[place]
            window_of = np.searchsorted(cuts, at, side="right") - 1
            spans = bounds[doc] + inside
            raw = ids.tobytes()
            yield pa.RecordBatch.from_arrays([
                shard.column("doc_id").take(pa.array(doc)), pa.array(inside), pa.array(to - at), pa.array(lengths[doc]),
                pa.array(sequence + window_of), pa.array(at - cuts[window_of]),
                pa.array([raw[4 * a:4 * b] for a, b in zip(spans, spans + to - at)], pa.binary()),
            ], [c.split()[0] for c in PIECE.split(", ")])
            sequence, filled = sequence + int(ends[-1] // window), int(ends[-1] % window)
            shard = following

    # Documents that share both tokens are dealt by their ids, so a common pair fills several partitions.
    order = ["first", "second", "doc_id"]
    related = encoded.mapInArrow(keyed, "doc_id long, ids binary, first long, second long").repartitionByRange(*order).sortWithinPartitions(*order)
    return related.select("doc_id", "ids").mapInArrow(pieces, PIECE)
