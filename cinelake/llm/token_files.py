"""Token files: a corpus as compact binary token ids, in order of document id.

A token file is a Parquet folder whose rows are blocks. A block holds the ids
of consecutive documents in three parts: ``vocabulary`` lists the block's
distinct ids from the most to the least frequent; ``payload`` holds each
token's place in that list in as few whole bytes as it needs (one for the 256
most frequent); ``control`` holds those byte counts, four tokens to a byte.
Keeping the counts apart lets a reader look up 4 lengths at a time and gather
all values with array operations.

Every task ranks and writes its own blocks in one pass, so no statistics pass
over the corpus comes first, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.encode import encoder
from cinelake.llm.words import bounded

_BLOCK = ("shard int, block int, shard_start long, n_tokens long, doc_ids binary, lengths binary, "
          "vocabulary binary, control binary, payload binary")

#: For every control byte, the byte counts of its four tokens.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vocabulary, control, payload) of unsigned 32-bit ids."""
    counts = np.bincount(ids)
    vocabulary = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[vocabulary] = np.arange(len(vocabulary))
    ranks = rank[ids]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    payload = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = extra
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return vocabulary.astype("<u4"), np.bitwise_or.reduce(control, axis=1).astype(np.uint8), payload


def unpack_ids(vocabulary: np.ndarray, control: np.ndarray, payload: np.ndarray, count: int) -> np.ndarray:
    """The ids that :func:`pack_ids` was given."""
    lengths = _LENGTHS[control].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    ranks = payload[starts].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= payload[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return vocabulary[ranks]


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to the new folder ``path``.

    ``tokenizer`` is a tokenizer file that every worker can read. Each
    document ends with ``end_id``; a null text is an empty one, other columns
    are ignored, and rows that repeat a doc_id are all kept.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(bounded(batches, "text", 16 << 20)):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            vocabulary, control, payload = pack_ids(ids)
            parts = [batch.column("doc_id").to_numpy().astype("<i8"), (np.diff(bounds) + 1).astype("<i8"), vocabulary, control, payload]
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "block": number, "shard_start": start, "n_tokens": len(ids),
                **dict(zip(("doc_ids", "lengths", "vocabulary", "control", "payload"), (p.tobytes() for p in parts)))}],
                _SCHEMA)
            start += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


_SCHEMA = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                     for n, t in (c.split() for c in _BLOCK.split(", "))])


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: doc_id, start (ids before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(path)
    # One total per writing task, as few as the tasks Spark itself keeps track of.
    totals = sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts = dict(zip((s for s, _ in totals), np.cumsum([0] + [n for _, n in totals]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
                ids = unpack_ids(np.frombuffer(row["vocabulary"], "<u4"), np.frombuffer(row["control"], np.uint8),
                                 np.frombuffer(row["payload"], np.uint8), row["n_tokens"])
                ends = np.cumsum(lengths)
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
                    None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(starts[row["shard"]] + row["shard_start"] + ends - lengths),
                     pa.array(lengths), raw.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
