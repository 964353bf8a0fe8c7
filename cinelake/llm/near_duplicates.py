"""Near-duplicate documents: MinHash candidates by tensored banding, confirmed on full shingle sets.

Classic banding computes separate minhashes for every table. Here two small
collections of signatures are combined pairwise: 8 and 8 signatures of two
minhashes give the keys of 64 tables from 32 minhashes in place of 256.

Large groups stay cheap. Texts with equal shingle sets are one class from the
start. Documents that share a key are compared by their 32 minhashes in array
operations and leave at most one link each; only the resulting groups get
their full sets compared. A key or group of any size is dealt out in blocks,
every two of which meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components, roots_of
from cinelake.llm.words import bounded, mix, shingles, whole_groups
from cinelake.session import materialize

#: Signatures per collection and minhashes per signature. Two documents of similarity 0.8 share
#: no key with a probability of 2 * (1 - 0.8 ** 2) ** 8 = 0.0006 (at 0.85: 0.00007).
SIGNATURES, PER_SIGNATURE = 8, 2
MINHASHES = 2 * SIGNATURES * PER_SIGNATURE

#: Equal minhashes that a shared key's documents need to be compared in full; at a similarity of
#: 0.8, 32 minhashes have fewer with a probability of 0.00014 (at 0.85: 0.000004).
LEAST_EQUAL = 17

#: Documents that one block of a key's documents holds; documents and shingles in full comparisons.
BLOCK, GROUP_BLOCK, BLOCK_SHINGLES = 2048, 512, 1 << 20


def describe(texts: pa.Array) -> dict[str, np.ndarray]:
    """Shingle count, set fingerprint (two hashes), minhashes (32 bytes) and 64 table keys of every text."""
    row, values = shingles(texts)
    sizes = np.bincount(row, minlength=len(texts))
    filled = np.flatnonzero(sizes)
    starts = np.cumsum(sizes[filled]) - sizes[filled]

    def per_text(reduce, of: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts), np.uint64)
        if len(filled):
            out[filled] = reduce.reduceat(of, starts)
        return out

    smallest = np.stack([per_text(np.minimum, mix(values, 100 + i)) for i in range(MINHASHES)], axis=1)
    pairs = mix(smallest[:, ::2]) ^ smallest[:, 1::2]
    first, second = mix(pairs[:, :SIGNATURES], 1), pairs[:, SIGNATURES:]
    table = np.arange(SIGNATURES ** 2, dtype=np.uint64).reshape(1, SIGNATURES, SIGNATURES)
    keys = mix(first[:, :, None] ^ mix(second[:, None, :] ^ table, 2), 3)
    return {"size": sizes, "set_a": per_text(np.add, values), "set_b": per_text(np.add, mix(values, 7)),
            "minhashes": (smallest >> np.uint64(56)).astype(np.uint8), "keys": keys.reshape(len(texts), -1)}


def _described(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = describe(batch.column("text"))
            keys = found["keys"].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(found["size"]), pa.array(found["set_a"].view(np.int64)), pa.array(found["set_b"].view(np.int64)),
                pa.array([m.tobytes() for m in found["minhashes"]], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())],
                ["doc_id", "n_shingles", "set_a", "set_b", "minhashes", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_a long, set_b long, minhashes binary, keys array<long>")


def in_blocks(rows: DataFrame, key: str, member: str, blocks: DataFrame) -> DataFrame:
    """Deal each group's rows over its ``blocks`` (key, n), once for every block they have to meet.

    Adds own, the row's block, and low and high, the two blocks that meet; groups that ``blocks`` lacks stay whole.
    """
    own = F.pmod(F.xxhash64(member), F.coalesce("n", F.lit(1)).cast("long")).cast("int")
    dealt = rows.join(blocks, key, "left").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(1)).cast("int") - 1)))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "n")


def _alike(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within every key, links that join the documents whose minhashes agree often enough."""
    for table in whole_groups(tables, ["key", "low", "high"]):
        key = table.column("key").to_numpy()
        new = np.append(True, (key[1:] != key[:-1]) | (np.diff(table.column("low").to_numpy()) != 0) | (np.diff(table.column("high").to_numpy()) != 0))
        starts = np.append(np.flatnonzero(new), len(key))
        sizes = np.diff(starts)
        doc = table.column("doc_id").to_numpy()
        hashes = np.frombuffer(b"".join(table.column("minhashes").to_pylist()), np.uint8).reshape(-1, MINHASHES)
        a, b = [], []
        pairs = starts[:-1][sizes == 2]
        same = (hashes[pairs] == hashes[pairs + 1]).sum(1) >= LEAST_EQUAL
        a.append(doc[pairs[same]])
        b.append(doc[pairs[same] + 1])
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            own, ids = hashes[start:start + size], doc[start:start + size]
            i, j = [], []
            for at in range(size - 1):
                near = at + 1 + np.flatnonzero((own[at + 1:] == own[at]).sum(1) >= LEAST_EQUAL)
                i.append(np.full(len(near), at))
                j.append(near)
            nodes, roots = roots_of(ids[np.concatenate(i)], ids[np.concatenate(j)])
            a.append(nodes)
            b.append(roots)
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def linked(doc: np.ndarray, row: np.ndarray, values: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the documents of one group whose full shingle sets are similar enough.

    ``row`` and ``values`` are the shingles of the documents, each once.
    """
    sizes = np.bincount(row, minlength=len(doc))
    distinct, place, spread = np.unique(values, return_inverse=True, return_counts=True)
    shared = spread[place] > 1
    row, place = row[shared], np.unique(place[shared], return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(doc), len(doc)), np.float32)
    step = 4096
    for at in range(0, int(place.max(initial=-1)) + 1, step):
        part = slice(*np.searchsorted(place, [at, at + step]))
        has = np.zeros((len(doc), step), np.float32)
        has[row[part], place[part] - at] = 1
        common += has @ has.T
    a, b = np.nonzero(np.triu((100 + percent) * common.astype(np.float64) >= percent * (sizes[:, None] + sizes), 1))
    return roots_of(doc[a], doc[b])


def _confirmed(percent: int):
    def links(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(tables, ["root", "low", "high"]):
            row, values = shingles(table.column("text"))
            doc = table.column("doc_id").to_numpy()
            group = np.stack([table.column(c).to_numpy() for c in ("root", "low", "high")])
            starts = np.append(np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(0))), len(doc))
            bounds = np.searchsorted(row, starts)
            found = [linked(doc[s:e], row[x:y] - s, values[x:y], percent) for s, e, x, y in zip(starts[:-1], starts[1:], bounds[:-1], bounds[1:])]
            a, b = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by near-equal texts.

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of at least ``percent`` / 100 (0.8 or more). Returns
    doc_id, n_shingles, component_id (the smallest doc_id reachable by links)
    and kept (whether that is the document itself). Documents without words
    (null, empty or blank texts) link with nothing. doc_id has to be unique;
    other columns are ignored.
    """
    described = materialize(_described(docs), "shingle-sets")
    # Equal sets are one class, named after its smallest document; only classes go on.
    classes = materialize(described.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("class"), F.count("*").alias("n")), "shingle-classes")
    repeated = classes.filter("n > 1").select("set_a", "set_b", "class")
    members = materialize(described.select("doc_id", "n_shingles", "set_a", "set_b").join(repeated, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("class")), "shingle-members")

    single = described.join(members.filter("doc_id != class").select("doc_id"), "doc_id", "left_anti").filter("n_shingles > 0")
    keyed = single.select(F.explode("keys").alias("key"), "doc_id", "minhashes")
    # Keys of many documents are few: each takes over BLOCK rows.
    large = materialize(keyed.groupBy("key").count().filter(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).alias("n")), "large-keys")
    met = in_blocks(keyed, "key", "doc_id", large).repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    groups = materialize(connected_components(met.mapInArrow(_alike, "a long, b long")), "candidate-groups")

    groups = groups.select(F.col("node").alias("doc_id"), "root").union(groups.select("root", "root").distinct())
    sized = groups.join(members, "doc_id").groupBy("root").agg(F.sum("n_shingles").alias("n"), F.count("*").alias("docs"))
    large = materialize(sized.select("root", F.ceil(F.greatest(F.col("n") / BLOCK_SHINGLES, F.col("docs") / GROUP_BLOCK)).alias("n")).filter("n > 1"), "large-groups")
    met = in_blocks(groups, "root", "doc_id", large).join(docs.select("doc_id", "text"), "doc_id")
    met = met.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    roots = connected_components(met.select("root", "low", "high", "doc_id", "text").mapInArrow(_confirmed(percent), "a long, b long"))

    component = F.coalesce("root", "class")
    return members.join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
