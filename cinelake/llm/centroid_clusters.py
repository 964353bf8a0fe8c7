"""Exact k-means over vectors stored in blocks along a Hilbert curve.

Vectors become integers, so that sums and distances are exact and do not
depend on how the rows are dealt to tasks. They are sorted along a Hilbert
curve and stored in blocks; each block knows the least and greatest value of
every component. The distances from that box to the centroids tell which of
them can be nearest to any of its vectors, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize

#: Vectors in a block, and bits of each component that place it on the curve.
BLOCK, BITS = 512, 4

#: Components stay below this size, so that squared distances fit in 64 bits.
LIMIT = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along a Hilbert curve, as rows of bytes, of grid cells with coordinates below 2 ** ``bits``.

    Walks from the coarsest halves to the finest. In each, the part of the
    curve that a cell lies in is turned or mirrored, which flips or swaps the
    finer bits of the first axis and the current one.
    """
    axes = cells.T.astype(np.uint8)
    for level in range(bits - 1, 0, -1):
        finer = np.uint8((1 << level) - 1)
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer).astype(np.uint8)
            axes[0] ^= np.where(upper, finer, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turns = np.zeros(len(cells), np.uint8)
    for level in range(bits - 1, 0, -1):
        turns ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0).astype(np.uint8)
    axes ^= turns
    return np.packbits(np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)]).T, axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector between ``low`` and ``high``, ties included."""
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    most = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((least ** 2).sum(1) <= (most ** 2).sum(1).min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of every vector; ties go to the smaller number."""
    # Floating-point products are faster, and exact as long as every sum has at most 53 bits.
    size = max(int(np.abs(a).max(initial=0)) for a in (vectors, centroids))
    kind = np.float64 if 4 * size ** 2 * vectors.shape[1] < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    distances = (v ** 2).sum(1)[:, None] + (c ** 2).sum(1) - 2 * (v @ c.T)
    number = distances.argmin(1)
    return number, distances[np.arange(len(v)), number].astype(np.int64)


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


def _place(scale: int, dims: int, low: float, high: float):
    """Turn vectors into integers and find their places on the curve."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows(batch.column("embedding"), dims)
            cells = np.minimum((vectors - low) / max(high - low, 1e-300) * (1 << BITS), (1 << BITS) - 1)
            keys = hilbert_keys(cells)
            whole = np.floor(scale * vectors).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * dims, whole.ravel())], ["vec_id", "place", "vector"])

    return place


def _blocks(dims: int):
    """Store consecutive vectors together, with the box around them."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = _rows(part.column("vector"), dims)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([column]) for column in (part.column("vec_id").to_pylist(), vectors.tobytes(), vectors.min(0), vectors.max(0))],
                    ["ids", "vectors", "low", "high"])

    return blocks


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, number of the nearest centroid, squared distance) of every block."""
    for batch in batches:
        for ids, raw, low, high in zip(*(batch.column(c) for c in ("ids", "vectors", "low", "high"))):
            vectors = np.frombuffer(raw.as_buffer(), np.int32).reshape(-1, centroids.shape[1])
            near = candidates(low.values.to_numpy().astype(np.int64), high.values.to_numpy().astype(np.int64), centroids)
            number, distance = nearest(vectors, centroids[near])
            yield ids.values, vectors, near[number], distance


def _totals(centroids: np.ndarray):
    """For every centroid and component the sum over its vectors, and their count in an extra column: one set of rows per task."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, vectors, number, _ in _assigned(batches, centroids):
            order = np.argsort(number, kind="stable")
            own, first = np.unique(number[order], return_index=True)
            sums[own, :-1] += np.add.reduceat(vectors[order].astype(np.int64), first)
            sums[:, -1] += np.bincount(number, minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["slot", "total"])

    return totals


def _labels(centroids: np.ndarray):
    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return labels


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) around ``clusters`` centroids.

    Only vectors of ``dims`` components take part, none of them null,
    non-finite or of a size of ``LIMIT`` / ``scale`` or more; each component x
    becomes the integer floor(``scale`` * x). The first centroids are the
    vectors whose ids have the smallest hashes under ``seed``; with fewer
    vectors than ``clusters`` there are fewer centroids. Each round moves every
    centroid to the rounded-down mean of the vectors nearest to it, and leaves
    it where it has none; equally near vectors belong to the smaller number.

    Returns one row per vector that takes part: vec_id, cluster, distance (squared),
    cluster_inertia (distances summed over the cluster), inertia (over all) and
    centroid. Rows that repeat a vec_id each take part; a null one hashes as an
    empty text. Other columns are ignored.
    """
    spark = vectors.sparkSession
    fits = (F.size("embedding") == dims) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT / scale, F.lit(False)))
    kept = vectors.filter(fits).select("vec_id", F.col("embedding").cast("array<double>"))
    low, high = kept.agg(F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if low is None:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(draw, "embedding").limit(clusters).select("embedding").toArrow().column(0).combine_chunks()
    centroids = np.floor(scale * _rows(first, dims)).astype(np.int64)

    placed = kept.mapInArrow(_place(scale, dims, low, high), f"vec_id {kind}, place binary, vector array<int>")
    # Equal vectors lie at one place; the hash of the id deals them to several tasks.
    curve = ["place", "salt"]
    ordered = placed.withColumn("salt", F.xxhash64("vec_id")).repartitionByRange(*curve).sortWithinPartitions(*curve)
    blocks = materialize(ordered.mapInArrow(_blocks(dims), f"ids array<{kind}>, vectors binary, low array<int>, high array<int>"), "vector-blocks")

    for _ in range(rounds):
        sums = blocks.mapInArrow(_totals(centroids), "slot long, total long").groupBy("slot").agg(F.sum("total")).orderBy("slot").toArrow().column(1)
        sums = sums.to_numpy().reshape(len(centroids), dims + 1)
        full = sums[:, -1] > 0
        centroids[full] = sums[full, :-1] // sums[full, -1:]

    labels = materialize(blocks.mapInArrow(_labels(centroids), f"vec_id {kind}, cluster int, distance long"), "vector-clusters")
    inertia = dict(labels.groupBy("cluster").agg(F.sum("distance")).collect())
    about = spark.createDataFrame([(n, d, sum(inertia.values()), centroids[n].tolist()) for n, d in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return labels.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
