"""Clustering against a plain version in whole numbers."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from cinelake.llm.centroid_clusters import candidates, cluster_vectors, hilbert_keys
from cinelake.llm.queries import clustered_vectors


def plain_clusters(rows, k, rounds, dims, scale=256, seed=2):
    kept = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in start[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = defaultdict(list)
        for (_, v), (_, n) in zip(kept, assign()):
            own[n].append(v)
        for n, vs in own.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs)]
    return {i: (n, d, centroids[n]) for (i, _), (d, n) in zip(kept, assign())}


def compare(found, expected):
    total, inertia = defaultdict(int), sum(d for _, d, _ in expected.values())
    for n, d, _ in expected.values():
        total[n] += d
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in found} == {
        i: (n, d, total[n], inertia, c) for i, (n, d, c) in expected.items()}


def test_odd_vectors_and_repeated_ones(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([rng.normal(size=(300, 6)), rng.integers(-2, 3, (200, 6)) / 2, np.ones((700, 6))]))]
    rows += [(9000, None), (9001, []), (9002, [1.0] * 5), (9003, [None] * 6), (9004, [float("nan")] * 6), (9005, [float("inf")] * 6), (9006, [90000.5] * 6)]
    vectors = spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, embedding array<double>, cluster string, place int")
    compare(cluster_vectors(vectors, clusters=12, rounds=3, dims=6).collect(), plain_clusters(rows, 12, 3, 6))


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(i, [float(i), 0.0]) for i in range(3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    compare(cluster_vectors(vectors, dims=2).collect(), plain_clusters(rows, 40, 5, 2))
    assert cluster_vectors(vectors, dims=3).count() == 0


def test_given_vectors(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).select("vec_id", "embedding").collect()
    expected = plain_clusters(rows, 40, 5, 64)
    found = clustered_vectors(spark, odd_dir).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in found} == {(i, n, d) for i, (n, d, _) in expected.items()}
    assert {r.centroid_sha256 for r in found} == {hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for _, _, c in expected.values()}


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_share_a_side(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    order = sorted(range(len(cells)), key=lambda i: hilbert_keys(cells, bits)[i].tobytes()) if len(cells) < 100 else np.lexsort(hilbert_keys(cells, bits).T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_boxes_leave_few_candidates_for_grouped_vectors():
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (40, 64))
    vectors = np.repeat(centres, 500, axis=0) + rng.integers(-20, 20, (20_000, 64))
    cells = (vectors + 220) * 16 // 441
    along, mixed = vectors[np.lexsort(hilbert_keys(cells).T[::-1])], rng.permutation(vectors)
    left = [np.mean([len(candidates(part.min(0), part.max(0), centres)) for part in np.array_split(rows, 320)]) for rows in (along, mixed)]
    assert left[0] < 12 < 35 < left[1]
