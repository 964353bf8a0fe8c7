"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut into halves, and each half has its own small codebook. The
product of both codebooks is a grid of cells far finer than either. Every
vector lies in one cell; it also visits the other cells that may hold a link
of its own, nearest first, until the target recall is reached. What meets in
a cell is verified by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components, roots_of
from cinelake.llm.near_duplicates import in_blocks
from cinelake.llm.words import whole_groups
from cinelake.session import materialize

#: Vectors that train the codebooks; the index itself holds every vector.
SAMPLE = 8192

#: Vectors of one label per cell that the codebooks' size aims at, and the most that one block compares at a time.
PER_CELL, BLOCK = 2048, 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def train_codebook(points: np.ndarray, size: int, passes: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(passes):
        nearest = distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T


class MultiIndex:
    """The grid of cells, and how far a vector has to look for its links."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float):
        self.half = sample.shape[1] // 2
        self.books = [train_codebook(part, size) for part in self.halves(sample)]
        self.gaps = [np.sqrt(np.maximum(distances(b, b), 1e-24)) for b in self.books]
        # Move each sample vector by a link's greatest distance, in a random direction: the bound of
        # the cell where it lands is what a search must cover to find such a link.
        noise = np.random.default_rng(0).normal(size=sample.shape)
        noise = unit(noise - (noise * sample).sum(1, keepdims=True) * sample)
        moved = cosine * sample + math.sqrt(1 - cosine ** 2) * noise
        needed = self.bounds(sample)[np.arange(len(sample)), self.cell(moved)]
        self.reach = float(np.quantile(needed, recall))

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, :self.half], vectors[:, self.half:]]

    def cell(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (distances(part, book).argmin(1) for part, book in zip(self.halves(vectors), self.books))
        return first * len(self.books[1]) + second

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """For every vector and cell, the least squared distance to anything in that cell.

        A half is nearer to its own centre than to another one's, so it is at
        least as far from the other's points as from the plane between both.
        """
        margins = []
        for part, book, gaps in zip(self.halves(vectors), self.books, self.gaps):
            away = distances(part, book)
            own = away.argmin(1)
            margins.append(((away - away.min(1, keepdims=True)) / (2 * gaps[own])) ** 2)
        return (margins[0][:, :, None] + margins[1][:, None, :]).reshape(len(vectors), -1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, cell) of every visit. Two vectors meet in the later one's cell only, hence once."""
        own = self.cell(vectors)
        row, cell = np.nonzero(self.bounds(vectors) <= self.reach)
        later = cell > own[row]
        return np.append(np.arange(len(own)), row[later]), np.append(own, cell[later])


def _stack(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1).astype(np.float64)


def _verified(cosine: float):
    def links(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(tables, ["key", "low", "high"]):
            group = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
            starts = np.append(np.flatnonzero(np.append(True, (group[:, 1:] != group[:, :-1]).any(0))), table.num_rows)
            ids, own, lives, copies = (table.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "own", "lives", "copies"))
            vectors = unit(_stack(table.column("embedding")))
            found = []
            for s, e in zip(starts[:-1], starts[1:]):
                part = slice(s, e)
                near = (vectors[part] @ vectors[part].T >= cosine) & (lives[part][:, None] | lives[part])
                if group[1, s] != group[2, s]:  # pairs within one block meet elsewhere
                    near &= own[part][:, None] != own[part]
                np.fill_diagonal(near, False)
                a, b = np.nonzero(np.triu(near))
                if len(a):
                    nodes, roots = roots_of(ids[part][a], ids[part][b])
                    order = np.argsort(ids[part])
                    totals = (near @ copies[part].astype(np.float64))[order[np.searchsorted(ids[part][order], nodes)]]
                    found.append((nodes, roots, totals.astype(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "n"])

    return links


def near_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.998) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    ``vectors`` has vec_id, label and embedding (arrays of one length).
    ``recall`` is the share of links at exactly that cosine that the search
    has to find; nearer ones are found more often. Returns vec_id, n_links
    (other vectors linked directly), component_id (the smallest vec_id
    reachable) and kept (whether that is the vector itself). Vectors that are
    null, zero, or hold nulls or non-finite numbers, or whose label is null,
    link with nothing. vec_id has to be unique; other columns are ignored.
    """
    sound = F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    marked = vectors.select("vec_id", "label", "embedding").withColumn("sound", F.coalesce(sound, F.lit(False)))
    marked = marked.withColumns({"set_a": F.when(F.col("sound"), F.xxhash64("label", "embedding")), "set_b": F.when(F.col("sound"), F.hash("embedding", "label"))})
    # Equal vectors are one class, named after the smallest; only classes are searched.
    classes = materialize(marked.filter("sound").groupBy("set_a", "set_b").agg(
        F.min("vec_id").alias("class"), F.count("*").alias("copies"), F.min_by(F.struct("label", "embedding"), "vec_id").alias("v")), "vector-classes")
    count = classes.groupBy("v.label").count().agg(F.max("count")).first()[0]
    everything = marked.select("vec_id", "set_a", "set_b").join(
        classes.filter("copies > 1").select("set_a", "set_b", "class", "copies"), ["set_a", "set_b"], "left").select(
        "vec_id", F.coalesce("class", "vec_id").alias("class"), F.coalesce("copies", F.lit(1)).alias("copies"))
    if not count:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = classes.select("v.embedding").orderBy(F.xxhash64("class")).limit(SAMPLE).toArrow().column(0)
    index = MultiIndex(unit(_stack(sample)), min(max(2, math.ceil(math.sqrt(count / PER_CELL))), len(sample)), cosine, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = index.visits(unit(_stack(batch.column("embedding"))))
            moved = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([
                moved.column("vec_id"), moved.column("copies"), moved.column("label"), pa.array(cell),
                pa.array(np.arange(len(row)) < batch.num_rows), moved.column("embedding")],
                ["vec_id", "copies", "label", "cell", "lives", "embedding"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    placed = classes.select(F.col("class").alias("vec_id"), "copies", "v.label", "v.embedding").mapInArrow(
        visit, f"vec_id long, copies long, label {kinds['label']}, cell long, lives boolean, embedding {kinds['embedding']}")
    placed = placed.withColumn("key", F.xxhash64("label", "cell")).drop("label", "cell")
    large = materialize(placed.groupBy("key").count().filter(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).alias("n")), "large-cells")
    met = in_blocks(placed, "key", "vec_id", large).repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    links = materialize(met.mapInArrow(_verified(cosine), "a long, b long, n long"), "vector-links")
    roots = connected_components(links).withColumnRenamed("node", "class")
    totals = links.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    component = F.coalesce("root", "class")
    return everything.join(totals, "class", "left").join(roots, "class", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
