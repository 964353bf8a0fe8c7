"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize

#: Links that one task joins in memory.
TASK_LINKS = 1 << 16

#: A node's links are dealt over so many tasks, as one node may have a link to every other.
SALTS = 16


def roots_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a, b), and for each the smallest node that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(nodes))
    while True:
        # Hang each link's larger root under the smaller one, then shorten all paths.
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if np.array_equal(low, high):
            return nodes, nodes[root]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def _joined_locally(links: DataFrame) -> DataFrame:
    """Replace stored links, task by task, by one from every node to the smallest that it reaches within the task."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            a = np.concatenate([a, batch.column("a").to_numpy()])
            b = np.concatenate([b, batch.column("b").to_numpy()])
            a, b = roots_of(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return links.repartition(1 + links.count() // TASK_LINKS).mapInArrow(join, "a long, b long")


def _through_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the node's smallest one instead of to itself."""
    both = links.union(links.select("b", "a")) if larger else links
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    salted = both.filter(F.col("b") > F.col("a")) if larger else both
    salted = salted.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS)))
    dealt = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    moved = salted.join(dealt, ["a", "salt"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links (a, b) of whole numbers.

    Returns (node, root), where root is the smallest node that node reaches;
    a root itself and nodes without links have no row. Links may repeat, run
    either way, or lead from a node to itself. The number of passes grows
    with the logarithm of a component's size.
    """
    links = materialize(links.filter("a != b").select("a", "b"), "links")
    links = materialize(_joined_locally(links), "links")
    while True:
        # Done when every node has one link, to a node that has none.
        rows, nodes = links.agg(F.count("*"), F.countDistinct("a")).first()
        if rows == nodes and links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = _through_lowest(_through_lowest(links, larger=True), larger=False)
        links = materialize(_joined_locally(materialize(links, "links")), "links")
