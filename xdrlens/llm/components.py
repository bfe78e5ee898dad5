"""Connected components of a table of links.

Every task first joins its own links into stars, which leaves at most one link per node.
Where stars of several tasks touch, rounds of star contractions follow: each hangs every
node under its smallest neighbour, first from the side of the larger neighbours, then from
that of the smaller ones.  Minima are combined before the shuffle, so a node with very many
links costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xdrlens.llm.tables import discard, stored

LINKS_AT_ONCE = 1 << 20


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows a common label, the smallest among them."""
    while len(a):
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (root[root] != root).any():
            root = root[root]
        labels[:] = root[labels]


def _own_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links (a, b) as links from each node to the smallest one it is joined with."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        sides = [table.column(c).to_numpy() for c in ("a", "b")]
        nodes, places = np.unique(np.concatenate(sides), return_inverse=True)
        labels = np.arange(len(nodes))
        unite(labels, *np.split(places, 2))
        leaves = np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[at], table.schema.field("a").type) for at in (leaves, labels[leaves])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= LINKS_AT_ONCE:
            yield stars(held)
            held = []
    if held:
        yield stars(held)


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Move each link to a larger neighbour over to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them; links go from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).unionByName(moved)


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either hangs under one other node or has others under it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of links (a, b); a component is named by its smallest node.

    Links to a null or to the node itself are ignored.
    """
    links = stored(links.where("a != b").select("a", "b").mapInArrow(_own_stars, links.select("a", "b").schema))
    while not _only_stars(links):
        moved = _smaller_to_smallest(_larger_to_smallest(links))
        before, links = links, stored(moved.mapInArrow(_own_stars, moved.schema))
        discard(before)
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
