"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.session import materialized


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links between integers to (node, smallest node of its component),
    one for each node that is not itself the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (long columns ``a``, ``b``),
    where component is the smallest node reachable.

    Alternates two steps until nothing changes: every larger neighbour of a node
    moves to the smallest neighbour, then every smaller one does. Both are a
    pre-aggregated minimum and a join, so a node with very many links is split
    like any skewed join key. Each round is written to the checkpoint folder.
    Null ends and links of a node to itself add nothing.
    """
    tree = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    tree = materialized(tree.distinct(), "links")
    before = None
    while True:
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        tree = materialized(
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .union(least.select("a", F.col("m").alias("b")))
            .distinct(),
            "links",
        )
        now = tree.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before:
            break
        before = now
    roots = tree.select(F.col("b").alias("node")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
