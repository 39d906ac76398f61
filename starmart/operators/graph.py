"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpointed

# Most edges that one task labels by itself; larger graphs are first contracted by star rounds.
SINGLE_TASK_EDGES = 1_000_000


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 linked pairwise by ``a`` and ``b``: the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = [frame for frame in frames if len(frame)]
    if held:
        edges = pd.concat(held)
        nodes, at = np.unique(np.concatenate([edges["u"], edges["v"]]), return_inverse=True)
        root = smallest_linked(at[: len(edges)], at[len(edges) :], len(nodes))
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang a node's neighbours (larger ones if ``large``, else smaller ones and itself) on its smallest neighbour."""
    ways = edges.select("u", "v")
    if large:
        ways = ways.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = ways.join(least, "u")
    if large:
        out = hung.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return out.where("u != v").distinct()


def connected_components(edges: DataFrame, single_task_edges: int = SINGLE_TASK_EDGES) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge in ``u``, ``v``.

    Nodes are of any one ordered type. Edges may repeat, run both ways or join a node to itself;
    edges with a null end are ignored. Large-star and small-star rounds alternate until only stars
    are left, which takes a number of rounds that grows with the logarithm of the longest chain
    (squared at worst). Each round is checkpointed, so nothing is recomputed when executors are
    lost. As soon as the edges are counted to fit in one task, that task labels them at once.
    """
    kind = edges.schema["u"].dataType.simpleString()
    e = edges.where("u is not null and v is not null").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    e = e.distinct().transform(checkpointed)
    before = None
    while True:
        size, mark = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size <= single_task_edges:
            return e.repartition(1).mapInPandas(_label, f"node {kind}, component {kind}")
        if (size, mark) == before:
            stars = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
        before = (size, mark)
        e = _star(_star(e, large=True), large=False).transform(checkpointed)
