"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.llm.storage import saved


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vertices of the edges ``a[i] - b[i]``, and the smallest vertex each can reach."""
    vertices, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(vertices))
    while len(a):
        low = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return vertices, vertices[root]


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Hang neighbours on the smallest one: the larger neighbours, or else the smaller ones."""
    both = edges if small else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(least, "a")
    if small:
        hung = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
    else:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each vertex of ``edges`` (a, b) other than the smallest of its component: a, and that smallest as b.

    Alternates two steps that hang vertices on smaller neighbours, until each
    component is a star. The number of steps grows with the logarithm of the
    largest component; no step gathers a vertex's neighbours in one place.
    Loops, repeated edges and nulls are allowed; nulls link nothing.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "a", "b")
    edges = edges.toDF("a", "b", "x", "y").dropna().select("a", "b").where("a != b").distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges
        before = state
        edges = saved(_star(_star(edges, small=False), small=True), "edges")
