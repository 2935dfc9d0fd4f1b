"""Connected components of a large graph, and of small ones within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import stored


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` linked pairwise, the smallest node that each can reach."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, shorter := root[root]):
            root = shorter
    return root


def component_roots(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (columns ``a`` and ``b``), the smallest node it can reach.

    Returns ``node`` and ``root``. Nodes are hung below ever smaller ones, in turn among their
    larger and their smaller neighbours, until every component is a star around its smallest
    node; that takes a few passes even for long chains. Each pass aggregates before it shuffles
    and is stored, so no component is ever gathered in one task.
    """
    up = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a != b").select(*up).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        raised = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        raised = raised.where("a != b").distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("m"))
        hung = raised.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(hung.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
