"""Connected components, within a task and of a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a`` and ``b`` one root each, the smallest; ``root`` leads every member straight to it."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def connect(links: DataFrame, path: str) -> DataFrame:
    """``node, root`` for every linked node: the smallest one it is connected with.

    Links are moved to ever smaller neighbours, each round written to ``path``,
    until they all lead straight to the smallest node.
    """
    spark = links.sparkSession
    edges, last, turn = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        met = larger.join(least, "u")
        smaller = met.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", "m")).where("u <> v").distinct()
        smaller.write.parquet(f"{path}/{turn}")
        edges, turn = spark.read.parquet(f"{path}/{turn}"), turn + 1
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())
        if now == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        last = now
