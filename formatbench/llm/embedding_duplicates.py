"""Groups of vectors whose cosine reaches a threshold, found by quantised products of tiles.

Only vectors with the same label and length are compared. Equal ones become one
first. The rest are dealt into tiles, and each pair of tiles is one unit of work.
There, vectors are scaled to length 1 and rounded to 8-bit integers. The product
of two rounded tiles is exact, and the length of what rounding took from a vector
bounds how far each of its cosines can be off. Only pairs that may reach the
threshold within these bounds are computed again, in double precision.

A pair of tiles reports how many links each vector has and one vector of its
group, never the links themselves, so dense groups stay as small as their vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formatbench.llm.components import connect, unite
from formatbench.workspace import new_run_dir

#: Numbers in a tile; it holds as many vectors as that allows.
TILE = 1 << 20
#: Vectors of each side that are multiplied at once.
BLOCK = 2048
#: Sums of so many products of two 8-bit integers are exact in single precision, which has the fastest routines.
EXACT = 1024
#: Room for the rounding of the few single-precision steps after the exact product.
SLACK = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, scale, error)`` of vectors of length 1: ``codes * scale`` is off by a vector of length ``error``."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact products of all rows of two integer matrices."""
    single = lambda x, k: x[:, k : k + EXACT].astype(np.float32)
    parts = [single(a, k) @ single(b, k).T for k in range(0, a.shape[1], EXACT)]
    return parts[0] if len(parts) == 1 else np.sum(parts, axis=0, dtype=np.float64)


def linked(left: tuple, right: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of two blocks ``(unit, codes, scale, error)`` whose cosine reaches ``threshold``."""
    (x, codes_x, scale_x, error_x), (y, codes_y, scale_y, error_y) = left, right
    near = product(codes_x, codes_y) * scale_x[:, None].astype(np.float32) * scale_y.astype(np.float32)
    # With x = x' + e and y = y' + f, x.y - x'.y' = e.y + x'.f, and x' is at most 1 + |e| long.
    off = error_x[:, None].astype(np.float32) + ((1 + error_x.max()) * error_y + SLACK).astype(np.float32)
    a, b = np.nonzero(near + off >= threshold)
    step = max(1, TILE // x.shape[1])
    sure = [np.einsum("ij,ij->i", x[a[k : k + step]], y[b[k : k + step]]) >= threshold for k in range(0, len(a), step)]
    sure = np.concatenate(sure) if sure else np.zeros(0, bool)
    return a[sure], b[sure]


def compare_tiles(vectors: np.ndarray, sides: np.ndarray, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``(links, root)`` of each vector: its links and one member of its group.

    Vectors of side 0 are compared with those of side 1, or with each other if there is no side 1.
    """
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # first, so that no square overflows or vanishes
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    prepared = (unit, *quantise(unit))
    links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    first, second = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    alone = not len(second)
    second = first if alone else second
    for i in range(0, len(first), BLOCK):
        rows = first[i : i + BLOCK]
        for j in range(i if alone else 0, len(second), BLOCK):
            columns = second[j : j + BLOCK]
            a, b = linked(tuple(x[rows] for x in prepared), tuple(x[columns] for x in prepared), threshold)
            a, b = rows[a], columns[b]
            if alone and i == j:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, copies[b], len(unit)).astype(np.int64) + np.bincount(b, copies[a], len(unit)).astype(np.int64)
            unite(root, a, b)
    return links, root


def tile_links(pairs: DataFrame, threshold: float) -> DataFrame:
    """``node, other, links`` for every vector of each pair of tiles that has links there."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        size, rows = key[1].as_py(), table.num_rows
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(rows, size).astype(np.float64)
        node, side, copies = (table.column(name).to_numpy() for name in ("node", "side", "copies"))
        links, root = compare_tiles(vectors, side, copies, threshold)
        some = links > 0
        return pa.table({"node": node[some], "other": node[root[some]], "links": links[some]})

    return pairs.groupBy("label", "size", "first", "second").applyInArrow(compare, "node long, other long, links long")


def group_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row for each of ``table``: ``key, n_links, component_id, kept``.

    ``n_links`` counts the other rows with the same label whose cosine is at least
    ``threshold``; ``component_id`` is the least key that links lead to, the row's
    own included, and ``kept`` marks rows with that key. Rows whose key, label or
    vector is null, and vectors that are empty, zero or hold null or non-finite
    numbers, have no links and are kept. Repeated rows are linked with each other.
    """
    spark, path = table.sparkSession, new_run_dir(table.sparkSession, "embedding-duplicates")
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & ~F.exists("vector", broken)
    digest = [F.when(usable, F.xxhash64(F.lit(seed), "label", "vector")).alias(f"digest{seed}") for seed in (1, 2)]
    rows = table.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).select("*", *digest)
    names = ["digest1", "digest2"]
    found = rows.where("digest1 is not null").groupBy(*names).agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("key").alias("least"), F.count("*").alias("copies"))
    found.withColumns({"node": F.monotonically_increasing_id(), "size": F.size("vector")}).write.parquet(f"{path}/vectors")
    distinct = spark.read.parquet(f"{path}/vectors")

    # Tile t of T meets tiles 0 to T - 1: once as the first and once as the second of two, and once alone.
    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") * F.col("size") / TILE).cast("int").alias("tiles"))
    dealt = distinct.join(F.broadcast(tiles) if tiles.count() <= 100_000 else tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = met.select("label", "size", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), (F.col("tile") > F.col("other")).cast("int").alias("side"), "node", "copies", "vector")
    tile_links(pairs, threshold).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    roots = connect(links.select(F.col("node").alias("a"), F.col("other").alias("b")), f"{path}/roots")
    grouped = distinct.select(*names, "node", "least", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    known = grouped.join(least, "root").select(*names, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("key", *names).join(known, names, "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("key"), F.lit(True)).alias("kept"),
    )
