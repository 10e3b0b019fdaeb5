"""Groups of documents that share at least three quarters of their five-word shingles.

Each distinct set of shingles gets a sketch by fast similarity sketching: in
rounds, every shingle is hashed into one of the sketch's bins, and a bin keeps
the least value of the first round that reaches it. Later rounds aim at single
bins, so none stays empty, however short the text. Bands of the sketch put
similar documents into common buckets. Links that buckets suggest are confirmed
on the whole texts, and connected documents form a group.

Within a bucket all documents are first compared with one of them, which joins
most copies at once. Where documents of a bucket are still in different groups, each
is described by how its set differs from that of one shared document. These
differences are short and tell exactly which of the sets are alike, so no link between
groups is lost and no pairs of documents are listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formatbench.llm.components import connect, unite
from formatbench.llm.hashing import BASE, BYTE_VALUES, mix, powers
from formatbench.llm.text import broadcast_if_small
from formatbench.workspace import new_run_dir

SHINGLE = 5
BINS = 128
#: Bands of four bins: two documents at the threshold share no band once in 190,000 times.
BANDS = 32
#: Of 128 one-bit values, sets at the threshold differ in 16 on average and in over 36 once in a million times.
MOST_DIFFERENT = 36
#: Rounds in which documents meet one other of each bucket, before those still apart are compared by their differences.
HUB_ROUNDS = 2
#: Sets, and bytes of their differences, in a tile.
TILE_SETS = 2048
TILE_BYTES = 1 << 25
#: Shingles that are counted at once in all sets of two tiles.
COLUMNS = 4096
BROADCAST_ROWS = 500_000

_VALUES = BYTE_VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word runs; of all its words if there are fewer."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up, dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * down[starts] + np.uint64(1))
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = mix(total + words[k : k + len(total)])
    return np.unique(total)


def sketch(items: np.ndarray, size: int = BINS) -> np.ndarray:
    """The least (round, value) of each bin, as one number. Sets that are alike agree in as large a share of bins."""
    rounds = min(2 * size, 1 + 12 * size // len(items))
    while True:
        turn = np.arange(rounds, dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] + (turn + np.uint64(1)) * np.uint64(BASE))
        bins = np.where(turn < size, hashed % np.uint64(size), turn % np.uint64(size))
        least = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, bins.ravel().astype(np.int64), (turn << np.uint64(52) | hashed >> np.uint64(12)).ravel())
        if least.max() < np.iinfo(np.uint64).max:
            return least
        rounds = min(2 * size, 2 * rounds)


def parities(bins: np.ndarray) -> np.ndarray:
    """The lowest bit of every bin, packed into 64-bit numbers."""
    return np.packbits((bins & np.uint64(1)).astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, content`` (a digest of the set, null if empty), ``bands`` and 128 ``bits`` as two numbers."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                items = shingles(text.as_py())
                if not len(items):
                    rows.append((0, None, None, None))
                    continue
                bins = mix(sketch(items))
                band = bins.reshape(BANDS, -1)
                keys = mix(band[:, 0] + mix(band[:, 1] + mix(band[:, 2] + mix(band[:, 3]))))
                bits = parities(bins)
                rows.append((len(items), blake2b(items.tobytes(), digest_size=16).digest(), keys.view(np.int64), bits))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_shingles", "content", "bands", "bits"])

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n_shingles long, content binary, bands array<long>, bits array<long>")


def alike(a: str, b: str) -> Column:
    """Whether two sets may reach the threshold, by their sizes and bits."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(BINS // 64)), F.lit(0))
    return (4 * small >= 3 * large) & (differ <= MOST_DIFFERENT)


def with_texts(docs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """The distinct ``pairs`` (``a, b``), stored at ``path``, with the texts of both; rows with one ``a`` mostly follow one another."""
    spark = docs.sparkSession
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(wanted, BROADCAST_ROWS), "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")


def shingle_pairs(batch: pa.RecordBatch, last: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The shingles of both texts of each row; ``last`` keeps those of the latest ``a``."""
    for a, text_a, text_b in zip(*(batch.column(name) for name in ("a", "text_a", "text_b"))):
        if a not in last:
            last.clear()
            last[a] = shingles(text_a.as_py())
        yield last[a], shingles(text_b.as_py())


def confirm(docs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Those of the distinct ``pairs`` (``a, b``) whose whole shingle sets reach the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict = {}
        for batch in batches:
            linked = []
            for one, other in shingle_pairs(batch, last):
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= 75 * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_texts(docs, pairs, path).mapInArrow(compare, "a long, b long").write.parquet(f"{path}/links")
    return docs.sparkSession.read.parquet(f"{path}/links")


def open_buckets(buckets: DataFrame, roots: DataFrame, path: str) -> DataFrame:
    """The rows of buckets whose documents are still in different groups, each with its ``root``."""
    rooted = buckets.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band", "key")
    rooted.join(mixed, ["band", "key"]).write.parquet(path)
    return buckets.sparkSession.read.parquet(path)


def hub_pairs(rooted: DataFrame, turn: int) -> DataFrame:
    """Each document with one of its bucket: first the smallest, later any one, so that most copies meet a close one."""
    rank = F.col("node") if turn == 1 else F.xxhash64("node", "band", F.lit(turn))
    hubs = rooted.groupBy("band", "key").agg(F.min(F.struct(rank.alias("rank"), "node", "root", "set")).alias("hub"))
    met = rooted.join(hubs, ["band", "key"]).where((F.col("root") != F.col("hub.root")) & alike("set", "hub.set"))
    return met.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def differences(docs: DataFrame, rooted: DataFrame, path: str) -> DataFrame:
    """``hub, node, n, apart``: for each document of an open bucket, its shingles and those that only it or the bucket's smallest document has."""
    hubs = rooted.groupBy("band", "key").agg(F.min("node").alias("a"))
    pairs = rooted.join(hubs, ["band", "key"]).select("a", F.col("node").alias("b")).distinct()

    def subtract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict = {}
        for batch in batches:
            found = [(len(other), np.setxor1d(one, other, assume_unique=True).tobytes()) for one, other in shingle_pairs(batch, last)]
            sizes, apart = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(sizes, pa.int64()), pa.array(apart, pa.binary())], ["hub", "node", "n", "apart"])

    with_texts(docs, pairs, path).mapInArrow(subtract, "hub long, node long, n long, apart binary").write.parquet(f"{path}/apart")
    return docs.sparkSession.read.parquet(f"{path}/apart")


def compare_differences(sizes: np.ndarray, apart: list[np.ndarray], sides: np.ndarray) -> np.ndarray:
    """A linked member of each set's group, given how each set differs from one that they share.

    Two sets differ in what only one of their differences holds, and reach the
    threshold if that is at most a seventh of their summed sizes. Sets of side 0 are
    compared with those of side 1, or with each other if there is no side 1.
    """
    own = np.array([len(one) for one in apart])
    row = np.repeat(np.arange(len(apart)), own)
    _, item, held = np.unique(np.concatenate(apart), return_inverse=True, return_counts=True)
    shared = held > 1
    row, item = row[shared[item]], (np.cumsum(shared) - 1)[item[shared[item]]]
    order = np.argsort(item, kind="stable")
    row, item = row[order], item[order]
    first = np.flatnonzero(sides == 0)
    second = first if len(first) == len(sides) else np.flatnonzero(sides == 1)
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(item, [start, start + COLUMNS])
        holds = np.zeros((len(apart), COLUMNS), np.float32)
        holds[row[low:high], item[low:high] - start] = 1
        common += holds[first] @ holds[second].T
    differ = own[first][:, None] + own[second][None, :] - 2 * common
    a, b = np.nonzero(7 * differ <= sizes[first][:, None] + sizes[second][None, :])
    root = np.arange(len(apart))
    unite(root, first[a], second[b])
    return root


def links_between(differing: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all documents of one ``hub`` whose whole sets reach the threshold.

    The documents of a hub are dealt into tiles, and each pair of tiles is compared
    in a task of its own. It reports one link for each document at most.
    """
    load = F.greatest(F.count("*") / TILE_SETS, F.sum(F.length("apart")) / TILE_BYTES)
    tiles = differing.groupBy("hub").agg(F.ceil(load).cast("int").alias("tiles"), F.count("*").alias("nodes")).where("nodes > 1")
    dealt = differing.join(tiles, "hub").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = dealt.select("hub", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), (F.col("tile") > F.col("other")).cast("int").alias("side"), "node", "n", "apart")

    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        apart = [np.frombuffer(one, np.uint64) for one in table.column("apart").to_pylist()]
        root = compare_differences(table.column("n").to_numpy(), apart, table.column("side").to_numpy())
        linked = root != np.arange(len(root))
        return pa.table({"a": node[root[linked]], "b": node[linked]})

    return pairs.groupBy("hub", "first", "second").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document
    itself included; ``kept`` marks that one. Null texts and texts without words
    link with nothing. ``doc_id`` names a document, so repeated rows are judged
    alike. Rows without one get no group and are kept.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "near-duplicates")
    sketches(docs).write.parquet(f"{path}/sketches")
    made = spark.read.parquet(f"{path}/sketches")
    named = made.where("doc_id is not null and content is not null")
    firsts = named.groupBy("content").agg(F.min("doc_id").alias("first"))
    distinct = named.join(firsts.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    distinct.select(F.col("doc_id").alias("node"), F.struct("n_shingles", "bits").alias("set"), F.posexplode("bands").alias("band", "key")).write.parquet(f"{path}/buckets")
    buckets = spark.read.parquet(f"{path}/buckets")
    alone = buckets.select("node", F.col("node").alias("root")).limit(0)
    rooted = open_buckets(buckets, alone, f"{path}/open-0")
    tested = links = None
    for turn in range(1, HUB_ROUNDS + 1):
        pairs = hub_pairs(rooted, turn)
        pairs = pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")
        found = confirm(docs, pairs, f"{path}/turn-{turn}")
        compared = spark.read.parquet(f"{path}/turn-{turn}/pairs")
        tested, links = (compared, found) if tested is None else (tested.union(compared), links.union(found))
        roots = connect(links, f"{path}/roots-{turn}")
        rooted = open_buckets(rooted, roots, f"{path}/open-{turn}")
    links_between(differences(docs, rooted, f"{path}/differences")).write.parquet(f"{path}/rest")
    roots = connect(links.union(spark.read.parquet(f"{path}/rest")), f"{path}/roots")

    of_content = firsts.join(roots, F.col("first") == F.col("node"), "left").select("content", F.coalesce("root", "first").alias("group"))
    group = F.coalesce("group", "doc_id")
    return made.select("doc_id", "n_shingles", "content").join(of_content, "content", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every group. Rows without a ``doc_id`` stay."""
    dropped = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
