"""Drawing documents that resemble a target corpus, by importance weights of hashed word features.

Features are runs of one or more words, hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus, and a
document's weight is the mean gain of its features. Gumbel noise on the weights
makes taking the highest scores a draw without replacement.

Texts repeat each other line by line, so features are counted on distinct lines:
each is cut into words and hashed once, its counts are multiplied by how often it
occurs, and documents look up the sums of their lines. Longer features that reach
across the end of a line depend on its neighbours and are added by document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.workspace import new_run_dir

#: Digits, letters and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Buckets of features; their numbers are stored in 16 bits.
BUCKETS = 10_000
#: Lines that make up at least one in so many of all are sent to all executors, which bounds their number.
COMMON = 1000


def features(words: list[bytes], width: int, buckets: int) -> list[int]:
    """Buckets of all runs of up to ``width`` words."""
    found = [crc32(word) % buckets for word in words]
    for size in range(2, width + 1):
        found += [crc32(b" ".join(words[k : k + size])) % buckets for k in range(len(words) - size + 1)]
    return found


def features_across(text: str, width: int, buckets: int) -> list[int]:
    """Buckets of the runs of up to ``width`` words that reach across the end of a line."""
    found: list[int] = []
    before: list[bytes] = []
    for line in text.encode().lower().split(b"\n"):
        words = WORD.findall(line)
        near = before + words[: width - 1]
        for size in range(2, width + 1):
            starts = range(max(0, len(before) - size + 1), min(len(before), len(near) - size + 1))
            found += [crc32(b" ".join(near[k : k + size])) % buckets for k in starts]
        before = (before + words)[max(0, len(before) + len(words) - width + 1) :]
    return found


def packed(rows: list[list[int]]) -> pa.Array:
    return pa.array([np.array(row, "<u2").tobytes() for row in rows], pa.binary())


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All features of a column, and how many each row has."""
    rows = [row or b"" for row in column.to_pylist()]
    return np.frombuffer(b"".join(rows), "<u2"), np.array([len(row) // 2 for row in rows], np.int64)


def line_keys(line: Column) -> list[Column]:
    """Two hashes that together identify a line."""
    return [F.xxhash64(F.lit(seed), line).alias(f"key{seed}") for seed in (1, 2)]


def distinct_lines(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """``key1, key2, times, words, features`` of every distinct line."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [WORD.findall(line.as_py().encode().lower()) for line in batch.column("line")]
            counts = pa.array([len(line) for line in words], pa.int64())
            made = packed([features(line, width, buckets) for line in words])
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("key1", "key2", "times")), counts, made], ["key1", "key2", "times", "words", "features"])

    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    return lines.select("line", *line_keys(F.col("line")), "times").mapInArrow(cut, "key1 long, key2 long, times long, words long, features binary")


def joints(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """``docs`` with the features ``across`` the ends of its lines; none if features are single words."""
    if width == 1:
        return docs.withColumn("across", F.lit(None).cast("binary"))

    @F.arrow_udf("binary")
    def across(texts: pa.Array) -> pa.Array:
        return packed([features_across(text or "", width, buckets) for text in texts.to_pylist()])

    return docs.withColumn("across", across("text"))


def bucket_counts(counted: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket, given rows of ``times, features``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found, sizes = unpacked(batch.column("features"))
            total += np.bincount(found, np.repeat(batch.column("times").to_numpy(), sizes), buckets).astype(np.int64)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = counted.select("times", "features").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    total[[row.bucket for row in rows]] = [row.n for row in rows]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much more frequent it is in the target, rounded down."""
    all_corpus, all_target, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_gain(rows: DataFrame, column: str, gain: np.ndarray) -> DataFrame:
    """``rows`` with the number of features in ``column`` and the sum of their gains instead of it."""
    kept = [name for name in rows.columns if name != column]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = unpacked(batch.column(column))
            sums, ends = np.concatenate([[0], np.cumsum(gain[found])]), np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])], [*kept, "n", "gain"])

    return rows.mapInArrow(add, ", ".join(f"{name} long" for name in kept) + ", n long, gain long")


def draw_ranks(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of the highest scores of eligible rows, ``percent`` of these; others get null.

    Scores are whole numbers from a limited range, so the ranks before each score
    follow from a short table of counts, and only rows of equal score are sorted together.
    """
    wanted = scored.where("eligible").count() * percent // 100
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    before = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before")).where(F.col("before") < wanted)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "row"))
    ranked = scored.where("eligible").join(F.broadcast(before), "score").select("row", (F.col("before") + place).alias("rank")).where(F.col("rank") <= wanted)
    return scored.join(ranked, "row", "left")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 20, width: int = 1, seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """One row for each of ``docs``: ``doc_id, n_features, weight, score, rank``.

    Of the documents with at least ``shortest`` words, ``percent`` in a hundred are
    drawn, those with the highest scores, and numbered by ``rank``; it is null for
    others. Of equal scores the smaller ``doc_id`` comes first. ``weight`` is the mean
    gain of a document's features, runs of up to ``width`` words; 0 without words,
    as for null texts. The noise in ``score`` depends on ``seed`` and ``doc_id``
    alone, so runs agree; rows without an id share theirs. Repeated rows count each.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("features need 1 to 65536 buckets")
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "importance-resampling")
    keys = F.transform(F.split("text", "\n"), lambda line: F.struct(*line_keys(line)))
    joints(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), width, buckets).select("row", "doc_id", keys.alias("keys"), "across").write.parquet(f"{path}/documents")
    distinct_lines(docs, width, buckets).write.parquet(f"{path}/lines")
    made, lines = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/lines")

    across = lambda rows: rows.where("across is not null").select(F.lit(1).cast("long").alias("times"), F.col("across").alias("features"))
    corpus = bucket_counts(lines.select("times", "features").union(across(made)), buckets)
    sought = distinct_lines(target, width, buckets).select("times", "features").union(across(joints(target, width, buckets)))
    gain = gains(corpus, bucket_counts(sought, buckets))

    with_gain(lines.where("words > 0").select("key1", "key2", "times", "words", "features"), "features", gain).write.parquet(f"{path}/gains")
    rated = spark.read.parquet(f"{path}/gains")
    total = rated.agg(F.sum("times")).first()[0] or 0
    common, names = F.col("times") * COMMON >= total, ["key1", "key2"]
    pieces = made.select("row", F.inline("keys").alias(*names))
    frequent = F.broadcast(rated.where(common))
    found = pieces.join(frequent, names).unionByName(pieces.join(F.broadcast(rated.where(common).select(*names)), names, "left_anti").join(rated.where(~common), names))
    parts = found.select("row", "words", "n", "gain")
    if width > 1:
        parts = parts.unionByName(with_gain(made.select("row", F.lit(0).cast("long").alias("words"), "across"), "across", gain))
    sums = parts.groupBy("row").agg(*(F.sum(name).alias(name) for name in ("words", "n", "gain")))

    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    weight = F.when(F.col("n") > 0, ((F.col("gain") - F.pmod("gain", "n")) / F.col("n")).cast("long")).otherwise(0)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share))).cast("long")
    scored = made.select("row", "doc_id").join(sums, "row", "left").withColumns({name: number(name) for name in ("words", "n", "gain")})
    scored.select("row", "doc_id", F.col("n").alias("n_features"), weight.alias("weight"), (weight + noise).alias("score"), (F.col("words") >= shortest).alias("eligible")).write.parquet(f"{path}/scores")
    return draw_ranks(spark.read.parquet(f"{path}/scores"), percent).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
