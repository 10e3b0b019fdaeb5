"""Planning which small files of a dataset to merge.

Files of one dataset and format are packed into groups up to a target size so
that no two groups would fit together. Packing takes files in ascending order of
size and keeps one group open. When the next file doesn't fit, the larger of the
two is closed and the smaller stays open, so every closed group is over half full.

A folder may hold any number of files, so it is packed in parts of bounded
size. Each part leaves one open group at most, and these are packed again like
files. What is left open in the end joins the smallest closed group if it fits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formatbench.operators.storage import data_files

TARGET = 134_217_728
#: Files that one task packs at once.
PART = 100_000
KEYS = ["dataset", "format"]


def pack(sizes: list[int], target: int) -> tuple[list[int], int]:
    """The group of each of the ascending ``sizes``, and the group that is left open, not over half full; -1 if none."""
    groups, made, current, held = [], 0, -1, 0
    for size in sizes:
        if current >= 0 and held + size <= target:
            held += size
            groups.append(current)
            continue
        groups.append(made)
        if current < 0 or held > size:
            current, held = made, size
        made += 1
    return groups, current if 2 * held <= target else -1


def pack_parts(items: DataFrame, target: int) -> DataFrame:
    """``items`` (``item, length`` and a ``part`` of each dataset and format) with their ``group``, and whether it is ``open``."""

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "item"])
        groups, left = pack(rows["length"].tolist(), target)
        names = rows["item"].groupby(groups).transform("first")
        return rows.assign(group=names, open=[group == left for group in groups])

    return items.groupBy(*KEYS, "part").applyInPandas(one, "dataset string, format string, part int, item string, length long, group string, open boolean")


def plan_compaction(listing: DataFrame, path: str, target: int = TARGET) -> DataFrame:
    """Every data file of a listing with the ``group_no`` of the files it should be merged with, and their ``group_bytes``.

    Groups are numbered from 1 within a dataset and format. Only a file that alone
    exceeds ``target`` makes a larger group. The plan depends on paths and lengths
    alone, not on the order of the listing; repeated paths count once. ``path`` takes
    the packed parts, so that they are packed once.
    """
    files = data_files(listing).where("is_data").select(*KEYS, "path", "length")
    parts = files.groupBy(*KEYS).agg(F.ceil(F.count("*") / PART).alias("parts"))
    items = files.join(parts, KEYS).select(*KEYS, F.pmod(F.xxhash64("path"), "parts").cast("int").alias("part"), F.col("path").alias("item"), "length")
    pack_parts(items, target).write.mode("overwrite").parquet(path)
    packed = listing.sparkSession.read.parquet(path)

    # Open groups of several parts are packed together, one task for each dataset and format.
    sums = packed.groupBy(*KEYS, "group").agg(F.sum("length").alias("length"), F.first("open").alias("open"))
    again = pack_parts(sums.where("open").select(*KEYS, F.lit(0).alias("part"), F.col("group").alias("item"), "length"), target)
    merged = sums.join(again.select(*KEYS, F.col("item").alias("group"), F.col("group").alias("merged"), F.col("open").alias("left")), [*KEYS, "group"], "left")
    merged = merged.groupBy(*KEYS, F.coalesce("merged", "group").alias("merged")).agg(F.sum("length").alias("bytes"), F.coalesce(F.first("left"), F.lit(False)).alias("left"), F.collect_list("group").alias("groups"))

    left = merged.where("left").select(*KEYS, F.col("merged").alias("spare"), F.col("bytes").alias("spare_bytes"))
    smallest = merged.where("not left").groupBy(*KEYS).agg(F.min(F.struct("bytes", "merged")).alias("smallest"))
    joined = left.join(smallest, KEYS).where(F.col("smallest.bytes") + F.col("spare_bytes") <= target).select(*KEYS, F.col("spare").alias("merged"), F.col("smallest.merged").alias("host"))
    final = merged.join(joined, [*KEYS, "merged"], "left").select(*KEYS, F.coalesce("host", "merged").alias("final"), F.explode("groups").alias("group"))

    bytes_of = sums.join(final, [*KEYS, "group"]).groupBy(*KEYS, "final").agg(F.sum("length").cast("long").alias("group_bytes"))
    numbered = bytes_of.withColumn("group_no", F.row_number().over(Window.partitionBy(*KEYS).orderBy("final")).cast("long"))
    grouped = packed.select(*KEYS, "item", "length", "group").join(final, [*KEYS, "group"]).join(numbered, [*KEYS, "final"])
    return grouped.select(F.col("item").alias("path"), *KEYS, "length", "group_no", "group_bytes")
