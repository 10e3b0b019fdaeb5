"""Words of the corpus that are one edit apart, and the form that each probably stands for.

Two words of a sorted list that share their first letters also share the first
rows of the edit-distance matrix with any third word. So the list is scanned in
order, each word continues with the rows of the prefix that it shares with the one
before, and once a prefix is more than one edit away, all words that begin with it
are skipped. Only the three cells next to the diagonal matter for one edit.

A word need not be compared with the whole vocabulary: wherever the edit is, the
letters before it and those after it are equal. Words are therefore dealt into
groups by where the edit may be: in the first half, so that the second half is
common, or in the second half. Groups that are still large are halved again. Each
pair has one place of its first difference and so appears in one group only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formatbench.llm.text import broadcast_if_small
from formatbench.workspace import new_run_dir

#: Runs of these letters are words; all of them are one byte in Latin-1, and so is what replaces any other character.
RUN = re.compile(rb"[a-z\xc0-\xff]+")
#: In one of so many occurrences a letter is missing.
SLIPS = 97
SHORTEST = 5
RAREST = 3
#: A form is at least so many times as frequent as its variant.
DOMINANCE = 2
#: Words that a task counts before it passes the counts on.
COUNTED = 200_000
#: Groups of more words are halved again while the place of the edit isn't fixed.
GROUP = 50_000
#: Letters in the words that are scanned at once, but for a larger group.
SCANNED = 1 << 21
BROADCAST_ROWS = 500_000


def count_runs(docs: DataFrame, slips: int | None, shortest: int) -> DataFrame:
    """``word, n`` for every run of at least ``shortest`` letters, counted in parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = Counter(RUN.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in found.items():
                    if slips and not crc32(word if word.isascii() else word.decode("latin-1").encode(), start) % slips:
                        at = crc32(word if word.isascii() else word.decode("latin-1").encode(), start) % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= shortest:
                        counts[word] += n
                if len(counts) >= COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long")


def near_pairs(letters: np.ndarray, sizes: np.ndarray, group: np.ndarray, low: np.ndarray, high: np.ndarray, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``a < b`` of rows in one group that are one edit apart and first differ from ``low`` to before ``high``.

    ``letters`` has one word a row, filled up with zeros, and is sorted within each
    group; the longer word of a pair has ``largest`` letters. All words scan the
    list at the same time, each at its own place.
    """
    n, width = letters.shape
    same = np.concatenate([letters[1:] == letters[:-1], np.zeros((n - 1, 1), bool)], axis=1)
    shared = np.concatenate([[-1], np.where(group[1:] == group[:-1], np.argmin(same, axis=1), -1), [-1]])
    # after[d, k]: the first row behind k that doesn't begin with the same d letters.
    ends = np.where(shared[None, :] < np.arange(width + 2)[:, None], np.arange(n + 1), n).astype(np.int32)
    after = np.minimum.accumulate(ends[:, ::-1], axis=1)[:, ::-1][:, 1:]
    # rows[k, d]: edits between d letters of the scanned word and d - 1, d and d + 1 letters of word k; 2 stands for more.
    rows = np.tile(np.array([1, 0, 1], np.uint8), (n, width + 1, 1))
    rows[:, 0, 0] = 2
    query = np.concatenate([np.zeros((n, 1), np.uint8), letters, np.zeros((n, 2), np.uint8)], axis=1)
    found = []

    i = np.arange(n)
    j = after[high, i]
    depth = common = shared[j]
    live = common >= 0
    i, j, depth, common = i[live], j[live], depth[live], common[live]
    while len(i):
        at_end = depth == sizes[j]
        cell = sizes[i] - depth + 1
        near = at_end & (cell >= 0) & (cell <= 2) & (common >= low[i]) & (np.maximum(sizes[i], sizes[j]) == largest[i])
        near[near] = rows[i[near], depth[near], cell[near]] == 1
        found.append((i[near], j[near]))

        letter = letters[j, np.minimum(depth, width - 1)]
        a, b, c = rows[i, depth].T
        x = np.minimum(b + 1, a + (query[i, depth] != letter))
        y = np.minimum(np.minimum(c, x) + 1, b + (query[i, depth + 1] != letter))
        z = np.minimum(y + 1, c + (query[i, depth + 2] != letter))
        cells = np.minimum(np.stack([x, y, z], axis=1), 2)
        on = ~at_end & (cells.min(axis=1) <= 1)
        depth = depth + on
        rows[i[on], depth[on]] = cells[on]

        off = ~on  # the word ended or its prefix is too far: go to the next word or prefix
        j[off] = after[np.where(at_end, width + 1, depth + 1)[off], j[off]]
        common[off] = np.minimum(common[off], shared[j[off]])
        depth[off] = np.minimum(depth[off], shared[j[off]])
        live = common >= 0
        i, j, depth, common = i[live], j[live], depth[live], common[live]
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def scan(groups: pa.Table) -> pa.RecordBatch:
    """``word, near, best, best_n``: for words of whole groups, how many are near and the most frequent of them."""
    column = lambda name: groups.column(name).to_numpy()
    words = [word.encode("latin-1") for word in groups.column("word").to_pylist()]
    sizes = np.array([len(word) for word in words])
    group = np.cumsum(np.concatenate([[True], column("key")[1:] != column("key")[:-1]]))
    n, parts = column("n"), []
    bands = np.ceil(np.log2(column("size"))).astype(int)  # so that one long word doesn't widen all rows
    for band in np.unique(bands):
        k = np.flatnonzero(bands == band)
        width = int(sizes[k].max())
        letters = np.array([words[x] for x in k], f"S{width}").view(np.uint8).reshape(len(k), width)
        a, b = near_pairs(letters, sizes[k], group[k], column("low")[k], column("high")[k], column("size")[k])
        parts.append((k[np.concatenate([a, b])], k[np.concatenate([b, a])]))
    word, other = (np.concatenate(side) for side in zip(*parts))
    order = np.lexsort((other, -n[other], word))  # rows are sorted, so the smaller of two words has the smaller row
    word, other = word[order], other[order]
    word, first, near = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    spelled = groups.column("word")
    return pa.RecordBatch.from_arrays([spelled.take(word).combine_chunks(), pa.array(near), spelled.take(best).combine_chunks(), pa.array(n[best])], ["word", "near", "best", "best_n"])


def scan_groups(grouped: DataFrame) -> DataFrame:
    """``scan`` for all groups, a bounded number of letters at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.num_rows * batch.column("size")[-1].as_py()
            if size >= SCANNED:
                table = pa.Table.from_batches(held)
                last = table.column("key").to_numpy()
                whole = int(np.flatnonzero(last != last[-1])[-1] + 1) if last[0] != last[-1] else 0
                if whole:
                    yield scan(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
                    size = sum(part.num_rows * part.column("size")[-1].as_py() for part in held)
        if held:
            yield scan(pa.Table.from_batches(held))

    ordered = grouped.repartition("key").sortWithinPartitions("key", "word")
    return ordered.mapInArrow(run, "word string, near long, best string, best_n long")


def deal(words: DataFrame, path: str) -> list[DataFrame]:
    """``key, word, n, size, low, high``: groups of words that differ at most from letter ``low`` to before letter ``high``."""
    spark = words.sparkSession
    keyed = lambda rows: rows.withColumn(
        "key", F.xxhash64("size", "low", "high", F.substring("word", F.lit(1), F.col("low")), F.substring("word", F.length("word") - F.col("size") + F.col("high") + 1, F.col("size") - F.col("high")))
    )
    sized = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    middle = ((F.col("low") + F.col("high")) / 2).cast("int")
    halves = lambda rows: rows.withColumn("__half", F.explode(F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high"))))).withColumns({"low": F.col("__half.low"), "high": F.col("__half.high")}).drop("__half")
    rest, done, turn = sized.withColumns({"low": F.lit(0), "high": F.col("size")}), [], 0
    while True:
        keyed(halves(rest)).write.parquet(f"{path}/{turn}")
        made = spark.read.parquet(f"{path}/{turn}")
        large = made.groupBy("key").agg(F.count("*").alias("words"), F.max(F.col("high") - F.col("low")).alias("open")).where((F.col("words") > GROUP) & (F.col("open") > 1)).select("key")
        large = broadcast_if_small(large, BROADCAST_ROWS)
        done.append(made.join(large, "key", "left_anti"))
        rest, turn = made.join(large, "key", "left_semi").drop("key"), turn + 1
        if rest.isEmpty():
            return done


def follow(forms: DataFrame, path: str) -> DataFrame:
    """``word, root`` for all rows ``word, form``: where a word's form, the form's form and so on lead."""
    spark, turn = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{path}/0")
    while True:
        steps = spark.read.parquet(f"{path}/{turn}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        turn += 1
        moved.write.parquet(f"{path}/{turn}")
        if spark.read.parquet(f"{path}/{turn}").where("moved").isEmpty():
            return spark.read.parquet(f"{path}/{turn}").select("word", "root")


def group_variants(docs: DataFrame, slips: int | None = SLIPS, shortest: int = SHORTEST, rarest: int = RAREST, dominance: float = DOMINANCE) -> DataFrame:
    """One row for each word of at least ``shortest`` letters with at least ``rarest`` occurrences.

    ``word, form, root, n, n_near, form_n``: a word's occurrences, how many words
    are one inserted, deleted or replaced letter away, and of these the most frequent
    (the first in code-point order if several are), if it is ``dominance`` times as
    frequent; else ``form`` is null. ``root`` is where forms lead in the end.

    Words are runs of basic and Latin-1 letters, with only A to Z folded to lower case.
    In documents and words whose checksum ``slips`` divides, one letter is
    left out, which gives a known share of misspellings to find; null leaves texts as
    they are. Null texts have no words, a missing ``doc_id`` counts as an empty one,
    and repeated rows count each.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "spelling-variants")
    count_runs(docs, slips, shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    parts = [scan_groups(group) for group in deal(words, f"{path}/groups")]
    for turn, part in enumerate(parts):
        part.write.parquet(f"{path}/near/part={turn}")
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), F.col("best").alias("word")))
    near = spark.read.parquet(f"{path}/near").groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    clear = -F.col("best.rank") >= dominance * F.col("n")
    words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, F.col("best.word")).alias("form"), F.when(clear, -F.col("best.rank")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = follow(forms.where("form is not null").select("word", "form"), f"{path}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
