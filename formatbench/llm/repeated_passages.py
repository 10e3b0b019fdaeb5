"""Removing passages that already stand in an earlier document, or earlier in the same one.

A byte goes if it lies in a 100-byte string that also starts earlier. Of every
such string at least one 32-byte piece, the one with the least hash, is an
anchor, and equal strings have equal anchors. So only the suffixes that start at
anchors found more than once have to be sorted, with the bytes before them.

Anchors are dealt out by their hash. Before that, each batch of documents sends on
only one of its anchors with equal hashes or equal bytes around them, since the
others are known to be repeated. So a passage that very many documents share
costs each batch a few rows. Within a task their suffixes are sorted in
two phases: by a few leading bytes with multikey quicksort, and then, where long common
beginnings remain, by blind tries, which look only at the bytes where suffixes
part. Sorted suffixes with their common lengths tell which strings are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formatbench.llm.hashing import BASE, BYTE_VALUES, mix, powers
from formatbench.llm.text import broadcast_if_small
from formatbench.workspace import new_run_dir

LENGTH = 100
ANCHOR = 32
#: Bytes of a string that may come before its anchor.
LEFT = LENGTH - ANCHOR
#: Leading bytes by which all suffixes are sorted before tries take over.
SHALLOW = 40
#: Anchors sorted at a time, but for what the last group adds.
CHUNK = 50_000
BROADCAST_ROWS = 500_000


def sliding(op: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = op(values[:-done], values[done:])
        done *= 2
    return op(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's anchors; none for a text of fewer than 100 bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up, dtype=np.uint64)])
    pieces = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    least = sliding(np.minimum, pieces, LEFT + 1)
    edge = np.zeros(LEFT, np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), LEFT + 1) == pieces)
    return at, pieces[at]


def blind_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """``(order, common)``: distinct strings of one length, sorted, and how much each shares with the one before.

    An inner node is ``[depth, children by byte]`` and looks at that byte alone;
    a leaf is the number of a string.
    """
    size = len(strings[0])
    numbers = [int.from_bytes(s, "big") for s in strings]
    root: list | int = 0
    for new in range(1, len(strings)):
        own, node = strings[new], root
        while not isinstance(node, int):
            node = node[1].get(own[node[0]]) if own[node[0]] in node[1] else next(iter(node[1].values()))
        shared = size - ((numbers[node] ^ numbers[new]).bit_length() + 7) // 8
        above, node_ = None, root
        while not isinstance(node_, int) and node_[0] < shared:
            above, node_ = node_, node_[1][own[node_[0]]]
        if not isinstance(node_, int) and node_[0] == shared:
            node_[1][own[shared]] = new
            continue
        split = [shared, {strings[node][shared]: node_, own[shared]: new}]
        if above is None:
            root = split
        else:
            above[1][own[above[0]]] = split
    order, common, waiting = [], [], [(root, 0)]
    while waiting:
        node, shared = waiting.pop()
        if isinstance(node, int):
            order.append(node)
            common.append(shared)
        else:
            keys = sorted(node[1], reverse=True)
            waiting.extend((node[1][key], shared if key == keys[-1] else node[0]) for key in keys)
    return order, common


def multikey_quicksort(characters: np.ndarray) -> np.ndarray:
    """The order of the rows of ``characters``.

    A group of rows is parted in three by one character, compared with a pivot's:
    less, equal and greater. Rows equal to the pivot go on with the next character.
    All groups are parted at once.
    """
    order = np.arange(len(characters))
    starts, sizes, depths = np.array([0]), np.array([len(order)]), np.array([0])
    while True:
        left = (sizes > 1) & (depths < characters.shape[1])
        starts, sizes, depths = starts[left], sizes[left], depths[left]
        if not len(starts):
            return order
        first = np.cumsum(sizes) - sizes
        rows = order[np.arange(sizes.sum()) + np.repeat(starts - first, sizes)]
        own = characters[rows, np.repeat(depths, sizes)]
        pivot = np.repeat(np.sort(own[first + np.array([[0], [1], [2]]) * (sizes - 1) // 2], axis=0)[1], sizes)
        parts = [own < pivot, own == pivot, own > pivot]
        counts = np.stack([np.add.reduceat(part, first, dtype=np.int64) for part in parts], axis=1)
        begins = starts[:, None] + np.cumsum(counts, axis=1) - counts
        for part, count, begin in zip(parts, counts.T, begins.T):
            order[np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)] = rows[part]
        starts, sizes, depths = begins.ravel(), counts.ravel(), (depths[:, None] + [0, 1, 0]).ravel()


def sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, common)`` of the rows of a byte matrix: sorted, with the length shared with the row before."""
    order = multikey_quicksort(np.ascontiguousarray(suffixes[:, :SHALLOW]).view(">u8").astype(np.uint64))
    ranked = suffixes[order, :SHALLOW]
    differ = ranked[1:] != ranked[:-1]
    common = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), SHALLOW)])
    starts = np.flatnonzero(common < SHALLOW)
    for start, end in zip(starts, np.append(starts[1:], len(order))):
        if end - start == 1:
            continue
        rows = order[start:end]
        equal: dict[bytes, list[int]] = {}
        for row in rows.tolist():
            equal.setdefault(suffixes[row, SHALLOW:].tobytes(), []).append(row)
        strings = list(equal)
        placed, shared = blind_order(strings) if len(strings) > 1 else ([0], [0])
        at = start
        for k, length in zip(placed, shared):
            same = equal[strings[k]]
            order[at : at + len(same)] = same
            common[at + 1 : at + len(same)] = suffixes.shape[1]
            if at > start:
                common[at] = SHALLOW + length
            at += len(same)
    return order, common


def repeats(contexts: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, before, after)``: anchors in strings found earlier, and how far these reach before and after the anchor.

    The rows of ``contexts``, 68 bytes before each anchor and 100 from it on,
    are in document order; ``left`` and ``right`` say how many of them are text.
    """
    order, common = sort_suffixes(contexts[:, LEFT:])
    n = len(order)
    before, after = np.full(n, -1), np.zeros(n, np.int64)
    beginning = np.zeros(n, np.uint64)
    block = np.empty(n, np.uint64)
    for shift in range(LEFT + 1):
        if shift:
            beginning = mix(beginning * np.uint64(BASE) + BYTE_VALUES[contexts[:, LEFT - shift]])
        block[order] = np.cumsum(common < LENGTH - shift).astype(np.uint64)
        whole = np.flatnonzero((left >= shift) & (right >= LENGTH - shift))
        _, first = np.unique(mix(beginning[whole] + block[whole] * np.uint64(BASE)), return_index=True)
        again = np.ones(len(whole), bool)
        again[first] = False
        rows = whole[again]
        after[rows] = np.where(before[rows] < 0, LENGTH - shift, after[rows])
        before[rows] = shift
    rows = np.flatnonzero(before >= 0)
    return rows, before[rows], after[rows]


def repeated_spans(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, start, end`` of repeated strings around each anchor of ``docs``, whose texts are distinct."""
    spark = docs.sparkSession

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(np.frombuffer(text.as_py().encode(), np.uint8)) for text in batch.column(1)]
            if not found:
                continue
            doc_id = np.repeat(batch.column(0).to_numpy(), [len(at) for at, _ in found])
            at, piece = (np.concatenate(column) for column in zip(*found))
            _, first, group, count = np.unique(piece, return_index=True, return_inverse=True, return_counts=True)
            known = count[group] > 1
            other = first[group] != np.arange(len(piece))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (doc_id, at.astype(np.int32), piece.view(np.int64), known, other))), ["doc_id", "at", "piece", "known", "other"])

    found = docs.mapInArrow(locate, "doc_id long, at int, piece long, known boolean, other boolean")
    # Anchors that repeat another of their batch don't have to meet those of other batches.
    same = Window.partitionBy("other", F.when(F.col("other"), F.xxhash64("doc_id", "at")).otherwise(F.col("piece"))).orderBy("doc_id")
    again = found.withColumn("again", F.col("known") | F.lag("at").over(same).isNotNull() | F.lead("at").over(same).isNotNull()).where("again")
    again.groupBy("doc_id").agg(F.collect_list(F.struct("at", "piece")).alias("anchors")).write.parquet(f"{path}/anchors")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def first_of_equals(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            piece, doc_id, at, right, contexts = map(np.concatenate, zip(*parts))
            order = np.lexsort((at, doc_id))
            piece, doc_id, at, right, contexts = (column[order] for column in (piece, doc_id, at, right, contexts))
            whole = np.column_stack([contexts, np.minimum(at, LEFT).astype(np.uint8), right.astype(np.uint8)])
            _, first = np.unique(whole.view(f"V{whole.shape[1]}").ravel(), return_index=True)
            repeated = np.ones(len(at), bool)
            repeated[first] = False
            # Rows that need no comparison are dealt out by document.
            piece = np.where(repeated, mix(doc_id.view(np.uint64)).view(np.int64), piece)
            offsets = np.concatenate([[0], np.cumsum(np.where(repeated, 0, LEFT + LENGTH))]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(contexts[~repeated]))])
            return pa.RecordBatch.from_arrays([*map(pa.array, (piece, doc_id, at, right)), packed], ["piece", "doc_id", "at", "right", "context"])

        parts, held = [], 0
        for batch in batches:
            for doc_id, text, found_ in zip(*batch.columns):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                at, piece = (found_.values.field(k).to_numpy() for k in range(2))
                padded = np.concatenate([np.zeros(LEFT, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                contexts = np.lib.stride_tricks.sliding_window_view(padded, LEFT + LENGTH)[at]
                parts.append((piece, np.full(len(at), doc_id.as_py(), np.int64), at, np.minimum(len(data) - at, LENGTH).astype(np.int32), contexts))
                held += len(at)
                if held >= CHUNK:
                    yield first_of_equals(parts)
                    parts, held = [], 0
        if parts:
            yield first_of_equals(parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(part: pa.Table) -> pa.RecordBatch:
            part = part.combine_chunks()
            contexts = np.frombuffer(b"".join(part.column("context").to_pylist()), np.uint8).reshape(-1, LEFT + LENGTH)
            doc_id, at, right = (part.column(name).to_numpy() for name in ("doc_id", "at", "right"))
            rows, before, after = repeats(contexts, np.minimum(at, LEFT), right)
            return pa.RecordBatch.from_arrays([pa.array(doc_id[rows]), pa.array(at[rows] - before), pa.array(at[rows] + after)], ["doc_id", "start", "end"])

        def whole_spans(part: pa.RecordBatch) -> pa.RecordBatch:
            """The text around anchors whose surroundings all stand earlier."""
            doc_id, at, right = (part.column(name).to_numpy() for name in ("doc_id", "at", "right"))
            before, least = np.minimum(at, LEFT), LENGTH - right
            long = before >= least
            return pa.RecordBatch.from_arrays([pa.array(column[long]) for column in (doc_id, (at - before).astype(np.int64), (at + LENGTH - least).astype(np.int64))], ["doc_id", "start", "end"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            repeated = pc.equal(pc.binary_length(batch.column("context")), 0)
            yield whole_spans(batch.filter(repeated))
            batch = batch.filter(pc.invert(repeated))
            if not len(batch):
                continue
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                table = pa.Table.from_batches(held)
                piece = table.column("piece").to_numpy()
                cut = int(np.searchsorted(piece, piece[-1]))  # the last group may go on
                if cut:
                    yield spans(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))

    placed = docs.join(spark.read.parquet(f"{path}/anchors"), "doc_id").select("doc_id", "text", "anchors")
    contexts = placed.mapInArrow(surround, "piece long, doc_id long, at int, right int, context binary")
    dealt = contexts.repartition("piece").sortWithinPartitions("piece", "doc_id", "at")
    return dealt.mapInArrow(compare, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) for every row.

    Texts are UTF-8 bytes and a null text has none. What counts as earlier is a
    smaller ``doc_id``, or the same one and an earlier place; all is judged on the
    texts as given. Of equal texts only the first is searched, since the others
    go whole if they have 100 bytes. ``doc_id`` names a document, so repeated rows
    come out alike. Rows without one lose nothing and count for nothing.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long = docs.where((F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull())
    long.select("doc_id", F.octet_length("text").cast("long").alias("end"), F.sha2("text", 256).alias("content")).write.parquet(f"{path}/contents")
    contents = spark.read.parquet(f"{path}/contents")
    firsts = contents.groupBy("content").agg(F.min("doc_id").alias("first"))
    contents.join(firsts, "content").where("doc_id <> first").select("doc_id", F.lit(0).cast("long").alias("start"), "end").distinct().write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    distinct = long.join(broadcast_if_small(copies.select("doc_id"), BROADCAST_ROWS), "doc_id", "left_anti")
    repeated_spans(distinct, path).write.parquet(f"{path}/spans")
    spans = spark.read.parquet(f"{path}/spans").unionByName(copies).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, kept, done, runs, removed = text.as_py().encode(), [], 0, 0, 0
                for span in found.as_py() or []:
                    if span["start"] > done or not runs:
                        kept.append(data[done : span["start"]])
                        runs, done = runs + 1, span["start"]
                    removed += max(0, span["end"] - done)
                    done = max(done, span["end"])
                rows.append((len(data), removed, runs, b"".join([*kept, data[done:]])))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
