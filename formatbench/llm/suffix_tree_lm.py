"""Scoring texts with a probabilistic suffix tree learned from the corpus.

The tree's contexts are the sequences of up to three words that occur often enough
for an estimate. One is kept if its next-word distribution diverges from that of
its suffix. A kept context holds the probabilities of the words seen after it and
leaves what remains to the suffix; at the root is the smoothed distribution of
single words. A word is predicted from the longest kept context before it.

What the tree holds depends on fixed counts, so it grows with the corpus. It is a
stored table that texts are joined to, never collected. Each context changes the
logarithm of a word's probability by a fixed amount compared with its suffix, so a
text's score is the sum of these amounts and of its words' own logarithms. Words
and contexts are known by 64-bit hashes. Equal sequences of a piece of the corpus
are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formatbench.llm.hashing import BYTE_VALUES, mix, mix_pairs, powers
from formatbench.llm.text import SPACES, UPPER, broadcast_if_small
from formatbench.workspace import new_run_dir

#: The hash of a text's end, which no word has.
END = 0
DEPTH = 3
#: Least occurrences of a context.
CONTEXT_COUNT = 20
#: Least occurrences of a next word that a context holds.
NEXT_COUNT = 2
#: Least divergence, in nats, of a kept context from its suffix.
DIVERGENCE = 0.02
SMOOTHING = 0.5
#: Tables of up to so many short rows are sent to all executors; larger ones are joined by shuffling.
BROADCAST_ROWS = 500_000


#: Bits of the sketch that tells most words without a known context before them: 16 MB.
SKETCH_BITS = 1 << 27
#: Texts are hashed in pieces of about so many bytes.
PIECE = 1 << 22
_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES])
_VALUES = np.where(_SPACE, np.uint64(0), BYTE_VALUES)
_VALUES[[ord(c) for c in UPPER]] = _VALUES[[ord(c) for c in UPPER.lower()]]


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts, an end after each text, and every word's place in its text.

    ``data`` has the bytes of all texts, ``bounds`` where each begins and the last ends.
    """
    first = ~_SPACE[data]
    first[1:] &= _SPACE[data[:-1]]
    begins = bounds[:-1][np.diff(bounds) > 0]
    first[begins] = ~_SPACE[data[begins]]
    starts = np.flatnonzero(first)
    sizes = np.diff(np.searchsorted(starts, bounds))
    text = np.repeat(np.arange(len(sizes)), sizes)
    hashes = np.full(len(starts) + len(sizes), END, np.uint64)
    if len(starts):
        place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
        terms = _VALUES[data[starts[0] :]] * powers(int(place.max()) + 1)[0][place]
        hashes[np.arange(len(starts)) + text] = mix(np.add.reduceat(terms, starts - starts[0]))
    return hashes, np.arange(len(hashes)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)


def hashed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``row``, hash and place of every word of batches of ``row, text``, piece by piece."""
    for batch in batches:
        texts = batch.column("text").fill_null("").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, rows = np.frombuffer(texts.buffers()[2] or b"", np.uint8), batch.column("row").to_numpy()
        start = 0
        while start < len(rows):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + PIECE, "right")) - 1)
            hashes, place = hash_words(data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start])
            yield np.repeat(rows[start:end], np.diff(np.flatnonzero(place == 0), append=len(place))), hashes, place
            start = end


def sketch(contexts: DataFrame) -> np.ndarray:
    """Bits of which those are set that the hashes in the column ``context`` point to; the size is always the same."""
    bit = contexts.select((F.col("context").bitwiseAND(SKETCH_BITS - 1) + 1).alias("bit"))
    blocks = bit.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros((SKETCH_BITS >> 15, 1 << 12), np.uint8)
    for block, held in blocks.toLocalIterator():
        bits[block - 1] = np.frombuffer(held, np.uint8)
    return bits.ravel()


def within(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are in the sketch ``known``."""
    bit = hashes & np.uint64(SKETCH_BITS - 1)
    return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def before(hashes: np.ndarray, place: np.ndarray, depth: int, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Which words have ``depth`` words before them in their text, and the hashes of these contexts.

    Contexts outside the sketch ``known`` are left out.
    """
    at = np.flatnonzero(place >= depth)
    context = hashes[at - depth] if depth else np.zeros(len(at), np.uint64)
    for back in range(depth - 1, 0, -1):
        context = mix_pairs(context, hashes[at - back])
    if known is None:
        return at, context
    held = within(known, context)
    return at[held], context[held]


def store(table: DataFrame, path: str) -> DataFrame:
    """``table`` as stored at ``path``. The files shuffled for it are removed at once, not when the driver next collects garbage."""
    conf, setting = table.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was = conf.get(setting)
    conf.set(setting, "true")
    try:
        table.write.parquet(path)
    finally:
        conf.set(setting, was)
    return table.sparkSession.read.parquet(path)


def followed(texts: DataFrame, depths: range, known: np.ndarray | None = None, held: np.ndarray | None = None) -> DataFrame:
    """``row, context, word`` for every word of ``texts`` and the ``known`` contexts of ``depths`` words before it, as hashes.

    Words that, paired with their context, are outside the sketch ``held`` are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, place in hashed_pieces(batches):
            for depth in depths:
                at, context = before(hashes, place, depth, known)
                if held is not None:
                    kept = within(held, mix_pairs(context, hashes[at]))
                    at, context = at[kept], context[kept]
                yield pa.RecordBatch.from_arrays([pa.array(rows[at]), pa.array(context.view(np.int64)), pa.array(hashes[at].view(np.int64))], ["row", "context", "word"])

    return texts.select("row", "text").mapInArrow(find, "row long, context long, word long")


def count_followed(texts: DataFrame, depth: int, known: np.ndarray | None = None) -> DataFrame:
    """``context, word, n``: how often a word follows a ``known`` context of ``depth`` words, in one or more rows to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, place in hashed_pieces(batches):
            at, context = before(hashes, place, depth, known)
            _, first, n = np.unique(mix_pairs(context, hashes[at]), return_index=True, return_counts=True)
            order = np.argsort(context[first])  # neighbours with equal contexts take less space
            first, n = first[order], n[order]
            yield pa.RecordBatch.from_arrays([pa.array(context[first].view(np.int64)), pa.array(hashes[at][first].view(np.int64)), pa.array(n)], ["context", "word", "n"])

    return texts.select("row", "text").mapInArrow(count, "context long, word long, n long")


def grow(texts: DataFrame, contexts: DataFrame, shorter: DataFrame, depth: int, path: str) -> DataFrame:
    """The tree's contexts of ``depth`` words with the words that follow them, stored at ``path``.

    ``contexts`` has ``context, suffix, total``; ``shorter`` has the probabilities
    ``suffix, word, q`` of words after each suffix. Whatever follows a context
    often enough also follows its suffix so often. The result has ``context,
    suffix, word, n, p, q, kept, rest``, where ``rest`` is the factor on the
    suffix's probabilities of words that a context doesn't hold.
    """
    counted = count_followed(texts, depth, sketch(contexts)).groupBy("context", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= NEXT_COUNT)
    rated = counted.join(broadcast_if_small(contexts, BROADCAST_ROWS), "context").join(shorter, ["suffix", "word"] if "suffix" in shorter.columns else ["word"]).withColumn("p", (F.col("n") - SMOOTHING) / F.col("total"))
    rated = store(rated, f"{path}/rated")
    p, q = F.col("sum_p"), F.least(F.col("sum_q"), F.lit(1 - 1e-9))
    sums = rated.groupBy("context").agg(F.sum("p").alias("sum_p"), F.sum("q").alias("sum_q"), F.sum(F.col("p") * F.log(F.col("p") / F.col("q"))).alias("held"))
    diverge = F.col("held") + (1 - p) * F.log((1 - p) / (1 - q))
    tested = sums.select("context", (diverge >= DIVERGENCE).alias("kept"), ((1 - p) / (1 - q)).alias("rest"))
    return store(rated.join(broadcast_if_small(tested, BROADCAST_ROWS), "context"), f"{path}/tree")


def learn_tree(texts: DataFrame, counts: DataFrame, mass: float, path: str) -> DataFrame:
    """The suffix tree of ``texts`` (``row, text``) in rows as of ``grow``, given how often every word occurs in them."""
    shorter = counts.select("word", ((F.col("n") + SMOOTHING) / mass).alias("q"))
    contexts = counts.where((F.col("word") != END) & (F.col("n") >= CONTEXT_COUNT)).select(F.col("word").alias("context"), F.lit(None).cast("long").alias("suffix"), F.col("n").alias("total"))
    levels = []
    for depth in range(1, DEPTH + 1):
        level = grow(texts, contexts, shorter, depth, f"{path}/{depth}")
        levels.append(level)
        shorter = level.select(F.col("context").alias("suffix"), "word", F.when(F.col("kept"), F.col("p")).otherwise(F.col("q")).alias("q"))
        suffix = F.col("word") if depth == 1 else F.xxhash64("suffix", "word")
        often = level.where((F.col("n") >= CONTEXT_COUNT) & (F.col("word") != END))
        contexts = often.select(F.xxhash64("context", "word").alias("context"), suffix.alias("suffix"), F.col("n").alias("total"))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def frequent(table: DataFrame, rows: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``table`` with the largest ``n``, at most ``rows`` and to be broadcast, and all others if there are any."""
    sizes = table.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    least, taken = 64, 0
    for power, count in sorted(sizes, reverse=True):
        if taken + count > rows:
            break
        least, taken = power, taken + count
    power, others = F.floor(F.log2("n")), sum(count for _, count in sizes) - taken
    rest = table.where(power < least).drop("n").hint("broadcast" if others <= rows else "shuffle_hash")
    return F.broadcast(table.where(power >= least).drop("n")), rest if others else None


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """One row for each of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows for which ``learn`` holds. Tokens are words,
    A to Z folded to lower case, and one end for each text; null texts have only
    the end. ``n_known`` counts tokens that occur in the training rows. Both
    scores are log10 probabilities of the text: the base from single words, the
    other from the tree. Repeated rows are scored, and learned from, each.
    """
    path = new_run_dir(docs.sparkSession, "suffix-tree")
    texts = store(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), learn.alias("learn"), "text"), f"{path}/texts")
    counts = store(count_followed(texts.where("learn"), 0).groupBy("word").agg(F.sum("n").alias("n")), f"{path}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    mass = total + SMOOTHING * (distinct + 1)
    tree = learn_tree(texts.where("learn"), counts, mass, path).where("kept")

    # A word takes the factor of each kept context before it, then the difference where the context holds the word.
    # Frequent differences are sent to all texts; only words that may have another one are shuffled, to find it.
    contexts = tree.groupBy("context").agg(F.log10(F.first("rest")).alias("gained"), F.sum("n").alias("n"))
    held = tree.select(F.xxhash64("context", "word").alias("pair"), (F.log10(F.col("p") / F.col("q")) - F.log10("rest")).alias("gained"), "n")
    known = sketch(contexts)
    steps = followed(texts, range(1, DEPTH + 1), known).select("row", "context", F.xxhash64("context", "word").alias("pair"))
    (left, other_left), (often, others) = frequent(contexts, BROADCAST_ROWS), frequent(held, BROADCAST_ROWS)
    both = steps.join(left.withColumnRenamed("gained", "left"), "context", "left").join(often, "pair", "left")
    near = both.select("row", (F.coalesce("left", F.lit(0.0)) + F.coalesce("gained", F.lit(0.0))).alias("gained"))
    changes = [near]
    if other_left is not None:
        changes.append(steps.join(left, "context", "left_anti").select("row", "context").join(other_left, "context"))
    if others is not None:
        wanted = followed(texts, range(1, DEPTH + 1), known, sketch(others.select(F.col("pair").alias("context"))))
        changes.append(wanted.select("row", F.xxhash64("context", "word").alias("pair")).join(others, "pair"))
    total_of = lambda found: found.groupBy("row").agg(F.sum("gained").alias("gained"))
    gained = total_of(reduce(DataFrame.unionByName, [store(total_of(found), f"{path}/gained/{k}") for k, found in enumerate(changes)]))
    tokens = followed(texts, range(1)).select("row", "word")
    common, others = frequent(counts.withColumn("times", F.col("n")), BROADCAST_ROWS)
    rare = tokens.join(common, "word", "left_anti")
    rare = rare.withColumn("times", F.lit(None).cast("long")) if others is None else rare.join(others, "word", "left")
    base = tokens.join(common, "word").select("row", "times").unionByName(rare.select("row", "times")).groupBy("row").agg(
        F.count("*").alias("n_tokens"),
        F.count("times").alias("n_known"),
        F.sum(F.log10(F.coalesce("times", F.lit(0)) + SMOOTHING) - F.log10(F.lit(float(mass)))).alias("base_score"),
    )
    return texts.select("row", "doc_id").join(base, "row").join(gained, "row", "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", (F.col("base_score") + F.coalesce("gained", F.lit(0.0))).alias("score")
    )
