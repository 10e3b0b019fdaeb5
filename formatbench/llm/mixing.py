"""Mixing sources to target weights by a min-cost flow.

A document may belong to several sources. Documents with the same set of sources
form one pattern, and only the patterns' total sizes reach the driver. A flow then
sends words from patterns to the quotas of their sources. Using a pattern's words
again costs more each time, so fresh documents go first. What flows out of a
pattern says how often its documents are taken: all of them some whole number of
times, and some once more, picked by a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.llm.text import words
from formatbench.workspace import new_run_dir

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2
SEED = 17
#: Draws and places are numbers from 0 to this.
LAST = 2**62 - 1
#: Most words of a document.
LARGEST = 2**31 - 1
RANGES = "array<struct<start: long, end: long>>"


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget`` times all words. None gets more than ``most`` times its size; what
    is beyond that is shared again among the others.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    result, left, open_ = {}, budget * sum(sizes.values()), set(order)
    while open_:
        total = sum(weight[name] for name in open_)
        full = {name for name in open_ if left * weight[name] / total > most * sizes[name]}
        if not full:
            return result | {name: left * weight[name] / total for name in open_}
        result |= {name: float(most * sizes[name]) for name in full}
        left -= sum(result[name] for name in full)
        open_ -= full
    return result


def route(patterns: dict[tuple, int], quotas: dict[str | None, float], most: int = MOST_COPIES) -> dict[tuple, int]:
    """Words to take of each pattern, by successive cheapest paths from patterns to quotas.

    Each pattern offers its size ``most`` times over; the k-th time costs k - 1 a word.
    """
    edges: list[list] = []  # to, room, cost; the edge after an even one is its reverse
    leaving: dict[object, list[int]] = {}

    def connect(a: object, b: object, room: int, cost: int) -> int:
        leaving.setdefault(a, []).append(len(edges))
        leaving.setdefault(b, []).append(len(edges) + 1)
        edges.extend([[b, room, cost], [a, 0, -cost]])
        return len(edges) - 2

    offers = {pattern: [connect("start", ("pattern", pattern), size, k) for k in range(most)] for pattern, size in patterns.items()}
    for pattern in patterns:
        for source in dict.fromkeys(pattern):
            connect(("pattern", pattern), ("source", source), most * sum(patterns.values()), 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", round(quota), 0)
    while True:
        cost, via, queue = {"start": 0}, {}, ["start"]
        while queue:
            node = queue.pop(0)
            for e in leaving.get(node, []):
                to, room, price = edges[e]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, e
                    queue.append(to)
        if "end" not in cost:
            return {pattern: sum(edges[e + 1][1] for e in own) for pattern, own in offers.items()}
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        sent = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= sent
            edges[e ^ 1][1] += sent


def largest_first(size: Column, draw: Column) -> Column:
    """A number from 0 to ``LAST`` that puts the largest documents first, and those of one size in the order of their draws."""
    return F.shiftleft(F.lit(LARGEST) - size, 31) + F.shiftright(draw, 31)


def once_more(place: Column, draw: Column, cut: Column, more: Column) -> Column:
    """Whether a document is below the cut or in a range of ``more``."""
    return (draw < cut) | F.exists(more, lambda part: (place >= part["start"]) & (place < part["end"]))


def cut_off(rows: DataFrame, wanted: dict[tuple, int], bits: int) -> dict[tuple, tuple[int, int]]:
    """``(end, taken)`` for each pattern of ``rows`` (``pattern, size, place``).

    Documents at places before ``end`` have ``taken`` words, as many as fit in those
    wanted. Sums of buckets, the places that differ only in their last ``bits``,
    locate the end; only the bucket that holds it is sorted.
    """
    spark = rows.sparkSession
    limits = spark.createDataFrame([(list(p), n) for p, n in wanted.items()], "pattern array<string>, wanted long")
    bucketed = rows.select("pattern", "size", "place", F.shiftright("place", bits).alias("bucket"))
    sums = bucketed.groupBy("pattern", "bucket").agg(F.sum("size").alias("size"))
    running = sums.withColumn("end", F.sum("size").over(Window.partitionBy("pattern").orderBy("bucket"))).join(F.broadcast(limits), "pattern")
    over = F.when(F.col("end") > F.col("wanted"), F.struct("bucket", (F.col("end") - F.col("size")).alias("start")))
    found = running.groupBy("pattern").agg(F.min(over).alias("at"), F.max("end").alias("total")).collect()
    ends = {tuple(row.pattern): (LAST + 1, row.total) for row in found if not row["at"]}
    split = [(row.pattern, row["at"].bucket, row["at"].start, wanted[tuple(row.pattern)]) for row in found if row["at"]]
    if split:
        holding = spark.createDataFrame(split, "pattern array<string>, bucket long, start long, wanted long")
        inside = bucketed.join(F.broadcast(holding), ["pattern", "bucket"]).withColumn("end", F.col("start") + F.sum("size").over(Window.partitionBy("pattern").orderBy("place")))
        fits = F.col("end") <= F.col("wanted")
        last = inside.groupBy("pattern").agg(F.min(F.when(~fits, F.col("place"))).alias("end"), F.coalesce(F.max(F.when(fits, F.col("end"))), F.max("start")).alias("taken"))
        ends |= {tuple(row.pattern): (row.end, row.taken) for row in last.collect()}
    return ends


def plan(sized: DataFrame, wanted: dict[tuple, int], sizes: dict[tuple, int]) -> DataFrame:
    """How to take documents of each pattern: ``pattern, whole, cut, more``.

    A document is taken ``whole`` times, and once more if its draw is below ``cut``
    or its place with the largest first is in a range of ``more``. ``sized`` has
    ``pattern, size, draw``. The cut stops at a document that no longer fits. What
    is then missing goes to the largest documents that fit, until none does; each
    turn at least halves it, unless ids are repeated. At last the smallest document
    left out is taken too if that comes nearer to what is wanted.
    """
    spark = sized.sparkSession
    rest = {p: wanted[p] % size for p, size in sizes.items() if size and wanted[p] % size}
    cuts = cut_off(sized.withColumn("place", F.col("draw")), rest, 50) if rest else {}
    more: dict[tuple, list[tuple[int, int]]] = {p: [] for p in sizes}
    short: dict[tuple, int] = {}
    missing = {p: (rest[p] - taken, 0) for p, (_, taken) in cuts.items() if p in rest}
    while missing := {p: (gap, max(start, (LARGEST - gap) << 31)) for p, (gap, start) in missing.items() if gap}:
        gaps = spark.createDataFrame([(list(p), cuts[p][0], start) for p, (_, start) in missing.items()], "pattern array<string>, cut long, start long")
        others = sized.join(F.broadcast(gaps), "pattern").where("size > 0 and draw >= cut").withColumn("place", largest_first(F.col("size"), F.col("draw")))
        ends = cut_off(others.where("place >= start"), {p: gap for p, (gap, _) in missing.items()}, 27)
        short |= {p: gap for p, (gap, _) in missing.items() if p not in ends}
        for p, (end, _) in ends.items():
            more[p].append((missing[p][1], end))
        missing = {p: (missing[p][0] - taken, end + 1) for p, (end, taken) in ends.items()}
    if short:
        taken = spark.createDataFrame([(list(p), cuts[p][0], more[p]) for p in short], "pattern array<string>, cut long, more " + RANGES)
        place = largest_first(F.col("size"), F.col("draw"))
        left = sized.join(F.broadcast(taken), "pattern").where((F.col("size") > 0) & ~once_more(place, F.col("draw"), F.col("cut"), F.col("more")))
        together = left.groupBy("pattern", place.alias("place")).agg(F.sum("size").alias("size"))
        for row in together.groupBy("pattern").agg(F.min(F.struct("size", "place")).alias("least")).collect():
            if row.least["size"] < 2 * short[tuple(row.pattern)]:
                more[tuple(row.pattern)].append((row.least.place, row.least.place + 1))
    rows = [(list(p), wanted[p] // size if size else 0, cuts.get(p, (0, 0))[0], more[p]) for p, size in sizes.items()]
    return spark.createDataFrame(rows, "pattern array<string>, whole long, cut long, more " + RANGES)


def draw(doc_id: Column) -> Column:
    """A seeded number from 0 to ``LAST`` for each id; equal ids are taken alike."""
    return F.xxhash64(F.lit(SEED), doc_id).bitwiseAND(F.lit(LAST))


def mix(docs: DataFrame, members: Column, size: Column) -> tuple[DataFrame, DataFrame]:
    """``(documents, sources)``.

    ``documents`` is ``docs`` with ``__size`` and ``__copies``, how often to take
    each row. ``sources`` has each ``source`` with its ``source_size`` and
    ``target``. ``members`` is an array with a document's sources; null is a
    source like any other. Documents without words are never taken more than
    their source's others. Only sums and picks for each pattern reach the driver.
    """
    spark = docs.sparkSession
    drawn = docs.withColumns({"__pattern": members, "__size": size, "__draw": draw(F.col("doc_id"))})
    path = f"{new_run_dir(spark, 'mixing')}/sizes"
    drawn.select(F.col("__pattern").alias("pattern"), F.col("__size").alias("size"), F.col("__draw").alias("draw")).write.parquet(path)
    sized = spark.read.parquet(path)
    patterns = {tuple(row.pattern): row["size"] for row in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, total in patterns.items():
        for source in dict.fromkeys(pattern):
            sizes[source] = sizes.get(source, 0) + total
    goals = targets(sizes)
    taken = plan(sized, route(patterns, goals), patterns)
    taken = taken.select(*[F.col(name).alias(f"__{name}") for name in taken.columns])
    place = largest_first(F.col("__size"), F.col("__draw"))
    copies = F.col("__whole") + once_more(place, F.col("__draw"), F.col("__cut"), F.col("__more")).cast("long")
    documents = drawn.join(F.broadcast(taken), "__pattern").withColumn("__copies", copies)
    sources = spark.createDataFrame([(s, n, float(goals[s])) for s, n in sizes.items()], "source string, source_size long, target double")
    return documents.select(*docs.columns, "__size", "__copies"), sources


def take_mixed(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them by their ``source``: rows are left out, kept or repeated."""
    mixed, _ = mix(docs, F.array("source"), word_count(F.col("text")))
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies")))).where("__copy > 0").select(docs.columns)
