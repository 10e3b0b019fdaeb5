"""Finding benchmark passages in documents with a positional inverted index.

The index stores where every benchmark term occurs in the documents: term,
document and place. A passage is found from the rarest terms of its windows: the
lists of two of them, shifted by the terms' places in the passage, must meet. Only
where they do are the lists of the passage's other terms intersected. Exact matches
have all ten terms of a window in place; near matches have most of them. So many
rare terms are looked up that a near match always has two of them in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.llm.text import broadcast_if_small, fold_case
from formatbench.workspace import new_run_dir

WINDOW = 10
#: Terms of a window that a near match has in place.
NEAR = 8
#: Tables of up to so many short rows are sent to all executors; larger ones are joined by shuffling.
BROADCAST_ROWS = 200_000


def terms(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with an empty string before and after where text starts or ends otherwise."""
    return F.split(fold_case(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def passages(items: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``(places, vocabulary)``: every item's terms by place, and a number for each distinct term.

    ``places`` has ``item`` (a number for the row), ``item_id``, ``length``,
    ``place`` and ``term``. Term 0 is the empty string, which marks the ends of
    texts. Items without words vanish.
    """
    listed = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string"), F.filter(terms(F.col("text")), lambda t: t != "").alias("terms"))
    listed.select("item", "item_id", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "word")).write.parquet(f"{path}/items")
    spark = items.sparkSession
    exploded = spark.read.parquet(f"{path}/items")
    distinct = exploded.select("word").distinct().select((F.monotonically_increasing_id() + 1).alias("term"), "word")
    distinct.unionByName(spark.range(1).select(F.col("id").alias("term"), F.lit("").alias("word"))).write.parquet(f"{path}/terms")
    vocabulary = spark.read.parquet(f"{path}/terms")
    return exploded.join(vocabulary, "word").drop("word"), vocabulary


def index_terms(docs: DataFrame, vocabulary: DataFrame, path: str) -> DataFrame:
    """The postings ``term, doc_id, pos`` of all terms of ``vocabulary`` in ``docs``, stored at ``path``."""
    placed = docs.select("doc_id", F.posexplode(F.array_append(terms(F.col("text")), F.lit(""))).alias("pos", "word"))
    placed.join(broadcast_if_small(vocabulary, BROADCAST_ROWS), "word").select("term", "doc_id", "pos").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rare_places(places: DataFrame, postings: DataFrame, least: int) -> DataFrame:
    """The rarest terms of every window, two more than a match may lack that has ``least`` in place: ``item, length, place, term``."""
    counts = postings.groupBy("term").count()
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - (WINDOW - 1)), F.least(F.col("place"), F.greatest(F.lit(0), F.col("length") - WINDOW)))
    rated = places.join(counts, "term", "left").na.fill(0, ["count"]).withColumn("start", F.explode(starts))
    ranked = rated.groupBy("item", "length", "start").agg(F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias("by"))
    lacking = F.greatest(F.lit(0), F.size("by") - least)
    return ranked.select("item", "length", F.explode(F.slice("by", F.lit(1), lacking + 2)).alias("rare")).select("item", "length", "rare.place", "rare.term").distinct()


def matches(places: DataFrame, postings: DataFrame, near_terms: int, path: str) -> DataFrame:
    """Where items occur: ``doc_id, item_id, hits, near``.

    ``hits`` are the places in the document that exact windows cover; ``near``
    says that a window has at least ``near_terms`` of its terms, or all of a shorter
    item's, in their places.
    """
    rare_places(places, postings, near_terms).write.parquet(path)
    rare = broadcast_if_small(places.sparkSession.read.parquet(path), BROADCAST_ROWS)
    shifted = postings.join(rare, "term").select("doc_id", "item", "length", "place", (F.col("pos") - F.col("place")).alias("shift"))
    before = F.lag("place").over(Window.partitionBy("doc_id", "item", "shift").orderBy("place"))
    met = shifted.withColumn("gap", F.col("place") - before).where((F.col("length") == 1) | F.col("gap").between(1, WINDOW - 1)).select("doc_id", "item", "shift").distinct()
    wanted = met.join(broadcast_if_small(places, BROADCAST_ROWS), "item").withColumn("pos", F.col("shift") + F.col("place"))
    found = wanted.join(postings, ["doc_id", "pos", "term"]).groupBy("doc_id", "item", "item_id", "shift", "length").agg(F.sort_array(F.collect_set("pos")).alias("at"))
    span = F.least(F.col("length"), F.lit(WINDOW))
    least = F.least(F.col("length"), F.lit(near_terms))
    exact = F.filter("at", lambda pos, i: F.get("at", i + span - 1) == pos + span - 1)
    near = F.exists(F.transform("at", lambda pos, i: F.get("at", i + least - 1) < pos + span), lambda near: F.coalesce(near, F.lit(False)))
    hits = F.array_distinct(F.flatten(F.transform(exact, lambda pos: F.sequence(pos, pos + span - 1))))
    return found.select("doc_id", "item_id", hits.alias("hits"), near.alias("near"))


def find_passages(docs: DataFrame, items: DataFrame, near_terms: int = NEAR) -> DataFrame:
    """One row for each ``doc_id``: which items' windows occur in it and how many of its words they cover.

    Columns: ``doc_id, n_words, n_hit, n_items, items`` (sorted as strings),
    ``near_items`` (as many as have ``near_terms`` of a window's terms in place) and
    ``contaminated``.
    Null and empty texts have no words. ``doc_id`` names a document: rows that
    repeat one count as one document. Rows without a ``doc_id`` also come out as
    one row, which is never contaminated. Items may share an ``item_id``; an item
    without an ``item_id`` matches like any other but isn't counted or listed.
    """
    path = new_run_dir(docs.sparkSession, "passages")
    places, vocabulary = passages(items, path)
    postings = index_terms(docs.select("doc_id", "text"), vocabulary, f"{path}/postings")
    ends = postings.where("term = 0").groupBy("doc_id").agg((F.max("pos") + 1 - F.countDistinct("pos")).alias("n_words"))
    found = matches(places, postings, near_terms, f"{path}/rare")
    covered = found.select("doc_id", F.explode("hits").alias("pos")).groupBy("doc_id").agg(F.countDistinct("pos").alias("n_hit"))
    listed = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.size("hits") > 0, F.col("item_id")))).alias("items"),
        F.countDistinct(F.when(F.col("near"), F.col("item_id"))).alias("near_items"),
    )
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return ends.join(covered.join(listed, "doc_id", "full"), "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        items_found.alias("items"),
        F.coalesce("near_items", F.lit(0)).alias("near_items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark window. Rows without a ``doc_id`` stay."""
    found = find_passages(docs, items, near_terms=WINDOW).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
