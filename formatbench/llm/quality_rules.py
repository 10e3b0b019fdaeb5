"""Rejecting badly formed documents by limits that adapt to each language and source.

Every document is measured: symbols, capitals and marks among its characters,
repeated lines, repeated wording and the length of its words. One mergeable
quantile sketch a measure summarises each language and source; sketches of small
groups are merged into those of their language, and those of small languages into
one for all. A document is rejected if a measure lies far outside the usual
spread of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formatbench.llm.text import count_of, let, without_spaces, words
from formatbench.workspace import new_run_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Measures with the least distance from the median that can count as far.
MEASURES = {"symbol_share": 0.02, "capital_share": 0.1, "mark_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.3, "word_length": 2.0}
#: A limit lies this many times the distance from the median to the upper quartile above the median.
SPREADS = 6.0
#: In a group of so many documents its own limits count half, and those of the wider group half.
TRUSTED = 200


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text, the first included.

    A sort of plain numbers, part of a window's hash and its place, finds windows
    that may repeat. Only those are then compared by their whole hash.
    """
    n = F.size(tokens)
    window = lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2))
    place = lambda packed: packed.bitwiseAND(F.lit(2**28 - 1)).cast("int")

    def alike(ordered: Column) -> Column:
        """Places of windows whose part of the hash is also that of a neighbour."""
        later = F.filter(F.sequence(F.lit(1), F.size(ordered) - 1), lambda i: F.shiftright(F.get(ordered, i).bitwiseXOR(F.get(ordered, i - 1)), 28) == 0)
        return F.array_distinct(F.flatten(F.transform(later, lambda i: F.array(place(F.get(ordered, i - 1)), place(F.get(ordered, i))))))

    def covered(maybe: Column) -> Column:
        exact = F.sort_array(F.transform(maybe, lambda i: F.struct(window(i).alias("key"), i.alias("at"))))
        same = lambda rows, i, key: F.coalesce(F.get(rows, i)["key"] == key, F.lit(False))
        hit = let(exact, lambda rows: F.filter(rows, lambda row, i: same(rows, i - 1, row["key"]) | same(rows, i + 1, row["key"])))
        return F.size(F.array_distinct(F.flatten(F.transform(hit, lambda row: F.array(row["at"], row["at"] + 1, row["at"] + 2)))))

    # The last two windows are short. Their hashes leave out the missing words and so match no whole window.
    packed = F.transform(tokens, lambda word, i: F.shiftleft(F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)), 28).bitwiseOR(i.cast("long")))
    maybe = let(F.sort_array(packed), alike)
    return F.when(n < 4, 0).otherwise(let(maybe, lambda m: F.when(F.size(m) == 0, 0).otherwise(covered(m)))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Counts and measures of each document: its ``doc_id, lang, source`` and one column a figure. A null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        "lang",
        "source",
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(without_spaces(text)).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        count_of(text, "A-Z").alias("n_capitals"),
        count_of(text, "!?").alias("n_marks"),
        F.size(F.split(text, "\n")).alias("n_lines"),
    ).select("*", "w.*").drop("w")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counted.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "mark_share": share("n_marks", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def limits(measured: DataFrame) -> DataFrame:
    """The upper limit of every measure for each ``lang`` and ``source``.

    The documents of a group are combined within each task before the shuffle,
    whatever the group's size; the wider groups are merged from sketches alone. The
    fewer documents a group has, the more its limits follow those of its language,
    and these in turn follow those of all documents.
    """
    sketch = [F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    merge = lambda table, *by: table.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    path = f"{new_run_dir(measured.sparkSession, 'quality-sketches')}/groups"
    measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch).write.parquet(path)
    groups = measured.sparkSession.read.parquet(path)
    named = lambda table, name: table.select(*[c for c in ("lang",) if c in table.columns], F.struct("n", *MEASURES).alias(name))
    langs = named(merge(groups, "lang"), "of_lang").withColumnRenamed("lang", "__lang")
    wide = groups.join(langs, F.col("lang").eqNullSafe(F.col("__lang"))).join(F.broadcast(named(merge(groups), "of_all")))

    def limit(name: str, least: float) -> Column:
        blended = None
        for group in ("of_all.", "of_lang.", ""):
            middle, upper = (F.kll_sketch_get_quantile_double(F.col(group + name), F.lit(q)) for q in (0.5, 0.75))
            own, weight = middle + F.greatest(F.lit(least), SPREADS * (upper - middle)), F.col(group + "n") / (F.col(group + "n") + TRUSTED)
            blended = own if blended is None else weight * own + (1 - weight) * blended
        return blended.alias(f"max_{name}")

    return wide.select("lang", "source", *[limit(m, x) for m, x in MEASURES.items()])


def judge(docs: DataFrame) -> DataFrame:
    """One row a document: its figures, ``base_failed``, ``kept`` and ``reasons``, the measures beyond their limits.

    A document fails the base rule with fewer than 50 words, or with over half
    of its words in repeated wording; empty and null texts therefore fail.
    Null languages and sources are groups of their own. Repeated rows are judged
    alike, each in its own row.
    """
    path = f"{new_run_dir(docs.sparkSession, 'quality-measures')}/documents"
    measure(docs).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    bounds = limits(measured).withColumnsRenamed({"lang": "__lang", "source": "__source"})
    met = measured.join(bounds, F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source")), "left")
    beyond = F.filter(F.array(*[F.when(F.col(m) > F.col(f"max_{m}"), F.lit(m)) for m in MEASURES]), lambda m: m.isNotNull())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return met.withColumns({"base_failed": failed, "reasons": beyond}).withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0)).drop("__lang", "__source")
