"""The operators as jobs: each takes ``(spark, folder)``, works on all of ``documents`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formatbench.llm import (
    decontamination,
    embedding_duplicates,
    importance_resampling,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    spelling_variants,
    suffix_tree_lm,
    token_counts,
    token_files,
)
from formatbench.sources.tables import load_table
from formatbench.workspace import new_run_dir

SHARDS = 8
#: Documents with at least this score count as good.
GOOD = 0.7


def remainder(doc_id: Column, of: int) -> Column:
    """The crc32 of an id's digits modulo ``of``, which fixes what a model may learn from; -1 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of, F.lit(-1))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes, pre-tokens and tokens under the vocabulary in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.token_counts(load_table(spark, folder, "documents"), ranks)


def shard_by_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 8 with sizes near equal, and its place there."""
    placed = sharding.shard_positions(load_table(spark, folder, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "virtual_slot"
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in a passage of a benchmark item."""
    found = decontamination.find_passages(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.concat_ws(",", "items"), 256)).drop("items")


def quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's figures and the verdict by limits of its language and source."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge(load_table(spark, folder, "documents")).select("doc_id", *counts, "base_failed", "kept", "reasons")


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality_classifier.Model:
    """A model of ``labels.quality`` from the labelled ``docs`` that aren't held out."""
    learn = remainder(F.col("doc_id"), 4) != 2
    return quality_classifier.fit(quality_classifier.sample_labelled(docs, load_table(spark, folder, "labels"), learn, "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from its nearest labelled neighbours."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.score(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed, sources = mixing.mix(docs, F.array("source"), mixing.word_count(F.col("text")))
    named = sources.withColumnRenamed("source", "name")
    return mixed.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", F.col("__size").alias("size"), "source_size", "target", (F.col("__size") * F.col("__copies")).alias("taken")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the token files that this job writes, with a checksum of its ids as read back."""
    path = f"{new_run_dir(spark, 'token-files')}/blocks"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(load_table(spark, folder, "documents"), tokenizer, path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, named after its smallest id."""
    return near_duplicates.group_near_duplicates(load_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a suffix tree learned from four fifths of them."""
    held_out = remainder(F.col("doc_id"), 5) == 1
    scored = suffix_tree_lm.score_texts(load_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in earlier ones, and a digest of what remains."""
    cut = repeated_passages.remove_repeats(load_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to others of its label, and its group, named after its smallest id."""
    return embedding_duplicates.group_vectors(load_table(spark, folder, "embeddings"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word with the more frequent spelling one letter away, and the word where such steps lead."""
    return spelling_variants.group_variants(load_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by its likeness to the benchmark, and the tenth drawn by these weights."""
    return importance_resampling.resample(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
