"""From raw documents to balanced shards of training text.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the input
tables, works on all documents that the stage before it kept and returns a
DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formatbench.llm import decontamination, jobs, mixing, near_duplicates, quality_classifier, sharding
from formatbench.sources.tables import load_table
from formatbench.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_classifier.score(docs, jobs.quality_model(spark, docs, folder), "__quality")
    return scored.where(scored["__quality"] >= jobs.GOOD).drop("__quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, load_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; documents taken twice appear twice."""
    return mixing.take_mixed(docs)


def spread_over_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their ``shard``, equal in bytes."""
    return sharding.shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", spread_over_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents``, each stored under the checkpoint folder and read again."""
    docs = load_table(spark, folder, "documents")
    path = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
