"""Continuous landing of export lines into the typed Parquet orders dataset.

Newly landed export lines are read as a stream and parsed exactly as the batch
landing job parses them. Two streaming queries share the source: one appends
accepted records to the orders dataset, the other appends rejected lines to the
quarantine. Each writes through Spark's file sink, whose commit log makes the
output exactly-once: a query stopped at any point resumes from its checkpoint
without losing or repeating a line. Parsing is stateless per line (a CSV header
is recognised by its line number), so any split of lines into batches gives
the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from formatbench.streaming.source import read_parquet_stream

from formatbench.sources import exports


def start_export_landing(
    spark: SparkSession,
    source_path: str,
    orders_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the landing queries over the export lines stored at ``source_path``.

    ``checkpoint_root`` must be a shared folder that survives restarts; each
    query keeps its progress in its own subfolder. With ``available_now`` the
    queries process what has landed and stop; otherwise they keep running.
    Returns the started queries (orders first, quarantine second).
    """
    parsed = exports.parse_export_lines(read_parquet_stream(spark, source_path, max_files_per_trigger))
    queries = []
    for name, rows, path in (
        ("orders", exports.accepted_orders(parsed), orders_path),
        ("quarantine", exports.rejected_lines(parsed), quarantine_path),
    ):
        writer = (
            rows.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def landed_orders(spark: SparkSession, orders_path: str) -> DataFrame:
    """The orders landed so far by the streaming landing, as committed by its file sink."""
    return spark.read.schema(exports.LANDED_SCHEMA).parquet(orders_path)


def land_available_exports(
    spark: SparkSession,
    source_path: str,
    orders_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every export line landed so far, then return.

    If either query fails, the other is stopped too and the failure is raised;
    a later call resumes both from their checkpoints.
    """
    queries = start_export_landing(
        spark, source_path, orders_path, quarantine_path, checkpoint_root, True, max_files_per_trigger
    )
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
