"""Per-category totals of an order stream, kept as streaming state.

The order feed is read as a stream; a streaming aggregation keeps, per
category, the running sums of sales value and units and the count of order ids
in Spark's state store, under the query's checkpoint. After every micro-batch
the complete current totals are published as one file in a folder of that
batch, so readers find the totals before it until the file is there. A replayed
batch publishes the same totals again. A stop and restart resumes from the checkpointed state and offsets: no row is
lost or counted twice, and late rows count like any other since there is no
window or watermark.

The aggregation is partial before its shuffle, so a hot category costs one
row per task, not one per order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formatbench.streaming.source import read_parquet_stream


def running_category_totals(
    orders: DataFrame,
    key: str = "product_category",
    value: str = "total_price",
    units: str = "quantity",
    ident: str = "order_id",
) -> DataFrame:
    """The streaming aggregate behind ``start_category_totals`` (same rules as ``category_totals``)."""
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.coalesce(
                F.sum(F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))), F.lit(0.0)
            ).alias(value),
            F.sum(F.col(units).cast("bigint")).alias(units),
            F.count(F.col(ident)).alias(ident),
        )
    )


def start_category_totals(
    spark: SparkSession,
    source_path: str,
    totals_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining category totals of the orders landing at ``source_path``.

    The current totals are published to ``totals_path`` after each batch;
    ``checkpoint_path`` holds offsets and aggregate state and must survive
    restarts.
    """
    totals = running_category_totals(read_parquet_stream(spark, source_path, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One file, a row for each category, appears at once or not at all.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{totals_path}/batch={batch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


TOTALS_SCHEMA = "product_category string, total_price double, quantity bigint, order_id bigint"


def published_totals(spark: SparkSession, totals_path: str, key: str = "product_category") -> DataFrame:
    """The totals last published by ``start_category_totals``, sorted by category.

    Before the first batch has been published there are no totals: an empty
    table of the same columns is returned.
    """
    try:
        published = spark.read.schema(f"{TOTALS_SCHEMA}, batch bigint").parquet(totals_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TOTALS_SCHEMA)
    newest = published.agg(F.max("batch")).first()[0]
    return published.where(F.col("batch") == F.lit(newest)).drop("batch").orderBy(key)
