"""Different customers in any range of months, from one small summary for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formatbench.operators.validate import valid_date

#: Binary logarithm of a sketch's buckets. The standard error is 0.8%.
PRECISION = 14


def write_monthly_customers(orders: DataFrame, path: str) -> None:
    """Store one mergeable sketch of the customers of each month at ``path``; orders without a valid date are left out."""
    month = F.substring("order_date", 1, 7).alias("month")
    valid = orders.where(valid_date(F.col("order_date")))
    valid.groupBy(month).agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers")).write.mode("overwrite").parquet(path)


def distinct_customers_by_period(spark: SparkSession, path: str) -> DataFrame:
    """About how many customers ordered from one month to another, for all pairs of months stored at ``path``.

    Only the sketches are read. Each month is added once to the running union of
    every earlier month, so no range is merged from the start.
    """
    months = spark.read.schema("month string, customers binary").parquet(path)
    # There are no more months than valid dates allow, so this window is small.
    earlier = F.collect_list("month").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    spans = months.withColumn("earlier", earlier).withColumn("from_month", F.explode("earlier"))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).cast("double").alias("customers"))
