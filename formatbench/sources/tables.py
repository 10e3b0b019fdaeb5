"""Loading the named input tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formatbench.functions.random import format_id


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """Line items joined to their parts, under the order record's column names.

    ``order_id`` is the line's order key as ``ORD-`` and ten digits (not unique
    per line), ``product_category`` the part type and ``quantity`` the line
    quantity truncated to an int. Lines without a matching part are dropped;
    the part key is unique in ``part``, so the join never multiplies lines.
    """
    lineitem = load_table(spark, folder, "lineitem")
    part = load_table(spark, folder, "part")
    return line_items_as_orders(lineitem, part)


def line_items_as_orders(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """The join behind ``sales``, for callers that already hold both tables."""
    joined = lineitem.join(part, lineitem["l_partkey"] == part["p_partkey"], "inner")
    return joined.select(
        format_id("ORD-", F.col("l_orderkey"), 10).alias("order_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("product_category"),
        F.col("l_quantity").cast("int").alias("quantity"),
        F.col("l_extendedprice").alias("total_price"),
    )
