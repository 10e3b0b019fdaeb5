"""One valid orders dataset from the order feed and the landed exports.

Both sources can hold the same order. Each order keeps one whole record: the feed's
if it is valid, else that of the latest valid export line. Orders are stored in a
folder for each product category; everything else that came in is quarantined with
a reason, apart from valid records of orders that another record stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formatbench.operators.conform import conform_schema
from formatbench.operators.validate import domain_rules
from formatbench.schema import ORDER_COLUMNS, ORDER_SCHEMA
from formatbench.sources import exports
from formatbench.sources.formats import write_parquet
from formatbench.sources.synthetic import Vocabulary


def first_broken_rule(vocabulary: Vocabulary):
    """The name of the first domain rule that a row breaks; null if it is valid."""
    return F.coalesce(*(F.when(~valid, F.lit(name)) for name, valid in domain_rules(vocabulary)))


def build_orders_dataset(orders: DataFrame, lines: DataFrame, vocabulary: Vocabulary, path: str) -> DataFrame:
    """Replace ``path/orders`` and ``path/quarantine``; return the orders read back.

    Quarantined records have the order columns, the ``reason`` and, if they come
    from an export, their line. All records are parsed once and kept in
    ``path/records``. The result depends on the rows alone, so a second run writes
    the same orders.
    """
    spark = orders.sparkSession
    exported = exports.parse_export_lines(lines).where("kind = 'record'").drop("kind")
    records = conform_schema(orders).withColumn("reason", F.lit(None).cast("string")).unionByName(exported, allowMissingColumns=True)
    write_parquet(records, f"{path}/records")
    judged = spark.read.parquet(f"{path}/records").withColumn("reason", F.coalesce("reason", first_broken_rule(vocabulary)))
    write_parquet(judged.where("reason is not null"), f"{path}/quarantine")

    # Repeated deliveries of one order may differ after all; a hash of the whole record decides between them.
    latest = Window.partitionBy("order_id").orderBy(F.col("line_id").desc_nulls_first(), F.xxhash64(*ORDER_COLUMNS))
    winners = judged.where("reason is null").withColumn("place", F.row_number().over(latest)).where("place = 1").select(*ORDER_COLUMNS)
    winners.hint("rebalance", "product_category").write.mode("overwrite").option("compression", "snappy").partitionBy("product_category").parquet(f"{path}/orders")
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{path}/orders").select(*ORDER_COLUMNS)
