"""Synthetic orders that resemble a given feed without its personal data.

The feed is summed up in a profile. For each of ``DRAWN`` it holds 10,000 values
evenly spaced through the feed's sorted values, so a uniform pick among them has the
feed's frequencies to within a hundredth of a percent. Amounts and times are drawn
between neighbouring picks. The profile has the same size for any feed, and doesn't
depend on the order in which rows are stored.

Categories stay with their products and countries with their cities; all else is
drawn independently. Customers are new ones, among whom orders are spread as in the
feed. Names, addresses and reviews are random letters and digits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.functions import random as R
from formatbench.operators.arrivals import order_time
from formatbench.schema import ORDER_COLUMNS, ORDER_SCHEMA
from formatbench.sources.synthetic import DEFAULT_SEED, ROWS_PER_PARTITION
from formatbench.workspace import new_run_dir

PICKS = 10_000
HOUR = 3600
#: Columns of which only the share of nulls is taken from the feed.
INVENTED = ["customer_name", "customer_email", "product_id", "total_price", "postal_code", "customer_review"]
#: What is drawn by the feed's frequencies: texts that belong together, whole numbers, and values to draw between.
TEXTS = {"product": ["product_category", "product_name"], "place": ["country", "city"], "payment": ["payment_method"], "status": ["order_status"]}
NUMBERS = ["quantity", "customer_rating"]
RANGES = ["unit_price", "discount_percent", "tax_percent", "shipping_cost", "order_date", "shipping_date", "delivery_date"]
DRAWN = [*TEXTS, *NUMBERS, *RANGES, "customer"]


def _seconds(text: Column) -> Column:
    """Seconds from 1970 to the time that ``text`` states, whatever the session's time zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), order_time(text))


def _value_counts(orders: DataFrame) -> DataFrame:
    """``name, number, texts, n``: how often each value of the drawn columns occurs; null is a value."""
    ordered = _seconds(F.col("order_date"))
    delay = lambda column: F.when(F.col(column).isNotNull(), F.coalesce(F.floor((_seconds(F.col(column)) - ordered) / HOUR) * HOUR, F.lit(0)))
    numbers = {name: F.col(name) for name in NUMBERS + RANGES} | {"order_date": ordered, "shipping_date": delay("shipping_date"), "delivery_date": delay("delivery_date")}
    unreadable = F.when(ordered.isNull(), F.array("order_date"))
    none = F.lit(None).cast("array<string>")
    value = lambda name, number, texts: F.struct(F.lit(name).alias("name"), number.cast("double").alias("number"), texts.alias("texts"))
    values = [value(name, F.lit(None), F.array(*columns)) for name, columns in TEXTS.items()]
    values += [value(name, number, unreadable if name == "order_date" else none) for name, number in numbers.items()]
    return orders.select(F.inline(F.array(*values))).groupBy("name", "number", "texts").agg(F.count("*").alias("n"))


def _customer_counts(orders: DataFrame) -> DataFrame:
    """``name, number, until, n``: new customers from ``number`` to below ``until`` share ``n`` orders evenly.

    There is a row for each number of orders that a customer of the feed has, so
    at most about the square root of twice the number of orders.
    """
    customers = orders.groupBy("customer_id").agg(F.count("*").alias("each"))
    alike = customers.groupBy("each", F.col("customer_id").isNull().alias("unknown")).agg(F.count("*").alias("customers"))
    until = F.sum("customers").over(Window.orderBy(F.desc("each"), "unknown"))
    number = lambda value: F.when(~F.col("unknown"), value).cast("double")
    return alike.select(
        F.lit("customer").alias("name"), number(until - F.col("customers")).alias("number"), number(until).alias("until"), (F.col("each") * F.col("customers")).alias("n")
    )


def profile_orders(orders: DataFrame, rows: int) -> DataFrame:
    """``name, pick, number, until, texts``: the values that stand for the ``rows`` conformed ``orders``.

    Values are sorted in ranges, one a task. Each range sums up its own counts and
    adds those of the ranges before it, so no task sees all values.
    """
    spark, path = orders.sparkSession, new_run_dir(orders.sparkSession, "order-profile")
    counts = _value_counts(orders).unionByName(_customer_counts(orders), allowMissingColumns=True)
    counts.repartitionByRange("name", "number", "texts").withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("name", "range").agg(F.sum("n").alias("n")).select("name", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("name", "range").orderBy("number", "texts").rowsBetween(Window.unboundedPreceding, 0)
    summed = counts.withColumn("inside", F.sum("n").over(inside)).join(ranges, ["name", "range"]).withColumn("end", F.col("before") + F.col("inside"))
    # Pick k stands in the middle of the k-th of equal parts of all rows.
    first_pick = lambda position: F.call_function("div", 2 * PICKS * position + rows - 1, F.lit(2 * rows))
    picks = summed.select("*", first_pick(F.col("end") - F.col("n")).alias("from"), first_pick(F.col("end")).alias("to")).where("from < to")
    picks = picks.select("name", F.explode(F.sequence("from", F.col("to") - 1)).alias("pick"), "number", "until", "texts")
    following = F.lead("number").over(Window.partitionBy("name").orderBy("pick"))
    picks.withColumn("until", F.coalesce("until", following, "number")).write.parquet(f"{path}/picks")
    return spark.read.parquet(f"{path}/picks")


def generate_like(orders: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` synthetic orders with the frequencies of ``orders``, which are conformed and hold each order once.

    The same orders, ``n`` and ``seed`` give the same rows. An order's total is its
    quantity times its price. Shipping and delivery follow the order after delays
    as in the feed; where an order's date is unreadable, so are these. From an empty
    feed come orders with nothing but an id.
    """
    spark = orders.sparkSession
    known = orders.agg(F.count("*").alias("rows"), *[F.count(name).alias(name) for name in INVENTED]).first()
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    result = spark.range(0, n, 1, partitions).withColumn("seed", R.row_seed(seed, F.col("id")))
    picks = profile_orders(orders, max(known.rows, 1))
    for name in DRAWN:
        # The profile has 10,000 rows for each name, whatever the feed's size.
        drawn = picks.where(F.col("name") == name).select(F.col("pick").alias("pick"), F.struct("number", "until", "texts").alias(name))
        result = result.withColumn("pick", R.random_int(F.col("seed"), f"{name}.pick", 0, PICKS - 1)).join(F.broadcast(drawn), "pick", "left").drop("pick")

    seed_column = F.col("seed")
    share = lambda name: R.random_int(seed_column, f"{name}.share", 0, 2**40 - 1) / F.lit(2.0**40)
    between = lambda name: F.col(f"{name}.number") + share(name) * (F.col(f"{name}.until") - F.col(f"{name}.number"))
    invented = lambda name, value: F.when(R.random_int(seed_column, f"{name}.known", 0, max(known.rows, 1) - 1) < known[name], value)
    as_text = lambda seconds: F.date_format(F.timestamp_add("SECOND", F.floor(seconds), F.lit("1970-01-01").cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss")
    unreadable = F.col("order_date.texts")[0]
    after = lambda name: F.when(F.col(f"{name}.number").isNotNull(), F.coalesce(as_text(between("order_date") + between(name)), unreadable))
    cents = F.round(between("unit_price") * 100).cast("long")
    name, email = R.random_identity(seed_column, "customer", "email.com")
    columns = {column: F.col(f"{group}.texts")[k] for group, members in TEXTS.items() for k, column in enumerate(members)}
    columns |= {column: F.col(f"{column}.number") for column in NUMBERS}
    columns |= {column: F.round(between(column), 2) for column in ("discount_percent", "tax_percent", "shipping_cost")}
    columns |= {
        "order_id": R.format_id("ORD-", F.col("id"), 10),
        "customer_id": F.when(F.col("customer.number").isNotNull(), R.format_id("CUST-", F.floor(between("customer")) + 1, 8)),
        "customer_name": invented("customer_name", name),
        "customer_email": invented("customer_email", email),
        "order_date": F.coalesce(as_text(between("order_date")), unreadable),
        "product_id": invented("product_id", R.format_id("PROD-", R.random_int(seed_column, "product_id", 1, 50_000), 6)),
        "unit_price": cents / F.lit(100.0),
        "total_price": invented("total_price", R.line_total(F.col("quantity.number"), cents)),
        "postal_code": invented("postal_code", R.random_token(seed_column, "postal_code", 6)),
        "shipping_date": after("shipping_date"),
        "delivery_date": after("delivery_date"),
        "customer_review": invented("customer_review", R.random_token(seed_column, "customer_review", 50)),
    }
    return result.select(*[columns[column].cast(ORDER_SCHEMA[column].dataType).alias(column) for column in ORDER_COLUMNS])
