"""Synthetic e-commerce orders at any scale.

``generate_orders`` builds N orders under the declared record from
``spark.range``: a narrow plan of native expressions with no shuffle, so it
scales with the number of tasks. Values are uniform over the domains below and
depend only on the seed and the order number, so the same N and seed give the
same rows at any partitioning.

* order_id ``ORD-`` and 10 digits, 0 to N-1; customer_id ``CUST-`` and 8 digits,
  1 to 1,000,000; product_id ``PROD-`` and 6 digits, 1 to 50,000;
* customer_name two tokens of 8 and 10 ``A-Z0-9`` characters; customer_email
  10 ``a-z0-9`` characters then ``@email.com``; postal_code 6 ``A-Z0-9``;
* order, shipping and delivery dates from 2020-01-01T00:00:00 to
  2025-01-01T00:00:00 as text, drawn independently;
* a category and one of its products; a country and one of its cities; a
  payment method and an order status;
* quantity 1 to 10; unit_price 5.00 to 500.00; total_price quantity times
  unit price to the cent (no discount, tax or shipping applied); discount 0 to
  30, tax 0 to 20, shipping 0 to 50, with two decimals;
* nulls: shipping_date 20%, delivery_date 30%, customer_rating (1 to 5) 30%,
  customer_review (50 ``A-Z0-9`` characters) 70%.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formatbench.functions import random as R
from formatbench.schema import ORDER_COLUMNS, ORDER_SCHEMA

DEFAULT_SEED = 42

# The preset sizes of the benchmark: quick, medium, and "full", which is the
# number of 1 KiB records in 10 GiB.
QUICK_RECORDS = 1_000_000
MEDIUM_RECORDS = 5_000_000
FULL_RECORDS = 10 * 1024 * 1024  # 10 GiB at 1 KiB per record: 10,485,760

# Rows per generated partition when the caller does not choose a partition count.
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """The value lists an order draws from."""

    categories: list[str]
    products: dict[str, list[str]]
    countries: list[str]
    cities: dict[str, list[str]]
    payment_methods: list[str]
    order_statuses: list[str]
    email_domain: str = field(default="email.com")


def vocabulary_from_table(vocab: DataFrame) -> Vocabulary:
    """A ``Vocabulary`` from a table of (kind, parent, value, position) entries.

    Kinds are category, product (parent: its category), country, city (parent:
    its country), payment_method and order_status; lists follow ``position``.
    The table is configuration and is read to the driver to become literal
    expressions of the plan.
    """
    rows = (
        vocab.select("kind", "parent", "value", "position")
        .orderBy("kind", "parent", "position", "value")
        .collect()
    )
    flat: dict[str, list[str]] = {}
    nested: dict[str, dict[str, list[str]]] = {"product": {}, "city": {}}
    for row in rows:
        if row.kind in nested:
            nested[row.kind].setdefault(row.parent, []).append(row.value)
        else:
            flat.setdefault(row.kind, []).append(row.value)
    return Vocabulary(
        categories=flat.get("category", []),
        products=nested["product"],
        countries=flat.get("country", []),
        cities=nested["city"],
        payment_methods=flat.get("payment_method", []),
        order_statuses=flat.get("order_status", []),
    )


def order_columns(key, vocabulary: Vocabulary):
    """The 23 order columns for rows keyed by the Column ``key`` (0-based order numbers).

    Expects a column ``_seed`` holding ``random.row_seed(seed, key)``; see
    ``generate_orders``. Returned as a list of named Columns in declared order.
    """
    base = F.col("_seed")
    v = vocabulary
    category = R.random_choice(base, "product_category", v.categories)
    country = R.random_choice(base, "country", v.countries)
    quantity = R.random_int(base, "quantity", 1, 10)
    unit_cents = R.random_cents(base, "unit_price", 500, 50000)

    name, email = R.random_identity(base, "customer", v.email_domain)

    def ts(tag: str):
        return R.random_timestamp_text(base, tag, "2020-01-01 00:00:00", 1827)

    columns = {
        "order_id": R.format_id("ORD-", key, 10),
        "customer_id": R.format_id("CUST-", R.random_int(base, "customer_id", 1, 1_000_000), 8),
        "customer_name": name,
        "customer_email": email,
        "order_date": ts("order_date"),
        "product_id": R.format_id("PROD-", R.random_int(base, "product_id", 1, 50_000), 6),
        "product_name": R.random_child_choice(base, "product_name", category, v.products),
        "product_category": category,
        "quantity": quantity.cast("int"),
        "unit_price": unit_cents.cast("double") / F.lit(100.0),
        "total_price": R.line_total(quantity, unit_cents),
        "discount_percent": R.random_amount(base, "discount_percent", 0.0, 30.0),
        "tax_percent": R.random_amount(base, "tax_percent", 0.0, 20.0),
        "shipping_cost": R.random_amount(base, "shipping_cost", 0.0, 50.0),
        "country": country,
        "city": R.random_child_choice(base, "city", country, v.cities),
        "postal_code": R.random_token(base, "postal_code", 6),
        "payment_method": R.random_choice(base, "payment_method", v.payment_methods),
        "order_status": R.random_choice(base, "order_status", v.order_statuses),
        "shipping_date": R.with_nulls(base, "shipping_date", ts("shipping_date"), 20),
        "delivery_date": R.with_nulls(base, "delivery_date", ts("delivery_date"), 30),
        "customer_rating": R.with_nulls(
            base, "customer_rating", R.random_int(base, "customer_rating", 1, 5).cast("int"), 30
        ),
        "customer_review": R.with_nulls(base, "customer_review", R.random_token(base, "customer_review", 50), 70),
    }
    return [columns[name].cast(ORDER_SCHEMA[name].dataType).alias(name) for name in ORDER_COLUMNS]


def generate_orders(
    spark: SparkSession,
    n: int,
    vocabulary: Vocabulary,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic orders under the declared record, reproducible from ``seed``.

    The category and country are drawn once per row and their products and
    cities picked from them. With ``partitions`` unset, about 250,000 rows (some 100 MB)
    go to each partition, with at least the session's default parallelism.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    ids = spark.range(0, n, 1, numPartitions=partitions)
    seeded = ids.select(F.col("id"), R.row_seed(seed, F.col("id")).alias("_seed"))
    return seeded.select(*order_columns(F.col("id"), vocabulary))
