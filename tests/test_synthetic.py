"""The order generator: domains, null rates, reproducibility and the hash it draws from."""

import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from formatbench.functions import random as R
from formatbench.schema import ORDER_COLUMNS, ORDER_SCHEMA
from formatbench.sources import synthetic
from formatbench.sources.tables import load_table

N = 20_000


@pytest.fixture(scope="module")
def vocabulary(spark, tiny):
    return synthetic.vocabulary_from_table(load_table(spark, tiny, "order_vocab"))


@pytest.fixture(scope="module")
def orders(spark, vocabulary):
    return synthetic.generate_orders(spark, N, vocabulary=vocabulary).cache()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _spark_xxhash_longs(*values: int, seed: int = 42) -> int:
    """Spark's xxhash64 over bigint arguments: each value hashed with the previous hash as seed."""
    h = seed
    for v in values:
        h = _signed(xxhash.xxh64_intdigest(struct.pack("<q", v), seed=h & ((1 << 64) - 1)))
    return h


def test_draws_are_the_documented_hash(spark):
    row = (
        spark.range(5)
        .select("id", R.row_seed(42, F.col("id")).alias("_seed"))
        .select("id", "_seed", R.draw(F.col("_seed"), "quantity").alias("q"))
        .collect()
    )
    for r in row:
        base = _spark_xxhash_longs(42, r.id)
        assert r._seed == base
        assert r.q == _spark_xxhash_longs(base, R.tag_code("quantity"))


def test_schema_and_count(orders):
    assert orders.schema.simpleString() == ORDER_SCHEMA.simpleString()
    assert orders.count() == N


def test_domains(orders, vocabulary):
    stats = orders.agg(
        F.min("order_id"), F.max("order_id"), F.countDistinct("order_id"),
        F.min("quantity"), F.max("quantity"),
        F.min("unit_price"), F.max("unit_price"),
        F.max("discount_percent"), F.max("tax_percent"), F.max("shipping_cost"),
        F.min("order_date"), F.max("order_date"),
        F.count(F.when(F.abs(F.col("total_price") - F.col("quantity") * F.col("unit_price")) > 0.005, 1)),
    ).first()
    assert stats[0] == "ORD-0000000000" and stats[1] == f"ORD-{N - 1:010d}" and stats[2] == N
    assert (stats[3], stats[4]) == (1, 10)
    assert 5.0 <= stats[5] and stats[6] <= 500.0
    assert stats[7] <= 30.0 and stats[8] <= 20.0 and stats[9] <= 50.0
    assert "2020-01-01T00:00:00" <= stats[10] and stats[11] <= "2025-01-01T00:00:00"
    assert stats[12] == 0
    sample = orders.limit(500).collect()
    for r in sample:
        assert re.fullmatch(r"CUST-\d{8}", r.customer_id) and 1 <= int(r.customer_id[5:]) <= 1_000_000
        assert re.fullmatch(r"PROD-\d{6}", r.product_id) and 1 <= int(r.product_id[5:]) <= 50_000
        assert re.fullmatch(r"[A-Z0-9]{8} [A-Z0-9]{10}", r.customer_name)
        assert re.fullmatch(r"[a-z0-9]{10}@email\.com", r.customer_email)
        assert re.fullmatch(r"[A-Z0-9]{6}", r.postal_code)
        assert r.product_name in vocabulary.products[r.product_category]
        assert r.city in vocabulary.cities[r.country]
        assert r.payment_method in vocabulary.payment_methods
        assert r.order_status in vocabulary.order_statuses
        assert r.customer_review is None or re.fullmatch(r"[A-Z0-9]{50}", r.customer_review)
        assert r.customer_rating is None or 1 <= r.customer_rating <= 5


def test_null_rates(orders):
    counts = orders.agg(*[F.count(c).alias(c) for c in ORDER_COLUMNS]).first().asDict()
    expected = {"shipping_date": 0.2, "delivery_date": 0.3, "customer_rating": 0.3, "customer_review": 0.7}
    for column in ORDER_COLUMNS:
        rate = 1 - counts[column] / N
        assert abs(rate - expected.get(column, 0.0)) < 0.02, column


def test_every_category_is_used_evenly(orders, vocabulary):
    counts = {r[0]: r[1] for r in orders.groupBy("product_category").count().collect()}
    assert set(counts) == set(vocabulary.categories)
    assert max(counts.values()) - min(counts.values()) < 0.03 * N


def test_partitioning_changes_nothing(spark, vocabulary):
    a = synthetic.generate_orders(spark, 3000, seed=7, vocabulary=vocabulary, partitions=2)
    b = synthetic.generate_orders(spark, 3000, seed=7, vocabulary=vocabulary, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic.generate_orders(spark, 3000, seed=8, vocabulary=vocabulary, partitions=2)
    assert a.exceptAll(c).count() == 3000


def test_zero_rows(spark, vocabulary):
    assert synthetic.generate_orders(spark, 0, vocabulary).count() == 0


def test_large_vocabularies_are_whole(spark):
    entries = spark.range(10_001).select(
        F.lit("category").alias("kind"),
        F.lit(None).cast("string").alias("parent"),
        F.col("id").cast("string").alias("value"),
        F.col("id").cast("int").alias("position"),
    )
    assert len(synthetic.vocabulary_from_table(entries).categories) == 10_001


def test_vocabulary_lists_follow_positions(spark):
    entries = spark.createDataFrame(
        [("category", None, "B", 1), ("category", None, "A", 0), ("product", "A", "a2", 1), ("product", "A", "a1", 0)],
        "kind string, parent string, value string, position int",
    )
    vocabulary = synthetic.vocabulary_from_table(entries)
    assert vocabulary.categories == ["A", "B"]
    assert vocabulary.products == {"A": ["a1", "a2"]}
