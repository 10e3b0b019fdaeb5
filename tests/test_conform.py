"""Conforming rows to the declared record, and the strict Avro write."""

import pytest
from pyspark.sql import functions as F

from formatbench.operators.conform import avro_schema_violations, conform_schema
from formatbench.schema import ORDER_COLUMNS, ORDER_SCHEMA, STORED_ORDER_SCHEMA


def _order(order_id, rating, discount=1.5, category="Books", name=" Ana  "):
    values = {c: f"{c}-value" for c in ORDER_COLUMNS}
    values.update(
        order_id=order_id,
        customer_name=name,
        product_category=category,
        quantity=2,
        unit_price=5.0,
        total_price=10.0,
        discount_percent=discount,
        tax_percent=1.0,
        shipping_cost=2.0,
        customer_rating=rating,
        shipping_date=None,
    )
    return tuple(values[c] for c in ORDER_COLUMNS)


@pytest.fixture(scope="module")
def stored(spark):
    # Invented orders with NaN, fractional and missing ratings and a missing id, made up for the test.
    rows = [
        _order("A", 3.0),
        _order("B", 4.5),
        _order("C", float("nan")),
        _order("D", None),
        _order("E", -3.9),
        _order("F", 5.0, discount=float("nan")),
        _order("F", 5.0, discount=float("nan")),
        _order(None, 1.0, category=None),
    ]
    return spark.createDataFrame(rows, STORED_ORDER_SCHEMA)


def test_nan_becomes_null_and_rating_truncates(stored):
    rows = {r.order_id: r for r in conform_schema(stored).collect()}
    assert [rows[k].customer_rating for k in "ABCDE"] == [3, 4, None, None, -3]
    assert rows["F"].discount_percent is None
    assert rows["A"].customer_name == " Ana  "
    assert conform_schema(stored).schema.simpleString() == ORDER_SCHEMA.simpleString()
    assert conform_schema(stored).count() == stored.count()


def test_violations_group_by_order_and_column(stored):
    found = sorted((tuple(r) for r in avro_schema_violations(conform_schema(stored)).collect()), key=str)
    expected = [("F", "discount_percent", 2), (None, "order_id", 1), (None, "product_category", 1)]
    assert found == sorted(expected, key=str)
