"""Edge cases: null and NaN groups, empty tables, previews and de-duplication."""

import pytest
from pyspark.sql import functions as F

from formatbench.operators.aggregate import (
    category_totals,
    dedupe_orders,
    monthly_category_totals,
    preview,
    profile_dataset,
)
from formatbench.sources import formats

COLUMNS = "order_id string, product_category string, quantity int, total_price double, order_date string"

# Invented rows with a null key, an all-null measure, NaN and a null order id, made up for the test.
ROWS = [
    ("ORD-1", "A", 1, 10.0, "2024-01-05T00:00:00"),
    ("ORD-2", "A", 2, float("nan"), "2024-01-31T23:59:59"),
    (None, "A", 3, 5.0, "2024-02-01T00:00:00"),
    ("ORD-4", "B", 4, None, "2024-13-01T00:00:00"),
    ("ORD-5", None, 5, 7.0, "2024-02-01T00:00:00"),
    ("ORD-6", "a", 6, 1.0, "garbage"),
    ("ORD-1", "A", 1, 10.0, "2024-01-05T00:00:00"),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def test_category_totals_rules(table):
    got = [tuple(r) for r in category_totals(table).collect()]
    assert got == [("A", 25.0, 7, 3), ("B", 0.0, 4, 1), ("a", 1.0, 6, 1)]


def test_monthly_totals_skip_invalid_months(table):
    got = [tuple(r) for r in monthly_category_totals(table).collect()]
    assert got == [("2024-01", "A", 20.0, 4, 3), ("2024-02", "A", 5.0, 3, 0)]


def test_dedupe_keeps_one_copy_and_rows_without_id(table):
    deduped = dedupe_orders(table)
    assert deduped.count() == 6
    assert deduped.where(F.col("order_id") == "ORD-1").count() == 1
    assert deduped.where(F.col("order_id").isNull()).count() == 1


def test_preview_counts_copies_and_puts_null_ids_last(table):
    assert [r.order_id for r in preview(table).collect()] == ["ORD-1", "ORD-1", "ORD-2", "ORD-4", "ORD-5"]


@pytest.mark.parametrize("fmt", ["Parquet", "Avro", "CSV", "JSON"])
def test_empty_tables_round_trip(spark, table, scratch, fmt):
    empty = table.where(F.lit(False))
    path = f"{scratch}/{fmt}"
    formats.write_table(empty, path, fmt)
    back = formats.read_table(spark, path, fmt, empty.schema)
    assert back.count() == 0
    assert category_totals(back).count() == 0


def test_profile_of_an_empty_table(table):
    rows = profile_dataset(table.where(F.lit(False))).collect()
    assert [r.column_name for r in rows] == table.columns
    assert all(r.row_count == 0 and r.nulls == 0 and r.logical_bytes == 0 for r in rows)
