"""Filter tuples against a plain-Python evaluation of the same rules."""

import math

import pytest
from pyspark.sql import types as T

from formatbench.functions.predicates import filter_condition
from formatbench.sources.formats import read_filtered

SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("x", T.DoubleType()),
    ]
)
# Rows made up for the test, with a null, NaN, case and white-space variants.
ROWS = [
    (1, "Electronics", 1.0),
    (2, "electronics", 2.5),
    (3, "Electronics ", float("nan")),
    (4, None, None),
    (5, "Books", -3.0),
    (6, "", 0.0),
    (7, "Électronique", 10.0),
]


def _python(op, left, right):
    if op == "not in":
        if left is None:
            return None not in right
        if isinstance(left, float) and math.isnan(left):
            return True
        return left not in [v for v in right if v is not None]
    if left is None:
        return False
    if isinstance(left, float) and math.isnan(left):
        return op == "!="
    if op == "in":
        return left in [v for v in right if v is not None]
    return {
        "=": left == right,
        "==": left == right,
        "!=": left != right,
        "<": left < right,
        "<=": left <= right,
        ">": left > right,
        ">=": left >= right,
    }[op]


def _ids(df):
    return sorted(r.id for r in df.collect())


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


CASES = [
    ("name", "=", "Electronics"),
    ("name", "==", "electronics"),
    ("name", "!=", "Electronics"),
    ("name", "<", "Electronics"),
    ("name", ">=", "Electronics"),
    ("name", "in", ["Books", "Electronics "]),
    ("name", "not in", ["Books"]),
    ("name", "not in", ["Books", None]),
    ("x", "=", 1.0),
    ("x", "!=", 1.0),
    ("x", "<", 2.5),
    ("x", "<=", 2.5),
    ("x", ">", 0.0),
    ("x", ">=", -3.0),
    ("x", "in", [1.0, 10.0, float("nan")]),
    ("x", "not in", [1.0, 10.0]),
    ("x", "not in", [None]),
    ("x", "=", float("nan")),
    ("x", "!=", float("nan")),
    ("id", ">", 3),
]


@pytest.mark.parametrize("column,op,value", CASES)
def test_each_operator_matches_python(table, column, op, value):
    index = {"id": 0, "name": 1, "x": 2}[column]
    if isinstance(value, float) and math.isnan(value):
        expected = [r[0] for r in ROWS if op == "!=" and r[index] is not None]
    else:
        expected = [r[0] for r in ROWS if _python(op, r[index], value)]
    assert _ids(read_filtered(table, [(column, op, value)])) == sorted(expected)


def test_list_is_and_and_list_of_lists_is_or(table):
    both = [("x", ">", 0.0), ("name", "!=", "")]
    assert _ids(read_filtered(table, both)) == [1, 2, 7]
    either = [[("name", "=", "Books")], [("x", ">=", 10.0)]]
    assert _ids(read_filtered(table, either)) == [5, 7]


def test_none_keeps_every_row(table):
    assert filter_condition(None) is None
    assert read_filtered(table, None).count() == len(ROWS)


def test_unknown_operator_is_an_error(table):
    with pytest.raises(ValueError):
        read_filtered(table, [("x", "~", 1.0)])


def test_in_needs_a_list(table):
    with pytest.raises(ValueError):
        read_filtered(table, [("name", "in", "Books")])


def test_equality_reaches_the_parquet_scan(spark, tiny):
    df = spark.read.parquet(f"{tiny}/order_records.parquet")
    plan = read_filtered(df, [("product_category", "=", "Electronics")])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_category), EqualTo(product_category,Electronics)]" in plan
