"""Filter tuples against plain Python on generated rows and filters."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from formatbench.sources.formats import read_filtered

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("x", T.DoubleType())])
VALUES = st.one_of(st.none(), st.sampled_from([float("nan"), -1.0, 0.0, 0.5, 2.0, 3.5]))
OPS = st.sampled_from(["=", "==", "!=", "<", "<=", ">", ">=", "in", "not in"])


def _holds(op, left, right):
    if op in ("in", "not in"):
        members = [v for v in right if v is not None and not math.isnan(v)]
        if left is None:
            return op == "not in" and None not in right
        if math.isnan(left):
            return op == "not in"
        found = left in members
        return found if op == "in" else not found
    if left is None or right is None:
        return False
    if math.isnan(left) or math.isnan(right):
        return op == "!="
    return {
        "=": left == right,
        "==": left == right,
        "!=": left != right,
        "<": left < right,
        "<=": left <= right,
        ">": left > right,
        ">=": left >= right,
    }[op]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    xs=st.lists(VALUES, min_size=1, max_size=8),
    clauses=st.lists(
        st.tuples(OPS, VALUES, st.lists(VALUES, max_size=3)), min_size=1, max_size=3
    ),
)
def test_conjunctions_match_python(spark, xs, clauses):
    table = spark.createDataFrame(list(enumerate(xs)), SCHEMA)
    filters = [("x", op, members if op in ("in", "not in") else value) for op, value, members in clauses]
    expected = sorted(
        i for i, x in enumerate(xs) if all(_holds(op, x, v) for _, op, v in filters)
    )
    assert sorted(r.id for r in read_filtered(table, filters).collect()) == expected
