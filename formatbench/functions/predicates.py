"""Filters given as ``(column, operator, value)`` tuples, folded into one Column.

A list of tuples is their AND; a list of lists of tuples is the OR of those
ANDs; ``None`` keeps every row. The operators are ``=`` and ``==``, ``!=``,
``<``, ``<=``, ``>``, ``>=``, ``in`` and ``not in`` (the last two take a list).

Null and NaN follow IEEE and SQL three-valued logic rather than Spark's
ordering of NaN above every number:

* a null satisfies no operator except ``not in``, which keeps nulls unless the
  list itself holds a null;
* NaN, in the column or in the value, satisfies only ``!=`` and ``not in``.

Strings compare exactly by code point (Spark's binary UTF-8 order).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPARISONS = ("=", "==", "!=", "<", "<=", ">", ">=")
OPERATORS = COMPARISONS + ("in", "not in")


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _column_is_floating(name: str, schema: T.StructType | None) -> bool:
    if schema is None or name not in schema.fieldNames():
        return True
    return isinstance(schema[name].dataType, (T.DoubleType, T.FloatType))


def predicate(name: str, op: str, value, schema: T.StructType | None = None) -> Column:
    """One ``(column, operator, value)`` test as a Column.

    The result is null only for rows that do not satisfy the test, so it can be
    used directly in a ``where`` and combined with AND and OR. Plain
    comparisons stay plain, so a file scan can push them down.
    """
    op = op.strip().lower() if isinstance(op, str) else op
    if op not in OPERATORS:
        raise ValueError(f"unknown filter operator {op!r}; expected one of {', '.join(OPERATORS)}")
    col = F.col(f"`{name}`")
    floating = _column_is_floating(name, schema)
    not_nan = ~F.isnan(col) if floating else F.lit(True)

    if op in ("in", "not in"):
        if isinstance(value, (str, bytes)) or not isinstance(value, Iterable):
            raise ValueError(f"operator {op!r} takes a list of values, got {value!r}")
        values = list(value)
        has_null = any(v is None for v in values)
        members = [v for v in values if v is not None and not _is_nan(v)]
        hit = (col.isin(members) & not_nan) if members else F.lit(False)
        if op == "in":
            return hit
        return F.when(col.isNull(), F.lit(not has_null)).otherwise(~F.coalesce(hit, F.lit(False)))

    if value is None:
        return F.lit(False)
    if _is_nan(value):
        return col.isNotNull() if op == "!=" else F.lit(False)
    if op == "!=":
        return col.isNotNull() & (~not_nan | (col != F.lit(value)))
    compare = {
        "=": col == F.lit(value),
        "==": col == F.lit(value),
        "<": col < F.lit(value),
        "<=": col <= F.lit(value),
        ">": col > F.lit(value),
        ">=": col >= F.lit(value),
    }[op]
    return compare if not floating else not_nan & compare


def _conjunction(terms: Sequence, schema: T.StructType | None) -> Column:
    condition = F.lit(True)
    for term in terms:
        if not isinstance(term, (tuple, list)) or len(term) != 3:
            raise ValueError(f"a filter is a (column, operator, value) tuple, got {term!r}")
        name, op, value = term
        condition = condition & predicate(name, op, value, schema)
    return condition


def filter_condition(filters, schema: T.StructType | None = None) -> Column | None:
    """Fold filter tuples into one Column; None (or a Column) passes through.

    ``schema`` tells which columns are floating, so that NaN rules apply only
    where NaN can occur.
    """
    if filters is None or isinstance(filters, Column):
        return filters
    filters = list(filters)
    if not filters:
        return None
    if all(isinstance(f, list) for f in filters):
        condition = F.lit(False)
        for group in filters:
            condition = condition | _conjunction(group, schema)
        return condition
    return _conjunction(filters, schema)
