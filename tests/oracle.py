"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os


def register_tables(con, folder: str) -> None:
    """Register every ``<name>.parquet`` under ``folder`` as a DuckDB view ``name``."""
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def _normal(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    out = []
    for value in row:
        value = _normal(value)
        if value is None:
            out.append((0, ""))
        elif isinstance(value, float):
            out.append((1, "nan" if math.isnan(value) else f"{value:.4g}"))
        else:
            out.append((2, str(value)))
    return out


def _same(a, b) -> bool:
    a, b = _normal(a), _normal(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns) -> None:
    """Both row lists hold the same rows, in any order, floats compared closely."""
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows from Spark, {len(duck_rows)} from DuckDB"
    left = sorted((tuple(r) for r in spark_rows), key=_key)
    right = sorted((tuple(r) for r in duck_rows), key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for name, x, y in zip(columns, a, b):
            assert _same(x, y), f"row {i} column {name}: Spark {x!r}, DuckDB {y!r}"
