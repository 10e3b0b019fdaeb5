"""Making stored order rows fit the declared record.

An order feed stores missing numbers as NaN and the rating as a double. The
declared record wants SQL nulls and an integer rating, and Avro enforces it:
a null in a required field fails the write. ``conform_schema`` is one
projection, so it fuses into whatever scan or write follows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.schema import ORDER_FIELDS, ORDER_SCHEMA, REQUIRED_COLUMNS


def _conformed(name: str, source: T.DataType, target: T.DataType) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(source, (T.DoubleType, T.FloatType)):
        col = F.nanvl(col, F.lit(None).cast(source))
    if isinstance(target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) and isinstance(
        source, (T.DoubleType, T.FloatType, T.DecimalType)
    ):
        # The cast truncates toward zero, and fails for a value that the declared type can't hold.
        return col.cast(target)
    return col.cast(target) if source != target else col


def conform_schema(df: DataFrame, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """Rows of ``df`` under ``schema``: columns in its order, NaN as null, ratings truncated.

    Every NaN in a floating column becomes null; a floating column declared as
    an integer is truncated toward zero (3.0 gives 3, 4.5 gives 4, -3.9 gives
    -3). Nothing else changes: text keeps its case, white space and Unicode,
    and nulls in required columns stay null (see ``required_null_counts``).
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in fields]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    return df.select(
        *[_conformed(f.name, fields[f.name], f.dataType).alias(f.name) for f in schema.fields]
    )


def any_required_null(columns: list[str] = REQUIRED_COLUMNS) -> Column:
    """True for a row with a null in any of ``columns``."""
    return reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in columns])


def avro_schema_violations(conformed: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The (order_id, column) pairs that would make a strict Avro write fail.

    ``conformed`` is the output of ``conform_schema``. One row per order id and
    required column where at least one row of that id is null there; ``rows``
    counts such rows, repeats included. A null order id is its own group.

    The rows are first cut down to those with some required null (a narrow
    filter that runs before any shuffle), then unpivoted and grouped with a
    partial aggregate, so even a hot order id is combined map-side.
    """
    names = F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in columns])
    return (
        conformed.where(any_required_null(columns))
        .select("order_id", F.explode(F.array_compact(names)).alias("column_name"))
        .groupBy("order_id", "column_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _conformed_select() -> str:
    items = []
    for name, dtype in ORDER_FIELDS:
        if name == "customer_rating":
            items.append(
                "CAST(trunc(CASE WHEN isnan(CAST(CAST(customer_rating AS VARCHAR) AS DOUBLE)) THEN NULL ELSE customer_rating END) AS INTEGER)"
                " AS customer_rating"
            )
        elif isinstance(dtype, T.DoubleType):
            items.append(f"CASE WHEN isnan(CAST(CAST({name} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {name} END AS {name}")
        else:
            items.append(name)
    return "SELECT " + ", ".join(items) + " FROM order_records"


# DuckDB statements: the conformed order rows, and the required-field nulls among them.
# NaN is tested on the value's text form throughout these statements, because
# DuckDB folds isnan() on a Parquet column to false from column statistics,
# which do not record NaN.
CONFORMED_ORDERS_SQL = _conformed_select()

REQUIRED_NULLS_SQL = (
    f"WITH c AS ({CONFORMED_ORDERS_SQL}), u AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT order_id, '{c}' AS column_name FROM c WHERE {c} IS NULL" for c in REQUIRED_COLUMNS
    )
    + ")\nSELECT order_id, column_name, count(*) AS rows FROM u GROUP BY order_id, column_name"
)
