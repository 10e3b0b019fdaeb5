"""Category totals, category filters, previews and dataset profiles.

These are the analytic questions asked of an order table, whichever format it
was read from. Each is a single declarative plan: filters and projections reach
the file scan, and the grouped totals use Spark's partial (map-side) hash
aggregate, so a shuffle carries one row per category per task however skewed
the categories are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.schema import STORED_ORDER_SCHEMA


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def finite(col: Column) -> Column:
    """``col`` with NaN replaced by null, so sums and counts skip it."""
    return F.nanvl(col, F.lit(None).cast("double"))


def category_totals(
    df: DataFrame,
    key: str = "product_category",
    value: str = "total_price",
    units: str = "quantity",
    ident: str = "order_id",
) -> DataFrame:
    """Per category: summed value, summed units and count of order ids.

    One row per non-null ``key``, compared exactly (case and white space
    matter). ``value`` sums its non-null, non-NaN values (0.0 when there are
    none), ``units`` sums as a bigint, and ``ident`` counts its non-null values.
    The output keeps the input column names and is sorted by the key.
    """
    return (
        df.where(_col(key).isNotNull())
        .groupBy(_col(key).alias(key))
        .agg(
            F.coalesce(F.sum(finite(_col(value).cast("double"))), F.lit(0.0)).alias(value),
            F.sum(_col(units).cast("bigint")).alias(units),
            F.count(_col(ident)).alias(ident),
        )
        .orderBy(key)
    )


def filter_category(df: DataFrame, category: str = "Electronics", key: str = "product_category") -> DataFrame:
    """Every row whose ``key`` equals ``category`` exactly, all columns kept.

    The equality is pushed into the file scan, where Parquet can skip row
    groups by their statistics.
    """
    return df.where(_col(key) == F.lit(category))


def preview(df: DataFrame, n: int = 5, key: str = "order_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a per-task top-n, then a merge."""
    return df.orderBy(_col(key).asc_nulls_last()).limit(n)


def dedupe_orders(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per order id: repeated deliveries of an order collapsed.

    Rows that share an order id are copies, equal in all columns, so distinct
    rows are distinct orders. They are found by hashing, combined within each
    task first. Rows without an order id cannot be matched and are all kept.
    """
    # Rows without an id get a number of their own, so that none equals another.
    own_key = F.when(_col(key).isNull(), F.monotonically_increasing_id())
    return df.withColumn("_own", own_key).distinct().drop("_own")


MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])-"


def monthly_category_totals(df: DataFrame) -> DataFrame:
    """Category totals per calendar month of ``order_date`` (``yyyy-MM``).

    Same measures as ``category_totals``. Rows whose order date does not start
    with a valid year and month, or whose category is null, are left out;
    late-arriving rows count in the month they were ordered. Sorted by month
    and category.
    """
    month = F.when(
        F.regexp_like(F.col("order_date"), F.lit(MONTH_PATTERN)), F.substring("order_date", 1, 7)
    )
    return (
        df.where(_col("product_category").isNotNull())
        .withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("month", "product_category")
        .agg(
            F.coalesce(F.sum(finite(F.col("total_price").cast("double"))), F.lit(0.0)).alias("total_price"),
            F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
            F.count(F.col("order_id")).alias("order_id"),
        )
        .orderBy("month", "product_category")
    )


_FIXED_WIDTH = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.BooleanType: 1,
    T.DateType: 4,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def _logical_bytes(field: T.StructField) -> Column:
    col = _col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.sum(F.octet_length(col).cast("bigint")), F.lit(0).cast("bigint"))
    for dtype, width in _FIXED_WIDTH.items():
        if isinstance(field.dataType, dtype):
            return F.count(col) * F.lit(width).cast("bigint")
    if isinstance(field.dataType, T.DecimalType):
        return F.count(col) * F.lit(16).cast("bigint")
    return F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(col))).cast("bigint")), F.lit(0).cast("bigint")
    )


def profile_dataset(df: DataFrame) -> DataFrame:
    """One row per column: position, type, non-null and null counts, logical bytes.

    ``logical_bytes`` sums the UTF-8 length of non-null strings and a fixed
    width for numbers (4 for int, 8 for double and bigint). NaN counts as a
    value. ``row_count`` and ``column_count`` repeat on every row. All of it is
    one aggregate pass over the data; the reshaping happens on its single row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(fields):
        aggs.append(F.count(_col(field.name)).alias(f"_n{i}"))
        aggs.append(_logical_bytes(field).alias(f"_b{i}"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
            F.col(f"_b{i}").alias("logical_bytes"),
        )
        for i, field in enumerate(fields)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("p"), F.col("_rows")).select(
        "p.column_name",
        "p.position",
        "p.data_type",
        "p.non_null",
        "p.nulls",
        "p.logical_bytes",
        F.col("_rows").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
    )


# DuckDB statements over the stored tables (registered as views by name) that
# state what the order-table questions return.

CATEGORY_TOTALS_SQL = """
SELECT product_category,
       coalesce(sum(CASE WHEN isnan(CAST(CAST(total_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE total_price END), 0.0) AS total_price,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       count(order_id) AS order_id
FROM order_records
WHERE product_category IS NOT NULL
GROUP BY product_category
ORDER BY product_category
"""

ELECTRONICS_ORDERS_SQL = "SELECT * FROM order_records WHERE product_category = 'Electronics'"

FIRST_FIVE_ORDERS_SQL = "SELECT * FROM order_records ORDER BY order_id LIMIT 5"

ALL_ORDERS_SQL = "SELECT * FROM order_records"

AGGREGATE_COLUMNS_SQL = "SELECT product_category, total_price, quantity, order_id FROM order_records"


def _profile_sql() -> str:
    parts = []
    for position, field in enumerate(STORED_ORDER_SCHEMA.fields, start=1):
        name = field.name
        if isinstance(field.dataType, T.StringType):
            size = f"coalesce(sum(strlen({name})), 0)"
        else:
            width = 4 if isinstance(field.dataType, T.IntegerType) else 8
            size = f"count({name}) * {width}"
        parts.append(
            f"SELECT '{name}' AS column_name, {position} AS position, "
            f"'{field.dataType.simpleString()}' AS data_type, count({name}) AS non_null, "
            f"count(*) - count({name}) AS nulls, CAST({size} AS BIGINT) AS logical_bytes, "
            f"count(*) AS row_count, {len(STORED_ORDER_SCHEMA.fields)} AS column_count FROM order_records"
        )
    return "\nUNION ALL\n".join(parts)


ORDER_PROFILE_SQL = _profile_sql()

DEDUPED_ORDERS_SQL = """
SELECT * EXCLUDE (_n) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id) AS _n FROM order_records WHERE order_id IS NOT NULL
) WHERE _n = 1
UNION ALL
SELECT * FROM order_records WHERE order_id IS NULL
"""

MONTHLY_CATEGORY_TOTALS_SQL = """
SELECT substr(order_date, 1, 7) AS month, product_category,
       coalesce(sum(CASE WHEN isnan(CAST(CAST(total_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE total_price END), 0.0) AS total_price,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       count(order_id) AS order_id
FROM order_records
WHERE product_category IS NOT NULL AND regexp_matches(order_date, '^[0-9]{4}-(0[1-9]|1[0-2])-')
GROUP BY 1, 2
ORDER BY 1, 2
"""
