"""Round trips: write a table in a format, read it back, count what changed.

The comparison is a multiset difference in one pass: the input rows tagged +1
and the read-back rows tagged -1 are grouped by a 128-bit digest of all columns
and their tags summed (map-side first), so that long rows needn't be shuffled. A
positive sum is input rows that did not come back (``missing``), a negative
sum rows that came back but were not written (``extra``). The digest treats null
as equal to null and NaN as equal to NaN, and timestamps compare to the
microsecond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.plans.compare import MIB, dataset_path, rows_missing_required
from formatbench.schema import ORDER_SCHEMA
from formatbench.sources import formats

ROUNDTRIP_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("format", T.StringType(), False),
        T.StructField("rows_in", T.LongType(), True),
        T.StructField("rows_out", T.LongType(), True),
        T.StructField("missing", T.LongType(), True),
        T.StructField("extra", T.LongType(), True),
        T.StructField("size_mb", T.DoubleType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row. Nulls leave a hash as it is, so where they stand is hashed as well."""
    values = [F.col(f"`{c}`") for c in columns]
    nulls = F.concat(F.lit(""), *[F.when(value.isNull(), "1").otherwise("0") for value in values])
    return [F.xxhash64(F.lit(seed), nulls, *values).alias(f"_digest{seed}") for seed in (1, 2)]


def row_balance(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """For every distinct row its digest, how often it is in either table, and in ``expected`` more than in ``actual``."""
    digest = row_digest(expected.columns)
    tagged = expected.select(*digest, F.lit(1).alias("_side")).unionByName(
        actual.select(*digest, F.lit(-1).alias("_side"))
    )
    return tagged.groupBy("_digest1", "_digest2").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_side").alias("_net")
    )


def multiset_difference(expected: DataFrame, actual: DataFrame) -> tuple[int, int, int, int]:
    """(rows in ``expected``, rows in ``actual``, expected-minus-actual, actual-minus-expected)."""
    totals = row_balance(expected, actual).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_net") > 0, F.col("_net"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("_net") < 0, -F.col("_net"))), F.lit(0)).alias("extra"),
    ).first()
    more = totals.missing - totals.extra
    return (totals.rows + more) // 2, (totals.rows - more) // 2, totals.missing, totals.extra


def roundtrip(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table_name: str,
    formats_requested: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> list[tuple]:
    """Write ``df`` in each format under ``root``, read it back under ``schema`` and compare.

    ``schema`` (default ``df.schema``) is the record the rows are written and
    read under; non-nullable fields are required in Avro. A format whose write
    fails (such as Avro meeting a null in a required field) is ``failed`` with
    null counts. Returns rows of ``ROUNDTRIP_SCHEMA``.
    """
    schema = schema or df.schema
    required = [f.name for f in schema.fields if not f.nullable]
    results = []
    chosen = [formats.canonical_format(f) or f for f in (formats_requested or formats.FORMATS)]
    required_nulls = rows_missing_required(df, required) if "Avro" in chosen else 0
    for fmt in chosen:
        path = dataset_path(root, fmt, table_name)
        if fmt == "Avro" and required_nulls:
            results.append((table_name, fmt, None, None, None, None, None, "failed"))
            continue
        try:
            formats.write_table(df, path, fmt, schema if fmt == "Avro" else None)
        except Exception:
            results.append((table_name, fmt, None, None, None, None, None, "failed"))
            continue
        back = formats.read_table(spark, path, fmt, schema)
        rows_in, rows_out, missing, extra = multiset_difference(df, back)
        size = formats.storage_size(spark, path) / MIB
        results.append((table_name, fmt, rows_in, rows_out, missing, extra, size, "ok"))
    return results


def roundtrip_orders(spark: SparkSession, conformed: DataFrame, root: str) -> DataFrame:
    """Round trip of conformed order rows through all four formats, under the declared record."""
    rows = roundtrip(spark, conformed, root, "orders", schema=ORDER_SCHEMA)
    return spark.createDataFrame(rows, ROUNDTRIP_SCHEMA).select(
        "format", "rows_in", "rows_out", "missing", "extra", "status"
    )


def roundtrip_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Round trip of several tables, each under its own schema, through all four formats."""
    rows = []
    for name, df in tables.items():
        rows.extend(roundtrip(spark, df, f"{root.rstrip('/')}/{name}", name))
    return spark.createDataFrame(rows, ROUNDTRIP_SCHEMA).select(
        "table_name", "format", "rows_in", "rows_out", "missing", "extra"
    )
