"""Benchmarking file formats on one table: write, size, scan, filter, aggregate.

For each requested format the comparison writes the whole table (Parquet with
Snappy; Avro uncompressed under the declared record after conforming; CSV with
a header; JSON Lines) to ``<root>/<format>/orders.<format>``, measures the
stored size of its data files, then times three reads of the stored copy: a
full scan, a read of one category (the filter inside the timing) and the
category totals. Reads end in Spark's ``noop`` sink so every column is decoded
and nothing else is written, and row counts are taken with ``observe`` in the
same pass. A failing format is logged and reported with status ``failed``; the
others still run.

Every write reads the input again. Store computed rows first (``stage``), so that
write times measure writing. Rows that would break the strict Avro schema are
counted before, so a doomed Avro write fails fast.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.operators.aggregate import category_totals, filter_category
from formatbench.operators.conform import any_required_null, conform_schema
from formatbench.schema import ORDER_COLUMNS, ORDER_SCHEMA, REQUIRED_COLUMNS
from formatbench.sources import formats

log = logging.getLogger(__name__)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("format", T.StringType(), False),
        T.StructField("storage_mb", T.DoubleType(), True),
        T.StructField("write_time_sec", T.DoubleType(), True),
        T.StructField("read_full_time_sec", T.DoubleType(), True),
        T.StructField("read_sample_time_sec", T.DoubleType(), True),
        T.StructField("aggregation_time_sec", T.DoubleType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_filtered", T.LongType(), True),
        T.StructField("groups", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
    ]
)

MIB = 1048576.0


def requested_formats(names: Iterable[str] | None) -> list[str]:
    """Canonical format names in request order; duplicates once, unknown names skipped with a warning."""
    if names is None:
        return list(formats.FORMATS)
    chosen: list[str] = []
    for name in names:
        fmt = formats.canonical_format(name)
        if fmt is None:
            log.warning("unknown format %r skipped", name)
        elif fmt not in chosen:
            chosen.append(fmt)
    return chosen


def dataset_path(root: str, fmt: str, table: str = "orders") -> str:
    """Where a format's copy of a table goes: ``<root>/<format>/<table>.<format>``."""
    name = fmt.lower()
    return f"{root.rstrip('/')}/{name}/{table}.{name}"


def is_order_table(df: DataFrame) -> bool:
    """Whether ``df`` carries every declared order column."""
    return all(c in df.columns for c in ORDER_COLUMNS)


def avro_input(df: DataFrame) -> tuple[DataFrame, T.StructType]:
    """The rows and record schema an Avro copy is written with.

    Order tables are conformed and written under the declared record, whose
    first 19 fields are required; other tables keep their own schema.
    """
    if is_order_table(df):
        return conform_schema(df), ORDER_SCHEMA
    return df, df.schema


def _observed_noop(df: DataFrame, name: str) -> tuple[float, int]:
    """Run ``df`` into the noop sink; return elapsed seconds and the row count seen."""
    observation = Observation(name)
    start = time.perf_counter()
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    elapsed = time.perf_counter() - start
    return elapsed, int(observation.get["rows"])


def _failed(fmt: str, error: str) -> dict:
    return {
        "format": fmt,
        "storage_mb": None,
        "write_time_sec": None,
        "read_full_time_sec": None,
        "read_sample_time_sec": None,
        "aggregation_time_sec": None,
        "rows_read": None,
        "rows_filtered": None,
        "groups": None,
        "status": "failed",
        "error": error,
    }


def rows_missing_required(df: DataFrame, required: Sequence[str] | None = None) -> int:
    """Rows with a null in one of ``required`` (default: the order record's required columns).

    Order rows are conformed first, so NaN counts as missing.
    """
    columns = list(REQUIRED_COLUMNS if required is None else required)
    if not columns:
        return 0
    rows = conform_schema(df) if is_order_table(df) else df
    return rows.where(any_required_null(columns)).count()


def stage(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored once as Parquet at ``path``, so that computed rows aren't computed again for each write."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def clear_dataset(df: DataFrame, path: str, fmt: str, schema: T.StructType | None) -> None:
    """Replace a stored copy by an empty one, so that none of an earlier run stands in for a failed write."""
    formats.write_table(df.limit(0), path, fmt, schema)


def compare_formats(
    df: DataFrame,
    root: str,
    formats_requested: Sequence[str] | None = None,
    category: str = "Electronics",
    key: str = "product_category",
    results_path: str | None = None,
) -> DataFrame:
    """Write, size and time each requested format on ``df``; one metrics row per format.

    Output columns: format, storage_mb, write_time_sec, read_full_time_sec,
    read_sample_time_sec, aggregation_time_sec, rows_read, rows_filtered,
    groups, status ('ok' or 'failed') and error. Times are wall seconds.
    ``results_path``, if given, receives the metrics as CSV with a header.
    """
    spark = df.sparkSession
    chosen = requested_formats(formats_requested)
    required_nulls = rows_missing_required(df) if "Avro" in chosen and is_order_table(df) else 0
    rows = []
    for fmt in chosen:
        try:
            rows.append(_run_format(spark, df, root, fmt, category, key, required_nulls))
        except Exception as error:  # a failing format is reported, the rest continue
            log.exception("format %s failed", fmt)
            rows.append(_failed(fmt, f"{type(error).__name__}: {error}"))
    metrics = spark.createDataFrame(rows, METRICS_SCHEMA)
    if results_path:
        formats.write_csv(metrics.coalesce(1), results_path)
    return metrics


def _run_format(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    fmt: str,
    category: str,
    key: str,
    required_nulls: int,
) -> dict:
    path = dataset_path(root, fmt)
    if fmt == "Avro":
        data, schema = avro_input(source)
        if required_nulls:
            clear_dataset(data, path, fmt, schema)
            log.warning("Avro skipped: %d rows hold a null in a required column", required_nulls)
            return _failed(
                fmt, f"{required_nulls} rows hold a null in a required column of the Avro record"
            )
    else:
        data, schema = source, source.schema

    read_schema = None if fmt in ("Parquet", "Avro") else schema

    start = time.perf_counter()
    formats.write_table(data, path, fmt, schema if fmt == "Avro" else None)
    write_time = time.perf_counter() - start
    size_bytes = formats.storage_size(spark, path)

    def stored() -> DataFrame:
        return formats.read_table(spark, path, fmt, read_schema)

    full_time, rows_read = _observed_noop(stored(), f"{fmt}-full")
    sample_time, rows_filtered = _observed_noop(filter_category(stored(), category, key), f"{fmt}-sample")
    agg_time, groups = _observed_noop(category_totals(stored(), key=key), f"{fmt}-aggregate")
    return {
        "format": fmt,
        "storage_mb": size_bytes / MIB,
        "write_time_sec": write_time,
        "read_full_time_sec": full_time,
        "read_sample_time_sec": sample_time,
        "aggregation_time_sec": agg_time,
        "rows_read": rows_read,
        "rows_filtered": rows_filtered,
        "groups": groups,
        "status": "ok",
        "error": None,
    }

