"""Reading and writing tables as Parquet, Avro, CSV and JSON Lines.

Every writer replaces its target folder and produces a directory of part
files, one per task, so writes and reads stay parallel at any size. Options are
set per read and write, never on the session, because the session belongs to
the caller.

Format choices, and why:

* Parquet is written with Snappy compression.
* Avro is written uncompressed under an explicit record schema derived from the
  table's ``StructType``; a non-nullable field makes the write fail on a null.
  The Avro data source is addressed by its class name, which works wherever the
  Avro module is on the classpath even if the short name ``avro`` is not
  registered.
* CSV has a header per file, ``"`` as both quote and escape (inner quotes are
  doubled), no white-space trimming, null and the empty string both written as
  an empty field, and timestamps to the microsecond. Reads honour quoted line
  breaks (``multiLine``); each part file is then read by one task, and the
  writer's many part files keep the read parallel.
* JSON Lines spells out nulls and keeps timestamps to the microsecond.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.functions.predicates import filter_condition
from formatbench.schema import AGGREGATE_COLUMNS, avro_schema_json

# Canonical format names, in the order a comparison reports them.
FORMATS: tuple[str, ...] = ("Parquet", "Avro", "CSV", "JSON")

AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

_MICROS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_MICROS_TZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": _MICROS_NTZ,
    "timestampFormat": _MICROS_TZ,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
    "timestampNTZFormat": _MICROS_NTZ,
    "timestampFormat": _MICROS_TZ,
}

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": _MICROS_NTZ,
    "timestampFormat": _MICROS_TZ,
}

JSON_READ_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": _MICROS_NTZ,
    "timestampFormat": _MICROS_TZ,
}


def canonical_format(name: str | None) -> str | None:
    """The canonical spelling of a format name, matched case-insensitively.

    ``'csv'``, ``'Csv'`` and ``'CSV'`` all give ``'CSV'``; an unknown name gives None.
    """
    if name is None:
        return None
    lowered = str(name).strip().lower()
    for fmt in FORMATS:
        if fmt.lower() == lowered:
            return fmt
    return None


def _require_format(fmt: str) -> str:
    canonical = canonical_format(fmt)
    if canonical is None:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return canonical


def nullable_schema(schema: T.StructType) -> T.StructType:
    """The schema with every field nullable, as readers hand data back."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


# ---------------------------------------------------------------- writers


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as Snappy-compressed Parquet, replacing ``path``."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def write_avro(df: DataFrame, path: str, schema: T.StructType | None = None) -> str:
    """Write ``df`` as uncompressed Avro under a record schema, replacing ``path``.

    The record schema comes from ``schema`` (default: ``df.schema``). Fields it
    declares non-nullable are required: a null in one fails the job. Callers
    that hold order rows conform them first (see ``write_order_avro``).
    """
    schema = schema or df.schema
    (
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        .write.mode("overwrite")
        .format(AVRO_SOURCE)
        .option("avroSchema", avro_schema_json(schema))
        .option("compression", "uncompressed")
        .save(path)
    )
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header per file, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines with nulls spelled out, replacing ``path``."""
    df.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(path)
    return path


def write_table(df: DataFrame, path: str, fmt: str, schema: T.StructType | None = None) -> str:
    """Write ``df`` to ``path`` in format ``fmt`` (matched case-insensitively)."""
    fmt = _require_format(fmt)
    if fmt == "Parquet":
        return write_parquet(df, path)
    if fmt == "Avro":
        return write_avro(df, path, schema)
    if fmt == "CSV":
        return write_csv(df, path)
    return write_json(df, path)


# ---------------------------------------------------------------- readers


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a Parquet dataset, as stored."""
    return spark.read.parquet(path)


def scan_avro(spark: SparkSession, path: str) -> DataFrame:
    """Every row of an Avro dataset, under the schema embedded in its files."""
    return spark.read.format(AVRO_SOURCE).load(path)


def scan_csv_dataset(
    spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str
) -> DataFrame:
    """A CSV dataset written by ``write_csv``, read under ``schema``.

    Without a schema the column types are inferred, which turns ISO dates into
    timestamps and digit-only text into numbers; pass a schema where one is known.
    """
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **options})
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(nullable_schema(schema)).csv(path)


def scan_json_dataset(
    spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str
) -> DataFrame:
    """A JSON Lines dataset, read under ``schema`` (inferred, with sorted columns, if None)."""
    reader = spark.read.options(**{**JSON_READ_OPTIONS, **options})
    if schema is None:
        return reader.json(path)
    return reader.schema(nullable_schema(schema)).json(path)


def read_table(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a dataset of format ``fmt``.

    Parquet and Avro use the schema embedded in their files and are then cast
    to ``schema`` when one is given; CSV and JSON are parsed under ``schema``.
    """
    fmt = _require_format(fmt)
    if fmt in ("Parquet", "Avro"):
        df = scan_parquet(spark, path) if fmt == "Parquet" else scan_avro(spark, path)
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "CSV":
        return scan_csv_dataset(spark, path, schema)
    return scan_json_dataset(spark, path, schema)


def read_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Only the named columns, in the order given; default the aggregate's four.

    Names must match exactly; an unknown name raises. On a file scan the
    projection reaches the reader, so only those columns are decoded.
    """
    columns = list(AGGREGATE_COLUMNS if columns is None else columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def read_filtered(df: DataFrame, filters: Iterable | Column | None = None) -> DataFrame:
    """Rows matching ``(column, op, value)`` filter tuples (see ``filter_condition``)."""
    condition = filter_condition(filters, df.schema)
    return df if condition is None else df.where(condition)


def storage_size(spark: SparkSession, path: str) -> int:
    """Bytes of the data files under ``path``; 0 if it is missing or empty.

    Spark's file listing skips names starting with ``_`` or ``.``, so
    ``_SUCCESS`` markers, ``.crc`` checksums and ``_temporary`` leftovers are not
    counted. Only file lengths are read, never content.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("length")
        )
    except AnalysisException:
        return 0
    total = files.agg(F.sum("length")).first()[0]
    return int(total or 0)


__all__ = [
    "AVRO_SOURCE",
    "FORMATS",
    "canonical_format",
    "nullable_schema",
    "read_columns",
    "read_filtered",
    "read_table",
    "scan_avro",
    "scan_csv_dataset",
    "scan_json_dataset",
    "scan_parquet",
    "storage_size",
    "write_avro",
    "write_csv",
    "write_json",
    "write_parquet",
    "write_table",
]
