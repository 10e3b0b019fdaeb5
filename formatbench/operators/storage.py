"""Storage accounting from file listings.

A listing has one row per stored file (``path``, ``length``, ...), laid out as
``<root>/<area>/<dataset>/<format>/<file...>``. Only data files count: names
after the format folder that start with ``_`` or ``.`` are job markers
(``_SUCCESS``), checksums (``.crc``) or leftovers of unfinished writes
(``_temporary``). Listings may repeat a path; it counts once.

The per-file work is a narrow projection; de-duplication shuffles by path
(evenly spread however many files one dataset has), and the per-dataset sums
combine partially before their shuffle, so a dataset holding a large share of
all files does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIB = 1048576.0


def _is_data_file(parts: Column, format_index: int) -> Column:
    tail = F.slice(parts, format_index + 2, 1 << 20)
    return ~F.exists(tail, lambda c: c.startswith("_") | c.startswith("."))


def data_files(listing: DataFrame, dataset_depth: int = 3) -> DataFrame:
    """Every listed path once: its ``dataset`` and ``format``, and whether it ``is_data`` or a marker or leftover.

    A path's dataset is its first ``dataset_depth`` components
    (``/lake/bench/ds-07-00012``) and its format the next one, lower-cased, so
    ``CSV`` and ``csv`` folders are one. Paths without a format are left out.
    """
    # split('/a/b/c', '/') gives ['', 'a', 'b', 'c']: component k sits at index k.
    parts = F.split(F.col("path"), "/")
    dataset = F.array_join(F.slice(parts, 1, dataset_depth + 1), "/")
    fmt = F.lower(F.try_element_at(parts, F.lit(dataset_depth + 2)))
    files = listing.dropDuplicates(["path"]).select("path", dataset.alias("dataset"), fmt.alias("format"), "length", _is_data_file(parts, dataset_depth + 1).alias("is_data"))
    return files.where(F.col("format").isNotNull() & (F.col("format") != ""))


def dataset_sizes(listing: DataFrame, dataset_depth: int = 3) -> DataFrame:
    """Per dataset and format folder: data files and their bytes.

    Every dataset and format with any listed path gets a row; ``files`` and
    ``size_bytes`` are 0 when no data file is left. Output: dataset, format, files,
    size_bytes, size_mb.
    """
    return data_files(listing, dataset_depth).groupBy("dataset", "format").agg(
        F.count(F.when(F.col("is_data"), F.lit(1))).alias("files"),
        F.coalesce(F.sum(F.when(F.col("is_data"), F.col("length"))), F.lit(0)).cast("bigint").alias("size_bytes"),
    ).withColumn("size_mb", F.col("size_bytes") / F.lit(MIB))


def size_ratios(sizes: DataFrame, baseline: str = "parquet") -> DataFrame:
    """Per dataset and format: size over the dataset's smallest format, and largest over ``baseline``.

    ``ratio_to_best`` is null when the smallest size is 0; ``parquet_factor``
    is null when the dataset has no baseline folder or its size is 0.
    """
    per_dataset = Window.partitionBy("dataset")
    size = F.col("size_bytes").cast("double")
    smallest = F.min(size).over(per_dataset)
    largest = F.max(size).over(per_dataset)
    base = F.max(F.when(F.col("format") == F.lit(baseline), size)).over(per_dataset)
    return sizes.select(
        "dataset",
        "format",
        "size_mb",
        F.when(smallest != 0, size / smallest).alias("ratio_to_best"),
        F.when(base != 0, largest / base).alias("parquet_factor"),
    )


def format_totals(sizes: DataFrame, baseline: str = "parquet") -> DataFrame:
    """Per format over all datasets: datasets, files, bytes, share of all bytes, multiple of ``baseline``.

    ``share`` is null when no format has any bytes; ``vs_parquet`` is null when
    there is no baseline format or it has no bytes. The overall and baseline
    bytes come from a window over the per-format sums, whose rows number the
    distinct format folders, so the listing is read and aggregated once.
    """
    totals = sizes.groupBy("format").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.sum("files").cast("bigint").alias("files"),
        F.sum("size_bytes").cast("bigint").alias("size_bytes"),
    )
    every_format = Window.partitionBy()
    size = F.col("size_bytes").cast("double")
    everything = F.sum(size).over(every_format)
    base = F.max(F.when(F.col("format") == F.lit(baseline), size)).over(every_format)
    return totals.select(
        "format",
        "datasets",
        "files",
        "size_bytes",
        (size / F.lit(MIB)).alias("size_mb"),
        F.when(everything != 0, size / everything).alias("share"),
        F.when(base != 0, size / base).alias("vs_parquet"),
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """A recursive listing of the files under ``root``: path, length, modified_at.

    Spark's file listing already leaves out names starting with ``_`` or ``.``;
    the listing reads file metadata only, never content.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path"), F.col("length"), F.col("modificationTime").alias("modified_at"))
    )


# DuckDB statements over dataset_files: data files and bytes per dataset and
# format folder, and the ratios and totals built on them.
DATASET_SIZES_SQL = """
WITH p AS (
  SELECT string_split(path, '/') AS parts, length FROM (SELECT DISTINCT path, length FROM dataset_files)
), f AS (
  SELECT array_to_string(parts[1:4], '/') AS dataset, lower(parts[5]) AS format, length,
         NOT coalesce(list_bool_or(list_transform(parts[6:], lambda x: starts_with(x, '_') OR starts_with(x, '.'))), false) AS is_data
  FROM p WHERE len(parts) >= 5
), sizes AS (
  SELECT dataset, format,
         count(*) FILTER (WHERE is_data) AS files,
         CAST(coalesce(sum(length) FILTER (WHERE is_data), 0) AS BIGINT) AS size_bytes
  FROM f WHERE format IS NOT NULL AND format <> ''
  GROUP BY dataset, format
)
"""

STORAGE_SIZE_SQL = DATASET_SIZES_SQL + """
SELECT dataset, format, files, size_bytes, size_bytes / 1048576.0 AS size_mb FROM sizes
"""

SIZE_RATIOS_SQL = DATASET_SIZES_SQL + """
SELECT dataset, format, size_bytes / 1048576.0 AS size_mb,
       CAST(size_bytes AS DOUBLE) / nullif(min(size_bytes) OVER (PARTITION BY dataset), 0) AS ratio_to_best,
       CAST(max(size_bytes) OVER (PARTITION BY dataset) AS DOUBLE)
         / nullif(max(CASE WHEN format = 'parquet' THEN size_bytes END) OVER (PARTITION BY dataset), 0) AS parquet_factor
FROM sizes
"""

FORMAT_TOTALS_SQL = DATASET_SIZES_SQL + """
, t AS (
  SELECT format, count(*) AS datasets, CAST(sum(files) AS BIGINT) AS files,
         CAST(sum(size_bytes) AS BIGINT) AS size_bytes
  FROM sizes GROUP BY format
)
SELECT format, datasets, files, size_bytes, size_bytes / 1048576.0 AS size_mb,
       CAST(size_bytes AS DOUBLE) / nullif((SELECT sum(size_bytes) FROM t), 0) AS share,
       CAST(size_bytes AS DOUBLE) / nullif((SELECT max(size_bytes) FROM t WHERE format = 'parquet'), 0) AS vs_parquet
FROM t
"""
