"""Questions over recorded format-comparison results.

A results table holds one row per benchmark run and format: storage size and
the write, full-read, filtered-read and aggregation times. Recorded tables are
dirty: exact repeats, format names in any case, missing formats (a failed
format leaves no row), null and zero times. ``clean_results`` fixes the first
two once; the questions then reuse the generic ranking operators per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formatbench.operators import ranking
from formatbench.sources.formats import FORMATS

METRICS: list[str] = [
    "storage_mb",
    "write_time_sec",
    "read_full_time_sec",
    "read_sample_time_sec",
    "aggregation_time_sec",
]

# The four ratio columns: the filtered read has none.
RATIO_METRICS: list[str] = ["storage_mb", "write_time_sec", "read_full_time_sec", "aggregation_time_sec"]
RATIO_NAMES: list[str] = ["storage_ratio", "write_ratio", "read_ratio", "agg_ratio"]


def canonical_format_column(col: Column) -> Column:
    """The canonical spelling of a format name column, matched case-insensitively; else null."""
    lowered = F.lower(col)
    result = F.lit(None).cast("string")
    for fmt in reversed(FORMATS):
        result = F.when(lowered == F.lit(fmt.lower()), F.lit(fmt)).otherwise(result)
    return result


def format_rank_column(col: Column) -> Column:
    """Position of a canonical format in report order (Parquet, Avro, CSV, JSON)."""
    result = F.lit(None).cast("int")
    for position, fmt in reversed(list(enumerate(FORMATS))):
        result = F.when(col == F.lit(fmt), F.lit(position)).otherwise(result)
    return result


def clean_results(results: DataFrame, by_run: bool = True, keep_unknown: bool = False) -> DataFrame:
    """Format names in canonical spelling and exact repeats counted once.

    Names are canonicalised first, so copies that differ only in the case of
    the format name also count once. Rows whose format is none of the four
    are dropped (kept with a null format when ``keep_unknown``). With
    ``by_run`` the rows are hash-partitioned by ``run_id`` before the
    de-duplication, so the de-duplication and every later per-run window or
    aggregate share that one shuffle.
    """
    rows = results.repartition("run_id") if by_run else results
    clean = rows.withColumn("format", canonical_format_column(F.col("format"))).dropDuplicates()
    return clean if keep_unknown else clean.where(F.col("format").isNotNull())


def rank_formats(results: DataFrame) -> DataFrame:
    """Rank the formats of each run by each metric, smallest first, ties in report order."""
    clean = clean_results(results)
    return ranking.rank_by_metric(
        clean, "format", METRICS, by=["run_id"], tiebreak=format_rank_column(F.col("format"))
    ).select("run_id", "metric", "format", "value", "rank")


def best_formats(results: DataFrame) -> DataFrame:
    """The winning format of each run and metric, ties to the format first in report order."""
    clean = clean_results(results)
    return ranking.best_by_metric(
        clean,
        "format",
        METRICS,
        by=["run_id"],
        tiebreak=format_rank_column(F.col("format")),
        best_name="best_format",
    ).select("run_id", "metric", "best_format", "best_value")


def format_ratios(results: DataFrame) -> DataFrame:
    """Each format's storage, write, full read and aggregation as multiples of its run's best."""
    clean = clean_results(results)
    return ranking.ratio_to_best(
        clean, "format", RATIO_METRICS, by=["run_id"], names=RATIO_NAMES
    ).select("run_id", "format", *RATIO_NAMES)


def parquet_factors(results: DataFrame) -> DataFrame:
    """Per run with a Parquet row: largest storage and full-read time over Parquet's."""
    clean = clean_results(results)
    return ranking.worst_vs_baseline(
        clean,
        "format",
        ["storage_mb", "read_full_time_sec"],
        baseline="Parquet",
        by=["run_id"],
        names=["storage_factor", "read_factor"],
    ).select("run_id", "storage_factor", "read_factor")


def metric_means(results: DataFrame) -> DataFrame:
    """Mean of each metric per test type and format, with the number of runs.

    The rows are hash-partitioned by run id once: de-duplication and the
    per-run sums (one row per test type, format and run) need no further
    shuffle, and the final means combine map-side before their small shuffle,
    so a dominant test type does not concentrate rows in one task.
    """
    clean = clean_results(results)
    finite = {m: F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")) for m in METRICS}
    per_run = clean.groupBy("test_type", "format", "run_id").agg(
        *[F.sum(finite[m]).alias(f"_sum_{m}") for m in METRICS],
        *[F.count(finite[m]).alias(f"_n_{m}") for m in METRICS],
    )
    grouped = per_run.groupBy("test_type", "format").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.sum(f"_sum_{m}").alias(f"_sum_{m}") for m in METRICS],
        *[F.sum(f"_n_{m}").alias(f"_n_{m}") for m in METRICS],
    )
    return grouped.select(
        "test_type",
        "format",
        "runs",
        *[F.when(F.col(f"_n_{m}") > 0, F.col(f"_sum_{m}") / F.col(f"_n_{m}")).alias(m) for m in METRICS],
    )


def win_counts(results: DataFrame) -> DataFrame:
    """How many runs each format wins for each metric (formats that never win are absent)."""
    return (
        best_formats(results)
        .groupBy("metric", F.col("best_format").alias("format"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def missing_formats(results: DataFrame) -> DataFrame:
    """For every recorded run, the formats that have no row in it.

    Per run the set of present formats holds at most four names, so the
    per-run set is bounded however many rows a run repeats.
    """
    clean = clean_results(results, keep_unknown=True)
    present = clean.groupBy("run_id").agg(F.collect_set("format").alias("_present"))
    everything = F.array(*[F.lit(f) for f in FORMATS])
    return present.select(
        "run_id", F.explode(F.array_except(everything, F.col("_present"))).alias("format")
    )


# DuckDB statements over bench_results: the cleaned results, their long form,
# and what each question returns.
_CLEAN_RESULTS_SQL = """
WITH c AS (
  SELECT DISTINCT run_id, test_type, record_count,
         CASE lower(format) WHEN 'parquet' THEN 'Parquet' WHEN 'avro' THEN 'Avro'
              WHEN 'csv' THEN 'CSV' WHEN 'json' THEN 'JSON' END AS format,
         storage_mb, write_time_sec, read_full_time_sec, read_sample_time_sec, aggregation_time_sec,
         host, started_at
  FROM bench_results
), k AS (
  SELECT *, CASE format WHEN 'Parquet' THEN 0 WHEN 'Avro' THEN 1 WHEN 'CSV' THEN 2 ELSE 3 END AS k
  FROM c WHERE format IS NOT NULL
), long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT run_id, format, k, '{m}' AS metric, {m} AS value FROM k WHERE {m} IS NOT NULL AND NOT isnan(CAST(CAST({m} AS VARCHAR) AS DOUBLE))"
    for m in METRICS
) + "\n)\n"

RANK_FORMATS_SQL = _CLEAN_RESULTS_SQL + """
SELECT run_id, metric, format, value,
       CAST(row_number() OVER (PARTITION BY run_id, metric ORDER BY value, k) AS INTEGER) AS rank
FROM long
"""

BEST_FORMATS_SQL = _CLEAN_RESULTS_SQL + """
SELECT run_id, metric, first(format ORDER BY value, k) AS best_format, min(value) AS best_value
FROM long GROUP BY run_id, metric
"""

WIN_COUNTS_SQL = _CLEAN_RESULTS_SQL + """
SELECT metric, best_format AS format, count(*) AS wins FROM (
  SELECT run_id, metric, first(format ORDER BY value, k) AS best_format FROM long GROUP BY run_id, metric
) GROUP BY metric, best_format
"""

FORMAT_RATIOS_SQL = _CLEAN_RESULTS_SQL + """
, v AS (
  SELECT run_id, format,
""" + ",\n".join(
    f"         CASE WHEN isnan(CAST(CAST({m} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {m} END AS {m}" for m in RATIO_METRICS
) + """
  FROM k
)
SELECT run_id, format,
""" + ",\n".join(
    f"       {m} / nullif(min({m}) OVER (PARTITION BY run_id), 0) AS {n}"
    for m, n in zip(RATIO_METRICS, RATIO_NAMES)
) + """
FROM v
"""

PARQUET_FACTORS_SQL = _CLEAN_RESULTS_SQL + """
SELECT run_id,
       max(storage_mb) / nullif(max(CASE WHEN format = 'Parquet' THEN storage_mb END), 0) AS storage_factor,
       max(read_full_time_sec) / nullif(max(CASE WHEN format = 'Parquet' THEN read_full_time_sec END), 0) AS read_factor
FROM (
  SELECT run_id, format,
         CASE WHEN isnan(CAST(CAST(storage_mb AS VARCHAR) AS DOUBLE)) THEN NULL ELSE storage_mb END AS storage_mb,
         CASE WHEN isnan(CAST(CAST(read_full_time_sec AS VARCHAR) AS DOUBLE)) THEN NULL ELSE read_full_time_sec END AS read_full_time_sec
  FROM k
)
GROUP BY run_id
HAVING bool_or(format = 'Parquet')
"""

METRIC_MEANS_SQL = _CLEAN_RESULTS_SQL + """
SELECT test_type, format, count(DISTINCT run_id) AS runs,
""" + ",\n".join(f"       avg(CASE WHEN isnan(CAST(CAST({m} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {m} END) AS {m}" for m in METRICS) + """
FROM k GROUP BY test_type, format
"""

MISSING_FORMATS_SQL = _CLEAN_RESULTS_SQL + """
SELECT r.run_id, f.format
FROM (SELECT DISTINCT run_id FROM bench_results) r,
     (VALUES ('Parquet'), ('Avro'), ('CSV'), ('JSON')) f(format)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.run_id = r.run_id AND k.format = f.format)
"""
