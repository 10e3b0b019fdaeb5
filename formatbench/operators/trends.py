"""How format-comparison results depend on hardware, time and the number of records.

All three questions read a table of results with one row per run and format; the
metrics are those of ``formatbench.operators.bench``. Null and NaN values are left
out, zeros count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.operators.bench import METRICS, clean_results

#: Records in a full run.
FULL_RUN = 10_485_760
PER_MILLION = ["storage_mb_per_million", "write_sec_per_million", "read_full_sec_per_million", "read_sample_sec_per_million", "aggregation_sec_per_million"]


def known(metric: str) -> Column:
    return F.nanvl(F.col(metric).cast("double"), F.lit(None).cast("double"))


def metric_values(results: DataFrame, by_run: bool = True) -> DataFrame:
    """The cleaned ``results`` with a row for each ``metric`` that has a ``value``."""
    pairs = [F.struct(F.lit(metric).alias("metric"), known(metric).alias("value")) for metric in METRICS]
    kept = [name for name in results.columns if name not in METRICS]
    return clean_results(results, by_run).select(*kept, F.inline(F.filter(F.array(*pairs), lambda pair: pair["value"].isNotNull())))


def results_by_environment(results: DataFrame, hosts: DataFrame) -> DataFrame:
    """Size and times per million records for each storage type, core count, memory size and format.

    A result's hardware is the latest setup of its host that isn't later than the
    run; results of a host without one are grouped under nulls. Each setup gets
    the time when the next one replaces it, so a result meets one setup at most.
    """
    setups = hosts.where("valid_from is not null").dropDuplicates(["host", "valid_from"])
    until = F.lead("valid_from").over(Window.partitionBy("host").orderBy("valid_from"))
    setups = setups.select("host", "valid_from", until.alias("valid_until"), F.lower("storage_type").alias("storage_type"), "cores", "memory_gb").alias("setup")
    clean = clean_results(results, by_run=False).select("run_id", "format", "record_count", "host", "started_at", *METRICS).alias("result")
    valid = (F.col("started_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("started_at") < F.col("valid_until")))
    placed = clean.join(setups, (F.col("result.host") == F.col("setup.host")) & valid, "left")
    rate = lambda metric: F.try_divide(1_000_000 * F.sum(known(metric)), F.sum(F.when(known(metric).isNotNull(), F.col("record_count"))))
    return placed.groupBy("storage_type", "cores", "memory_gb", "format").agg(
        F.count_distinct("run_id").alias("runs"), *(rate(metric).alias(name) for metric, name in zip(METRICS, PER_MILLION, strict=True))
    )


def change_since_previous_run(results: DataFrame) -> DataFrame:
    """Every value with that of the latest earlier run of the same test on the same host, and their ratio.

    Runs in which the format or metric has no value are passed over. A series is
    one host's runs of one test, format and metric; each is sorted on its own.
    """
    series = Window.partitionBy("host", "test_type", "record_count", "format", "metric").orderBy("started_at", "run_id")
    previous = lambda name: F.lag(name).over(series)
    return metric_values(results).select(
        "run_id", "format", "metric", "value", previous("run_id").alias("previous_run_id"), previous("value").alias("previous_value")
    ).withColumn("ratio", F.try_divide("value", "previous_value"))


def metric_growth(results: DataFrame, records: int = FULL_RUN) -> DataFrame:
    """Per format and metric, the least-squares line of values over millions of records.

    ``full_run_value`` is the line's value at ``records``. The line is null if all
    runs had the same number of records. Its sums combine before they are shuffled.
    """
    millions = F.col("record_count") / F.lit(1_000_000.0)
    lines = metric_values(results, by_run=False).withColumn("millions", millions).groupBy("format", "metric").agg(
        F.count("*").alias("points"), F.regr_slope("value", "millions").alias("slope"), F.regr_intercept("value", "millions").alias("intercept")
    )
    return lines.withColumn("full_run_value", F.col("intercept") + F.col("slope") * F.lit(records / 1_000_000))


_CLEAN = """
clean AS (
  SELECT DISTINCT * REPLACE (CASE lower(format) WHEN 'parquet' THEN 'Parquet' WHEN 'avro' THEN 'Avro' WHEN 'csv' THEN 'CSV' WHEN 'json' THEN 'JSON' END AS format)
  FROM bench_results WHERE lower(format) IN ('parquet', 'avro', 'csv', 'json'))"""
_VALUES = (
    _CLEAN
    + ",\nvalued AS ("
    + " UNION ALL ".join(f"SELECT run_id, host, test_type, record_count, started_at, format, '{m}' AS metric, {m} AS value FROM clean WHERE {m} IS NOT NULL AND {m}::varchar <> 'nan'" for m in METRICS)
    + ")"
)

RESULTS_BY_ENVIRONMENT_SQL = (
    f"WITH {_CLEAN}, placed AS (SELECT clean.*, lower(storage_type) AS storage_type, cores, memory_gb FROM clean"
    " ASOF LEFT JOIN (SELECT DISTINCT * FROM bench_hosts) setups ON clean.host = setups.host AND clean.started_at >= setups.valid_from)"
    " SELECT storage_type, cores, memory_gb, format, count(DISTINCT run_id) AS runs, "
    + ", ".join(f"1000000 * sum({m}) FILTER ({m}::varchar <> 'nan') / nullif(sum(record_count) FILTER ({m}::varchar <> 'nan'), 0) AS {name}" for m, name in zip(METRICS, PER_MILLION))
    + " FROM placed GROUP BY ALL"
)

CHANGE_SINCE_PREVIOUS_RUN_SQL = f"""
WITH {_VALUES},
compared AS (
  SELECT run_id, format, metric, value, lag(run_id) OVER series AS previous_run_id, lag(value) OVER series AS previous_value
  FROM valued WINDOW series AS (PARTITION BY host, test_type, record_count, format, metric ORDER BY started_at, run_id))
SELECT *, value / nullif(previous_value, 0) AS ratio FROM compared
"""

METRIC_GROWTH_SQL = f"""
WITH {_VALUES},
moments AS (
  SELECT format, metric, count(*) AS points, avg(value) AS y, avg(record_count / 1e6) AS x,
    var_pop(record_count / 1e6) AS spread, covar_pop(value, record_count / 1e6) AS common
  FROM valued GROUP BY format, metric),
lines AS (SELECT *, common / nullif(spread, 0) AS slope FROM moments)
SELECT format, metric, points, slope, y - slope * x AS intercept, y - slope * x + slope * 10.48576 AS full_run_value FROM lines
"""
