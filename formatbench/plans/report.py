"""Markdown reports of format comparisons.

A report has one table with every measured value, its rank among the formats and
its multiple of the best, and a closing paragraph that names the most compact
format and says how far others are behind Parquet. All runs of a results table
are rendered by one grouped aggregate; a run has at most one row per format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.operators import ranking
from formatbench.operators.aggregate import profile_dataset
from formatbench.operators.bench import METRICS, clean_results, format_rank_column


def _behind_parquet(metric: str, what: str) -> Column:
    """A sentence on the largest value of ``metric`` against Parquet's; null without one."""
    of_metric = F.when(F.col("metric") == metric, F.col("value"))
    parquet = F.max(F.when(F.col("format") == "Parquet", of_metric))
    times = F.try_divide(F.max(of_metric), parquet)
    return F.when(times.isNotNull(), F.format_string(f"Up to %.1f times Parquet's {what}.", times))


def render_reports(results: DataFrame, by: list[str], title: Column) -> DataFrame:
    """``by`` and a ``report`` for each run with a measured value; ``title`` is built from the columns ``by``."""
    ranked = ranking.rank_by_metric(results, "format", METRICS, by=by, tiebreak=format_rank_column(F.col("format")))
    best = F.min("value").over(Window.partitionBy(*by, "metric"))
    multiple = F.coalesce(F.format_string("%.2f", F.try_divide("value", best)), F.lit("-"))
    place = F.array_position(F.array(*map(F.lit, METRICS)), F.col("metric"))
    line = F.format_string("| %s | %d | %s | %.4f | %s |", "metric", "rank", "format", "value", "multiple")
    lines = ranked.withColumn("multiple", multiple).withColumn("line", F.struct(place, "rank", line.alias("text")))
    compact = F.max(F.when((F.col("metric") == "storage_mb") & (F.col("rank") == 1), F.col("format")))
    runs = lines.groupBy(*by).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("line")), lambda row: row["text"]), "\n").alias("_table"),
        F.concat_ws(
            " ",
            F.concat(compact, F.lit(" is the most compact.")),
            _behind_parquet("storage_mb", "size"),
            _behind_parquet("read_full_time_sec", "scan time"),
        ).alias("_closing"),
    )
    head = F.lit("| measure | rank | format | value | of best |\n|---|---|---|---|---|")
    return runs.select(*by, F.concat_ws("\n", title, F.lit(""), head, "_table", F.lit(""), "_closing").alias("report"))


def run_reports(results: DataFrame) -> DataFrame:
    """A report for every recorded run: run_id, test_type, record_count, report."""
    title = F.format_string("# Run %d: %s test of %d orders on %s", "run_id", "test_type", "record_count", "host")
    return render_reports(clean_results(results), ["run_id", "test_type", "record_count", "host"], title).drop("host")


def write_report(metrics: DataFrame, dataset: DataFrame, test_type: str, path: str) -> str:
    """Render the metrics of comparing formats on ``dataset`` as a Markdown report and save it as text under ``path``.

    The title tells how many rows and columns the dataset has, and how many MiB of
    values, whatever the format.
    """
    measured = metrics.where(F.col("status") == "ok").withColumn("run", F.lit(0))
    size = profile_dataset(dataset).agg(F.max("row_count").alias("rows"), F.max("column_count").alias("columns"), F.sum("logical_bytes").alias("bytes")).first()
    title = F.lit(f"# {test_type} test of {size.rows} orders\n\n{size.columns} columns, {(size.bytes or 0) / 2**20:.1f} MiB of values")
    render_reports(measured, ["run"], title).select("report").coalesce(1).write.mode("overwrite").text(path)
    return path
