"""Plans of the read-only jobs: no Python evaluation, and scans read only what they need."""

import pytest

from formatbench.plans import jobs

READ_ONLY = [
    "category_totals",
    "category_totals_by_month",
    "dedupe_orders",
    "filter_category",
    "preview",
    "profile_dataset",
    "scan_parquet",
    "read_columns",
    "read_filtered",
    "conform_schema",
    "avro_schema_violations",
    "order_domain_check",
    "rank_part_types_by_brand",
    "best_part_type_by_brand",
    "rank_by_metric",
    "best_by_metric",
    "ratio_to_best",
    "worst_vs_baseline",
    "metric_means_by_format",
    "win_counts_by_format",
    "missing_format_results",
    "storage_size",
    "storage_ratio_by_dataset",
    "storage_by_format_totals",
    "scan_csv",
    "scan_json",
    "export_line_errors",
    "category_totals_from_exports",
    "filter_category_from_exports",
    "generate_orders",
    "benchmark_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_category_totals_reads_four_columns_and_pushes_the_null_filter(spark, tiny):
    plan = _plan(jobs.category_totals(spark, tiny))
    assert "ReadSchema: struct<order_id:string,product_category:string,quantity:int,total_price:double>" in plan
    assert "PushedFilters: [IsNotNull(product_category)]" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_parsers_read_only_their_format(spark, tiny):
    assert "EqualTo(file_format,csv)" in _plan(jobs.scan_csv(spark, tiny))
    assert "EqualTo(file_format,json)" in _plan(jobs.scan_json(spark, tiny))


def test_brand_metrics_aggregate_lines_before_the_join(spark, tiny):
    plan = _plan(jobs.best_part_type_by_brand(spark, tiny))
    join = plan.index("Join")
    assert "HashAggregate(keys=[l_partkey" in plan[join:]


def test_every_job_is_runnable_from_the_command_line():
    from formatbench.__main__ import available_jobs

    catalog = available_jobs()
    assert {"category_totals", "compare_formats", "benchmark_quick", "scan_csv"} <= set(catalog)
    assert all(not name.startswith("_") for name in catalog)


def test_parsed_rows_read_only_the_line_columns_they_use(spark, tiny):
    plan = _plan(jobs.scan_csv(spark, tiny))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<file_path:string,line_no:bigint,file_format:string,text:string>"
