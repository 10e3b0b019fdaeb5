"""Recorded results by machine, against earlier runs and over the number of records."""

import datetime

from formatbench.operators import trends

RESULTS = "run_id long, test_type string, record_count long, format string, storage_mb double, write_time_sec double, read_full_time_sec double, read_sample_time_sec double, aggregation_time_sec double, host string, started_at timestamp"


def day(number):
    return datetime.datetime(2024, 1, number)


def results(spark, *runs):
    return spark.createDataFrame([(run, "quick", records, fmt, size, None, None, None, None, host, day(started)) for run, records, fmt, size, host, started in runs], RESULTS)


def test_each_result_gets_the_setup_of_its_time(spark):
    hosts = spark.createDataFrame([("h", day(5), 4, None, "ssd"), ("h", day(5), 4, None, "ssd"), ("h", day(9), 8, 32, "NVMe")], "host string, valid_from timestamp, cores int, memory_gb int, storage_type string")
    table = results(spark, (1, 1_000_000, "csv", 2.0, "h", 4), (2, 500_000, "CSV", 3.0, "h", 5), (3, 0, "CSV", 4.0, "h", 9), (4, 1_000_000, "CSV", 5.0, "other", 9), (4, 1_000_000, "CSV", 5.0, "other", 9), (5, 1, "CSV ", 5.0, "h", 9))
    found = {row.storage_type: row for row in trends.results_by_environment(table, hosts).collect()}
    assert {kind: (row.cores, row.runs, row.storage_mb_per_million) for kind, row in found.items()} == {None: (None, 2, 3.5), "ssd": (4, 1, 6.0), "nvme": (8, 1, None)}


def test_failed_runs_are_passed_over(spark):
    table = results(spark, (1, 10, "Avro", 2.0, "h", 1), (2, 10, "Avro", float("nan"), "h", 2), (3, 10, "avro", 3.0, "h", 3), (4, 20, "Avro", 9.0, "h", 4), (5, 10, "Avro", 0.0, "h", 3), (6, 10, "Avro", 1.0, "h", 6))
    found = trends.change_since_previous_run(table).orderBy("run_id").collect()
    assert [tuple(row)[3:] for row in found] == [(2.0, None, None, None), (3.0, 1, 2.0, 1.5), (9.0, None, None, None), (0.0, 3, 3.0, 0.0), (1.0, 5, 0.0, None)]


def test_lines_need_different_record_counts(spark):
    table = results(spark, (1, 1_000_000, "JSON", 3.0, "h", 1), (2, 3_000_000, "JSON", 7.0, "h", 2), (3, 7, "CSV", 0.1, "h", 1), (4, 7, "CSV", 0.3, "h", 2))
    found = {row.format: tuple(row)[2:] for row in trends.metric_growth(table, records=2_000_000).collect()}
    assert found == {"JSON": (2, 2.0, 1.0, 5.0), "CSV": (2, None, None, None)}
