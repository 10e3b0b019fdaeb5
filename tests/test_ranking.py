"""Rankings, winners and ratios on the published five-million-order results, and edge cases."""

import pytest
from pyspark.sql import functions as F

from formatbench.operators import bench, ranking

# Published results of one comparison run at 5,000,000 orders:
# storage MiB and seconds to write, scan, read filtered and aggregate.
PUBLISHED = [
    ("Parquet", 544.726866, 7.346445, 0.806057, 0.816348, 0.478854),
    ("Avro", 1203.764163, 470.970829, 76.279509, 82.792329, 77.669017),
    ("CSV", 1165.335295, 50.518383, 31.418577, 31.716914, 31.805065),
    ("JSON", 2943.224570, 45.868313, 95.406096, 116.884366, 111.059706),
]
COLUMNS = "format string, storage_mb double, write_time_sec double, read_full_time_sec double, read_sample_time_sec double, aggregation_time_sec double"


@pytest.fixture(scope="module")
def results(spark):
    rows = [(1, "medium", 5_000_000, *r, "host", None) for r in PUBLISHED]
    return spark.createDataFrame(
        rows,
        "run_id bigint, test_type string, record_count bigint, "
        + COLUMNS
        + ", host string, started_at timestamp",
    )


def test_published_orderings(results):
    ranked = bench.rank_formats(results).orderBy("metric", "rank").collect()
    order = {}
    for r in ranked:
        order.setdefault(r.metric, []).append(r.format)
    assert order["write_time_sec"] == ["Parquet", "JSON", "CSV", "Avro"]
    for metric in ["storage_mb", "read_full_time_sec", "read_sample_time_sec", "aggregation_time_sec"]:
        assert order[metric] == ["Parquet", "CSV", "Avro", "JSON"]


def test_published_winners(results):
    assert {r.best_format for r in bench.best_formats(results).collect()} == {"Parquet"}


def test_published_ratios(results):
    ratios = {r.format: r for r in bench.format_ratios(results).collect()}
    expected = {
        "Avro": (2.21, 64.11, 94.63, 162.20),
        "CSV": (2.14, 6.88, 38.98, 66.42),
        "JSON": (5.40, 6.24, 118.36, 231.93),
        "Parquet": (1.0, 1.0, 1.0, 1.0),
    }
    for fmt, values in expected.items():
        got = tuple(round(getattr(ratios[fmt], n), 2) for n in bench.RATIO_NAMES)
        assert got == values


def test_published_parquet_factors(results):
    [row] = bench.parquet_factors(results).collect()
    assert round(row.storage_factor, 1) == 5.4 and round(row.read_factor, 1) == 118.4


def test_ties_nulls_zero_minimum_and_no_baseline(spark):
    # Recorded results made up for the test: a tie at zero, NaN and null times, a copy, a run without Parquet.
    rows = [
        (1, "x", "csv", 0.0, 1.0),
        (1, "x", "PARQUET", 0.0, None),
        (1, "x", "Json", 2.0, float("nan")),
        (1, "x", "Json", 2.0, float("nan")),
        (2, "y", "avro", 3.0, 3.0),
        (2, "y", "CSV", 3.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows, "run_id bigint, test_type string, format string, storage_mb double, write_time_sec double"
    )
    df = df.select(
        "*",
        *[F.lit(None).cast("double").alias(m) for m in ["read_full_time_sec", "read_sample_time_sec", "aggregation_time_sec"]],
    )
    best = {(r.run_id, r.metric): r.best_format for r in bench.best_formats(df).collect()}
    assert best[(1, "storage_mb")] == "Parquet"
    assert best[(1, "write_time_sec")] == "CSV"
    assert best[(2, "storage_mb")] == "Avro"
    assert (1, "read_full_time_sec") not in best
    ranks = {(r.run_id, r.metric, r.format): r.rank for r in bench.rank_formats(df).collect()}
    assert ranks[(1, "storage_mb", "Parquet")] == 1 and ranks[(1, "storage_mb", "CSV")] == 2
    assert (1, "write_time_sec", "JSON") not in ranks
    ratios = {(r.run_id, r.format): r.storage_ratio for r in bench.format_ratios(df).collect()}
    assert ratios[(1, "CSV")] is None and ratios[(2, "CSV")] == 1.0
    factors = {r.run_id: r for r in bench.parquet_factors(df).collect()}
    assert set(factors) == {1} and factors[1].storage_factor is None
    missing = sorted((r.run_id, r.format) for r in bench.missing_formats(df).collect())
    assert missing == [(1, "Avro"), (2, "JSON"), (2, "Parquet")]
    wins = {(r.metric, r.format): r.wins for r in bench.win_counts(df).collect()}
    assert wins == {("storage_mb", "Parquet"): 1, ("storage_mb", "Avro"): 1, ("write_time_sec", "CSV"): 2}


def test_ungrouped_ratio_uses_a_scalar_minimum(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 4.0), ("c", None)], "label string, m double")
    got = {r.label: r.m_ratio for r in ranking.ratio_to_best(df, "label", ["m"]).collect()}
    assert got == {"a": 1.0, "b": 2.0, "c": None}


def test_per_run_work_shares_one_shuffle(spark, tiny):
    results = spark.read.parquet(f"{tiny}/bench_results.parquet")
    plan = bench.rank_formats(results)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
