"""Building, laying out and compacting stored datasets."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from formatbench.operators import compaction, customers
from formatbench.plans import layout, orders_dataset
from formatbench.schema import ORDER_COLUMNS
from formatbench.sources import synthetic
from formatbench.sources.tables import load_table


def as_json_lines(orders):
    """Orders as lines of one made-up export file, numbered from 1."""
    rows = [row.asDict() for row in orders.collect()]
    return [(k + 1, "/landing/orders/json/batch-1.jsonl", k + 1, "json", json.dumps(row)) for k, row in enumerate(rows)]


def test_feed_wins_over_latest_line(spark, tiny, scratch):
    vocabulary = synthetic.vocabulary_from_table(load_table(spark, tiny, "order_vocab"))
    made = synthetic.generate_orders(spark, 6, vocabulary, seed=3).select(*ORDER_COLUMNS)
    ids = sorted(row.order_id for row in made.collect())
    named = lambda rows, name: rows.withColumn("customer_name", F.lit(name))
    feed = named(made.where(F.col("order_id").isin(ids[:3])), "feed")
    feed = feed.withColumn("unit_price", F.when(F.col("order_id") == ids[2], F.lit(-1.0)).otherwise(F.col("unit_price")))  # an invalid record
    exported = [named(made.where(F.col("order_id").isin(ids[1:5])), name) for name in ("old", "new")]
    lines = as_json_lines(exported[0].unionByName(exported[1])) + [(99, "/landing/orders/json/batch-1.jsonl", 99, "json", "{")]
    table = spark.createDataFrame(lines, "line_id long, file_path string, line_no long, file_format string, text string")
    for _ in range(2):  # a second run replaces the first
        built = orders_dataset.build_orders_dataset(feed.unionByName(feed), table, vocabulary, scratch)
        assert {row.order_id: row.customer_name for row in built.collect()} == dict(zip(ids, ["feed", "feed", "new", "new", "new"]))
        assert built.count() == 5 and built.columns == ORDER_COLUMNS
        reasons = collections.Counter(row.reason for row in spark.read.parquet(f"{scratch}/quarantine").collect())
        assert reasons == {"unit_price": 2, "not_json_object": 1}


@pytest.mark.parametrize("same", [False, True])
def test_filters_need_few_files(spark, scratch, same):
    table = spark.range(3000).select(F.lit(1.0).alias("a") if same else F.rand(1).alias("a"), F.concat(F.lit("c"), F.col("id") % 700).alias("b"), F.when(F.col("id") % 5 > 0, F.hash("id")).alias("c"))
    stored = layout.write_clustered(table, ["a", "b", "c"], scratch)
    assert sorted(map(str, stored.drop("data_file").collect())) == sorted(map(str, table.collect()))
    files = stored.groupBy("data_file").agg(F.count("*").alias("n"), *(f(c).alias(f"{f.__name__}_{c}") for c in "abc" for f in (F.min, F.max))).collect()
    assert len(files) >= 64 and max(row.n for row in files) <= 150
    for column in "bc" if same else "abc":
        values = [row[0] for row in table.select(column).where(f"{column} is not null").limit(200).collect()]
        read = sum(row[f"min_{column}"] <= value <= row[f"max_{column}"] for value in values for row in files if row[f"min_{column}"] is not None)
        assert read <= 0.5 * len(values) * len(files)


def test_clustered_empty_table(spark, scratch):
    assert layout.write_clustered(spark.createDataFrame([], "a double, b string"), ["a", "b"], scratch).count() == 0


@pytest.mark.parametrize("part", [None, 7])
def test_groups_are_full(spark, monkeypatch, scratch, part):
    if part:
        monkeypatch.setattr(compaction, "PART", part)
    sizes = [0, 0, 1, 5, 30, 50, 50, 51, 60, 99, 100, 101, 250, *range(1, 60)]
    rows = [(f"/lake/bench/{dataset}/csv/f{k}.csv", size) for dataset in ("x", "y") for k, size in enumerate(sizes)] + [("/lake/bench/z/CSV/a", 0), ("/lake/bench/z/csv/b", 100), ("/lake/bench/z/csv/_SUCCESS", 3)]
    listing = spark.createDataFrame(rows + rows[:5], "path string, length long")
    plan = [tuple(row) for row in compaction.plan_compaction(listing, scratch, target=100).collect()]
    assert sorted((path, length) for path, _, _, length, _, _ in plan) == sorted(rows[:-1])
    assert sorted(plan) == sorted(map(tuple, compaction.plan_compaction(listing.orderBy(F.desc("path")), scratch, target=100).collect()))
    groups = collections.defaultdict(list)
    for _, dataset, fmt, length, number, total in plan:
        groups[dataset, fmt, number, total].append(length)
    for key in {key[:2] for key in groups}:
        own = {number: (total, lengths) for (*names, number, total), lengths in groups.items() if tuple(names) == key}
        assert sorted(own) == list(range(1, len(own) + 1))
        assert all(total == sum(lengths) and (total <= 100 or len(lengths) == 1) for total, lengths in own.values())
        least = sorted(total for total, _ in own.values())[:2]
        assert len(least) == 1 or sum(least) > 100


def test_customers_of_several_months_count_once(spark, scratch):
    rows = [(f"2024-0{month}-05T00:00:00", f"c{k}") for month in (1, 2, 4) for k in range(100 * month, 100 * month + 150)] + [("2024-03-40T00:00:00", "c1"), (None, "c2")]
    customers.write_monthly_customers(spark.createDataFrame(rows, "order_date string, customer_id string"), scratch)
    found = {(row.from_month[-1], row.to_month[-1]): row.customers for row in customers.distinct_customers_by_period(spark, scratch).collect()}
    exact = {("1", "1"): 150, ("1", "2"): 250, ("1", "4"): 400, ("2", "2"): 150, ("2", "4"): 300, ("4", "4"): 150}
    assert found.keys() == exact.keys() and all(abs(found[key] / n - 1) < 0.05 for key, n in exact.items())
