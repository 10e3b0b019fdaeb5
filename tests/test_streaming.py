"""Streaming landing and totals: the final result equals the batch job, across a restart."""

import os

from pyspark.sql import functions as F

from formatbench.operators.aggregate import category_totals
from formatbench.plans.landing import land_exports
from formatbench.sources import exports, formats
from formatbench.sources.tables import load_table
from formatbench.streaming import landing, totals


def _land_in_batches(table, folder, parts):
    """Write ``table`` as ``parts`` files into ``folder``, in ``line_id`` order, one file per call."""
    bounds = table.agg(F.min("line_id"), F.max("line_id")).first()
    low, high = bounds[0], bounds[1] + 1
    step = (high - low + parts - 1) // parts
    for i in range(parts):
        chunk = table.where((F.col("line_id") >= low + i * step) & (F.col("line_id") < low + (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_stream_landing_resumes_without_loss_or_repeats(spark, odd, scratch):
    lines = load_table(spark, odd, "order_text_lines")
    source = f"{scratch}/landing"
    orders, quarantine, checkpoints = f"{scratch}/orders", f"{scratch}/quarantine", f"{scratch}/ckpt"

    _land_in_batches(lines.where(F.col("line_id") % 2 == 0), source, 2)
    landing.land_available_exports(spark, source, orders, quarantine, checkpoints, max_files_per_trigger=1)
    first = formats.scan_parquet(spark, orders).count()
    assert first > 0

    _land_in_batches(lines.where(F.col("line_id") % 2 == 1), source, 2)
    landing.land_available_exports(spark, source, orders, quarantine, checkpoints, max_files_per_trigger=1)
    landing.land_available_exports(spark, source, orders, quarantine, checkpoints)

    batch_root = f"{scratch}/batch"
    land_exports(lines, f"{batch_root}/orders", f"{batch_root}/quarantine")
    streamed = formats.scan_parquet(spark, orders)
    batched = formats.scan_parquet(spark, f"{batch_root}/orders")
    assert streamed.count() == batched.count() > first
    assert streamed.exceptAll(batched).count() == 0 and batched.exceptAll(streamed).count() == 0
    streamed_errors = formats.scan_parquet(spark, quarantine)
    assert streamed_errors.count() == exports.export_line_errors(lines).count()


def test_stream_totals_survive_a_restart(spark, odd, scratch):
    records = load_table(spark, odd, "order_records")
    source = f"{scratch}/orders"
    n = records.count()
    ordered = records.withColumn("_n", F.monotonically_increasing_id())
    ordered.where(F.col("_n") % 3 == 0).drop("_n").coalesce(1).write.parquet(source, mode="append")
    published, checkpoint = f"{scratch}/totals", f"{scratch}/ckpt"

    totals.start_category_totals(spark, source, published, checkpoint).awaitTermination()
    ordered.where(F.col("_n") % 3 != 0).drop("_n").coalesce(1).write.parquet(source, mode="append")
    totals.start_category_totals(spark, source, published, checkpoint).awaitTermination()

    got = sorted(tuple(r) for r in totals.published_totals(spark, published).collect())
    expected = sorted(tuple(r) for r in category_totals(records).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    for g, e in zip(got, expected):
        assert abs(g[1] - e[1]) < 1e-6 and g[2:] == e[2:]
    assert sum(g[3] for g in got) <= n
    assert os.path.isdir(checkpoint)


def test_totals_stay_readable_while_a_batch_is_written(spark, scratch):
    path = f"{scratch}/totals"
    assert totals.published_totals(spark, path).count() == 0
    for batch, price in ((9, 1.5), (10, 2.5)):
        spark.createDataFrame([("Books", price, 1, 1)], totals.TOTALS_SCHEMA).write.parquet(f"{path}/batch={batch}")
    os.makedirs(f"{path}/batch=11/_temporary/0")
    assert [tuple(row) for row in totals.published_totals(spark, path).collect()] == [("Books", 2.5, 1, 1)]
