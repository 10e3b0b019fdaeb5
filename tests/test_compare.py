"""Format comparison, export manifests, round trips and reports on small generated tables."""

import os

from pyspark.sql import functions as F

from formatbench.operators.aggregate import category_totals
from formatbench.plans import compare, export, report, roundtrip
from formatbench.schema import ORDER_SCHEMA
from formatbench.sources import formats, synthetic

# Made-up lists for these tests.
VOCABULARY = synthetic.Vocabulary(
    ["Electronics", "Books"], {"Electronics": ["Laptop"], "Books": ["Atlas"]}, ["Germany"], {"Germany": ["Bonn"]}, ["Invoice"], ["Open"]
)


def _orders(spark, n=3000):
    return synthetic.generate_orders(spark, n, VOCABULARY, partitions=3)


def test_compare_reports_every_format(spark, scratch):
    orders = _orders(spark)
    metrics = compare.compare_formats(orders, scratch, results_path=f"{scratch}/results").collect()
    assert [r.format for r in metrics] == ["Parquet", "Avro", "CSV", "JSON"]
    electronics = orders.where(F.col("product_category") == "Electronics").count()
    for r in metrics:
        assert r.status == "ok" and r.error is None
        assert (r.rows_read, r.rows_filtered, r.groups) == (3000, electronics, len(VOCABULARY.categories))
        assert r.storage_mb > 0 and r.write_time_sec > 0 and r.read_full_time_sec > 0
        assert os.path.isdir(f"{scratch}/{r.format.lower()}/orders.{r.format.lower()}")
    saved = formats.scan_csv_dataset(spark, f"{scratch}/results", compare.METRICS_SCHEMA)
    assert saved.count() == 4


def test_a_failing_format_does_not_stop_the_others(spark, scratch):
    # One order is corrupted on purpose (made up for the test) so the Avro record rejects it.
    broken = _orders(spark).withColumn(
        "total_price", F.when(F.col("order_id") == "ORD-0000000007", F.lit(float("nan"))).otherwise(F.col("total_price"))
    )
    metrics = {r.format: r for r in compare.compare_formats(broken, scratch, ["csv", "AVRO", "orc", "Csv"]).collect()}
    assert set(metrics) == {"CSV", "Avro"}
    assert metrics["Avro"].status == "failed" and metrics["Avro"].error and metrics["Avro"].rows_read is None
    assert metrics["CSV"].status == "ok" and metrics["CSV"].rows_read == 3000


def test_compare_on_another_table_shape(spark, scratch):
    # Three line-item-like rows made up for the test, one without a category.
    table = spark.createDataFrame(
        [("ORD-1", "A", "ECONOMY", 1, 2.0), ("ORD-2", "B", "LARGE", 2, 3.0), ("ORD-3", "C", None, 3, None)],
        "order_id string, product_name string, product_category string, quantity int, total_price double",
    )
    metrics = compare.compare_formats(table, scratch, category="ECONOMY").collect()
    assert [(r.status, r.rows_read, r.rows_filtered, r.groups) for r in metrics] == [("ok", 3, 1, 2)] * 4


def test_export_manifest(spark, scratch):
    orders = _orders(spark, 500)
    manifest = {r.requested: r for r in export.export_formats(orders, scratch, ["Parquet", "csv", "Csv", "JSON", "xml"]).collect()}
    assert sorted(manifest) == ["csv", "json", "parquet", "xml"]
    assert manifest["xml"].status == "unknown" and manifest["xml"].format is None and manifest["xml"].size_bytes == 0
    for name in ["csv", "json", "parquet"]:
        entry = manifest[name]
        assert entry.status == "written" and entry.rows_written == 500
        assert entry.path == f"{scratch}/{name}/orders.{name}"
        assert entry.size_bytes == formats.storage_size(spark, entry.path) > 0
        assert abs(entry.size_mb - entry.size_bytes / 1048576) < 1e-12


def test_export_marks_a_broken_avro_write_failed(spark, scratch):
    # Cities are blanked on purpose (made up for the test) to break the required field.
    orders = _orders(spark, 200).withColumn("city", F.when(F.col("order_id") != "ORD-0000000003", F.col("city")))
    [entry] = export.export_formats(orders, scratch, ["avro"]).collect()
    assert (entry.status, entry.rows_written, entry.size_bytes) == ("failed", 0, 0)


def test_round_trip_counts(spark, scratch):
    orders = _orders(spark, 400).withColumn(
        "customer_review", F.when(F.col("order_id") == "ORD-0000000001", F.lit("")).otherwise(F.col("customer_review"))
    )
    rows = {r.format: r for r in roundtrip.roundtrip_orders(spark, orders, scratch).collect()}
    for fmt in ["Parquet", "Avro", "JSON"]:
        assert (rows[fmt].rows_in, rows[fmt].rows_out, rows[fmt].missing, rows[fmt].extra) == (400, 400, 0, 0)
    assert (rows["CSV"].missing, rows["CSV"].extra) == (1, 1)


def test_round_trip_of_a_broken_record_fails_avro_only(spark, scratch):
    orders = _orders(spark, 100).withColumn("city", F.when(F.col("order_id") != "ORD-0000000003", F.col("city")))
    rows = {r.format: r for r in roundtrip.roundtrip_orders(spark, orders, scratch).collect()}
    assert rows["Avro"].status == "failed" and rows["Avro"].missing is None
    assert rows["Parquet"].status == "ok"


def test_report_lists_winners_and_factors(spark, scratch):
    orders = _orders(spark, 300)
    metrics = compare.compare_formats(orders, f"{scratch}/data")
    path = report.write_report(metrics, orders, "quick", f"{scratch}/report")
    text = "".join(open(os.path.join(path, n), encoding="utf-8").read() for n in os.listdir(path) if n.startswith("part-"))
    assert text.startswith("# quick test of 300 orders\n\n23 columns, 0.1 MiB of values\n")
    assert text.count("| storage_mb |") == 4 and "is the most compact." in text


def test_stored_copies_agree(spark, scratch):
    orders = _orders(spark, 600)
    totals = sorted(category_totals(orders).collect())
    for fmt in formats.FORMATS:
        path = f"{scratch}/{fmt}"
        formats.write_table(orders, path, fmt, ORDER_SCHEMA if fmt == "Avro" else None)
        back = formats.read_table(spark, path, fmt, orders.schema)
        assert sorted(category_totals(back).collect()) == totals, fmt


def test_an_unwritable_format_is_reported_and_the_rest_run(spark, scratch):
    orders = _orders(spark, 200)
    blocker = f"{scratch}/csv"
    with open(blocker, "w", encoding="utf-8") as handle:
        handle.write("a file where the CSV folder should go")
    metrics = {r.format: r for r in compare.compare_formats(orders, scratch, ["csv", "json"]).collect()}
    assert metrics["CSV"].status == "failed" and metrics["CSV"].error
    assert metrics["JSON"].status == "ok" and metrics["JSON"].rows_read == 200


def test_an_empty_table_compares_to_zero_rows(spark, scratch):
    empty = _orders(spark, 10).where(F.lit(False))
    metrics = compare.compare_formats(empty, scratch, ["parquet", "json"]).collect()
    assert [(r.format, r.status, r.rows_read, r.rows_filtered, r.groups) for r in metrics] == [
        ("Parquet", "ok", 0, 0, 0),
        ("JSON", "ok", 0, 0, 0),
    ]


def test_an_export_of_no_formats_is_an_empty_manifest(spark, scratch):
    assert export.export_formats(_orders(spark, 10), scratch, []).count() == 0


def test_a_cache_made_by_the_caller_is_kept(spark, scratch):
    orders = _orders(spark, 100).cache()
    orders.count()
    compare.compare_formats(orders, scratch, ["json"]).collect()
    assert orders.is_cached
    orders.unpersist()
    fresh = _orders(spark, 100)
    compare.compare_formats(fresh, f"{scratch}/fresh", ["json"]).collect()
    assert not fresh.is_cached


def test_a_failed_avro_write_leaves_no_older_copy(spark, scratch):
    orders = _orders(spark, 50)
    compare.compare_formats(orders, scratch, ["avro"])
    broken = orders.withColumn("city", F.lit(None).cast("string"))
    [row] = compare.compare_formats(broken, scratch, ["avro"]).collect()
    assert row.status == "failed"
    assert formats.scan_avro(spark, compare.dataset_path(scratch, "Avro")).count() == 0
