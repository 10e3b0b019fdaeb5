"""Ready-to-run jobs over a warehouse folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<table>.parquet``), reads what it needs and returns a DataFrame.
Jobs that write datasets put them in a fresh folder under the shared root named
by ``spark.checkpoint.dir`` (see ``formatbench.workspace``), because the
returned DataFrames read those files lazily.

The input tables are:

* ``order_records``    — the order feed: the 23 order columns, rating as double;
* ``order_text_lines`` — raw lines of landed CSV and JSON Lines order exports;
* ``order_arrivals``   — the log of the feed's deliveries, in landing order;
* ``bench_hosts``      — the hardware of the hosts in ``bench_results`` over time;
* ``order_vocab``      — the vocabularies of categories, products, places, ...;
* ``bench_results``    — format comparison metrics over many runs and hosts;
* ``dataset_files``    — a recursive file listing of stored benchmark datasets;
* ``lineitem``, ``part``, ``events``, ``documents`` — shared tables used to
  exercise the same operators on other shapes of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formatbench.operators import aggregate, arrivals, bench, compaction, conform, customers, line_items, storage, trends, validate
from formatbench.plans import compare, copies, export, landing, layout, orders_dataset, report, roundtrip
from formatbench.schema import ORDER_SCHEMA
from formatbench.sources import exports, formats, resembling, synthetic
from formatbench.sources.tables import load_table, sales
from formatbench.streaming import landing as stream_landing
from formatbench.streaming import sessions as stream_sessions
from formatbench.streaming import totals as stream_totals
from formatbench.workspace import new_run_dir


ELECTRONICS = [("product_category", "=", "Electronics")]

def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "order_records")


# ------------------------------------------------------------ order analytics


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category of the order feed: sales value, units and orders."""
    return aggregate.category_totals(_orders(spark, folder))


def dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order feed with repeated deliveries of one order collapsed to one row."""
    return aggregate.dedupe_orders(_orders(spark, folder))


def category_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals of the order feed per calendar month of ordering."""
    return aggregate.monthly_category_totals(_orders(spark, folder))


def filter_category(spark: SparkSession, folder: str, category: str = "Electronics") -> DataFrame:
    """The orders of one category, all 23 stored columns."""
    return aggregate.filter_category(_orders(spark, folder), category)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five orders with the lowest order ids."""
    return aggregate.preview(_orders(spark, folder))


def profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts, and per column its type, nulls and logical bytes."""
    return aggregate.profile_dataset(_orders(spark, folder))


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order feed read in full, as stored."""
    return formats.scan_parquet(spark, f"{folder.rstrip('/')}/order_records.parquet")


def read_columns(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Only the named columns of the order feed (default the aggregate's four)."""
    return formats.read_columns(_orders(spark, folder), columns)


def read_filtered(spark: SparkSession, folder: str, filters=ELECTRONICS) -> DataFrame:
    """Order rows matching filter tuples (default Electronics orders); None keeps every row."""
    return formats.read_filtered(_orders(spark, folder), filters)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The order feed under the declared record: NaN as null, integer ratings."""
    return conform.conform_schema(_orders(spark, folder))


def avro_schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and required columns that would make a strict Avro write fail."""
    return conform.avro_schema_violations(conform.conform_schema(_orders(spark, folder)))


# ------------------------------------------------------------ line items


def line_totals_by_part_type(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals of line items joined to parts, from a stored Parquet copy.

    The joined rows are written as Parquet first and the totals read the stored
    copy, so the aggregate reads only its four columns from the file.
    """
    path = new_run_dir(spark, "line-totals") + "/sales"
    formats.write_parquet(sales(spark, folder), path)
    return aggregate.category_totals(formats.scan_parquet(spark, path))


def rank_part_types_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Part types ranked within each brand by revenue, units and line count."""
    metrics = line_items.brand_metrics(
        load_table(spark, folder, "lineitem"), load_table(spark, folder, "part")
    )
    return line_items.rank_part_types(metrics)


def best_part_type_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and metric, the smallest part type and the worst type's multiple of ECONOMY."""
    metrics = line_items.brand_metrics(
        load_table(spark, folder, "lineitem"), load_table(spark, folder, "part")
    )
    return line_items.best_part_types(metrics)


# ------------------------------------------------------------ recorded benchmark results


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "bench_results")


def rank_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Formats of every recorded run ranked by each metric, smallest first."""
    return bench.rank_formats(_results(spark, folder))


def best_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The winning format of every recorded run for each metric."""
    return bench.best_formats(_results(spark, folder))


def ratio_to_best(spark: SparkSession, folder: str) -> DataFrame:
    """Each format's figures as multiples of its run's best."""
    return bench.format_ratios(_results(spark, folder))


def worst_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the worst format's storage and full read over Parquet's."""
    return bench.parquet_factors(_results(spark, folder))


def metric_means_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each metric per test type and format."""
    return bench.metric_means(_results(spark, folder))


def win_counts_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """How often each format wins each metric across recorded runs."""
    return bench.win_counts(_results(spark, folder))


def missing_format_results(spark: SparkSession, folder: str) -> DataFrame:
    """Formats without a result in a recorded run."""
    return bench.missing_formats(_results(spark, folder))


# ------------------------------------------------------------ stored dataset listings


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "dataset_files")


def storage_size(spark: SparkSession, folder: str) -> DataFrame:
    """Data files and bytes of every stored dataset and format folder."""
    return storage.dataset_sizes(_listing(spark, folder))


def storage_ratio_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Each format's size relative to its dataset's smallest, and the largest over Parquet."""
    return storage.size_ratios(storage.dataset_sizes(_listing(spark, folder)))


def storage_by_format_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bytes and files per format over all datasets, with shares and Parquet multiples."""
    return storage.format_totals(storage.dataset_sizes(_listing(spark, folder)))


# ------------------------------------------------------------ landed exports


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "order_text_lines")


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows from the accepted landed CSV lines."""
    return exports.scan_csv(_lines(spark, folder))


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows from the accepted landed JSON lines."""
    return exports.scan_json(_lines(spark, folder))


def export_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that neither parser accepts, with a reason."""
    return exports.export_line_errors(_lines(spark, folder))


def category_totals_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals computed straight from the accepted landed lines."""
    return aggregate.category_totals(exports.scan_exports(_lines(spark, folder)))


def filter_category_from_exports(
    spark: SparkSession, folder: str, category: str = "Electronics"
) -> DataFrame:
    """One category's orders read straight from the accepted landed lines."""
    return aggregate.filter_category(exports.scan_exports(_lines(spark, folder)), category)


def infer_export_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of the landed exports, inferred without a schema."""
    return exports.infer_export_schema(_lines(spark, folder))


def convert_exports_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Land the export lines as one typed Parquet orders dataset plus a quarantine."""
    root = new_run_dir(spark, "landing")
    orders_path, quarantine_path = landing.land_exports(
        _lines(spark, folder), f"{root}/orders", f"{root}/quarantine"
    )
    return formats.scan_parquet(spark, orders_path)


# ------------------------------------------------------------ streams


def stream_exports_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Land the export lines with the streaming landing job, then read the orders dataset."""
    root = new_run_dir(spark, "stream-landing")
    source = f"{folder.rstrip('/')}/order_text_lines.parquet"
    stream_landing.land_available_exports(
        spark, source, f"{root}/orders", f"{root}/quarantine", f"{root}/checkpoints"
    )
    return stream_landing.landed_orders(spark, f"{root}/orders")


def stream_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals of the order feed maintained by a streaming aggregation."""
    root = new_run_dir(spark, "stream-totals")
    query = stream_totals.start_category_totals(
        spark, f"{folder.rstrip('/')}/order_records.parquet", f"{root}/totals", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return stream_totals.published_totals(spark, f"{root}/totals")


# ------------------------------------------------------------ validation


def order_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the order feed breaking each domain and vocabulary rule."""
    vocabulary = synthetic.vocabulary_from_table(load_table(spark, folder, "order_vocab"))
    return validate.order_domain_check(_orders(spark, folder), vocabulary)


# ------------------------------------------------------------ format copies


def write_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order feed as Snappy Parquet and read the written dataset back."""
    path = new_run_dir(spark, "write-parquet") + "/orders.parquet"
    formats.write_parquet(_orders(spark, folder), path)
    return formats.scan_parquet(spark, path)


def write_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the order feed, write it as uncompressed Avro and read it back.

    Fails, writing nothing, when a conformed row holds a null in a required field.
    """
    path = new_run_dir(spark, "write-avro") + "/orders.avro"
    copies.write_order_avro(conform.conform_schema(_orders(spark, folder)), path)
    return formats.scan_avro(spark, path)


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conformed order feed as CSV and read it back under the declared record."""
    path = new_run_dir(spark, "write-csv") + "/orders.csv"
    formats.write_csv(conform.conform_schema(_orders(spark, folder)), path)
    return formats.read_table(spark, path, "CSV", ORDER_SCHEMA)


def write_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conformed order feed as JSON Lines and read it back under the declared record."""
    path = new_run_dir(spark, "write-json") + "/orders.json"
    formats.write_json(conform.conform_schema(_orders(spark, folder)), path)
    return formats.read_table(spark, path, "JSON", ORDER_SCHEMA)


def scan_avro(spark: SparkSession, folder: str) -> DataFrame:
    """An Avro copy of the conformed feed, keeping rows valid for the record, read in full."""
    path = new_run_dir(spark, "scan-avro") + "/orders.avro"
    conformed = conform.conform_schema(_orders(spark, folder))
    copies.write_order_avro(conformed.where(~conform.any_required_null()), path)
    return formats.scan_avro(spark, path)


def category_totals_each_format(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals computed on each stored format copy of the order feed."""
    stored = copies.order_copies(spark, _orders(spark, folder), new_run_dir(spark, "each-format"))
    return copies.per_format(stored, lambda df: aggregate.category_totals(df))


def filter_category_each_format(spark: SparkSession, folder: str) -> DataFrame:
    """Electronics orders read from each stored format copy: rows and summed total price."""
    stored = copies.order_copies(spark, _orders(spark, folder), new_run_dir(spark, "each-format"))
    return copies.per_format(
        stored,
        lambda df: aggregate.filter_category(df, "Electronics").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(aggregate.finite(F.col("total_price"))).alias("total_price"),
        ),
    )


def read_filtered_each_format(spark: SparkSession, folder: str, filters=ELECTRONICS) -> DataFrame:
    """One filter applied to each stored format copy: matching rows and summed quantity."""
    stored = copies.order_copies(spark, _orders(spark, folder), new_run_dir(spark, "each-format"))
    return copies.per_format(
        stored,
        lambda df: formats.read_filtered(df, filters).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col("quantity").cast("bigint")).alias("quantity")
        ),
    )


def read_columns_each_format(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate's four columns read from each stored format copy."""
    stored = copies.order_copies(spark, _orders(spark, folder), new_run_dir(spark, "each-format"))
    return copies.per_format(stored, lambda df: formats.read_columns(df))


def roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the conformed feed that do not survive each format's write and read."""
    conformed = conform.conform_schema(_orders(spark, folder))
    return roundtrip.roundtrip_orders(spark, conformed, new_run_dir(spark, "roundtrip"))


def roundtrip_shared_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Whether events and documents survive every format's write and read."""
    tables = {name: load_table(spark, folder, name) for name in ("events", "documents")}
    return roundtrip.roundtrip_tables(spark, tables, new_run_dir(spark, "roundtrip-shared"))


def export_formats(spark: SparkSession, folder: str, format_names: list[str] | None = None) -> DataFrame:
    """Write the order feed to all four formats; the manifest of paths, sizes and rows."""
    return export.export_formats(_orders(spark, folder), new_run_dir(spark, "export"), format_names)


def compare_formats(spark: SparkSession, folder: str, format_names: list[str] | None = None) -> DataFrame:
    """Benchmark the four formats on the order feed; one metrics row per format."""
    root = new_run_dir(spark, "compare")
    return compare.compare_formats(
        _orders(spark, folder), root, format_names, results_path=f"{root}/performance_results"
    )


def compare_formats_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """The format benchmark on line items joined to parts, filtering on ECONOMY."""
    root = new_run_dir(spark, "compare-line-items")
    return compare.compare_formats(compare.stage(sales(spark, folder), f"{root}/staged"), root, category="ECONOMY")


# ------------------------------------------------------------ generated orders


def _vocabulary(spark: SparkSession, folder: str) -> synthetic.Vocabulary:
    return synthetic.vocabulary_from_table(load_table(spark, folder, "order_vocab"))


def generate_orders(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """``n`` synthetic orders (default: as many as the order feed holds), seed 42, vocabularies from the table."""
    n = _orders(spark, folder).count() if n is None else n
    return synthetic.generate_orders(spark, n, vocabulary=_vocabulary(spark, folder))


def generate_orders_like_feed(spark: SparkSession, folder: str, n: int = synthetic.QUICK_RECORDS, seed: int = synthetic.DEFAULT_SEED) -> DataFrame:
    """``n`` synthetic orders with the frequencies and skew of the order feed, but none of its personal data."""
    return resembling.generate_like(aggregate.dedupe_orders(conform.conform_schema(_orders(spark, folder))), n, seed)


def generate_and_export(
    spark: SparkSession, folder: str, n: int | None = None, format_names: list[str] | None = None
) -> DataFrame:
    """Generate ``n`` orders (default: as many as the feed holds) and write them to the named formats (default: all)."""
    root = new_run_dir(spark, "generate-export")
    generated = compare.stage(generate_orders(spark, folder, n), f"{root}/staged")
    return export.export_formats(generated, root, format_names)


def _preset(spark: SparkSession, folder: str, n: int, test_type: str) -> DataFrame:
    root = new_run_dir(spark, f"benchmark-{test_type}")
    generated = synthetic.generate_orders(spark, n, vocabulary=_vocabulary(spark, folder))
    generated = compare.stage(generated, f"{root}/staged")
    metrics = compare.compare_formats(generated, root, results_path=f"{root}/performance_results")
    report.write_report(metrics, generated, test_type, f"{root}/performance_report_{test_type}")
    return metrics


def benchmark_quick(spark: SparkSession, folder: str) -> DataFrame:
    """The quick preset: compare the four formats on 1,000,000 generated orders."""
    return _preset(spark, folder, synthetic.QUICK_RECORDS, "quick")


def benchmark_medium(spark: SparkSession, folder: str) -> DataFrame:
    """The medium preset: compare the four formats on 5,000,000 generated orders."""
    return _preset(spark, folder, synthetic.MEDIUM_RECORDS, "medium")


def benchmark_full(spark: SparkSession, folder: str) -> DataFrame:
    """The full preset: compare the four formats on 10,485,760 generated orders."""
    return _preset(spark, folder, synthetic.FULL_RECORDS, "full")


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """A Markdown report per recorded benchmark run."""
    return report.run_reports(_results(spark, folder))


# ------------------------------------------------------------ deliveries, layout and trends


def late_orders_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category: orders, and how many arrived after orders dated more than a day later."""
    return arrivals.late_orders_by_category(_orders(spark, folder), load_table(spark, folder, "order_arrivals"))


def reconcile_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the feed and the landing log hold in different numbers."""
    return arrivals.reconcile_arrivals(_orders(spark, folder), load_table(spark, folder, "order_arrivals"))


def build_orders_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """One valid record for each order of the feed and the exports, stored by product category."""
    vocabulary = synthetic.vocabulary_from_table(load_table(spark, folder, "order_vocab"))
    return orders_dataset.build_orders_dataset(_orders(spark, folder), _lines(spark, folder), vocabulary, new_run_dir(spark, "orders-dataset"))


def cluster_orders_for_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The order feed in files of neighbouring dates, prices and customers, with each row's file."""
    columns = ["order_date", "unit_price", "customer_id"]
    return layout.write_clustered(_orders(spark, folder), columns, new_run_dir(spark, "clustered-orders"))


def distinct_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers ordered in any range of months, from stored monthly sketches."""
    path = new_run_dir(spark, "monthly-customers")
    customers.write_monthly_customers(_orders(spark, folder), path)
    return customers.distinct_customers_by_period(spark, path)


def plan_file_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored files of each dataset and format to merge into files of up to 128 MiB."""
    return compaction.plan_compaction(_listing(spark, folder), new_run_dir(spark, "file-compaction"))


def format_results_by_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Each format's size and times per million records on each kind of machine."""
    return trends.results_by_environment(_results(spark, folder), load_table(spark, folder, "bench_hosts"))


def change_since_previous_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded value against the previous run of the same test on the same host."""
    return trends.change_since_previous_run(_results(spark, folder))


def metric_growth_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """How each format's size and times grow with the number of records."""
    return trends.metric_growth(_results(spark, folder))


def stream_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sessions, from a stream of the events table that is then closed."""
    path = new_run_dir(spark, "event-sessions")
    source, sessions, checkpoint = f"{folder.rstrip('/')}/events.parquet", f"{path}/sessions", f"{path}/checkpoint"
    stream_sessions.start_sessions(spark, source, sessions, checkpoint).awaitTermination()
    stream_sessions.close_sessions(spark, checkpoint)
    stream_sessions.start_sessions(spark, source, sessions, checkpoint).awaitTermination()
    return stream_sessions.published_sessions(spark, sessions)
