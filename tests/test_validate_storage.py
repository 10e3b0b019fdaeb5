"""Domain validation on hand-built rows, and storage accounting of real folders."""

import os

from pyspark.sql import functions as F

from formatbench.operators import storage
from formatbench.operators.validate import order_domain_check
from formatbench.schema import ORDER_COLUMNS, STORED_ORDER_SCHEMA
from formatbench.sources import formats, synthetic

# Made-up lists for these tests.
VOCABULARY = synthetic.Vocabulary(
    ["Electronics", "Books"], {"Electronics": ["Laptop"], "Books": ["Atlas"]}, ["Japan"], {"Japan": ["Kyoto"]}, ["PayPal"], ["Shipped"]
)


def _valid(**changes):
    values = {
        "order_id": "ORD-0000000001",
        "customer_id": "CUST-00000001",
        "customer_name": "AAAAAAAA BBBBBBBBBB",
        "customer_email": "abcdefghij@email.com",
        "order_date": "2024-02-29T23:59:59",
        "product_id": "PROD-050000",
        "product_name": "Laptop",
        "product_category": "Electronics",
        "quantity": 3,
        "unit_price": 10.01,
        "total_price": 30.03,
        "discount_percent": 30.0,
        "tax_percent": 0.0,
        "shipping_cost": 50.0,
        "country": "Japan",
        "city": "Kyoto",
        "postal_code": "0A1B2C",
        "payment_method": "PayPal",
        "order_status": "Shipped",
        "shipping_date": None,
        "delivery_date": "2025-01-01T00:00:00",
        "customer_rating": 5.0,
        "customer_review": None,
    }
    values.update(changes)
    return tuple(values[c] for c in ORDER_COLUMNS)


# Each broken row (made up for the test) breaks exactly the rule it names.
BROKEN = {
    "order_id": _valid(order_id="ORD-12"),
    "customer_id": _valid(customer_id="CUST-00000000"),
    "product_id": _valid(product_id="PROD-050001"),
    "customer_email": _valid(customer_email="ABCDEFGHIJ@email.com"),
    "postal_code": _valid(postal_code="0a1b2c"),
    "product_category": _valid(product_category="electronics", product_name=None),
    "country": _valid(country="Japan ", city=None),
    "payment_method": _valid(payment_method=None),
    "order_status": _valid(order_status="Lost"),
    "product_name": _valid(product_name="Jeans"),
    "city": _valid(city="Paris"),
    "quantity": _valid(quantity=11, total_price=110.11),
    "unit_price": _valid(unit_price=float("nan"), total_price=float("nan")),
    "discount_percent": _valid(discount_percent=-0.01),
    "tax_percent": _valid(tax_percent=None),
    "shipping_cost": _valid(shipping_cost=50.01),
    "line_total": _valid(total_price=30.04),
    "order_date": _valid(order_date="2023-02-29T10:00:00"),
    "shipping_date": _valid(shipping_date="2025-01-01T00:00:01"),
    "delivery_date": _valid(delivery_date="2024-01-01 10:00:00"),
    "customer_rating": _valid(customer_rating=4.5),
}


def test_each_rule_catches_its_row(spark):
    rows = [_valid(), _valid(customer_rating=None)] + list(BROKEN.values())
    df = spark.createDataFrame(rows, STORED_ORDER_SCHEMA)
    got = {r.rule: (r.violations, r.rows) for r in order_domain_check(df, VOCABULARY).collect()}
    expected = {rule: 1 for rule in BROKEN}
    expected["product_name"] = 2
    expected["city"] = 2
    expected["line_total"] = 2
    assert got == {rule: (expected[rule], len(rows)) for rule in got}
    assert set(got) == set(BROKEN)


def test_listing_of_written_datasets(spark, scratch):
    table = spark.range(100).select(F.col("id"), (F.col("id") * 1.5).alias("x"))
    for fmt in ["Parquet", "CSV"]:
        formats.write_table(table, f"{scratch}/bench/ds-1/{fmt.lower()}", fmt)
    listing = storage.list_files(spark, f"{scratch}/bench")
    listing = listing.withColumn("path", F.regexp_replace("path", "^file:" + scratch, "/lake"))
    sizes = {(r.dataset, r.format): r for r in storage.dataset_sizes(listing).collect()}
    for fmt in ["parquet", "csv"]:
        folder = f"{scratch}/bench/ds-1/{fmt}"
        on_disk = sum(os.path.getsize(os.path.join(folder, n)) for n in os.listdir(folder) if not n.startswith(("_", ".")))
        entry = sizes[("/lake/bench/ds-1", fmt)]
        assert entry.size_bytes == on_disk and entry.files > 0


def test_listing_rules(spark):
    # A file listing made up for the test: a repeated path, markers, checksums, leftovers, case.
    rows = [
        ("/lake/bench/ds-1/parquet/part-0.parquet", 100),
        ("/lake/bench/ds-1/parquet/part-0.parquet", 100),
        ("/lake/bench/ds-1/parquet/_SUCCESS", 0),
        ("/lake/bench/ds-1/parquet/.part-0.parquet.crc", 12),
        ("/lake/bench/ds-1/parquet/_temporary/0/part-9.parquet", 77),
        ("/lake/bench/ds-1/CSV/part-0.csv", 300),
        ("/lake/bench/ds-1/csv/part-1.csv", 0),
        ("/lake/bench/ds-2/json/_SUCCESS", 0),
    ]
    listing = spark.createDataFrame(rows, "path string, length bigint")
    sizes = {(r.dataset, r.format): (r.files, r.size_bytes) for r in storage.dataset_sizes(listing).collect()}
    assert sizes == {
        ("/lake/bench/ds-1", "parquet"): (1, 100),
        ("/lake/bench/ds-1", "csv"): (2, 300),
        ("/lake/bench/ds-2", "json"): (0, 0),
    }
    ratios = {(r.dataset, r.format): r for r in storage.size_ratios(storage.dataset_sizes(listing)).collect()}
    assert ratios[("/lake/bench/ds-1", "csv")].ratio_to_best == 3.0
    assert ratios[("/lake/bench/ds-1", "csv")].parquet_factor == 3.0
    assert ratios[("/lake/bench/ds-2", "json")].ratio_to_best is None
    totals = {r.format: r for r in storage.format_totals(storage.dataset_sizes(listing)).collect()}
    assert totals["csv"].share == 0.75 and totals["parquet"].vs_parquet == 1.0 and totals["json"].datasets == 1


def test_a_line_break_after_an_id_breaks_its_rule(spark):
    rows = spark.createDataFrame([_valid(order_id="ORD-0000000001\n", postal_code="0A1B2C\n")], STORED_ORDER_SCHEMA)
    broken = {r.rule for r in order_domain_check(rows, VOCABULARY).collect() if r.violations}
    assert {"order_id", "postal_code"} <= broken
