"""Export-line parsing against a plain-Python parser built on the csv and json modules."""

import csv
import io
import json
import re

import pytest
from pyspark.sql import functions as F

from formatbench.schema import MONEY_COLUMNS, ORDER_COLUMNS, REQUIRED_COLUMNS
from formatbench.sources import exports
from formatbench.sources.tables import load_table

INTEGER = re.compile(exports.INTEGER_PATTERN.replace(r"\z", r"\Z"))
NUMBER = re.compile(exports.NUMBER_PATTERN.replace(r"\z", r"\Z"))
NUMERIC = MONEY_COLUMNS + ["customer_rating"]


def _typed(values):
    if any(values[c] is None for c in REQUIRED_COLUMNS):
        return None
    return values


def python_parse(file_format, line_no, text):
    """('header'|'blank'|'record', typed dict or None for a rejected record)."""
    text = text[:-1] if text.endswith("\r") else text
    if file_format == "csv" and line_no == 1:
        return "header", None
    if text == "":
        return "blank", None
    if file_format == "csv":
        try:
            records = list(csv.reader(io.StringIO(text, newline=""), strict=True))
        except csv.Error:
            return "record", None
        if len(records) != 1 or len(records[0]) != 23:
            return "record", None
        values = {c: (v if v != "" else None) for c, v in zip(ORDER_COLUMNS, records[0])}
        if _typed(values) is None:
            return "record", None
        if not INTEGER.match(values["quantity"]) or not -(2**31) <= int(values["quantity"]) < 2**31:
            return "record", None
        if any(values[c] is not None and not NUMBER.match(values[c]) for c in NUMERIC):
            return "record", None
        values["quantity"] = int(values["quantity"])
        for c in NUMERIC:
            values[c] = float(values[c]) if values[c] is not None else None
    else:
        try:
            obj = json.loads(text)
        except ValueError:
            return "record", None
        if not isinstance(obj, dict):
            return "record", None
        values = {c: obj.get(c) for c in ORDER_COLUMNS}
        if _typed(values) is None:
            return "record", None
        for c in ORDER_COLUMNS:
            v = values[c]
            if v is None:
                continue
            if c == "quantity":
                if type(v) is not int or not -(2**31) <= v < 2**31:
                    return "record", None
            elif c in NUMERIC:
                if type(v) not in (int, float):
                    return "record", None
                values[c] = float(v)
            elif type(v) is not str:
                return "record", None
    rating = values["customer_rating"]
    values["customer_rating"] = int(rating) if rating is not None else None
    return "record", values


def _order_csv(**changes):
    values = {
        "order_id": "ORD-0000000001",
        "customer_id": "CUST-00000001",
        "customer_name": "AB12CD34 EF56GH78IJ",
        "customer_email": "abcdefghij@shop.example",
        "order_date": "2021-02-03T04:05:06",
        "product_id": "PROD-000001",
        "product_name": "Tent",
        "product_category": "Outdoor",
        "quantity": "2",
        "unit_price": "10.5",
        "total_price": "21.0",
        "discount_percent": "0.0",
        "tax_percent": "1.25",
        "shipping_cost": "3.0",
        "country": "Aldoria",
        "city": "Lusk",
        "postal_code": "012345",
        "payment_method": "Card",
        "order_status": "Shipped",
        "shipping_date": "",
        "delivery_date": "2021-02-05T00:00:00",
        "customer_rating": "4.0",
        "customer_review": "fine",
    }
    values.update(changes)
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow([values[c] for c in ORDER_COLUMNS])
    return out.getvalue()


def _order_json(drop=(), **changes):
    values = {
        "order_id": "ORD-0000000002",
        "customer_id": "CUST-00000002",
        "customer_name": "José Ñandú",
        "customer_email": "abcdefghij@shop.example",
        "order_date": "2021-02-03T04:05:06",
        "product_id": "PROD-000002",
        "product_name": "Kettle",
        "product_category": "Kitchen",
        "quantity": 3,
        "unit_price": 5,
        "total_price": 15.0,
        "discount_percent": 0.5,
        "tax_percent": 1e1,
        "shipping_cost": 0,
        "country": "Corsil",
        "city": "Ostra",
        "postal_code": "A1B2C3",
        "payment_method": "Wallet",
        "order_status": "Pending",
        "shipping_date": None,
        "delivery_date": None,
        "customer_rating": 4.5,
        "customer_review": "",
    }
    values.update(changes)
    for key in drop:
        values.pop(key)
    return json.dumps(values)


# Hand-made lines, invented for the test, covering each acceptance rule.
HANDMADE = [
    ("csv", 1, "order_id,customer_id"),
    ("csv", 2, _order_csv()),
    ("csv", 3, _order_csv() + "\r"),
    ("csv", 4, _order_csv(customer_review='he said "yes", twice\r\nthen left')),
    ("csv", 5, _order_csv(customer_review="NA", customer_name="  padded  ")),
    ("csv", 6, _order_csv(quantity="several")),
    ("csv", 7, _order_csv(quantity="2.0")),
    ("csv", 8, _order_csv(unit_price="")),
    ("csv", 9, _order_csv(customer_rating="abc")),
    ("csv", 10, _order_csv() + ",SAVE10"),
    ("csv", 11, _order_csv()[:40]),
    ("csv", 12, _order_csv()[:-5] + ',"unclosed'),
    ("csv", 13, ""),
    ("csv", 14, "\r"),
    ("csv", 15, _order_csv(customer_rating="-3.9")),
    ("csv", 16, _order_csv(customer_review='5" screen, "great"')),
    ("csv", 17, _order_csv().replace(",Tent,", ',Tent 2" wide,')),
    ("csv", 18, _order_csv().replace(",Tent,", ',"Tent"x,')),
    ("csv", 19, _order_csv(customer_review="x" * 20000)),
    ("csv", 20, _order_csv().replace(",Tent,", ",Te\nnt,")),
    ("json", 1, _order_json()),
    ("json", 2, _order_json(coupon_code="SAVE10")),
    ("json", 3, _order_json(drop=("customer_review", "shipping_date"))),
    ("json", 4, _order_json(drop=("city",))),
    ("json", 5, _order_json(quantity="several")),
    ("json", 6, _order_json(quantity=2.0)),
    ("json", 7, _order_json(order_id=7)),
    ("json", 8, _order_json(unit_price="5")),
    ("json", 9, _order_json()[:50]),
    ("json", 10, "[1, 2, 3]"),
    ("json", 11, _order_json().replace("José", "Jos\\u00e9")),
    ("json", 12, ""),
    ("json", 13, _order_json(customer_rating=None, product_category="")),
    ("json", 14, _order_json().replace('"city": "Ostra"', '"city": "Old", "city": "Ostra"')),
    ("json", 15, _order_json().replace('"quantity": 3', '"quantity": "x", "quantity": 3')),
]


def _compare(lines):
    parsed = exports.parse_export_lines(lines).collect()
    accepted = 0
    for row in parsed:
        kind, expected = python_parse(row.file_format, row.line_no, row.text)
        assert row.kind == kind, (row.line_id, row.text)
        if kind != "record":
            assert row.reason is None
            continue
        if expected is None:
            assert row.reason, (row.line_id, row.text)
            continue
        assert row.reason is None, (row.reason, row.text)
        accepted += 1
        for c in ORDER_COLUMNS:
            assert row[c] == expected[c], (row.line_id, c, row[c], expected[c])
    return accepted


def test_handmade_lines(spark):
    lines = spark.createDataFrame(
        [(i, f"/landing/{fmt}/f.{fmt}", n, fmt, text) for i, (fmt, n, text) in enumerate(HANDMADE)],
        "line_id bigint, file_path string, line_no bigint, file_format string, text string",
    )
    assert _compare(lines) == 15
    accepted = exports.scan_exports(lines)
    assert accepted.where(F.col("source_line") == 4).first().customer_review == 'he said "yes", twice\r\nthen left'
    assert accepted.where(F.col("source_line") == 11).first().customer_name == "José Ñandú"


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_landed_lines_match_python(spark, data_dir, scale):
    assert _compare(load_table(spark, f"{data_dir}/{scale}", "order_text_lines")) > 0


def test_every_record_line_is_accepted_or_quarantined_once(spark, odd):
    lines = load_table(spark, odd, "order_text_lines")
    records = lines.where(
        ~((F.col("file_format") == "csv") & (F.col("line_no") == 1))
        & (F.regexp_replace("text", "\r$", "") != "")
    )
    accepted = exports.scan_exports(lines).select(F.col("source_path").alias("p"), F.col("source_line").alias("n"))
    rejected = exports.export_line_errors(lines).select(F.col("file_path").alias("p"), F.col("line_no").alias("n"))
    both = accepted.unionAll(rejected)
    assert both.count() == records.count()
    assert both.join(records, (both.p == records.file_path) & (both.n == records.line_no), "left_anti").count() == 0


def test_parse_happens_once_per_line(spark, tiny):
    lines = load_table(spark, tiny, "order_text_lines")
    plan = exports.scan_exports(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_csv(") == 1
    assert plan.count("parseJson(") == 1
    assert plan.count("FileScan parquet") == 1


def test_inferred_schema_names_all_columns(spark, tiny):
    inferred = exports.infer_export_schema(load_table(spark, tiny, "order_text_lines"))
    by_format = {}
    for row in inferred.collect():
        by_format.setdefault(row.file_format, {})[row.column_name] = row.data_type
    for fmt in ("csv", "json"):
        assert set(ORDER_COLUMNS) <= set(by_format[fmt])
    assert by_format["csv"]["order_date"] == "timestamp"
    assert by_format["json"]["quantity"] == "bigint"
    assert by_format["json"]["order_id"] == "string"


@pytest.mark.parametrize(
    ("change", "accepted"),
    [
        (lambda t: t, True),
        (lambda t: "\t" + t, True),
        (lambda t: t + " ", True),
        (lambda t: t + " x", False),
        (lambda t: t + t, False),
        (lambda t: f"{t},{len(t) + 1 + len(str(len(t) + 4))}", False),
        (lambda t: t.replace('"', "'"), False),
        (lambda t: t.replace('"discount_percent": 0.5', '"discount_percent": NaN'), False),
        (lambda t: t.replace('"discount_percent": 0.5', '"discount_percent": 7, "discount_percent": 0.5'), True),
        (lambda t: t.replace('"discount_percent": 0.5', '"discount_percent": 7, "discount_percent": 0.5') + "{}", False),
        (lambda t: f"[{t}]", False),
    ],
)
def test_json_lines_hold_one_object(spark, change, accepted):
    # Made-up lines, most of them broken on purpose.
    lines = spark.createDataFrame(
        [(0, "/landing/json/f.jsonl", 1, "json", change(_order_json()))],
        "line_id bigint, file_path string, line_no bigint, file_format string, text string",
    )
    [row] = exports.parse_export_lines(lines).collect()
    assert (row.reason is None) == accepted, row.reason


@pytest.mark.parametrize(("rating", "reason"), [("3e9", "bad_number"), ("-2147483648", None), ("4.0\r", None), ("4.0\r\r", "bad_quoting")])
def test_csv_ratings_fit_or_are_rejected(spark, rating, reason):
    # A made-up record; its rating is the field before the empty review.
    order = json.loads(_order_json())
    order["customer_review"] = None
    fields = ["" if order[c] is None else str(order[c]) for c in ORDER_COLUMNS]
    at = ORDER_COLUMNS.index("customer_rating")
    end = rating[len(rating.rstrip("\r")) :]
    text = ",".join([*fields[:at], rating.rstrip("\r"), *fields[at + 1 :]]) + end
    lines = spark.createDataFrame(
        [(0, "/landing/csv/f.csv", 2, "csv", text)],
        "line_id bigint, file_path string, line_no bigint, file_format string, text string",
    )
    assert exports.parse_export_lines(lines).first().reason == reason


def test_order_ids_keep_all_digits(spark):
    from formatbench.sources.tables import line_items_as_orders

    items = spark.createDataFrame([(123456789012, 1, 2.0, 3.0)], "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double")
    parts = spark.createDataFrame([(1, "a", "b")], "p_partkey long, p_name string, p_type string")
    assert line_items_as_orders(items, parts).first().order_id == "ORD-123456789012"


@pytest.mark.parametrize(("rating", "kept"), [("3e9", None), ("-3000000000", None), ("-2147483648", -2147483648), ("2147483647.9", 2147483647), ("null", None)])
def test_json_ratings_must_fit_an_int(spark, rating, kept):
    # A made-up record whose rating is replaced as text, since Python would write it another way.
    text = json.dumps(json.loads(_order_json()) | {"customer_rating": "here"}).replace('"here"', rating)
    lines = spark.createDataFrame([(1, "/landing/orders/json/a.jsonl", 1, "json", text)], "line_id long, file_path string, line_no long, file_format string, text string")
    accepted = exports.scan_json(lines).collect()
    if kept is None and rating != "null":
        assert not accepted and exports.export_line_errors(lines).first().reason == "bad_number"
    else:
        assert accepted[0].customer_rating == kept
