"""Writers and readers: exact round trips of awkward values, options and sizes."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.plans.roundtrip import multiset_difference, row_balance
from formatbench.sources import formats

# Text that trips up delimited formats; all of it is made up for the test.
AWKWARD_TEXT = [
    "plain",
    "comma, inside",
    'say "hi"',
    "back\\slash",
    "line\nbreak",
    "windows\r\nbreak",
    "  outer spaces  ",
    "non-ASCII: žluťoučký 日本語 😀",
    "",
    None,
    "NA",
    "012345",
]

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)


@pytest.fixture(scope="module")
def awkward(spark):
    amounts = [float("nan"), 3.9, -3.9, 1e7, 0.1 + 0.2, None]
    base = datetime.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [
        (i, text, amounts[i % len(amounts)], base + datetime.timedelta(microseconds=i))
        for i, text in enumerate(AWKWARD_TEXT)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("fmt", ["Parquet", "Avro", "JSON"])
def test_exact_round_trip(spark, awkward, scratch, fmt):
    path = f"{scratch}/{fmt}"
    formats.write_table(awkward, path, fmt)
    back = formats.read_table(spark, path, fmt, SCHEMA)
    assert multiset_difference(awkward, back) == (len(AWKWARD_TEXT), len(AWKWARD_TEXT), 0, 0)


def test_csv_round_trip_loses_only_empty_strings(spark, awkward, scratch):
    path = f"{scratch}/csv"
    formats.write_csv(awkward, path)
    back = formats.read_table(spark, path, "CSV", SCHEMA)
    expected = awkward.withColumn("text", F.when(F.col("text") != "", F.col("text")))
    assert multiset_difference(expected, back) == (len(AWKWARD_TEXT), len(AWKWARD_TEXT), 0, 0)
    assert multiset_difference(awkward, back)[2:] == (1, 1)


def test_differences_are_found_without_shuffling_the_rows(spark):
    schema = "a string, b string, c double"
    one = spark.createDataFrame([("x", None, 0.0), ("x", None, 0.0), (None, "y", float("nan")), (None, None, None)], schema)
    other = spark.createDataFrame([(None, "x", 0.0), ("x", None, -0.0), (None, "y", float("nan")), ("", None, None)], schema)
    assert multiset_difference(one, other) == (4, 4, 2, 2)
    assert multiset_difference(one, other.limit(0)) == (4, 0, 4, 0)
    assert [kind for _, kind in row_balance(one, other).dtypes] == ["bigint"] * 4


def test_csv_files_have_headers_and_doubled_quotes(awkward, scratch):
    path = f"{scratch}/csv-text"
    formats.write_csv(awkward.coalesce(1), path)
    [name] = [n for n in os.listdir(path) if n.endswith(".csv")]
    with open(os.path.join(path, name), encoding="utf-8", newline="") as handle:
        content = handle.read()
    assert content.startswith("id,text,amount,ts\n")
    assert '"say ""hi"""' in content
    assert '"windows\r\nbreak"' in content
    assert ",  outer spaces  ," in content


def test_json_spells_out_nulls(awkward, scratch):
    path = f"{scratch}/json-text"
    formats.write_json(awkward.where(F.col("text").isNull()).coalesce(1), path)
    [name] = [n for n in os.listdir(path) if n.endswith(".json")]
    with open(os.path.join(path, name), encoding="utf-8") as handle:
        assert '"text":null' in handle.read()


def test_avro_is_uncompressed_with_the_declared_record(spark, awkward, scratch):
    path = f"{scratch}/avro"
    formats.write_avro(awkward.coalesce(1), path)
    [name] = [n for n in os.listdir(path) if n.endswith(".avro")]
    with open(os.path.join(path, name), "rb") as handle:
        header = handle.read(4096)
    assert header.startswith(b"Obj\x01")
    assert b"avro.codec\x08null" in header
    assert b'"name":"Order"' in header


def test_storage_size_counts_data_files_only(spark, awkward, scratch):
    path = f"{scratch}/sized"
    formats.write_parquet(awkward, path)
    on_disk = sum(
        os.path.getsize(os.path.join(path, n))
        for n in os.listdir(path)
        if not n.startswith(("_", "."))
    )
    assert formats.storage_size(spark, path) == on_disk > 0
    assert formats.storage_size(spark, f"{scratch}/missing") == 0


def test_format_names_match_case_insensitively():
    assert [formats.canonical_format(n) for n in ["csv", "Csv", "JSON", "parquet", "AVRO", "orc"]] == [
        "CSV",
        "CSV",
        "JSON",
        "Parquet",
        "Avro",
        None,
    ]


def test_read_columns_keeps_order_and_rejects_unknown(awkward):
    assert formats.read_columns(awkward, ["text", "id"]).columns == ["text", "id"]
    with pytest.raises(ValueError):
        formats.read_columns(awkward, ["nope"])


def test_column_projection_reaches_the_scan(spark, tiny):
    df = formats.read_columns(spark.read.parquet(f"{tiny}/order_records.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<order_id:string,product_category:string,quantity:int,total_price:double>"
