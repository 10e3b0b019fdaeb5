"""The declared order record and the schemas derived from it.

One ``StructType`` describes an order for every format. The first 19 fields
are required; the last four may be null. Stored order feeds keep
``customer_rating`` as a double (a frame with missing ratings stores it that
way); ``conform_schema`` turns such rows into the declared types.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The 23 columns of an order, in declared order, with their types.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_name", T.StringType()),
    ("customer_email", T.StringType()),
    ("order_date", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("total_price", T.DoubleType()),
    ("discount_percent", T.DoubleType()),
    ("tax_percent", T.DoubleType()),
    ("shipping_cost", T.DoubleType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("postal_code", T.StringType()),
    ("payment_method", T.StringType()),
    ("order_status", T.StringType()),
    ("shipping_date", T.StringType()),
    ("delivery_date", T.StringType()),
    ("customer_rating", T.IntegerType()),
    ("customer_review", T.StringType()),
]

ORDER_COLUMNS: list[str] = [name for name, _ in ORDER_FIELDS]
REQUIRED_COLUMNS: list[str] = ORDER_COLUMNS[:19]
OPTIONAL_COLUMNS: list[str] = ORDER_COLUMNS[19:]
MONEY_COLUMNS: list[str] = [
    "unit_price", "total_price", "discount_percent", "tax_percent", "shipping_cost",
]
DATE_COLUMNS: list[str] = ["order_date", "shipping_date", "delivery_date"]

# The declared record: required fields are non-nullable.
ORDER_SCHEMA = T.StructType(
    [T.StructField(name, dtype, name not in REQUIRED_COLUMNS) for name, dtype in ORDER_FIELDS]
)

# The same record as an order feed stores it: every field nullable, rating double.
STORED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "customer_rating" else dtype, True)
        for name, dtype in ORDER_FIELDS
    ]
)

# What a reader hands back: every field nullable, declared types.
READ_ORDER_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in ORDER_FIELDS]
)

# The columns that category totals read.
AGGREGATE_COLUMNS: list[str] = ["product_category", "total_price", "quantity", "order_id"]

_AVRO_PRIMITIVES = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.ShortType: "int",
    T.ByteType: "int",
    T.LongType: "long",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
    T.BinaryType: "bytes",
}


def _avro_type(dtype: T.DataType):
    for spark_type, avro_name in _AVRO_PRIMITIVES.items():
        if isinstance(dtype, spark_type):
            return avro_name
    if isinstance(dtype, T.TimestampNTZType):
        return {"type": "long", "logicalType": "local-timestamp-micros"}
    if isinstance(dtype, T.TimestampType):
        return {"type": "long", "logicalType": "timestamp-micros"}
    if isinstance(dtype, T.DateType):
        return {"type": "int", "logicalType": "date"}
    raise TypeError(f"no Avro mapping for column type {dtype.simpleString()}")


def avro_schema_json(schema: T.StructType, name: str = "Order") -> str:
    """Avro record schema for a flat ``StructType``.

    Non-nullable fields become plain Avro types, so a null in one fails the
    write; nullable fields become ``["null", type]`` with a null default.
    """
    fields = []
    for field in schema.fields:
        avro_type = _avro_type(field.dataType)
        if field.nullable:
            fields.append({"name": field.name, "type": ["null", avro_type], "default": None})
        else:
            fields.append({"name": field.name, "type": avro_type})
    return json.dumps({"type": "record", "name": name, "fields": fields})


ORDER_AVRO_SCHEMA = avro_schema_json(ORDER_SCHEMA)
