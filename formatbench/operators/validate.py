"""Validating an order table against its declared domains and vocabularies.

Each rule is a boolean Column that is true when a row breaks it; all rules are
counted in one aggregate pass (map-side combined), then reshaped to one row
per rule. A null breaks its rule, except for the three dates' optional parts
and the rating, which may be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formatbench.sources.synthetic import Vocabulary

# Text shapes of the identifier, contact and date columns.
ORDER_ID_PATTERN = r"^ORD-[0-9]{10}\z"
CUSTOMER_ID_PATTERN = r"^CUST-[0-9]{8}\z"
PRODUCT_ID_PATTERN = r"^PROD-[0-9]{6}\z"
EMAIL_PATTERN = r"(?s)^[a-z0-9]{10}@.+\z"
POSTAL_CODE_PATTERN = r"^[A-Z0-9]{6}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
FIRST_DATE = "2020-01-01T00:00:00"
LAST_DATE = "2025-01-01T00:00:00"


def _matches(col: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_like(col, F.lit(pattern)), F.lit(False))


def _numbered(col: Column, pattern: str, prefix_length: int, low: int, high: int) -> Column:
    number = F.substring(col, prefix_length + 1, 32).try_cast("bigint")
    return _matches(col, pattern) & F.coalesce(number.between(low, high), F.lit(False))


def _in_range(col: Column, low: float, high: float) -> Column:
    value = col.cast("double")
    return F.coalesce(~F.isnan(value) & value.between(low, high), F.lit(False))


def valid_date(col: Column) -> Column:
    """Whether a text is a date-time of the declared form and range."""
    parsed = F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return (
        _matches(col, DATE_PATTERN)
        & parsed.isNotNull()
        & F.coalesce(col.between(FIRST_DATE, LAST_DATE), F.lit(False))
    )


def _pair_key(parent: Column, child: Column) -> Column:
    return F.concat_ws("\u0001", parent, child)


def domain_rules(vocabulary: Vocabulary) -> list[tuple[str, Column]]:
    """(rule name, Column true when the row is valid) for every rule, in report order."""
    v = vocabulary
    products = [f"{c}\u0001{p}" for c, names in v.products.items() for p in names]
    cities = [f"{c}\u0001{p}" for c, names in v.cities.items() for p in names]
    col = F.col

    def member(c: str, values: list[str]) -> Column:
        return F.coalesce(col(c).isin(values), F.lit(False)) if values else F.lit(False)

    def optional_date(c: str) -> Column:
        return col(c).isNull() | valid_date(col(c))

    rating = col("customer_rating").cast("double")
    return [
        ("order_id", _matches(col("order_id"), ORDER_ID_PATTERN)),
        ("customer_id", _numbered(col("customer_id"), CUSTOMER_ID_PATTERN, 5, 1, 1_000_000)),
        ("product_id", _numbered(col("product_id"), PRODUCT_ID_PATTERN, 5, 1, 50_000)),
        ("customer_email", _matches(col("customer_email"), EMAIL_PATTERN)),
        ("postal_code", _matches(col("postal_code"), POSTAL_CODE_PATTERN)),
        ("product_category", member("product_category", v.categories)),
        ("country", member("country", v.countries)),
        ("payment_method", member("payment_method", v.payment_methods)),
        ("order_status", member("order_status", v.order_statuses)),
        (
            "product_name",
            col("product_name").isNotNull()
            & col("product_category").isNotNull()
            & F.coalesce(_pair_key(col("product_category"), col("product_name")).isin(products), F.lit(False)),
        ),
        (
            "city",
            col("city").isNotNull()
            & col("country").isNotNull()
            & F.coalesce(_pair_key(col("country"), col("city")).isin(cities), F.lit(False)),
        ),
        ("quantity", _in_range(col("quantity"), 1, 10)),
        ("unit_price", _in_range(col("unit_price"), 5, 500)),
        ("discount_percent", _in_range(col("discount_percent"), 0, 30)),
        ("tax_percent", _in_range(col("tax_percent"), 0, 20)),
        ("shipping_cost", _in_range(col("shipping_cost"), 0, 50)),
        (
            "line_total",
            F.coalesce(
                F.abs(col("total_price") - col("quantity") * col("unit_price")) <= F.lit(0.005),
                F.lit(False),
            ),
        ),
        ("order_date", valid_date(col("order_date"))),
        ("shipping_date", optional_date("shipping_date")),
        ("delivery_date", optional_date("delivery_date")),
        ("customer_rating", rating.isNull() | F.coalesce(rating.isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(False))),
    ]


def order_domain_check(orders: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per rule: how many rows break it (repeats included) and how many rows there are."""
    rules = domain_rules(vocabulary)
    counts = orders.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(~valid, F.lit(1))).alias(f"_v{i}") for i, (_, valid) in enumerate(rules)],
    )
    entries = [
        F.struct(F.lit(name).alias("rule"), F.col(f"_v{i}").alias("violations"))
        for i, (name, _) in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("r"), F.col("_rows").alias("rows")).select(
        "r.rule", "r.violations", "rows"
    )


def _domain_check_sql() -> str:
    def matches(c: str, pattern: str) -> str:
        return f"coalesce(regexp_full_match({c}, '{pattern.removeprefix('^').removesuffix(r'\z')}'), false)"

    def numbered(c: str, pattern: str, low: int, high: int) -> str:
        return f"({matches(c, pattern)} AND coalesce(TRY_CAST(substr({c}, 6) AS BIGINT) BETWEEN {low} AND {high}, false))"

    def in_range(c: str, low: float, high: float) -> str:
        return f"coalesce(NOT isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) AND {c} BETWEEN {low} AND {high}, false)"

    def member(c: str, kind: str) -> str:
        return f"coalesce({c} IN (SELECT value FROM order_vocab WHERE kind = '{kind}'), false)"

    def child(c: str, parent: str, kind: str) -> str:
        return (
            f"EXISTS (SELECT 1 FROM order_vocab v WHERE v.kind = '{kind}' "
            f"AND v.parent = o.{parent} AND v.value = o.{c})"
        )

    def date(c: str) -> str:
        return (
            f"({matches(c, DATE_PATTERN)} AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL "
            f"AND coalesce({c} BETWEEN '{FIRST_DATE}' AND '{LAST_DATE}', false))"
        )

    rules = [
        ("order_id", matches("order_id", ORDER_ID_PATTERN)),
        ("customer_id", numbered("customer_id", CUSTOMER_ID_PATTERN, 1, 1_000_000)),
        ("product_id", numbered("product_id", PRODUCT_ID_PATTERN, 1, 50_000)),
        ("customer_email", matches("customer_email", EMAIL_PATTERN)),
        ("postal_code", matches("postal_code", POSTAL_CODE_PATTERN)),
        ("product_category", member("product_category", "category")),
        ("country", member("country", "country")),
        ("payment_method", member("payment_method", "payment_method")),
        ("order_status", member("order_status", "order_status")),
        ("product_name", child("product_name", "product_category", "product")),
        ("city", child("city", "country", "city")),
        ("quantity", in_range("quantity", 1, 10)),
        ("unit_price", in_range("unit_price", 5, 500)),
        ("discount_percent", in_range("discount_percent", 0, 30)),
        ("tax_percent", in_range("tax_percent", 0, 20)),
        ("shipping_cost", in_range("shipping_cost", 0, 50)),
        ("line_total", "coalesce(abs(total_price - quantity * unit_price) <= 0.005, false)"),
        ("order_date", date("order_date")),
        ("shipping_date", f"(shipping_date IS NULL OR {date('shipping_date')})"),
        ("delivery_date", f"(delivery_date IS NULL OR {date('delivery_date')})"),
        ("customer_rating", "(customer_rating IS NULL OR coalesce(customer_rating IN (1, 2, 3, 4, 5), false))"),
    ]
    flags = ",\n  ".join(f"CASE WHEN {valid} THEN 0 ELSE 1 END AS {name}" for name, valid in rules)
    unions = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, CAST(sum({name}) AS BIGINT) AS violations, count(*) AS rows FROM flags"
        for name, _ in rules
    )
    return f"WITH flags AS (SELECT\n  {flags}\nFROM order_records o)\n{unions}"


# DuckDB statement: rows breaking each domain rule, with the vocabularies read
# from order_vocab.
ORDER_DOMAIN_CHECK_SQL = _domain_check_sql()
