import collections

from pyspark.sql import functions as F

from formatbench.operators.aggregate import dedupe_orders
from formatbench.operators.conform import conform_schema
from formatbench.plans import jobs
from formatbench.schema import ORDER_SCHEMA
from formatbench.sources.resembling import generate_like

COUNTED = [("product_category", "product_name"), ("country", "city"), ("payment_method",), ("order_status",), ("quantity",), ("customer_rating",)]


def shares(frame, columns):
    return frame.groupby(list(columns), dropna=False).size() / len(frame)


def test_frequencies_are_those_of_the_feed(spark, sf001):
    feed = dedupe_orders(conform_schema(spark.read.parquet(f"{sf001}/order_records.parquet"))).toPandas()
    made = jobs.generate_orders_like_feed(spark, sf001, n=200_000).toPandas()
    assert made.order_id.is_unique and made.order_id.min() == "ORD-0000000000" and made.order_id.max() == "ORD-0000199999"
    for columns in COUNTED:
        assert shares(feed, columns).sub(shares(made, columns), fill_value=0).abs().max() < 0.005, columns
    for column in feed.columns:
        assert abs(feed[column].isna().mean() - made[column].isna().mean()) < 0.005, column
    for column in ("order_date", "unit_price"):
        ranks = lambda frame: frame[column].dropna().sort_values().searchsorted(feed[column].dropna().unique(), side="right") / len(frame)
        assert abs(ranks(feed) - ranks(made)).max() < 0.005, column
    top = lambda frame: frame.customer_id.value_counts(normalize=True).iloc[0]
    assert abs(top(feed) - top(made)) < 0.005
    totals = made.dropna(subset=["total_price"])
    assert ((totals.quantity * totals.unit_price - totals.total_price).abs() < 0.005).all()
    for column in ("customer_name", "customer_email", "customer_review"):
        assert not set(made[column].dropna()) & {text for text in feed[column].dropna() if text.strip()}


def test_rows_depend_on_feed_and_seed_only(spark, tiny):
    feed = dedupe_orders(conform_schema(spark.read.parquet(f"{tiny}/order_records.parquet")))
    rows = lambda frame: collections.Counter(map(str, frame.collect()))
    first = rows(generate_like(feed, 500))
    assert first == rows(generate_like(feed.orderBy("customer_email").repartition(3), 500))
    assert not first & rows(generate_like(feed, 500, seed=7))


def test_odd_and_empty_feeds(spark, odd):
    assert jobs.generate_orders_like_feed(spark, odd, n=300).count() == 300
    nothing = generate_like(spark.createDataFrame([], ORDER_SCHEMA), 3).collect()
    assert len(nothing) == 3 and not any(value for row in nothing for value in row[1:])
    # An order made up for the test: its date can't be read.
    unreadable = spark.createDataFrame([{"order_date": "soon", "shipping_date": "later", "quantity": 2, "unit_price": 1.25, "total_price": 2.5}], "order_date string, shipping_date string, quantity int, unit_price double, total_price double")
    unreadable = conform_schema(unreadable.withColumns({name: F.lit(None) for name in ORDER_SCHEMA.names if name not in unreadable.columns}))
    for row in generate_like(unreadable, 3).collect():
        assert (row.order_date, row.shipping_date, row.delivery_date, row.quantity, row.total_price, row.customer_id) == ("soon", "soon", None, 2, 2.5, None)
