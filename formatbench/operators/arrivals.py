"""Comparing the order feed with the log of its deliveries.

The log has one row per delivery, numbered in landing order (``arrival_seq``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.operators.validate import DATE_PATTERN

#: A range of arrivals holds 2**16 numbers, a range of ranges 2**32, and so on.
RANGE_BITS = 16
LATENESS = "1 day"


def order_time(text: Column) -> Column:
    """The time that a ``yyyy-MM-ddTHH:mm:ss`` text states; null if it is none."""
    return F.when(F.regexp_like(text, F.lit(DATE_PATTERN)), text.try_cast("timestamp_ntz"))


def greatest_before(rows: DataFrame, position: str, value: str, name: str) -> DataFrame:
    """``rows`` with the greatest ``value`` at any smaller ``position`` (a unique bigint) as ``name``.

    A window over all rows would sort them in one task. Here each range of
    positions finds its own running maximum, and the maxima of whole ranges are
    carried on to later ones, in turn by ranges of ranges. No window sees more
    than 2**16 rows.
    """
    at, bits, carried = F.col(position), RANGE_BITS, []
    inside = Window.partitionBy(F.shiftright(at, bits)).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    result = rows.withColumn("__inside", F.max(value).over(inside)).withColumn("__range", F.shiftright(at, bits))
    sums = rows.groupBy(F.shiftright(at, bits).alias("__range")).agg(F.max(value).alias("__top"))
    while bits < 64:
        # Shifts by 64 bits and more would start again at 0.
        parent = F.shiftright("__range", RANGE_BITS) if bits + RANGE_BITS < 64 else F.lit(0)
        earlier = Window.partitionBy(parent).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
        before = sums.select(F.col("__range").alias(f"__range{bits}"), F.max("__top").over(earlier).alias(f"__before{bits}"))
        result = result.join(before, F.shiftright(at, bits) == F.col(f"__range{bits}")).drop(f"__range{bits}")
        carried.append(f"__before{bits}")
        sums = sums.groupBy(F.shiftright("__range", RANGE_BITS).alias("__range")).agg(F.max("__top").alias("__top"))
        bits += RANGE_BITS
    return result.withColumn(name, F.greatest("__inside", *carried)).drop("__inside", "__range", *carried)


def late_orders_by_category(orders: DataFrame, arrivals: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per product category: orders that arrived, and those that came after an order dated over ``lateness`` later.

    Repeated rows of an order count once, with its first arrival. Orders that never
    arrived and arrivals of unknown orders are ignored. An order without a valid
    date is counted but neither late nor a reason for others to be. Orders without
    a category can make others late but have no row.
    """
    first = arrivals.groupBy("order_id").agg(F.min("arrival_seq").alias("arrival"))
    known = orders.groupBy("order_id").agg(F.min(F.struct("product_category", "order_date")).alias("order"))
    arrived = known.join(first.where("arrival is not null"), "order_id").select("arrival", "order.product_category", order_time(F.col("order.order_date")).alias("dated"))
    compared = greatest_before(arrived, "arrival", "dated", "newest")
    late = F.col("newest") > F.col("dated") + F.expr(f"interval {lateness}")
    return compared.where("product_category is not null").groupBy("product_category").agg(F.count("*").alias("orders"), F.count_if(late).alias("late_orders"))


def reconcile_arrivals(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Order ids whose number of rows in the feed (``delivered``) and in the log (``logged``) differ.

    Both tables are summed up together, so an order with very many rows costs one
    row a task. Rows without an id are compared as one order.
    """
    side = lambda rows, delivered, logged: rows.select("order_id", F.lit(delivered).alias("delivered"), F.lit(logged).alias("logged"))
    counts = side(orders, 1, 0).unionByName(side(arrivals, 0, 1)).groupBy("order_id").agg(F.sum("delivered").alias("delivered"), F.sum("logged").alias("logged"))
    return counts.where("delivered <> logged")


LATE_ORDERS_SQL = """
WITH known AS (SELECT order_id, any_value(product_category) AS product_category, any_value(order_date) AS order_date FROM order_records GROUP BY order_id),
first AS (SELECT order_id, min(arrival_seq) AS arrival FROM order_arrivals GROUP BY order_id),
dated AS (
  SELECT arrival, product_category,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(order_date AS timestamp) END AS dated
  FROM known JOIN first USING (order_id)),
compared AS (SELECT *, max(dated) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM dated)
SELECT product_category, count(*) AS orders, count(*) FILTER (newest > dated + INTERVAL 24 HOUR) AS late_orders
FROM compared WHERE product_category IS NOT NULL GROUP BY product_category
"""

RECONCILED_ARRIVALS_SQL = """
SELECT order_id, CAST(sum(delivered) AS bigint) AS delivered, CAST(sum(logged) AS bigint) AS logged
FROM (SELECT order_id, 1 AS delivered, 0 AS logged FROM order_records UNION ALL SELECT order_id, 0, 1 FROM order_arrivals)
GROUP BY order_id HAVING sum(delivered) <> sum(logged)
"""
