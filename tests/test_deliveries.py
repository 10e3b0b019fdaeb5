"""Late and missing deliveries, on small feeds with known answers."""

import random

from formatbench.operators import arrivals


def test_greatest_before_crosses_ranges(spark):
    rng = random.Random(1)
    positions = [-(2**63), -5, 0, 1, 65535, 65536, 2**32 - 1, 2**32, 2**48 + 7, 2**63 - 1, *(rng.randrange(-(2**62), 2**62) for _ in range(200))]
    rows = [(position, rng.choice([None, rng.randrange(1000)])) for position in positions]
    found = arrivals.greatest_before(spark.createDataFrame(rows, "at long, value int"), "at", "value", "top").collect()
    best, expected = None, {}
    for at, value in sorted(rows, key=lambda row: row[0]):
        expected[at] = best
        best = value if best is None else max(best, value or 0)
    assert {row.at: row.top for row in found} == expected


def test_orders_are_late_after_more_than_a_day(spark):
    feed = [
        ("a", "Toys", "2024-01-03T00:00:00"),
        ("b", "Toys", "2024-01-02T00:00:00"),  # exactly a day behind
        ("c", "Toys", "2024-01-01T23:59:59"),
        ("c", "Toys", "2024-01-01T23:59:59"),
        ("d", "Books", "2024-02-30T00:00:00"),
        ("e", None, "2024-03-01T00:00:00"),
        ("f", "Books", "2024-01-03T00:00:00"),
        ("g", "Garden", "2020-01-01T00:00:00"),  # never arrived
    ]
    log = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (6, "f"), (7, "a"), (0, "unknown")]
    found = arrivals.late_orders_by_category(spark.createDataFrame(feed, "order_id string, product_category string, order_date string"), spark.createDataFrame(log, "arrival_seq long, order_id string"))
    assert sorted(map(tuple, found.collect())) == [("Books", 2, 1), ("Toys", 3, 1)]
