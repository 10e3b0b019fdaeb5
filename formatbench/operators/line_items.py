"""Brand metrics of line items: the ranking operators on a second data shape.

``brand_metrics`` joins line items to parts and sums revenue, units and line
count per brand and part type. The ranking operators then treat the part type
as the label and the brand as the group, with ECONOMY as the baseline type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formatbench.operators import ranking

BRAND_METRICS: list[str] = ["revenue", "units", "lines"]


def _finite(name: str):
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def brand_metrics(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Per brand (null is its own brand) and non-null part type: revenue, units, lines.

    Revenue and units skip null and NaN and are null when nothing is left;
    lines counts every joined line. Line items are first summed per part key
    (combined map-side, so a part holding a large share of all lines costs one
    row per task), and only those per-part sums are joined to ``part``: the
    join sees one row per part instead of one per line. Catalyst picks the join
    strategy (a broadcast of the smaller side while it is small, else a
    sort-merge join whose skewed keys adaptive execution splits).
    """
    per_part = lineitem.where(F.col("l_partkey").isNotNull()).groupBy("l_partkey").agg(
        F.sum(_finite("l_extendedprice")).alias("_revenue"),
        F.sum(_finite("l_quantity")).alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
    )
    joined = per_part.join(part, per_part["l_partkey"] == part["p_partkey"], "inner").where(
        F.col("p_type").isNotNull()
    )
    return joined.groupBy("p_brand", "p_type").agg(
        F.sum("_revenue").alias("revenue"),
        F.sum("_units").alias("units"),
        F.sum("_lines").cast("double").alias("lines"),
    )


def rank_part_types(metrics: DataFrame) -> DataFrame:
    """Rank part types within each brand and metric, smallest first, ties to the smaller type."""
    return ranking.rank_by_metric(metrics, "p_type", BRAND_METRICS, by=["p_brand"]).select(
        "p_brand", "metric", "p_type", "value", "rank"
    )


def best_part_types(metrics: DataFrame, baseline: str = "ECONOMY") -> DataFrame:
    """Per brand and metric: the smallest part type and the worst type's multiple of ``baseline``.

    ``best_type`` has the smallest value, ties to the smaller type.
    ``worst_vs_economy`` is the largest value over the baseline type's value;
    null when the brand has no baseline row, or its value is null or 0. One
    aggregate over the unpivoted metrics computes all of it.
    """
    long = ranking.long_metrics(metrics, "p_type", BRAND_METRICS, by=["p_brand"])
    summary = long.groupBy("p_brand", "metric").agg(
        F.min_by(F.col("p_type"), F.struct(F.col("value"), F.col("p_type"))).alias("best_type"),
        F.min("value").alias("best_value"),
        F.max("value").alias("_worst"),
        F.max(F.when(F.col("p_type") == F.lit(baseline), F.col("value"))).alias("_base"),
    )
    return summary.select(
        "p_brand",
        "metric",
        "best_type",
        "best_value",
        F.when(F.col("_base") != 0, F.col("_worst") / F.col("_base")).alias("worst_vs_economy"),
    )


# DuckDB statements over lineitem and part: the joined category totals, and the
# brand metrics with their rankings and winners.
LINE_TOTALS_BY_PART_TYPE_SQL = """
SELECT p_type AS product_category,
       coalesce(sum(CASE WHEN isnan(CAST(CAST(l_extendedprice AS VARCHAR) AS DOUBLE)) THEN NULL ELSE l_extendedprice END), 0.0) AS total_price,
       CAST(sum(CAST(trunc(l_quantity) AS INTEGER)) AS BIGINT) AS quantity,
       count(l_orderkey) AS order_id
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE p_type IS NOT NULL
GROUP BY p_type
ORDER BY p_type
"""

_BRAND_METRICS_SQL = """
WITH m AS (
  SELECT p_brand, p_type,
         sum(CASE WHEN isnan(CAST(CAST(l_extendedprice AS VARCHAR) AS DOUBLE)) THEN NULL ELSE l_extendedprice END) AS revenue,
         sum(CASE WHEN isnan(CAST(CAST(l_quantity AS VARCHAR) AS DOUBLE)) THEN NULL ELSE l_quantity END) AS units,
         CAST(count(*) AS DOUBLE) AS lines
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE p_type IS NOT NULL
  GROUP BY p_brand, p_type
), long AS (
  SELECT p_brand, p_type, 'revenue' AS metric, revenue AS value FROM m WHERE revenue IS NOT NULL
  UNION ALL SELECT p_brand, p_type, 'units', units FROM m WHERE units IS NOT NULL
  UNION ALL SELECT p_brand, p_type, 'lines', lines FROM m WHERE lines IS NOT NULL
)
"""

RANK_PART_TYPES_BY_BRAND_SQL = _BRAND_METRICS_SQL + """
SELECT p_brand, metric, p_type, value,
       CAST(row_number() OVER (PARTITION BY p_brand, metric ORDER BY value, p_type) AS INTEGER) AS rank
FROM long
"""

BEST_PART_TYPE_BY_BRAND_SQL = _BRAND_METRICS_SQL + """
SELECT p_brand, metric,
       arg_min(p_type, (value, p_type)) AS best_type,
       min(value) AS best_value,
       CASE WHEN max(CASE WHEN p_type = 'ECONOMY' THEN value END) <> 0
            THEN max(value) / max(CASE WHEN p_type = 'ECONOMY' THEN value END) END AS worst_vs_economy
FROM long
GROUP BY p_brand, metric
"""
