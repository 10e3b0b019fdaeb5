"""Rankings, winners and ratios over metric tables.

A metric table has a label column (such as a format name), several metric
columns (smaller is better) and optional group keys ``by`` (such as a run id).
These operators answer, per group and metric: in what order do the labels
come, which label wins, and how far is each from the best or from a baseline.

Values are compared as doubles; NaN and null are both "no value" and never win.
Ties are broken by ``tiebreak`` (default: the label itself), so results do not
depend on row order.

Every operator groups by ``by`` plus the metric. With a high-cardinality ``by``
(run ids) the work spreads evenly; callers that already hash-partitioned the
input by ``by`` get no further shuffle, since windows and aggregates on
``by`` and the metric are satisfied by that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def long_metrics(
    df: DataFrame, label: str, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """One row per input row and metric: ``by...``, label, ``metric``, ``value``.

    Rows whose value is null or NaN are dropped.
    """
    stacked = df.select(
        *[_col(c) for c in by],
        _col(label),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.nanvl(_col(m).cast("double"), F.lit(None).cast("double")).alias("value"),
                    )
                    for m in metrics
                ]
            )
        ).alias("_m"),
    )
    return stacked.select(*by, label, "_m.metric", "_m.value").where(F.col("value").isNotNull())


def rank_by_metric(
    df: DataFrame,
    label: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    tiebreak: Column | None = None,
) -> DataFrame:
    """Rank labels within each group and metric, smallest value first.

    Output: ``by...``, ``metric``, label, ``value``, ``rank`` (1-based int).
    A rank is a position in a total order, so each (group, metric) is ranked
    by one task: group by a key with many values (such as a run id) when the
    table is large; without ``by`` each metric is one task, which suits a
    table of one comparison's labels.
    """
    tiebreak = _col(label) if tiebreak is None else tiebreak
    long = long_metrics(df.withColumn("_tie", tiebreak), label, metrics, [*by, "_tie"])
    window = Window.partitionBy(*[_col(c) for c in by], F.col("metric")).orderBy(
        F.col("value").asc(), F.col("_tie").asc()
    )
    return long.select(
        *by, "metric", label, "value", F.row_number().over(window).cast("int").alias("rank")
    )


def best_by_metric(
    df: DataFrame,
    label: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    tiebreak: Column | None = None,
    best_name: str | None = None,
) -> DataFrame:
    """The winning label per group and metric, and its value.

    A plain aggregate (``min_by`` over value then tiebreak), so partial
    aggregation combines rows before any shuffle. Groups where every value is
    missing give no row. Output: ``by...``, ``metric``, ``best_<label>``, ``best_value``.
    """
    tiebreak = _col(label) if tiebreak is None else tiebreak
    best_name = best_name or f"best_{label}"
    long = long_metrics(df.withColumn("_tie", tiebreak), label, metrics, [*by, "_tie"])
    return long.groupBy(*by, "metric").agg(
        F.min_by(_col(label), F.struct(F.col("value"), F.col("_tie"))).alias(best_name),
        F.min("value").alias("best_value"),
    )


def ratio_to_best(
    df: DataFrame,
    label: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Each value divided by its group's smallest value of that metric.

    A ratio is null when the value is missing or the smallest value is 0 (or
    missing). Unrounded. Output: ``by...``, label, one ratio column per metric
    (named by ``names``, default ``<metric>_ratio``).
    """
    names = list(names or [f"{m}_ratio" for m in metrics])
    columns = []
    for metric, name in zip(metrics, names):
        value = F.nanvl(_col(metric).cast("double"), F.lit(None).cast("double"))
        if by:
            smallest = F.min(value).over(Window.partitionBy(*[_col(c) for c in by]))
        else:
            # Without groups the minimum is a scalar subquery: one partial
            # aggregate, its single value inlined into the projection.
            smallest = df.select(F.min(value)).scalar()
        columns.append(F.when(smallest != 0, value / smallest).alias(name))
    return df.select(*by, label, *columns)


def worst_vs_baseline(
    df: DataFrame,
    label: str,
    metrics: Sequence[str],
    baseline: str,
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per group, the largest value of each metric divided by the baseline label's value.

    One aggregate; groups without a baseline row give no row. A factor is null
    when the baseline value is missing or 0. Output: ``by...`` and one factor
    column per metric (named by ``names``, default ``<metric>_factor``).
    """
    names = list(names or [f"{m}_factor" for m in metrics])
    is_base = _col(label) == F.lit(baseline)
    aggs = [F.max(is_base.cast("int")).alias("_has_base")]
    for metric, name in zip(metrics, names):
        value = F.nanvl(_col(metric).cast("double"), F.lit(None).cast("double"))
        aggs.append(F.max(value).alias(f"_max_{name}"))
        aggs.append(F.max(F.when(is_base, value)).alias(f"_base_{name}"))
    grouped = df.groupBy(*by).agg(*aggs).where(F.col("_has_base") == 1)
    return grouped.select(
        *by,
        *[
            F.when(F.col(f"_base_{n}") != 0, F.col(f"_max_{n}") / F.col(f"_base_{n}")).alias(n)
            for n in names
        ],
    )
