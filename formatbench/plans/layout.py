"""Laying out a dataset so that filters on any of several columns need few of its files.

Each column's values are cut into ranges of about equally many rows. The rows of one
cell, one range of each column, share files. A filter for a value then needs only the
cells of its range, whichever column it is on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formatbench.sources.formats import write_parquet

#: Files that a dataset has at least, if it has enough rows.
LEAST_FILES = 128
#: Rows that a file should hold in larger datasets.
FILE_ROWS = 5_000_000
#: Values on which the ends of the ranges are estimated. Every row is then dealt by them.
SAMPLE = 50_000


def range_ends(table: DataFrame, columns: Sequence[str], rows: int, ranges: int) -> list[list]:
    """For each column, up to ``ranges`` - 1 values that cut it into ranges of about equally many rows."""
    few = table.select(*columns) if rows <= SAMPLE else table.select(*columns).sample(SAMPLE / rows, seed=1)
    sample, ends = few.collect(), []
    for k in range(len(columns)):
        # NaN sorts last, as it does in Spark.
        values = sorted((row[k] for row in sample if row[k] is not None), key=lambda value: (value != value, value))
        ends.append(list(dict.fromkeys(values[len(values) * cut // ranges] for cut in range(1, ranges)) if values else []))
    return ends


def range_number(column: str, ends: list) -> Column:
    """How many of ``ends`` a value reaches; 0 for null."""
    return F.coalesce(sum(((F.col(column) >= F.lit(end)).cast("int") for end in ends), F.lit(0)), F.lit(0))


def write_clustered(table: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Replace ``path`` by ``table`` in files of neighbouring values of ``columns``; return it with each row's ``data_file``.

    Rows and values are stored as they are. A cell with more rows than a file
    should have is dealt into several, so a frequent value makes no large file.
    """
    rows = table.count()
    files = max(LEAST_FILES, -(-rows // FILE_ROWS))
    ranges = round((files / 2) ** (1 / len(columns)))
    ends = range_ends(table, columns, rows, ranges)
    cell = sum((range_number(column, cut) * ranges**k for k, (column, cut) in enumerate(zip(columns, ends))), F.lit(0))
    celled = table.withColumns({"__cell": cell, "__row": F.xxhash64(F.monotonically_increasing_id())})

    # There are at most half as many cells as files, so the table of cells is small.
    cells = celled.groupBy("__cell").agg(F.ceil(F.count("*") * files / max(rows, 1)).cast("int").alias("__files"))
    before = F.sum("__files").over(Window.orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.withColumn("__first", F.coalesce(before, F.lit(0)).cast("int")).cache()
    made = cells.agg(F.sum("__files")).first()[0] or 1
    placed = celled.join(F.broadcast(cells), "__cell").withColumn("__file", F.col("__first") + F.pmod("__row", "__files").cast("int"))
    write_parquet(placed.repartitionById(made, "__file").select(*table.columns), path)
    cells.unpersist()
    return table.sparkSession.read.parquet(path).select("*", F.col("_metadata.file_name").alias("data_file"))
