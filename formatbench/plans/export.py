"""Writing one table to several formats, with a manifest of what was written.

Format names match case-insensitively and a name given twice is written once;
unknown names are warned about and reported, not written. Each known format
goes to ``<root>/<format>/orders.<format>``, replacing what was there. The
manifest reports per requested name the canonical format, the path, the bytes
of its data files, the rows written (observed during the write itself) and a
status: ``written``, ``unknown`` or ``failed``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formatbench.plans.compare import MIB, avro_input, dataset_path, clear_dataset, is_order_table, rows_missing_required
from formatbench.sources import formats

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("requested", T.StringType(), False),
        T.StructField("format", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("size_mb", T.DoubleType(), False),
        T.StructField("rows_written", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def _requested_names(names: Sequence[str] | None) -> list[str]:
    names = list(formats.FORMATS) if names is None else list(names)
    distinct: list[str] = []
    for name in names:
        lowered = str(name).strip().lower()
        if lowered not in distinct:
            distinct.append(lowered)
    return distinct


def export_formats(df: DataFrame, root: str, format_names: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` once per requested format under ``root`` and return the manifest.

    Order tables are conformed before the Avro write; if a required column
    holds a null the Avro entry is ``failed`` and nothing is written for it.
    Every write reads the input again; store computed rows first.
    """
    spark = df.sparkSession
    names = _requested_names(format_names)
    wanted = [formats.canonical_format(n) for n in names]
    required_nulls = rows_missing_required(df) if "Avro" in wanted and is_order_table(df) else 0
    entries = []
    for name, fmt in zip(names, wanted):
        if fmt is None:
            log.warning("unknown format %r skipped", name)
            entries.append((name, None, None, 0, 0.0, 0, "unknown"))
            continue
        path = dataset_path(root, fmt)
        if fmt == "Avro" and required_nulls:
            data, schema = avro_input(df)
            clear_dataset(data, path, fmt, schema)
            log.warning("Avro export failed: %d rows hold a null in a required column", required_nulls)
            entries.append((name, fmt, path, 0, 0.0, 0, "failed"))
            continue
        data, schema = avro_input(df) if fmt == "Avro" else (df, None)
        observation = Observation(f"export-{name}")
        try:
            formats.write_table(
                data.observe(observation, F.count(F.lit(1)).alias("rows")), path, fmt, schema
            )
        except Exception:
            log.exception("writing %s failed", fmt)
            entries.append((name, fmt, path, 0, 0.0, 0, "failed"))
            continue
        size = formats.storage_size(spark, path)
        entries.append((name, fmt, path, size, size / MIB, int(observation.get["rows"]), "written"))
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)
