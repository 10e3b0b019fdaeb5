"""Landing raw order exports as a typed Parquet orders dataset.

The landed lines are parsed (see ``formatbench.sources.exports``); the accepted
records become the orders dataset, with their source file and line, and the
rejected lines go to a quarantine dataset with a reason. Both targets are replaced.
Each write reads and parses the lines itself, so nothing is kept between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from formatbench.sources import exports, formats


def land_exports(lines: DataFrame, orders_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write accepted export records to ``orders_path`` and rejects to ``quarantine_path``.

    Returns the two paths. Every non-header, non-blank line ends up in exactly
    one of them.
    """
    parsed = exports.parse_export_lines(lines)
    formats.write_parquet(exports.accepted_orders(parsed), orders_path)
    formats.write_parquet(exports.rejected_lines(parsed), quarantine_path)
    return orders_path, quarantine_path
