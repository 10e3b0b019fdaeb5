"""Run one job over a folder of input tables and show its result.

    python -m formatbench <job> <tables folder> [--rows N] [--output PATH] [--records N] [--formats NAME ...]

``<job>`` is any function of ``formatbench.plans.jobs`` (``category_totals``,
``compare_formats``, ``benchmark_quick``, ...). The result is printed, or
written as Parquet to ``--output``. ``--records`` says how many orders to
generate and ``--formats`` which formats to write, for jobs that do so. The Spark session comes from the usual
``spark-submit`` or ``SparkSession.builder`` configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from formatbench.plans import jobs


def available_jobs() -> dict:
    """Every public job of ``formatbench.plans.jobs`` taking (spark, folder)."""
    found = {}
    for name, function in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or function.__module__ != jobs.__name__:
            continue
        parameters = list(inspect.signature(function).parameters)
        if parameters[:2] == ["spark", "folder"]:
            found[name] = function
    return found


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="formatbench", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("folder", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--records", dest="n", type=int, help="orders to generate")
    parser.add_argument("--formats", dest="format_names", nargs="+", help="formats to write, in any case")
    args = parser.parse_args(argv)
    options = {name: getattr(args, name) for name in ("n", "format_names") if getattr(args, name) is not None}
    if unknown := options.keys() - inspect.signature(catalog[args.job]).parameters.keys():
        parser.error(f"{args.job} has no option for {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"formatbench-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.folder, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
