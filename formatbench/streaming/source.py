"""Opening a stored Parquet table as a stream of newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of the Parquet table at ``path``.

    A table is usually a folder of part files, which the file source watches
    for new files. A table stored as a single file is read by watching its
    folder for files of exactly that name.
    """
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = stored.inputFiles()
    stripped = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(stripped.split("://")[-1]):
        folder, _, name = stripped.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)
