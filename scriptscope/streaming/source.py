"""Streaming reads of transcript files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptscope.sources.tables import TRANSCRIPT_COLUMNS, table_path

TRANSCRIPT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in TRANSCRIPT_COLUMNS.items())


def transcript_stream(
    spark: SparkSession,
    directory: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``directory`` (those whose name matches ``pattern``, if given)
    as raw transcript rows; ``max_files_per_trigger`` bounds the size of each micro-batch."""
    reader = spark.readStream.schema(TRANSCRIPT_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str = "script_lines",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` of ``folder``, stored either as one file ``<name>.parquet`` or as a
    directory of that name."""
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    # One row tells; only a table without rows needs its file list.
    row = table.select("_metadata.file_path").first()
    files = [row[0]] if row else table.inputFiles()
    if any(f.rstrip("/").endswith(f"/{name}.parquet") for f in files):
        return transcript_stream(spark, folder.rstrip("/"), f"{name}.parquet", max_files_per_trigger)
    return transcript_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
