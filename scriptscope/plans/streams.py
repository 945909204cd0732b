"""Streaming jobs run over a folder's transcript until its input is consumed.

``files_per_batch`` bounds the size of a micro-batch (default: all files at hand).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptscope.plans.inputs import Tables
from scriptscope.sources.storage import new_folder
from scriptscope.streaming.counts import run_counts, running_counts
from scriptscope.streaming.source import table_stream
from scriptscope.streaming.upsert import await_all, current_table, run_upsert


def transcript_upsert_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the transcript into a curated lines table, upserting by id; returns the table."""
    run = new_folder(spark, "upsert_stream")
    stream = table_stream(spark, folder, max_files_per_trigger=files_per_batch)
    await_all(run_upsert(stream, f"{run}/lines", f"{run}/quarantine", f"{run}/checkpoint"))
    return current_table(spark, f"{run}/lines")


def speaker_counts_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the transcript and keep credit counts per named speaker; returns the counts."""
    run = new_folder(spark, "counts_stream")
    await_all(
        run_counts(
            table_stream(spark, folder, max_files_per_trigger=files_per_batch),
            f"{run}/deltas",
            f"{run}/quarantine",
            Tables(spark, folder).aliases,
            f"{run}/checkpoint",
        )
    )
    return running_counts(spark, f"{run}/deltas")
