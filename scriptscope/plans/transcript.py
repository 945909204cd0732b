"""Jobs over the transcript lines themselves: ingest, load report, numbering, projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.operators.audits import load_report
from scriptscope.operators.lines import LINE_COLUMNS, current_lines, invalid_lines
from scriptscope.operators.ordering import sequence_numbers
from scriptscope.plans.inputs import Tables
from scriptscope.sources.storage import new_folder

CURATED_COLUMNS = (*LINE_COLUMNS, "versions")


def curate_lines(raw: DataFrame, curated_path: str, quarantine_path: str) -> DataFrame:
    """Write the current lines (with ``versions``) and the rejected rows, and return the
    curated table read back from storage.

    Both paths must be new: existing data is never overwritten. The written table, not the
    lineage that produced it, backs every later read, so a lost executor costs no recomputation
    of the de-duplication.
    """
    invalid_lines(raw).write.mode("errorifexists").parquet(quarantine_path)
    current_lines(raw, LINE_COLUMNS, versions=True).write.mode("errorifexists").parquet(curated_path)
    return raw.sparkSession.read.parquet(curated_path).select(*CURATED_COLUMNS)


def ingest_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw transcript, quarantine bad rows, keep each line's latest version and
    write the curated lines table; returns that table."""
    run = new_folder(spark, "ingest_transcript")
    return curate_lines(Tables(spark, folder).raw_lines(), f"{run}/lines", f"{run}/quarantine")


def transcript_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising the raw load: rows, replays, corrected ids, invalid rows, current lines and null labels and texts."""
    return load_report(Tables(spark, folder).raw_lines(["character", "text"]))


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dense line numbers 1..N in id order."""
    ids = Tables(spark, folder, ()).lines
    return sequence_numbers(ids, [F.col("id").asc()], "line_number").select("id", "line_number")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with only the columns the speaker analyses use."""
    columns = ("season", "episode", "character", "text", "text_w_direction")
    return Tables(spark, folder, columns).lines.select("id", *columns)
