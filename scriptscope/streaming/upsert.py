"""Upsert streamed transcript rows by id into a curated lines table.

The table is merge-on-read: every micro-batch keeps, per id, its newest valid row and appends
those rows to the lines table partitioned by ``batch_id``; the current table is the newest
stored version per id. A late or replayed row can land in the table but never wins over a
newer one, and a batch replayed after a failure appends identical rows that collapse on read.
No streaming state is kept, so a batch costs one shuffle of its own rows whatever the size of
the table; the stream's checkpoint records only its progress. Invalid rows stream to a
quarantine table through Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.operators.lines import LINE_COLUMNS, current_lines, invalid_lines
from scriptscope.streaming.source import TRANSCRIPT_SCHEMA

# Error conditions of reading a table that nothing was written to yet.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stored_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every stored row version, with the ``batch_id`` that wrote it."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE:
            raise
        return spark.createDataFrame([], TRANSCRIPT_SCHEMA + ", batch_id int")


def current_table(spark: SparkSession, table: str, compacted: str | None = None) -> DataFrame:
    """The curated lines: per id, the newest stored version (exact replays collapse).

    With ``compacted``, a table that ``compact`` wrote, only later batches of ``table`` are read.
    """
    versions = stored_versions(spark, table)
    rows = versions.select(*LINE_COLUMNS)
    if compacted is not None:
        folded = spark.read.parquet(compacted)
        last = folded.agg(F.max("through_batch")).first()[0]
        later = versions if last is None else versions.where(F.col("batch_id") > last)
        rows = later.select(*LINE_COLUMNS).unionByName(folded.select(*LINE_COLUMNS))
    return current_lines(rows, LINE_COLUMNS)


def compact(spark: SparkSession, table: str, target: str, compacted: str | None = None) -> DataFrame:
    """Write the current lines of the version ``table`` to the new path ``target``, one row per
    id, and return them read back.

    ``through_batch`` records the last batch folded in, so that ``current_table`` can go on from
    there while the stream keeps writing to ``table``, which is left as it is. ``compacted`` is the
    result of an earlier call to start from.
    """
    last = stored_versions(spark, table).agg(F.max("batch_id")).first()[0]
    lines = current_table(spark, table, compacted).withColumn("through_batch", F.lit(last).cast("int"))
    lines.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)


class StoreVersions:
    """``foreachBatch`` function appending each batch's newest valid row per id to ``table``."""

    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(current_lines(batch, LINE_COLUMNS), self.table, batch_id)


def run_upsert(
    stream: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> list:
    """Start the upsert and quarantine queries (checkpoints under ``checkpoint``); with
    ``available_now`` both stop once the input is consumed."""
    upsert = (
        stream.writeStream.outputMode("append")
        .foreachBatch(StoreVersions(table))
        .option("checkpointLocation", f"{checkpoint}/upsert")
    )
    rejected = (
        invalid_lines(stream)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    if available_now:
        upsert = upsert.trigger(availableNow=True)
        rejected = rejected.trigger(availableNow=True)
    return [upsert.start(), rejected.start()]


def await_all(queries: list) -> None:
    for query in queries:
        query.awaitTermination()
