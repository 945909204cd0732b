"""Streaming jobs end where the batch jobs do, whatever the batch boundaries, arrival order and
restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from scriptscope.plans import speakers, transcript
from scriptscope.plans.inputs import Tables
from scriptscope.streaming.counts import run_counts, running_counts
from scriptscope.streaming.source import transcript_stream
from scriptscope.streaming.upsert import await_all, compact, current_table, run_upsert
from tests.compare import assert_same_rows, rows_of_spark

# Chunks of the transcript in load order, delivered out of order over three runs.
DELIVERIES = [[3, 0], [4, 1], [2]]


def deliver(spark, folder, landing, chunks):
    raw = Tables(spark, folder).raw_lines()
    bucket = F.ntile(5).over(Window.orderBy("ingested_at", "id"))
    numbered = raw.withColumn("_chunk", bucket - 1)
    for chunk in chunks:
        numbered.where(F.col("_chunk") == chunk).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)


def test_upsert_stream_survives_restarts_and_late_rows(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="run-")
    landing = f"{run}/landing"
    for chunks in DELIVERIES:
        deliver(spark, odd_dir, landing, chunks)
        stream = transcript_stream(spark, landing, max_files_per_trigger=1)
        await_all(run_upsert(stream, f"{run}/lines", f"{run}/quarantine", f"{run}/checkpoint"))
    result = current_table(spark, f"{run}/lines")
    expected = transcript.ingest_transcript(spark, odd_dir).drop("versions")
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected.select(*result.columns)), "upsert")
    compacted = compact(spark, f"{run}/lines", f"{run}/compacted")
    assert_same_rows(rows_of_spark(compacted.select(*result.columns)), rows_of_spark(result), "compacted")
    rejected = spark.read.parquet(f"{run}/quarantine")
    raw = Tables(spark, odd_dir).raw_lines()
    from scriptscope.operators.lines import invalid_lines

    assert rejected.count() == invalid_lines(raw).count()


def test_counts_stream_retracts_corrected_lines(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="run-")
    landing = f"{run}/landing"
    aliases = Tables(spark, odd_dir).aliases
    for chunks in DELIVERIES:
        deliver(spark, odd_dir, landing, chunks)
        stream = transcript_stream(spark, landing, max_files_per_trigger=1)
        await_all(run_counts(stream, f"{run}/deltas", f"{run}/quarantine", aliases, f"{run}/checkpoint"))
    result = running_counts(spark, f"{run}/deltas")
    expected = speakers.speaker_counts(spark, odd_dir)
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected.select(*result.columns)), "counts")


def test_replayed_batch_counts_once(spark, odd_dir):
    """A batch whose deltas are written twice (as after a failure) is counted once."""
    from scriptscope.streaming.counts import store_net_changes

    run = tempfile.mkdtemp(prefix="run-")
    first = spark.createDataFrame([("Ada", 1), ("Bo", 1), ("Ada", 1)], "clean_speaker string, delta bigint")
    second = spark.createDataFrame([("Ada", -1), ("Cy", 1)], "clean_speaker string, delta bigint")
    store_net_changes(first, f"{run}/deltas", 0)
    store_net_changes(second, f"{run}/deltas", 1)
    store_net_changes(second, f"{run}/deltas", 1)
    got = {r.clean_speaker: r.n for r in running_counts(spark, f"{run}/deltas").collect()}
    assert got == {"Ada": 1, "Bo": 1, "Cy": 1}


VERSIONS = "id bigint, versions array<struct<ingested_at:timestamp, seen_at:timestamp, piece:int, clean_speaker:string>>, batch_at timestamp"


def test_line_changes_follow_the_newest_version(spark):
    """Credits move only when a newer version arrives; late and replayed versions change nothing."""
    import datetime as dt

    from scriptscope.streaming.counts import credit_changes

    t0, t1, t2 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    b0, b1, b2 = (dt.datetime(2025, 6, 1, 0, 0, s) for s in (0, 1, 2))
    # Made-up update output of three batches for lines 7, 8 and 9.
    touched = spark.createDataFrame(
        [
            # Line 7, batch 1: first seen at t1, credited to Ada and Bo.
            (7, [(t1, b1, 0, "Ada"), (t1, b1, 1, "Bo")], b1),
            # Line 8, batch 2: a late version (t0) after t1 was counted: nothing changes.
            (8, [(t1, b1, 0, "Ada"), (t0, b2, 0, "Cy")], b2),
            # Line 9, batch 2: corrected at t2 to a suppressed speaker; Ada and Bo are retracted.
            (9, [(t1, b0, 0, "Ada"), (t1, b0, 1, "Bo"), (t2, b2, 0, "")], b2),
            # Line 10, batch 2: a replay of the counted version, delivered twice in this batch.
            (10, [(t1, b0, 0, "Dee"), (t1, b2, 0, "Dee")], b2),
            # Line 11, batch 2: a new version naming the same speaker twice, both credits count.
            (11, [(t0, b0, 0, "Ed"), (t2, b2, 0, "Ed"), (t2, b2, 1, "Ed")], b2),
            # Line 12: corrected by a batch whose clock is behind that of the batch before.
            (12, [(t1, b2, 0, "Flo"), (t2, b1, 0, "Gus")], b1),
        ],
        VERSIONS,
    )
    got = sorted(tuple(r) for r in credit_changes(touched).collect())
    assert got == sorted([("Ada", 1), ("Bo", 1), ("Ada", -1), ("Bo", -1), ("Ed", -1), ("Ed", 1), ("Ed", 1), ("Flo", -1), ("Gus", 1)])
