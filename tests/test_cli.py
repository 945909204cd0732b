"""The command-line runner lists jobs and writes a job's result to a new path."""

from __future__ import annotations

import tempfile

from scriptscope.__main__ import jobs, main


def test_jobs_cover_the_plan_modules():
    names = jobs()
    assert {"clean_speakers", "speaker_leaderboard", "writer_distinctive_words", "speaker_counts_stream"} <= set(names)
    assert "append_new_scores" not in names


def test_run_writes_result(spark, small_dir):
    out = f"{tempfile.mkdtemp(prefix='run-')}/result"
    assert main(["run", "speaker_counts", "--input", small_dir, "--output", out]) == 0
    from scriptscope.plans import speakers

    assert spark.read.parquet(out).count() == speakers.speaker_counts(spark, small_dir).count()
