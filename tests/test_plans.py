"""Physical-plan checks: the jobs stay JVM-side and never window over all rows in one task."""

from __future__ import annotations

import re

import pytest

from scriptscope.plans import presence, sentiment, speakers, transcript, words, writers
from scriptscope.plans.inputs import Tables

JOBS = [
    speakers.clean_speakers,
    speakers.speaker_leaderboard,
    speakers.label_cleaning_summary,
    presence.sort_results,
    presence.absence_distribution,
    writers.writer_speaker_affinity,
    writers.season_speaker_log_odds,
    words.writer_distinctive_words_no_names,
    sentiment.score_sentiment,
    sentiment.sentiment_ranking,
    sentiment.lines_with_scores,
    transcript.number_lines,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# A window without partition keys prints its spec starting with an ordering or the frame.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_plan_stays_in_the_jvm_and_partitioned(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for node in PYTHON_NODES:
        assert node not in plan, f"{job.__name__} runs Python: {node}"
    for line in plan.splitlines():
        if UNPARTITIONED_WINDOW.search(line):
            # Only the running sum over one row per range partition may do this.
            assert "_range" in line, f"{job.__name__} has a single-partition window: {line.strip()}"


def test_detector_flags_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    numbered = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    partitioned = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert any(UNPARTITIONED_WINDOW.search(line) for line in plan_text(numbered).splitlines())
    assert not any(UNPARTITIONED_WINDOW.search(line) for line in plan_text(partitioned).splitlines())


def test_numbering_window_is_over_range_counts_only(spark, small_dir):
    plan = plan_text(transcript.number_lines(spark, small_dir))
    windows = [line for line in plan.splitlines() if UNPARTITIONED_WINDOW.search(line)]
    assert windows and all("_range" in line for line in windows)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(speakers.speaker_counts(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "script_lines" in line)
    assert "text" not in scan.split("ReadSchema:")[1]


def test_only_a_scorer_of_the_callers_own_runs_in_arrow_batches(spark, small_dir):
    own = sentiment.score_with_model(spark, small_dir, scorer=lambda texts: texts.to_frame())
    trained = sentiment.score_with_model(spark, small_dir)
    plans = [plan_text(df) for df in (own, trained)]
    assert "MapInPandas" in plans[0]
    assert "MapInPandas" not in plans[1] and "Python" not in plans[1]


@pytest.mark.parametrize("job", [words.tokenize_words, words.drop_filler, words.drop_stop_words], ids=lambda j: j.__name__)
def test_splitting_texts_keeps_no_table_of_words(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    listed = [line for line in plan.splitlines() if "Aggregate" in line and "piece" in line]
    assert not listed


def test_words_are_counted_by_episode_in_all_partitions(spark, small_dir):
    tokens = words._countable(Tables(spark, small_dir, words.TEXT_COLUMNS))
    assert tokens.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize(
    "job",
    [words.words_with_writers, words.writer_word_counts, words.writer_distinctive_words,
     words.writer_distinctive_words_no_names, words.likely_writers],
    ids=lambda j: j.__name__,
)
def test_word_counting_jobs_spread_their_credits(spark, small_dir, job, monkeypatch):
    spread = []
    deal = words.words.spread_credits
    monkeypatch.setattr(words.words, "spread_credits", lambda credits: spread.append(1) or deal(credits))
    job(spark, small_dir)
    assert spread
