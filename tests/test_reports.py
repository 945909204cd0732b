"""Publishing all analyses together, on the small made-up transcript."""

from __future__ import annotations

import pytest

from scriptscope.operators.speakers import clean_speakers
from scriptscope.plans import inputs, reports, sentiment, speakers
from scriptscope.sources.versions import current_version
from tests.compare import assert_same_rows, rows_of_spark
from tests.tables import EIGHT_LINES, write_folder


def test_readers_see_all_tables_of_one_complete_run(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "analyses")
    folder = write_folder(spark)
    counts = {r.table_name: r.rows for r in reports.publish_analyses(spark, folder, target).collect()}
    assert list(counts) == list(reports.ANALYSES) and counts["sentiment_ranking"] == 0
    expected = sorted(speakers.speaker_leaderboard(spark, folder).collect())
    assert sorted(reports.published_table(spark, target, "speaker_leaderboard").collect()) == expected
    assert counts["speaker_leaderboard"] == len(expected)

    def fails(spark, folder):
        raise RuntimeError("made to fail for this test")

    before = current_version(spark, target)
    monkeypatch.setattr(reports, "ANALYSES", {"speaker_leaderboard": speakers.speaker_leaderboard, "later": fails})
    shorter = write_folder(spark, EIGHT_LINES[:1])
    with pytest.raises(RuntimeError):
        reports.publish_analyses(spark, shorter, target)
    assert current_version(spark, target) == before
    monkeypatch.setattr(reports, "ANALYSES", {"speaker_leaderboard": speakers.speaker_leaderboard})
    for _ in range(2):
        reports.publish_analyses(spark, shorter, target)
        assert reports.published_table(spark, target, "speaker_leaderboard").count() == 1


def test_labels_are_cleaned_once_and_tables_equal_their_own_jobs(spark, tmp_path, monkeypatch):
    labels = [(1, "POSITIVE"), (2, "NEGATIVE"), (4, None), (5, "MIXED"), (6, "POSITIVE")]
    folder = write_folder(spark, scores=[(i, label, 0.25, 0.25, 0.25, 0.25) for i, label in labels])
    expected = {name: rows_of_spark(job(spark, folder)) for name, job in reports.ANALYSES.items()}
    cleaned = []

    def counting(lines, aliases, keep=()):
        cleaned.append(keep)
        return clean_speakers(lines, aliases, keep=keep)

    monkeypatch.setattr(inputs, "clean_speakers", counting)
    target = str(tmp_path / "analyses")
    reports.publish_analyses(spark, folder, target)
    assert cleaned == [("text",)]
    for name, rows in expected.items():
        assert_same_rows(rows_of_spark(reports.published_table(spark, target, name)), rows, name)


def test_an_empty_scoring_replaces_the_earlier_one(spark, tmp_path):
    target = str(tmp_path / "scores")
    sentiment.write_scores(spark, write_folder(spark), target)
    sentiment.write_scores(spark, write_folder(spark, raw_lines=[]), target)
    assert spark.read.parquet(current_version(spark, target)).count() == 0
