"""Conversations, name suggestions, ratings, acting writers and the trained classifier."""

from __future__ import annotations

import math
from itertools import pairwise

import pytest

from scriptscope.operators.conversations import conversations
from scriptscope.operators.name_typos import suggest_aliases
from scriptscope.operators.presence import ratings_with_and_without
from scriptscope.plans import presence, sentiment, speakers, transcript, writers
from scriptscope.plans.inputs import CuratedFolder
from scriptscope.sources.scores import read_score_table
from scriptscope.sources.versions import current_version
from tests.compare import assert_same_rows, rows_of_spark
from tests.tables import write_folder


def one_edit(a: str, b: str) -> bool:
    def digits(s: str) -> str:
        return "".join(c for c in s if c in "0123456789")

    if a == b or digits(a) != digits(b):
        return False
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1
        return len(differ) == 1 or (swapped and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_suggestions_equal_a_comparison_of_all_names(spark, small_dir):
    found = {r[0]: tuple(r)[1:] for r in speakers.alias_suggestions(spark, small_dir).collect()}
    credits: dict[str, int] = {}
    for row in speakers.squish_whitespace(spark, small_dir).select("squished").toLocalIterator():
        if row[0]:
            credits[row[0]] = credits.get(row[0], 0) + 1
    aliases = {r[0]: r[1] for r in speakers.load_aliases(spark, small_dir).collect()}
    expected = {}
    for name, n in credits.items():
        better = [(-m, other) for other, m in credits.items() if m > n and one_edit(name, other)]
        if better:
            falling, other = min(better)
            expected[name] = (n, other, -falling, aliases.get(name))
    assert found == expected and found


def test_names_of_one_edit(spark):
    # Names made up for the test.
    names = [("ana", 9), ("aan", 1), ("an", 2), ("élo", 5), ("elo", 3), ("guest 17", 4), ("guest 18", 1), ("a", 1), ("naa", 1), ("loé", 1)]
    got = {r[0]: r[2] for r in suggest_aliases(spark.createDataFrame(names, "name string, credits bigint")).collect()}
    assert got == {"aan": "ana", "an": "ana", "elo": "élo", "a": "an", "naa": "ana"}


def test_exchanges_of_consecutive_lines(spark):
    credits = spark.createDataFrame(
        [(1, 1, 1, "A"), (2, 1, 1, "B"), (2, 1, 1, "A"), (3, 1, 1, ""), (4, 1, 1, "B"), (5, 1, 1, "A"), (6, 1, 2, "B")],
        "id bigint, season int, episode int, clean_speaker string",
    )
    scores = spark.createDataFrame([(2, "POSITIVE"), (5, "NEUTRAL"), (6, "NEGATIVE")], "id bigint, sentiment string")
    assert [tuple(r) for r in conversations(credits, scores).collect()] == [("A", "B", 2, 1, 0, math.inf)]


def test_ratings_count_each_line_once(spark):
    counts = spark.createDataFrame(
        [(1, 1, "A", 2, 16.0), (1, 1, "B", 0, None), (1, 2, "A", 1, 6.0), (1, 3, "C", 0, None)],
        "season int, episode int, clean_speaker string, rated_lines bigint, rating_sum double",
    )
    got = {tuple(r) for r in ratings_with_and_without(counts).collect()}
    assert got == {("A", 2, 0, 7.0, None), ("B", 1, 1, 8.0, 6.0), ("C", 0, 2, None, 7.0)}


def test_classifier_learns_a_word_for_each_label(spark):
    labels = ["POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"]
    lines = [(i, 1, 1, "Ada", f"common words {labels[i % 4].lower()} here {i % 7}", "W") for i in range(1, 401)]
    scores = [(i, labels[i % 4], 0.25, 0.25, 0.25, 0.25) for i in range(1, 401)]
    folder = write_folder(spark, lines=lines, scores=scores)
    quality = {r["sentiment"]: r for r in sentiment.train_sentiment_classifier(spark, folder).collect()}
    assert set(quality) == set(labels)
    assert all(r["recall"] >= 0.9 and r["lines"] == 100 for r in quality.values())


def test_classifier_without_labels(spark):
    rows = sentiment.train_sentiment_classifier(spark, write_folder(spark)).collect()
    assert len(rows) == 4 and all(tuple(r)[1:] == (0, 0, 0, None, None) for r in rows)


def test_curated_lines_give_the_same_results(spark, small_dir, tmp_path):
    curated = str(tmp_path / "lines")
    transcript.ingest_transcript(spark, small_dir).write.parquet(curated)
    folder = CuratedFolder(small_dir, curated)
    for job in (speakers.speaker_counts, presence.speaker_absences, writers.weighted_log_odds):
        assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_spark(job(spark, small_dir)), job.__name__)
    plan = transcript.project_columns(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_scores_written_again_replace_the_table(spark, tmp_path):
    folder, target = write_folder(spark), str(tmp_path / "scores")
    first = rows_of_spark(sentiment.write_scores(spark, folder, target))
    again = rows_of_spark(sentiment.write_scores(spark, folder, target))
    path = current_version(spark, target)
    assert_same_rows(again, first, "second run")
    assert_same_rows(rows_of_spark(read_score_table(spark, path)), first, "current version")
    assert sentiment.append_new_scores(spark, folder, path).count() == 0


def test_frequent_pairs_keep_scores_and_order(spark):
    folder = write_folder(spark)
    every = writers.frequent_writer_speaker_pairs(spark, folder, min_n=1).orderBy("position").collect()
    scores = {(r.writer, r.clean_speaker): r.log_odds_weighted for r in writers.weighted_log_odds(spark, folder).collect()}
    assert {(r.writer, r.clean_speaker): r.log_odds_weighted for r in every} == scores
    assert [r.position for r in every] == list(range(1, len(every) + 1))
    ranks = [-math.inf if r.log_odds_weighted is None else round(r.log_odds_weighted, 6) for r in every]
    assert all(a >= b for a, b in pairwise(ranks))


def test_odd_histogram_widths_are_refused(spark, small_dir):
    with pytest.raises(ValueError, match="even"):
        presence.absence_histogram(spark, small_dir, width=5)


def test_classifiers_learn_from_stored_features(spark):
    from scriptscope.operators.sentiment_model import predict_held_out, with_features

    # Made-up lines whose label depends on one word.
    lines = [(i, f"{'nice' if i % 2 else 'awful'} day {i % 7}", "POSITIVE" if i % 2 else "NEGATIVE") for i in range(60)]
    labelled = with_features(spark.createDataFrame(lines, "id bigint, text string, sentiment string")).drop("text")
    rows = predict_held_out(labelled).collect()
    assert len(rows) == 60 and all(r.predicted == r.sentiment for r in rows)
