"""Jobs on a seven-line transcript, with results worked out by hand."""

from __future__ import annotations

from math import inf, log, sqrt

import pytest

from scriptscope.operators.speakers import cleaning_summary
from scriptscope.plans import presence, sentiment, speakers, words, writers
from tests.tables import EIGHT_LINES, write_folder

LABELS = {1: "POSITIVE", 2: "POSITIVE", 3: "NEGATIVE", 5: "MIXED", 6: "NEGATIVE", 7: "NEUTRAL", 99: "NEUTRAL"}
# Speakers of each line, in the order of its label.
SPEAKERS = {1: ["Ada"], 2: ["Ada", "Bo"], 3: [""], 4: ["Ada"], 5: ["Bo", "Cy", "Dr Lee"], 6: ["Cy", "Bo"], 7: ["Bo"]}


@pytest.fixture(scope="module")
def seven(spark):
    lines = [*EIGHT_LINES[:6], (7, 2, 1, "Bo", "Coffee, Bo, coffee!", "W3")]
    return write_folder(spark, lines=lines, scores=[(i, label, *[0.25] * 4) for i, label in LABELS.items()])


def _rows(df, *columns):
    """The rows as a set, and a check that none repeats."""
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_flags_of_main_and_absent_speakers(spark, seven):
    flags = speakers.conditional_flags(spark, seven, main=2)
    assert _rows(flags, "clean_speaker", "main_character", "absent_flag") == {
        ("Bo", 1, 0), ("Ada", 1, 1), ("Cy", 0, 1), ("Dr Lee", 0, 1)
    }


def test_presence_spans(spark, seven):
    assert _rows(presence.speaker_presence_span(spark, seven), "*") == {
        ("Ada", 2, 1, 1, 1, 1, 2), ("Bo", 3, 0, 1, 1, 2, 1), ("Cy", 1, 2, 1, 2, 1, 2), ("Dr Lee", 1, 2, 1, 2, 1, 2)
    }


def test_a_name_twice_in_one_label_is_one_line(spark):
    credits = [(1, 0, "Bo/bo", "Bo"), (1, 1, "Bo/bo", "Bo"), (2, 0, "Bo", "Bo"), (3, 0, None, None)]
    df = spark.createDataFrame(credits, "id bigint, piece int, character string, clean_speaker string")
    summary = _rows(cleaning_summary(df), "clean_speaker", "raw_labels", "credits", "lines")
    assert summary == {("Bo", 2, 3, 2), (None, 0, 1, 1)}


def test_credits_meet_every_writer_of_their_episode(spark, seven):
    written = {1: ["W1"], 2: ["W1"], 3: ["W1"], 4: ["W1", "W2"], 5: ["W1", "W2"], 6: ["W1", "W2"], 7: ["W3"]}
    found = writers.lines_with_writers(spark, seven)
    assert _rows(found, "id", "piece", "writer", "clean_speaker", "copies") == {
        (i, piece, writer, name, 1)
        for i, names in SPEAKERS.items()
        for piece, name in enumerate(names)
        for writer in written[i]
    }
    counted = writers.writer_episode_lines(spark, seven)
    second = [("Ada", 1), ("Bo", 2), ("Cy", 2), ("Dr Lee", 1)]
    assert _rows(counted, "season", "episode", "writer", "clean_speaker", "char_lines_per_episode") == {
        *[(1, 1, "W1", name, n) for name, n in [("Ada", 2), ("Bo", 1), ("", 1)]],
        *[(1, 2, writer, name, n) for writer in ("W1", "W2") for name, n in second],
        (2, 1, "W3", "Bo", 1),
    }


def test_chosen_writers_are_scored_among_all(spark, seven):
    chosen = {r.clean_speaker: r for r in writers.selected_writers(spark, seven, ["W2"]).collect()}
    assert {name: r.n for name, r in chosen.items()} == {"Ada": 1, "Bo": 2, "Cy": 2, "Dr Lee": 1}
    assert {r.writer for r in chosen.values()} == {"W2"}
    bo = (log(8 / 14) - log(24 / 32)) / sqrt(1 / 8 + 1 / 24)
    cy = (log(6 / 16) - log(12 / 44)) / sqrt(1 / 6 + 1 / 12)
    assert chosen["Bo"].log_odds_weighted == pytest.approx(bo)
    assert chosen["Cy"].log_odds_weighted == pytest.approx(cy)


def test_speakers_of_a_season(spark, seven):
    rows = writers.season_speaker_log_odds(spark, seven).collect()
    scored = {(r.season, r.clean_speaker): (r.n, r.log_odds_weighted) for r in rows}
    assert len(scored) == 5
    assert scored[1, "Bo"] == (3, pytest.approx(log(7 / 12) / sqrt(1 / 7 + 1 / 12)))
    assert scored[1, "Ada"] == (3, pytest.approx((log(6 / 13) - log(6 / 18)) / sqrt(1 / 6 + 1 / 6)))
    assert scored[2, "Bo"] == (1, inf)


def test_names_are_no_distinctive_words(spark, seven):
    found = words.writer_distinctive_words_no_names(spark, seven).where("writer = 'W3'")
    assert _rows(found, "word", "n", "log_odds_weighted", "position") == {("coffee", 2, inf, 1)}
    with_names = words.writer_distinctive_words(spark, seven).where("writer = 'W3'")
    assert _rows(with_names, "word", "n") == {("coffee", 2), ("bo", 1)}


def test_scores_join_every_credit_of_their_line(spark, seven):
    joined = sentiment.lines_with_scores(spark, seven)
    assert _rows(joined, "id", "piece", "clean_speaker", "sentiment") == {
        *[(i, piece, name, LABELS.get(i)) for i, names in SPEAKERS.items() for piece, name in enumerate(names)],
        (99, None, None, "NEUTRAL"),
    }


def test_speakers_by_rising_ratio(spark, seven):
    placed = sentiment.order_by_measure(spark, seven)
    assert _rows(placed, "clean_speaker", "sentiment_ratio", "position") == {
        ("Cy", 0.0, 1), ("Bo", 1.0, 2), ("Ada", inf, 3), ("Dr Lee", None, 4)
    }


def test_sentiment_of_writers_counts_lines_once(spark, seven):
    profile = sentiment.writer_sentiment_profile(spark, seven)
    counts = ["total_lines", "positive_lines", "neutral_lines", "negative_lines"]
    assert _rows(profile, "writer", *counts, "sentiment_ratio") == {
        ("W1", 5, 2, 0, 2, 1.0), ("W2", 2, 0, 0, 1, 0.0), ("W3", 1, 0, 1, 0, None)
    }
