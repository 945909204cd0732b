"""Sentiment scoring, score storage and speaker profiles."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
import pytest

from scriptscope.operators import sentiment as ops
from scriptscope.plans import sentiment
from scriptscope.sources.aliases import read_alias_csv
from scriptscope.sources.scores import read_score_table, write_score_table
from tests.tables import write_folder


@pytest.fixture(scope="module")
def eight(spark):
    return write_folder(spark)


def test_lexicon_labels(spark, eight):
    labels = {r.id: r.sentiment for r in sentiment.score_sentiment(spark, eight).collect()}
    assert labels == {1: "POSITIVE", 2: "POSITIVE", 3: "NEGATIVE", 4: "NEUTRAL", 5: "MIXED", 6: "NEGATIVE",
                      7: "NEUTRAL", 8: None}


def test_scores_sum_to_one(spark, eight):
    for r in sentiment.score_sentiment(spark, eight).where("sentiment is not null").collect():
        assert r.mixed + r.negative + r.neutral + r.positive == pytest.approx(1.0)


def test_blank_text_gets_no_score(spark):
    folder = write_folder(spark, lines=[(1, 1, 1, "Ada", "   ", "W"), (2, 1, 1, "Ada", "!!", "W")])
    rows = sentiment.score_sentiment(spark, folder).collect()
    assert all(r.sentiment is None and r.positive is None for r in rows)


def test_profile_ratios_and_zero_denominators(spark, eight):
    scores = [(r.id, r.sentiment, r.mixed, r.negative, r.neutral, r.positive)
              for r in sentiment.score_sentiment(spark, eight).collect()]
    folder = write_folder(spark, scores=scores)
    profile = {r.clean_speaker: r for r in sentiment.speaker_sentiment_profile(spark, folder).collect()}
    assert (profile["Ada"].positive_lines, profile["Ada"].neutral_lines, profile["Ada"].negative_lines) == (2, 1, 0)
    assert math.isinf(profile["Ada"].sentiment_ratio)
    assert profile["Bo"].sentiment_ratio == 1.0
    assert profile["Cy"].sentiment_ratio == 0.0
    assert profile["Dr Lee"].sentiment_ratio is None
    ranking = {r.clean_speaker: r for r in sentiment.sentiment_ranking(spark, folder, more_than=1).collect()}
    assert set(ranking) == {"Ada", "Bo", "Cy"}
    assert ranking["Bo"].net_positive is False and ranking["Ada"].net_positive is True
    assert [ranking[s].position for s in ("Cy", "Bo", "Ada")] == [1, 2, 3]


def _good_or_bad(texts: pd.Series) -> pd.DataFrame:
    """A made-up model: "good" is positive, "bad" negative, both mixed; no text has no label."""
    rows = []
    for text in texts:
        good, bad = ("good" in text.lower(), "bad" in text.lower()) if text and text.strip() else (None, None)
        label = {(True, False): "POSITIVE", (False, True): "NEGATIVE", (True, True): "MIXED", (False, False): "NEUTRAL"}
        rows.append((label.get((good, bad)), 0.25, 0.25, 0.25, 0.25))
    return pd.DataFrame(rows, columns=["sentiment", "mixed", "negative", "neutral", "positive"])


def test_trained_classifier_learns_saved_labels(spark):
    from scriptscope.operators.sentiment_model import classify_lines, train_classifier

    rows = [(i, "what a lovely day" if i % 2 else "what a horrid day") for i in range(40)]
    lines = spark.createDataFrame([*rows, (90, None), (91, "lovely")], "id bigint, text string")
    scores = lines.where("id < 40").selectExpr("id", "if(id % 2 = 1, 'POSITIVE', 'NEGATIVE') as sentiment")
    got = {r.id: r for r in classify_lines(lines, train_classifier(lines, scores)).collect()}
    assert (got[0].sentiment, got[1].sentiment, got[91].sentiment) == ("NEGATIVE", "POSITIVE", "POSITIVE")
    assert got[90].sentiment is None and got[90].positive is None
    assert abs(got[0].mixed + got[0].negative + got[0].neutral + got[0].positive - 1) < 1e-9
    assert train_classifier(lines, scores.where("false")) is None
    assert classify_lines(lines, None).where("sentiment is null").count() == 42


def test_model_scoring_matches_the_spark_rule_and_survives_failures(spark, eight):
    from scriptscope.plans.inputs import Tables

    lines = Tables(spark, eight, ("text",)).lines
    lexicon_model = _good_or_bad
    expected = {r.id: r.sentiment for r in sentiment.score_sentiment(spark, eight).collect()}
    got = {r.id: r.sentiment for r in ops.score_with_model(lines, lexicon_model).collect()}
    assert got == expected

    def flaky(texts: pd.Series) -> pd.DataFrame:
        # Fails on one made-up line, as a remote classifier might on a bad input.
        if any(isinstance(t, str) and "coffee" in t for t in texts):
            raise RuntimeError("cannot score")
        return lexicon_model(texts)

    rows = {r.id: r for r in ops.score_with_model(lines, flaky).collect()}
    assert rows[6].sentiment is None and "cannot score" in rows[6].error
    assert rows[1].sentiment == "POSITIVE" and rows[1].error is None
    assert len(rows) == 8


def test_model_scoring_of_no_lines(spark, eight):
    from scriptscope.plans.inputs import Tables

    lines = Tables(spark, eight, ("text",)).lines.where("id < 0")
    assert ops.score_with_model(lines, _good_or_bad).count() == 0


def test_score_csv_round_trip_keeps_nulls(spark):
    rows = [(1, "POSITIVE", 0.1, 0.1, 0.1, 0.7), (2, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, sentiment string, mixed double, negative double, neutral double, positive double")
    path = f"{tempfile.mkdtemp(prefix='run-')}/scores"
    write_score_table(df, path, fmt="csv")
    back = {r.id: r for r in read_score_table(spark, path, fmt="csv").collect()}
    assert back[2].sentiment is None and back[2].mixed is None
    assert back[1].positive == 0.7


def test_score_csv_with_row_names_and_na(spark):
    path = f"{tempfile.mkdtemp(prefix='run-')}/scores.csv"
    with open(path, "w") as out:
        out.write('"","id","Sentiment","Mixed","Negative","Neutral","Positive"\n')
        out.write('"1",5,"NEUTRAL",0,0,1,0\n"2",6,NA,NA,NA,NA,NA\n')
    back = {r.id: r for r in read_score_table(spark, path, fmt="csv").collect()}
    assert back[5].sentiment == "NEUTRAL" and back[5].neutral == 1.0
    assert back[6].sentiment is None and back[6].positive is None


def test_alias_csv_with_crlf_quotes_and_empty_target(spark):
    path = f"{tempfile.mkdtemp(prefix='run-')}/aliases.csv"
    with open(path, "w", newline="") as out:
        out.write('alias_speaker_name,correct_name\r\nadda,ada\r\n"smith, j",john smith\r\neveryone,')
    rows = {r.alias_speaker_name: (r.correct_name, r.suppressed) for r in read_alias_csv(spark, path).collect()}
    assert rows == {"adda": ("ada", False), "smith, j": ("john smith", False), "everyone": ("", True)}


def test_coverage_audit(spark):
    lines = [(1, 1, 1, "Ada", "x", "W"), (2, 1, 1, "Ada", "x", "W"), (3, 1, 1, "Ada", "x", "W"),
             (4, 1, 1, "Ada", "x", "W")]
    scores = [(1, "NEUTRAL", 0.0, 0.0, 1.0, 0.0), (2, "NEUTRAL", 0.0, 0.0, 1.0, 0.0), (2, "NEUTRAL", 0.0, 0.0, 1.0, 0.0),
              (3, None, None, None, None, None), (9, "NEUTRAL", 0.0, 0.0, 1.0, 0.0)]
    folder = write_folder(spark, lines=lines, scores=scores)
    got = {r.id: (r.status, r.score_rows) for r in sentiment.score_coverage_audit(spark, folder).collect()}
    assert got == {2: ("repeated", 2), 3: ("failed", 1), 4: ("unscored", 0), 9: ("orphan", 1)}


def test_invalid_saved_scores_are_dropped(spark):
    lines = [(1, 1, 1, "Ada", "x", "W")]
    scores = [(1, "NEUTRAL", 0.0, 0.0, 1.0, 0.0), (2, "HAPPY", 0.0, 0.0, 1.0, 0.0), (3, "NEUTRAL", 0.5, 0.0, 1.0, 0.0),
              (4, None, 0.3, None, None, None)]
    folder = write_folder(spark, lines=lines, scores=scores)
    assert sorted(r.id for r in sentiment.load_saved_scores(spark, folder).collect()) == [1, 4]


def test_append_new_scores_scores_each_line_once(spark, eight):
    saved = f"{tempfile.mkdtemp(prefix='run-')}/saved"
    rows = [(1, "NEUTRAL", 0.0, 0.0, 1.0, 0.0), (3, None, None, None, None, None)]
    spark.createDataFrame(rows, "id bigint, sentiment string, mixed double, negative double, neutral double, positive double").write.parquet(saved)
    new = sorted(r.id for r in sentiment.append_new_scores(spark, eight, saved).collect())
    assert new == [2, 4, 5, 6, 7, 8]
    assert sentiment.append_new_scores(spark, eight, saved).count() == 0
    assert spark.read.parquet(saved).count() == 8


def test_saved_scores_pick_whole_rows_and_keep_failures(spark):
    from scriptscope.sources.scores import saved_scores

    # Made-up saved scores: copies, a failed scoring, an invalid row and an id whose two rows
    # differ (against the table's promise) to show that picked values come from one row.
    rows = [
        (1, "POSITIVE", 0.1, 0.1, 0.1, 0.7),
        (1, "POSITIVE", 0.1, 0.1, 0.1, 0.7),
        (2, None, None, None, None, None),
        (3, "NEGATIVE", 0.0, 0.9, 0.1, 0.0),
        (3, "MIXED", 0.7, 0.1, 0.1, 0.1),
        (4, "UNKNOWN", 0.25, 0.25, 0.25, 0.25),
    ]
    raw = spark.createDataFrame(rows, "id bigint, sentiment string, mixed double, negative double, neutral double, positive double")
    got = {r.id: tuple(r)[1:] for r in saved_scores(raw).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == ("POSITIVE", 0.1, 0.1, 0.1, 0.7)
    assert got[2] == (None, None, None, None, None)
    assert got[3] in {("NEGATIVE", 0.0, 0.9, 0.1, 0.0), ("MIXED", 0.7, 0.1, 0.1, 0.1)}
