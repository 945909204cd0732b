"""Writer pairing, log-odds and top lists on the eight-line transcript."""

from __future__ import annotations

import math

import pytest

from scriptscope.operators.log_odds import weighted_log_odds
from scriptscope.plans import words, writers
from tests.tables import write_folder


@pytest.fixture(scope="module")
def eight(spark):
    return write_folder(spark)


def test_episode_writers(spark, eight):
    rows = {(r.season, r.episode, r.writer): r.n for r in writers.explode_writers(spark, eight).collect()}
    assert rows == {(1, 1, "W1"): 1, (1, 2, "W1"): 1, (1, 2, "W2"): 1, (2, 1, "W3"): 1}


def test_speaker_log_odds_values(spark, eight):
    scored = {(r.writer, r.clean_speaker): r.log_odds_weighted for r in writers.weighted_log_odds(spark, eight).collect()}
    assert len(scored) == 11
    assert scored[("W1", "Ada")] == pytest.approx(0.376041, abs=1e-6)
    assert scored[("W1", "")] == pytest.approx(-0.029774, abs=1e-6)
    assert scored[("W1", "Dr Lee")] == pytest.approx(-0.029774, abs=1e-6)
    assert scored[("W2", "Cy")] == pytest.approx(0.624749, abs=1e-6)
    assert scored[("W3", None)] == pytest.approx(2.833213, abs=1e-6)


def test_word_log_odds_values(spark, eight):
    rows = words.writer_word_counts(spark, eight)
    scored = {(r.writer, r.word): r.log_odds_weighted for r in weighted_log_odds(rows, "writer", "word").collect()}
    assert len(scored) == 14
    assert scored[("W1", "paper")] == pytest.approx(1.152672, abs=1e-6)
    assert scored[("W1", "bad")] == pytest.approx(-0.348183, abs=1e-6)
    assert scored[("W2", "bad")] == pytest.approx(0.659945, abs=1e-6)
    assert math.isinf(scored[("W3", None)])


def test_single_feature_everywhere_gives_null(spark):
    counts = spark.createDataFrame([("a", "x", 3), ("b", "x", 1)], "writer string, word string, n bigint")
    rows = weighted_log_odds(counts, "writer", "word", stored=False).collect()
    assert all(r.log_odds_weighted is None for r in rows)


def test_top_k_keeps_ties(spark):
    rows = [("w", f"s{i}", 1, 1.0) for i in range(12)] + [("w", "top", 1, 5.0), ("w", "none", 1, None)]
    df = spark.createDataFrame(rows, "writer string, clean_speaker string, n bigint, log_odds_weighted double")
    from scriptscope.operators.log_odds import order_within_group, top_k_per_group

    top = top_k_per_group(df, "writer", k=10)
    assert top.count() == 13
    placed = {r.clean_speaker: r.position for r in order_within_group(top, "writer", "clean_speaker").collect()}
    assert placed["top"] == 13 and placed["s0"] == 1 and placed["s11"] == 4 and placed["s9"] == 12
    assert "none" not in placed


def test_words_with_writers_keeps_wordless_episodes(spark, eight):
    rows = {(r.season, r.episode, r.writer, r.word): r.n for r in words.words_with_writers(spark, eight).collect()}
    assert rows[(2, 1, "W3", None)] == 1
    assert rows[(1, 2, "W2", "bad")] == 7


def test_counting_first_equals_joining_first(spark, eight):
    from pyspark.sql import functions as F

    from scriptscope.plans.inputs import Tables
    from scriptscope.plans.writers import WRITER_LINE_COLUMNS, _writers

    tables = Tables(spark, eight, WRITER_LINE_COLUMNS)
    per_credit = tables.credits().join(_writers(tables), ["season", "episode"])
    joined_first = per_credit.groupBy("writer", "clean_speaker").agg(F.sum("n").alias("n"))
    counted_first = writers.writer_speaker_counts(spark, eight)
    assert sorted(map(tuple, joined_first.collect()), key=repr) == sorted(map(tuple, counted_first.collect()), key=repr)


def test_speaker_word_counts_count_each_credit(spark):
    """Words count once per credit; stop words, filler, null and blank text give nothing."""
    from scriptscope.operators.words import speaker_word_counts

    # Made-up named credits: a line shared by Ada and Bo, shouting, a curly apostrophe, odd texts.
    named = spark.createDataFrame(
        [
            ("Ada", "Plums and PLUMS, yeah!"),
            ("Bo", "Plums and PLUMS, yeah!"),
            ("Ada", "don’t hum"),
            ("Bo", None),
            ("Bo", "   "),
            ("Cy", ""),
        ],
        "clean_speaker string, text string",
    )
    stop = spark.createDataFrame([("and", "list_a"), ("and", "list_b")], "word string, lexicon string")
    got = sorted(tuple(r) for r in speaker_word_counts(named, stop).collect())
    assert got == [("Ada", "don’t", 1), ("Ada", "plums", 2), ("Bo", "plums", 2)]


def test_episode_sides_match_direct_counts(spark, odd_dir):
    """Metadata and per-episode counts summed from the shared aggregate equal the direct ones."""
    from scriptscope.operators import presence
    from scriptscope.operators import writers as ops
    from scriptscope.plans.inputs import Tables
    from tests.compare import assert_same_rows, rows_of_spark

    tables = Tables(spark, odd_dir, writers.WRITER_LINE_COLUMNS)
    per_episode, episode_writers = writers._episode_sides(tables)
    direct_writers = ops.explode_writers(ops.episode_metadata(tables.lines))
    direct_counts = presence.lines_per_episode(tables.credits())
    assert_same_rows(
        rows_of_spark(episode_writers), rows_of_spark(direct_writers.select(*episode_writers.columns)), "writers"
    )
    assert_same_rows(
        rows_of_spark(per_episode), rows_of_spark(direct_counts.select(*per_episode.columns)), "per episode"
    )


def test_metadata_line_counts_from_first_pieces(spark, odd_dir):
    """Counting piece-0 credits counts lines, null and empty labels included."""
    from scriptscope.operators import writers as ops
    from scriptscope.plans.inputs import Tables
    from tests.compare import assert_same_rows, rows_of_spark

    tables = Tables(spark, odd_dir, writers.WRITER_LINE_COLUMNS)
    derived = ops.metadata_of_counts(ops.episode_speaker_counts(tables.credits(*writers.EPISODE_COLUMNS[2:])))
    direct = ops.episode_metadata(tables.lines)
    assert_same_rows(rows_of_spark(derived), rows_of_spark(direct.select(*derived.columns)), "metadata")


def test_word_counts_of_one_text(spark):
    from pyspark.sql import functions as F

    from scriptscope.functions.tokens import word_counts

    texts = ["b A b, don’t a B", "x", " ...", "", None]  # made up
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.words and [tuple(w) for w in r.words] for r in rows.select("i", word_counts(F.col("text")).alias("words")).collect()}
    assert got == {0: [("a", 2), ("b", 3), ("don’t", 1)], 1: [("x", 1)], 2: [], 3: [], 4: None}
