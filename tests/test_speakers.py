"""Speaker cleaning and counting on hand-made labels."""

from __future__ import annotations

import pytest

from scriptscope.plans import presence, speakers, transcript
from tests.tables import line_rows, write_folder


@pytest.fixture(scope="module")
def eight(spark):
    return write_folder(spark)


def credits_of(spark, folder):
    rows = speakers.clean_speakers(spark, folder).collect()
    return {(r.id, r.piece): r.clean_speaker for r in rows}


def test_eight_lines_give_twelve_credits(spark, eight):
    credits = credits_of(spark, eight)
    assert len(credits) == 12
    assert credits[(2, 0)] == "Ada" and credits[(2, 1)] == "Bo"
    assert credits[(3, 0)] == "" and credits[(8, 0)] is None
    assert [credits[(5, i)] for i in range(3)] == ["Bo", "Cy", "Dr Lee"]
    assert credits[(4, 0)] == "Ada"


def test_counts_and_absences(spark, eight):
    counts = {r.clean_speaker: r.n for r in speakers.speaker_counts(spark, eight).collect()}
    assert counts == {"Ada": 3, "Bo": 3, "Cy": 2, "Dr Lee": 1}
    absent = {r.clean_speaker: r.episodes_with_no_lines for r in presence.speaker_absences(spark, eight).collect()}
    assert absent == {"Ada": 1, "Bo": 1, "Cy": 2, "Dr Lee": 2}


def test_leaderboard_breaks_ties_by_name(spark, eight):
    rows = speakers.speaker_leaderboard(spark, eight, main=2).orderBy("index_row").collect()
    assert [(r.clean_speaker, r.index_row, r.main_character) for r in rows] == [
        ("Ada", 1, 1), ("Bo", 2, 1), ("Cy", 3, 0), ("Dr Lee", 4, 0)
    ]


def test_odd_labels(spark):
    # Made-up labels: trailing comma, repeated name, no-break space, punctuation only, and a
    # name containing "and".
    lines = [
        (1, 1, 1, "Marla,", "x", "W"),
        (2, 1, 1, "Marla & Marla", "x", "W"),
        (3, 1, 1, "  Dr.  Vesk ", "x", "W"),
        (4, 1, 1, "?!", "x", "W"),
        (5, 1, 1, "Sandro", "x", "W"),
        (6, 1, 1, "élodie and BJÖRN", "x", "W"),
    ]
    folder = write_folder(spark, lines=lines, aliases=[("zzz", "")])
    credits = credits_of(spark, folder)
    assert credits[(1, 0)] == "Marla" and credits[(1, 1)] == ""
    assert credits[(2, 0)] == "Marla" and credits[(2, 1)] == "Marla"
    assert credits[(3, 0)] == "Dr Vesk"
    assert credits[(4, 0)] == ""
    assert credits[(5, 0)] == "Sandro" and (5, 1) not in credits
    assert credits[(6, 0)] == "Élodie" and credits[(6, 1)] == "Björn"


def test_long_label_limit_is_strict(spark):
    twenty = "a" * 20
    lines = [(1, 1, 1, twenty, "x", "W"), (2, 1, 1, twenty + "b", "x", "W")]
    folder = write_folder(spark, lines=lines)
    rows = speakers.long_label_audit(spark, folder).collect()
    assert [(r.id, r.name_length) for r in rows] == [(2, 21)]


def test_duplicate_alias_key_fails_the_job(spark):
    folder = write_folder(spark, aliases=[("adda", "ada"), ("adda", "bo")])
    with pytest.raises(Exception, match="repeats an alias_speaker_name"):
        speakers.speaker_counts(spark, folder).collect()


def test_alias_audit_flags_unreachable_keys(spark):
    folder = write_folder(spark, aliases=[("adda", "ada"), ("dr. lee", "lee"), ("Bo", "bo"), ("a  b", "x")])
    rows = {r.alias_speaker_name: (r.credits, r.reachable) for r in speakers.alias_usage_audit(spark, folder).collect()}
    assert rows == {"adda": (1, True), "dr. lee": (0, False), "Bo": (0, False), "a  b": (0, False)}


def test_ingest_keeps_latest_version_and_quarantines_invalid_rows(spark):
    rows = line_rows([(1, 1, 1, "Old", "x", "W"), (2, 1, 1, "Bo", "x", "W")])
    newer = line_rows([(1, 1, 1, "New", "y", "W")], minutes=60)
    replay = [rows[1]]
    invalid = line_rows([(3, 0, 1, "Cy", "x", "W"), (4, 1, None, "Cy", "x", "W")])
    folder = write_folder(spark, raw_lines=rows + newer + replay + invalid)
    first = transcript.ingest_transcript(spark, folder)
    got = {r.id: (r.character, r.versions) for r in first.collect()}
    assert got == {1: ("New", 2), 2: ("Bo", 1)}
    second = {r.id: (r.character, r.versions) for r in transcript.ingest_transcript(spark, folder).collect()}
    assert second == got
    report = transcript.transcript_load_report(spark, folder).collect()[0]
    assert (report.raw_rows, report.replayed_rows, report.corrected_ids, report.invalid_rows, report.current_lines) == (
        6, 1, 1, 2, 2
    )


def test_repeated_alias_key_fails_whatever_is_read(spark):
    from scriptscope.sources.aliases import load_aliases

    raw = spark.createDataFrame([("al", "ada"), ("al", "bo")], "alias_speaker_name string, correct_name string")
    for read in (load_aliases(raw), load_aliases(raw).select("suppressed")):
        with pytest.raises(Exception, match="repeats an alias_speaker_name"):
            read.count()


def test_selected_writers_defaults_to_all(spark, small_dir):
    from scriptscope.plans import writers

    every = writers.selected_writers(spark, small_dir)
    names = sorted(r.writer for r in every.select("writer").distinct().collect() if r.writer)
    some = writers.selected_writers(spark, small_dir, names[:1])
    assert len(names) > 4 and {r.writer for r in some.collect()} == {names[0]}
