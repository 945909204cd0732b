"""Small hand-made tables written as a folder of Parquet files, as the jobs expect.

All names, lines and words here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

LINE_SCHEMA = (
    "id bigint, season int, episode int, character string, text string, text_w_direction string, "
    "episode_name string, director string, writer string, imdb_rating double, ingested_at timestamp"
)
BASE_TIME = dt.datetime(2024, 1, 1, 12, 0, 0)

# (id, season, episode, character, text, writer): an eight-line transcript.
EIGHT_LINES = [
    (1, 1, 1, "Ada", "Yeah, the good report.", "W1"),
    (2, 1, 1, "ADA & Bo", "Good paper!", "W1"),
    (3, 1, 1, "Everyone", "Bad paper.", "W1"),
    (4, 1, 2, "Adda", "Don’t staple the report", "W1;W2"),
    (5, 1, 2, "Bo, Cy, and Dr. Lee", "Good and bad", "W1;W2"),
    (6, 1, 2, "Cy/Bo", "Bad bad coffee", "W1;W2"),
    (7, 2, 1, "Everyone", "uh", "W3"),
    (8, 2, 1, None, None, "W3"),
]
EIGHT_ALIASES = [("adda", "ada"), ("everyone", "")]
EIGHT_STOP_WORDS = ["the", "and"]
EIGHT_LEXICON = [("good", 1), ("bad", -1)]


def line_rows(lines, minutes: int = 0):
    rows = []
    for i, (id_, season, episode, character, text, writer) in enumerate(lines):
        at = BASE_TIME + dt.timedelta(minutes=minutes + i)
        rows.append(
            (id_, season, episode, character, text, text, f"Episode {season}-{episode}", "Dir", writer, 8.0, at)
        )
    return rows


def write_folder(
    spark: SparkSession,
    lines=None,
    raw_lines=None,
    aliases=EIGHT_ALIASES,
    stop_words=EIGHT_STOP_WORDS,
    lexicon=EIGHT_LEXICON,
    scores=None,
) -> str:
    """Write the tables to a new folder and return its path."""
    folder = tempfile.mkdtemp(prefix="run-")
    rows = raw_lines if raw_lines is not None else line_rows(lines if lines is not None else EIGHT_LINES)
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{folder}/script_lines.parquet")
    spark.createDataFrame(aliases, "alias_speaker_name string, correct_name string").write.parquet(
        f"{folder}/speaker_aliases.parquet"
    )
    spark.createDataFrame([(w, "list_a") for w in stop_words], "word string, lexicon string").write.parquet(
        f"{folder}/stop_words.parquet"
    )
    spark.createDataFrame(lexicon, "word string, polarity int").write.parquet(f"{folder}/sentiment_lexicon.parquet")
    spark.createDataFrame(
        scores or [], "id bigint, sentiment string, mixed double, negative double, neutral double, positive double"
    ).write.parquet(f"{folder}/line_scores.parquet")
    return folder
