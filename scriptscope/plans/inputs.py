"""Lazy access to the tables of one folder, shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scriptscope.operators.lines import KEY_COLUMNS, current_lines
from scriptscope.operators.speakers import clean_speakers
from scriptscope.sources.aliases import read_aliases
from scriptscope.sources.scores import saved_scores
from scriptscope.sources.tables import SCORE_COLUMNS, TRANSCRIPT_COLUMNS, read_table, require_columns
from scriptscope.sources.wordlists import read_lexicon, read_stop_words

LABEL_COLUMNS = ("season", "episode", "character")
EPISODE_COLUMNS = ("season", "episode", "episode_name", "director", "writer", "imdb_rating")


class CuratedFolder(str):
    """A folder whose current lines are read from the curated table at the path ``lines``.

    Any job takes it in place of a plain folder. It then reads the one row per line that
    ``ingest_transcript`` wrote, and need not de-duplicate the raw transcript again. With
    ``credits``, the path of the saved ``clean_speakers`` table of the same lines, it need not clean
    their labels again either.
    """

    lines: str
    credits: str | None

    def __new__(cls, folder: str, lines: str, credits: str | None = None) -> CuratedFolder:
        made = super().__new__(cls, folder)
        made.lines = lines
        made.credits = credits
        return made


class Tables:
    """The transcript, alias, score and word-list tables of ``folder``.

    ``columns`` are the line attributes a job needs. Every use of the current lines within the
    job shares one de-duplicated DataFrame carrying exactly those columns, so Spark runs the
    de-duplicating shuffle once and reuses it, and the Parquet scan reads only those columns.
    Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str] = LABEL_COLUMNS):
        self.spark = spark
        self.folder = folder
        self.columns = tuple(dict.fromkeys(columns))

    def raw_lines(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Raw transcript rows: all columns, or the validation keys plus ``columns``."""
        df = read_table(self.spark, self.folder, "script_lines")
        require_columns(df, TRANSCRIPT_COLUMNS, "script_lines")
        if columns is None:
            return df.select(*TRANSCRIPT_COLUMNS)
        return df.select(*dict.fromkeys([*KEY_COLUMNS, *columns]))

    @cached_property
    def lines(self) -> DataFrame:
        """Current lines (latest valid version per id) with ``id`` and the job's columns."""
        if isinstance(self.folder, CuratedFolder):
            curated = self.spark.read.parquet(self.folder.lines)
            return curated.select(*dict.fromkeys(["id", *self.columns]))
        return current_lines(self.raw_lines(self.columns), list(self.columns))

    @cached_property
    def aliases(self) -> DataFrame:
        return read_aliases(self.spark, self.folder)

    @property
    def saved_credits(self) -> str | None:
        """The path of the saved credits of the current lines, if there are any."""
        return self.folder.credits if isinstance(self.folder, CuratedFolder) else None

    def credits(self, *keep: str) -> DataFrame:
        """Credits of the current lines, with extra line columns ``keep`` (such as ``text``)."""
        if self.saved_credits and set(keep) <= {"text"}:
            saved = self.spark.read.parquet(self.saved_credits)
            return saved.select("id", "piece", "season", "episode", "character", *keep, "clean_speaker")
        return clean_speakers(self.lines, self.aliases, keep=tuple(keep))

    def raw_scores(self) -> DataFrame:
        return read_table(self.spark, self.folder, "line_scores", SCORE_COLUMNS)

    def scores(self) -> DataFrame:
        """Valid saved scores, one row per id."""
        return saved_scores(self.raw_scores())

    def stop_words(self) -> DataFrame:
        return read_stop_words(self.spark, self.folder)

    def lexicon(self) -> DataFrame:
        return read_lexicon(self.spark, self.folder)
