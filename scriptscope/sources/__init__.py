"""Readers and writers for the tables the jobs use."""

from scriptscope.sources.tables import (
    ALIAS_COLUMNS,
    LEXICON_COLUMNS,
    SCORE_COLUMNS,
    STOP_WORD_COLUMNS,
    TRANSCRIPT_COLUMNS,
    read_table,
    require_columns,
)

__all__ = [
    "ALIAS_COLUMNS",
    "LEXICON_COLUMNS",
    "SCORE_COLUMNS",
    "STOP_WORD_COLUMNS",
    "TRANSCRIPT_COLUMNS",
    "read_table",
    "require_columns",
]
