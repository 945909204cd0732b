"""Stop-word lists and the polarity lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptscope.sources.tables import LEXICON_COLUMNS, STOP_WORD_COLUMNS, read_table


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words", STOP_WORD_COLUMNS)


def read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_lexicon", LEXICON_COLUMNS)
