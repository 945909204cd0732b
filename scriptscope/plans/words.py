"""Jobs over the words of the spoken text and the words that set writers apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scriptscope.operators import authorship, log_odds, speakers, topics, words, writers
from scriptscope.operators.reuse import materialize
from scriptscope.plans.inputs import EPISODE_COLUMNS, LABEL_COLUMNS, Tables
from scriptscope.plans.writers import _writers, top_features

TOKEN_COLUMNS = ("id", "piece", "season", "episode", "word", "n")
TEXT_COLUMNS = (*LABEL_COLUMNS, "text")


def _tokens(tables: Tables) -> DataFrame:
    return words.tokenize_credits(tables.credits("text"))


def _kept(tables: Tables, tokens: DataFrame) -> DataFrame:
    return words.drop_filler(words.drop_stop_words(tokens, tables.stop_words()))


def _countable(tables: Tables, credits: DataFrame | None = None) -> DataFrame:
    """The kept words, one row per occurrence, in tasks small enough to count them by episode."""
    spread = words.spread_credits(credits if credits is not None else tables.credits("text"))
    return _kept(tables, words.tokenize_credits(spread, counted=False))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case words per credit with their occurrence counts."""
    return _tokens(Tables(spark, folder, TEXT_COLUMNS)).select(*TOKEN_COLUMNS)


def drop_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens whose word is in no stop-word list."""
    tables = Tables(spark, folder, TEXT_COLUMNS)
    return words.drop_stop_words(_tokens(tables), tables.stop_words()).select(*TOKEN_COLUMNS)


def drop_filler(spark: SparkSession, folder: str) -> DataFrame:
    """Stop-word-free tokens without the filler words."""
    tables = Tables(spark, folder, TEXT_COLUMNS)
    return _kept(tables, _tokens(tables)).select(*TOKEN_COLUMNS)


def _pairs(tables: Tables, kept: DataFrame) -> DataFrame:
    # The writer side reads its own narrow copy of the current lines: its de-duplicating
    # shuffle then carries the episode columns only, never the text.
    episodes = Tables(tables.spark, tables.folder, EPISODE_COLUMNS)
    return words.words_with_writers(_writers(episodes), kept)


def words_with_writers(spark: SparkSession, folder: str) -> DataFrame:
    """Kept words per episode paired with the episode's co-writers, both sides kept."""
    tables = Tables(spark, folder, TEXT_COLUMNS)
    return _pairs(tables, _countable(tables))


def writer_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept word occurrences per writer and word."""
    tables = Tables(spark, folder, TEXT_COLUMNS)
    return words.writer_word_counts(_pairs(tables, _countable(tables)))


def _distinctive(tables: Tables, kept: DataFrame, chosen: Sequence[str] | None, k: int) -> DataFrame:
    counts = words.writer_word_counts(_pairs(tables, kept))
    scored = log_odds.weighted_log_odds(counts, "writer", "word")
    return top_features(scored, "word", chosen, k)


def writer_distinctive_words(
    spark: SparkSession, folder: str, chosen: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """For each chosen writer (default all), the ``k`` words that most set it apart."""
    tables = Tables(spark, folder, TEXT_COLUMNS)
    return _distinctive(tables, _countable(tables), chosen, k)


def writer_distinctive_words_no_names(
    spark: SparkSession, folder: str, chosen: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """As ``writer_distinctive_words`` with the words of speaker names removed as well."""
    tables = Tables(spark, folder, TEXT_COLUMNS)
    credits = tables.credits("text")
    kept = _countable(tables, credits).join(words.speaker_name_words(credits), "word", "left_anti")
    return _distinctive(tables, kept, chosen, k)


def speaker_distinctive_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each named speaker, the ``k`` words (ties kept) that most set its lines apart from
    all speakers' lines, by weighted log-odds, with display positions by rising score."""
    tables = Tables(spark, folder, TEXT_COLUMNS)
    named = speakers.named_speakers(tables.credits("text"))
    counts = words.speaker_word_counts(named, tables.stop_words())
    scored = log_odds.weighted_log_odds(counts, "clean_speaker", "word")
    top = log_odds.top_k_per_group(scored, "clean_speaker", k)
    placed = log_odds.order_within_group(top, "clean_speaker", "word")
    return placed.select("clean_speaker", "word", "n", log_odds.SCORE, "position")


def _episode_words(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Stored kept word counts per episode, and the distinct writers of each signed episode."""
    uses = words.episode_words(_countable(Tables(spark, folder, TEXT_COLUMNS)))
    metadata = writers.episode_metadata(Tables(spark, folder, EPISODE_COLUMNS).lines)
    credited = materialize(writers.credited_writers(metadata), "credited_writers")
    return materialize(uses, "episode_words"), credited


def writer_topics(spark: SparkSession, folder: str, k: int = topics.TOPICS) -> DataFrame:
    """Learn ``k`` topics from the words of the episodes and show each writer's share of each."""
    return topics.writer_topics(*_episode_words(spark, folder), k)


def likely_writers(spark: SparkSession, folder: str, best: int = 3) -> DataFrame:
    """For every episode that names no writer, the ``best`` writers whose words are most like its own."""
    return authorship.suggest_writers(*_episode_words(spark, folder), best)
