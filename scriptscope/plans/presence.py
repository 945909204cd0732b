"""Jobs about who is present in which episode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.operators import presence
from scriptscope.operators.ordering import sequence_numbers
from scriptscope.operators.reuse import materialize
from scriptscope.plans.inputs import LABEL_COLUMNS, Tables


def episode_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every episode with at least one current line, and its line count."""
    return presence.episode_list(Tables(spark, folder, ("season", "episode")).lines)


def lines_per_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Credits per speaker and episode, suppressed and missing names included."""
    return presence.lines_per_episode(Tables(spark, folder).credits())


def sort_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per-episode speaker counts with their position by season, episode, then speaker."""
    counts = presence.lines_per_episode(Tables(spark, folder).credits())
    order = [F.col("season").asc(), F.col("episode").asc(), F.col("clean_speaker").asc_nulls_last()]
    return sequence_numbers(counts, order, "position").select(
        "clean_speaker", "season", "episode", "char_lines_per_episode", "position"
    )


def _absences(tables: Tables) -> DataFrame:
    # Every line gives at least one credit, so the episodes of the per-episode counts are the
    # episodes with a line; deriving both from the credits de-duplicates the lines only once.
    per_episode = materialize(presence.lines_per_episode(tables.credits()), "lines_per_episode")
    episodes = per_episode.select("season", "episode").distinct()
    return presence.speaker_absences(episodes, per_episode)


def speaker_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Per named speaker: episodes in which it has no credit."""
    return _absences(Tables(spark, folder))


def support_threshold(spark: SparkSession, folder: str, below: int = 185) -> DataFrame:
    """Named speakers absent from fewer than ``below`` episodes."""
    return presence.below_limit(_absences(Tables(spark, folder)), below)


def absence_histogram(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Named speakers per right-closed bin of ``width`` absences."""
    return presence.right_closed_histogram(
        _absences(Tables(spark, folder)), "episodes_with_no_lines", width
    )


def absence_distribution(
    spark: SparkSession, folder: str, below: int = 185, width: int = 10
) -> DataFrame:
    """Histogram of absences of the speakers absent from fewer than ``below`` episodes."""
    kept = presence.below_limit(_absences(Tables(spark, folder)), below)
    return presence.right_closed_histogram(kept, "episodes_with_no_lines", width)


def speaker_presence_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per named speaker: episodes present and absent, and its first and last episode."""
    per_episode = materialize(
        presence.lines_per_episode(Tables(spark, folder).credits()), "lines_per_episode"
    )
    episodes = per_episode.select("season", "episode").distinct()
    return presence.presence_span(episodes, per_episode)


def speaker_episode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of the episodes with and without each named speaker."""
    tables = Tables(spark, folder, (*LABEL_COLUMNS, "imdb_rating"))
    rating = F.when(F.col("piece") == 0, F.col("imdb_rating"))
    counts = tables.credits("imdb_rating").groupBy("season", "episode", "clean_speaker")
    counts = counts.agg(F.count(rating).alias("rated_lines"), F.sum(rating).alias("rating_sum"))
    return presence.ratings_with_and_without(materialize(counts, "episode_ratings"))
