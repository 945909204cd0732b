"""Jobs linking writers to the speakers they write for, and seasons to their speakers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.operators import log_odds, presence, speakers, writers
from scriptscope.operators.reuse import materialize
from scriptscope.plans.inputs import LABEL_COLUMNS, Tables
from scriptscope.sources.tables import ROLE_COLUMNS, read_table

EPISODE_COLUMNS = writers.EPISODE_COLUMNS
# Line columns of jobs that pair credits with episode writers.
WRITER_LINE_COLUMNS = (*LABEL_COLUMNS, *EPISODE_COLUMNS)
# Writers that the short affinity report is about.
REPORTED_WRITERS = ("Gideon Fairweather", "Orrin Thorne", "Ivo Varga", "Ada Moreau")


def _metadata(tables: Tables) -> DataFrame:
    return writers.episode_metadata(tables.lines)


def _writers(tables: Tables) -> DataFrame:
    return writers.explode_writers(_metadata(tables))


def episode_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct episode attribute rows of the current lines, with their line counts."""
    return _metadata(Tables(spark, folder, EPISODE_COLUMNS))


def explode_writers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per episode and co-writer piece, with its copy count."""
    return _writers(Tables(spark, folder, EPISODE_COLUMNS))


def _episode_sides(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Per-episode speaker counts and episode writers, both from one stored aggregate of the
    credits, so the lines are de-duplicated once for the two sides. With saved credits there is
    nothing to de-duplicate or clean, and each side reads the few columns it needs."""
    if tables.saved_credits:
        return presence.lines_per_episode(tables.credits()), _writers(tables)
    counts = materialize(
        writers.episode_speaker_counts(tables.credits(*EPISODE_COLUMNS[2:])), "episode_speaker_counts"
    )
    return writers.per_episode_counts(counts), writers.explode_writers(writers.metadata_of_counts(counts))


def writer_episode_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Episode co-writers paired with the episode's per-speaker credit counts, both sides kept."""
    per_episode, episode_writers = _episode_sides(Tables(spark, folder, WRITER_LINE_COLUMNS))
    return writers.writer_episode_lines(episode_writers, per_episode)


def lines_with_writers(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit paired with every co-writer of its episode."""
    tables = Tables(spark, folder, WRITER_LINE_COLUMNS)
    return writers.lines_with_writers(tables.credits(), _writers(tables))


def _writer_speaker_counts(tables: Tables) -> DataFrame:
    per_episode, episode_writers = _episode_sides(tables)
    return writers.writer_speaker_counts(per_episode, episode_writers)


def writer_speaker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Credits per writer and speaker, each co-writer counted fully."""
    return _writer_speaker_counts(Tables(spark, folder, WRITER_LINE_COLUMNS))


def _scored(tables: Tables) -> DataFrame:
    return log_odds.weighted_log_odds(_writer_speaker_counts(tables), "writer", "clean_speaker")


def weighted_log_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted log-odds of each speaker for each writer, over all writers and speakers."""
    return _scored(Tables(spark, folder, WRITER_LINE_COLUMNS))


def _keep_writers(scored: DataFrame, chosen: Sequence[str] | None) -> DataFrame:
    return scored if chosen is None else scored.where(F.col("writer").isin(list(chosen)))


def selected_writers(
    spark: SparkSession, folder: str, chosen: Sequence[str] | None = None
) -> DataFrame:
    """Scored writer-speaker rows of the ``chosen`` writers (default all); scores use all writers."""
    scored = _scored(Tables(spark, folder, WRITER_LINE_COLUMNS))
    return _keep_writers(scored, chosen).select("writer", "clean_speaker", "n", log_odds.SCORE)


def top_k_per_group(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each writer's ``k`` highest-scoring speakers by weighted log-odds, ties kept, with rank."""
    top = log_odds.top_k_per_group(_scored(Tables(spark, folder, WRITER_LINE_COLUMNS)), "writer", k)
    return top.select("writer", "clean_speaker", "n", log_odds.SCORE, "rank")


def order_within_group(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each writer's top speakers with a display position by rising score."""
    top = log_odds.top_k_per_group(_scored(Tables(spark, folder, WRITER_LINE_COLUMNS)), "writer", k)
    placed = log_odds.order_within_group(top, "writer", "clean_speaker")
    return placed.select("writer", "clean_speaker", log_odds.SCORE, "position")


def top_features(
    scored: DataFrame, feature_col: str, chosen: Sequence[str] | None, k: int
) -> DataFrame:
    """Each chosen writer's ``k`` best features (ties kept) with display positions."""
    top = log_odds.top_k_per_group(_keep_writers(scored, chosen), "writer", k)
    placed = log_odds.order_within_group(top, "writer", feature_col)
    return placed.select("writer", feature_col, "n", log_odds.SCORE, "position")


def writer_speaker_affinity(
    spark: SparkSession, folder: str, chosen: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """For each chosen writer (default all), the ``k`` speakers it writes most distinctively for."""
    return top_features(_scored(Tables(spark, folder, WRITER_LINE_COLUMNS)), "clean_speaker", chosen, k)


def writer_speaker_affinity_chosen(spark: SparkSession, folder: str) -> DataFrame:
    """As ``writer_speaker_affinity`` for the four writers of the short report."""
    return writer_speaker_affinity(spark, folder, REPORTED_WRITERS)


def frequent_writer_speaker_pairs(spark: SparkSession, folder: str, min_n: int = 100) -> DataFrame:
    """Writer-speaker pairs with at least ``min_n`` credits, ranked together by log-odds."""
    scored = _scored(Tables(spark, folder, WRITER_LINE_COLUMNS))
    ranked = log_odds.rank_frequent(scored, "writer", "clean_speaker", min_n)
    return ranked.select("writer", "clean_speaker", "n", log_odds.SCORE, "position")


def writer_own_character_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whether acting writers give their own character more lines in the episodes they write."""
    tables = Tables(spark, folder, WRITER_LINE_COLUMNS)
    counts = materialize(
        writers.episode_speaker_counts(tables.credits(*EPISODE_COLUMNS[2:])), "episode_speaker_counts"
    )
    return writers.own_character_lines(counts, read_table(spark, folder, "writer_roles", ROLE_COLUMNS))


def season_speaker_log_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted log-odds of each named speaker for each season, over all seasons."""
    named = speakers.named_speakers(Tables(spark, folder).credits())
    counts = named.groupBy("season", "clean_speaker").agg(F.count(F.lit(1)).alias("n"))
    return log_odds.weighted_log_odds(counts, "season", "clean_speaker").select(
        "season", "clean_speaker", "n", log_odds.SCORE
    )
