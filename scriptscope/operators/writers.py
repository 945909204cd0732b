"""Episode attributes and the writers credited with each episode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptscope.functions.stats import share
from scriptscope.operators.joins import outer_pairs

EPISODE_COLUMNS = ("season", "episode", "episode_name", "director", "writer", "imdb_rating")


def episode_metadata(lines: DataFrame) -> DataFrame:
    """Distinct rows over all six episode columns (null equals null), with their line counts."""
    return lines.groupBy(*EPISODE_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))


def episode_speaker_counts(credits: DataFrame) -> DataFrame:
    """Per episode attribute row and speaker: its ``credits`` and its ``lines``.

    Every line has exactly one credit with piece 0, so counting those counts lines. Both the
    per-episode speaker counts and the episode metadata sum this table, which holds one row per
    speaker present in an episode: the lines are de-duplicated once for both.
    """
    return credits.groupBy(*EPISODE_COLUMNS, "clean_speaker").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(F.col("piece") == 0).alias("lines"),
    )


def per_episode_counts(counts: DataFrame) -> DataFrame:
    """lines_per_episode from ``episode_speaker_counts``."""
    return counts.groupBy("clean_speaker", "season", "episode").agg(
        F.sum("credits").cast("bigint").alias("char_lines_per_episode")
    )


def metadata_of_counts(counts: DataFrame) -> DataFrame:
    """episode_metadata from ``episode_speaker_counts``."""
    return counts.groupBy(*EPISODE_COLUMNS).agg(F.sum("lines").cast("bigint").alias("lines"))


def explode_writers(metadata: DataFrame) -> DataFrame:
    """One row per (season, episode, writer) piece of the ';'-separated writer lists.

    Pieces are not trimmed; an empty piece is writer '' and a null list gives writer null.
    ``n`` counts the metadata pieces equal to the row, so an episode listed twice counts twice.
    """
    pieces = metadata.select(
        "season", "episode", F.explode_outer(F.split(F.col("writer"), ";", -1)).alias("writer")
    )
    return pieces.groupBy("season", "episode", "writer").agg(F.count(F.lit(1)).alias("n"))


def credited_writers(metadata: DataFrame) -> DataFrame:
    """The distinct writers of each episode (``season, episode, writer``), white space around their
    names aside. Empty names are left out, so an unsigned episode has no row."""
    piece = F.explode(F.split(F.col("writer"), ";", -1)).alias("_piece")
    name = F.regexp_replace("_piece", r"^\s+|\s+$", "").alias("writer")
    pieces = metadata.select("season", "episode", piece)
    return pieces.select("season", "episode", name).where(F.col("writer") != "").distinct()


def lines_with_writers(credits: DataFrame, writers: DataFrame) -> DataFrame:
    """Every credit paired with every co-writer of its episode (inner join on the episode)."""
    table = writers.select("season", "episode", "writer", F.col("n").alias("copies"))
    joined = credits.join(table, ["season", "episode"], "inner")
    return joined.select("id", "piece", "writer", "season", "episode", "clean_speaker", "copies")


def writer_speaker_counts(per_episode: DataFrame, writers: DataFrame) -> DataFrame:
    """Credits per (writer, speaker), each co-writer counted fully.

    Counts are summed per episode first (``per_episode`` is lines_per_episode), so the join
    pairs a few writer rows with one row per speaker and episode instead of with every credit.
    """
    joined = per_episode.join(writers, ["season", "episode"], "inner")
    return joined.groupBy("writer", "clean_speaker").agg(
        F.sum(F.col("n") * F.col("char_lines_per_episode")).cast("bigint").alias("n")
    )


def writer_episode_lines(writers: DataFrame, per_episode: DataFrame) -> DataFrame:
    """Episode writers against per-speaker counts, both sides kept when unmatched."""
    paired = outer_pairs(per_episode, writers, ["season", "episode"])
    return paired.select(
        "season", "episode", "writer", "n", "clean_speaker", "char_lines_per_episode"
    )


def own_character_lines(counts: DataFrame, roles: DataFrame) -> DataFrame:
    """How many lines acting writers' own characters get in the episodes they write and elsewhere.

    ``counts`` is episode_speaker_counts, ``roles`` has a row per ``writer`` and the
    ``clean_speaker`` it plays. A writer wrote an episode if any of its lines names the writer
    among the ';'-separated pieces, white space around them aside.
    """
    keys = ["season", "episode"]
    piece = F.explode(F.split(F.col("writer"), ";", -1))
    wrote = counts.select(*keys, piece.alias("_piece")).select(
        *keys, F.regexp_replace("_piece", r"^\s+|\s+$", "").alias("writer")
    )
    wrote = wrote.join(roles.select("writer").distinct(), "writer").distinct()
    per_episode = counts.groupBy(*keys).agg(F.sum("credits").alias("credits"))
    written = (
        wrote.join(per_episode, keys)
        .groupBy("writer")
        .agg(F.count(F.lit(1)).alias("_own_episodes"), F.sum("credits").alias("_own_credits"))
    )
    cast = counts.join(roles.select("clean_speaker").distinct(), "clean_speaker").groupBy(
        *keys, "clean_speaker"
    ).agg(F.sum("credits").alias("credits"))
    own = (
        cast.join(wrote, keys)
        .join(roles.distinct(), ["writer", "clean_speaker"])
        .groupBy("writer", "clean_speaker")
        .agg(F.sum("credits").alias("_own_lines"))
    )
    everywhere = cast.groupBy("clean_speaker").agg(F.sum("credits").alias("_lines"))
    joined = (
        roles.join(written, "writer", "left")
        .join(own, ["writer", "clean_speaker"], "left")
        .join(everywhere, "clean_speaker", "left")
    )

    def number(column: Column) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    own_episodes, own_lines = number(F.col("_own_episodes")), number(F.col("_own_lines"))
    own_credits = number(F.col("_own_credits"))
    episodes = number(per_episode.agg(F.count(F.lit(1))).scalar())
    credits = number(per_episode.agg(F.sum("credits")).scalar())
    other_lines = number(F.col("_lines")) - own_lines
    return joined.select(
        "writer",
        "clean_speaker",
        own_episodes.alias("own_episodes"),
        (episodes - own_episodes).alias("other_episodes"),
        own_lines.alias("own_lines"),
        other_lines.alias("other_lines"),
        share(own_lines, own_credits).alias("own_share"),
        share(other_lines, credits - own_credits).alias("other_share"),
    )
