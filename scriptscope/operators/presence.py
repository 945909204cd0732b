"""Who appears in which episode, and how many episodes each speaker misses.

Absences use the closed form ``episodes - episodes present``: it needs only the sparse
speaker-episode counts, never the dense episode-by-speaker grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptscope.operators.reuse import materialize
from scriptscope.operators.speakers import is_named


def episode_list(lines: DataFrame) -> DataFrame:
    """Every (season, episode) with at least one line, whatever its speakers, and its lines."""
    return lines.groupBy("season", "episode").agg(F.count(F.lit(1)).alias("lines"))


def lines_per_episode(credits: DataFrame) -> DataFrame:
    """Credits per (speaker, season, episode); '' and null speakers are their own groups."""
    return credits.groupBy("clean_speaker", "season", "episode").agg(
        F.count(F.lit(1)).alias("char_lines_per_episode")
    )


def speaker_absences(episodes: DataFrame, per_episode: DataFrame) -> DataFrame:
    """Per named speaker: episodes of ``episodes`` in which it has no credit."""
    total = episodes.agg(F.count(F.lit(1))).scalar()
    present = (
        per_episode.where(is_named(F.col("clean_speaker")))
        .groupBy("clean_speaker")
        .agg(F.count(F.lit(1)).alias("_present"))
    )
    return present.select(
        "clean_speaker", (total - F.col("_present")).cast("bigint").alias("episodes_with_no_lines")
    )


def below_limit(absences: DataFrame, below: int = 185) -> DataFrame:
    """Speakers absent from fewer than ``below`` episodes."""
    return absences.where(F.col("episodes_with_no_lines") < below)


def right_closed_histogram(values: DataFrame, column: str, width: int = 10) -> DataFrame:
    """Count rows per bin of ``width``, bins closed on the right and centred on multiples of it.

    With ``m`` the smallest value, the origin is ``o = w/2 + w*floor((m - w/2)/w)``; a value
    ``x`` falls in bin ``b = max(ceil((x - o)/w) - 1, 0)``, which spans ``(o + w*b, o + w*(b+1)]``
    (the first bin also holds its lower edge). Every bin from the first to the last non-empty
    one is returned, empty ones with count 0; no rows for empty input. ``width`` must be even, so
    that the edges are whole numbers.
    """
    if width < 2 or width % 2:
        raise ValueError(f"the bin width must be a positive even number, not {width}")
    values = materialize(values.select(column), "histogram_values")
    half = width / 2.0
    lowest = values.agg(F.min(column)).scalar()
    origin = F.lit(half) + F.lit(float(width)) * F.floor((lowest - F.lit(half)) / F.lit(width))
    bin_of = F.greatest(F.ceil((F.col(column) - origin) / F.lit(width)) - 1, F.lit(0))
    counts = values.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("speakers"))
    span = counts.agg(F.max("bin").alias("_top"))
    bins = span.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_top"))).alias("bin"))
    filled = bins.join(counts, "bin", "left")
    bin_lo = (origin + F.lit(float(width)) * F.col("bin")).cast("bigint")
    return filled.select(
        bin_lo.alias("bin_lo"),
        (bin_lo + F.lit(width)).cast("bigint").alias("bin_hi"),
        F.coalesce(F.col("speakers"), F.lit(0)).cast("bigint").alias("speakers"),
    )


def _season_of(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def _episode_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def presence_span(episodes: DataFrame, per_episode: DataFrame) -> DataFrame:
    """Per named speaker: episodes present and absent, and its first and last episode.

    Built from the sparse per-episode counts, so its cost follows the credits, not the number
    of episode and speaker pairs. First and last episodes are the min and max of one bigint
    packing (season, episode) in order (both are at least 1 on current lines), which keeps the
    aggregate buffers fixed-width so Spark hash-aggregates them.
    """
    total = episodes.agg(F.count(F.lit(1))).scalar()
    at = F.shiftleft(F.col("season").cast("bigint"), 32) + F.col("episode").cast("bigint")
    spans = (
        per_episode.where(is_named(F.col("clean_speaker")))
        .groupBy("clean_speaker")
        .agg(
            F.count(F.lit(1)).alias("episodes_present"),
            F.min(at).alias("_first"),
            F.max(at).alias("_last"),
        )
    )
    return spans.select(
        "clean_speaker",
        F.col("episodes_present").cast("bigint").alias("episodes_present"),
        (total - F.col("episodes_present")).cast("bigint").alias("episodes_with_no_lines"),
        _season_of(F.col("_first")).alias("first_season"),
        _episode_of(F.col("_first")).alias("first_episode"),
        _season_of(F.col("_last")).alias("last_season"),
        _episode_of(F.col("_last")).alias("last_episode"),
    )


def ratings_with_and_without(counts: DataFrame) -> DataFrame:
    """Per named speaker: rated episodes with and without it, and their mean ratings.

    ``counts`` has a row per episode and speaker with ``rated_lines`` and ``rating_sum`` of the
    lines that start with that speaker, so that every line counts once. An episode's rating is the
    mean over its rated lines. The episodes without a speaker follow from the totals.
    """
    ratings = (
        counts.groupBy("season", "episode")
        .agg(F.try_divide(F.sum("rating_sum"), F.sum("rated_lines")).alias("rating"))
        .where(F.col("rating").isNotNull())
    )
    episodes = ratings.agg(F.count(F.lit(1))).scalar()
    total = ratings.agg(F.sum("rating")).scalar()
    named = counts.where(is_named(F.col("clean_speaker"))).select("clean_speaker", "season", "episode")
    present = (
        named.join(ratings, ["season", "episode"], "left")
        .groupBy("clean_speaker")
        .agg(F.count("rating").alias("episodes_with"), F.sum("rating").alias("_sum"))
    )
    without = F.coalesce(episodes, F.lit(0)) - F.col("episodes_with")
    rest = total - F.coalesce("_sum", F.lit(0.0))
    return present.select(
        "clean_speaker",
        "episodes_with",
        without.cast("bigint").alias("episodes_without"),
        F.try_divide("_sum", "episodes_with").alias("rating_with"),
        F.when(without > 0, rest / without).alias("rating_without"),
    )
