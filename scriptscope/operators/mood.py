"""Whether speakers grow more positive or more negative over the course of a show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptscope.operators.ordering import sequence_numbers
from scriptscope.operators.reuse import materialize


def mood_trend(credits: DataFrame, scores: DataFrame, episodes: DataFrame) -> DataFrame:
    """Fit a straight line to the mood of every speaker's scored credits over the show's episodes.

    ``credits`` has ``id, clean_speaker, season, episode``, ``scores`` one row per ``id`` and
    ``episodes`` every episode. Mood is the positive minus the negative score. ``trend`` is the change
    along the line from the show's first episode to its last, null for a speaker of one episode;
    ``trend_error`` is its standard error, null under three episodes. Speakers are summed up in one
    aggregate that combines before the shuffle, however many credits one of them has.
    """
    placed = materialize(
        sequence_numbers(episodes.select("season", "episode"), [F.col("season"), F.col("episode")], "place"),
        "episode_places",
    )
    span = placed.agg(F.count(F.lit(1)) - 1).scalar()
    mood = (F.col("positive") - F.col("negative")).alias("mood")
    scored = credits.join(scores.where(F.col("sentiment").isNotNull()).select("id", mood), "id")
    # Few episodes per speaker: their sums come first, so that distinct episodes need no extra pass.
    fit = (
        scored.join(placed, ["season", "episode"])
        .groupBy("clean_speaker")
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.count_distinct("place").alias("episodes"),
            F.avg("mood").alias("mean_mood"),
            F.regr_sxx("mood", "place").alias("_xx"),
            F.regr_sxy("mood", "place").alias("_xy"),
            F.regr_syy("mood", "place").alias("_yy"),
        )
    )
    squares = F.greatest(F.col("_yy") - F.col("_xy") * F.col("_xy") / F.col("_xx"), F.lit(0.0))
    trend = F.when(F.col("episodes") > 1, span * F.col("_xy") / F.col("_xx"))
    error = F.when(F.col("episodes") > 2, span * F.sqrt(squares / (F.col("credits") - 2) / F.col("_xx")))
    return fit.select(
        "clean_speaker",
        "credits",
        "episodes",
        F.round("mean_mood", 6).alias("mean_mood"),
        F.round(trend, 6).alias("trend"),
        F.round(error, 6).alias("trend_error"),
    )
