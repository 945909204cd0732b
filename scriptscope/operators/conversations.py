"""Who talks with whom: exchanges between the speakers of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptscope.functions.stats import guarded_ratio
from scriptscope.operators.ordering import sequence_numbers
from scriptscope.operators.speakers import is_named


def _pairs(first: Column, second: Column) -> Column:
    """The different pairs of a speaker of the first line and another one of the second."""

    def with_others(a: Column) -> Column:
        others = F.filter(second, lambda b: b != a)
        return F.transform(
            others, lambda b: F.struct(F.least(a, b).alias("speaker_a"), F.greatest(a, b).alias("speaker_b"))
        )

    return F.array_distinct(F.flatten(F.transform(first, with_others)))


def conversations(credits: DataFrame, scores: DataFrame) -> DataFrame:
    """Per pair of speakers: exchanges, and how many replies have a positive or negative label.

    An exchange is a line directly followed, in id order within the episode, by a line of another
    speaker; a line without a named speaker separates its neighbours. Lines get their place in
    one order over all episodes and meet the next line in a join, so a very long episode is spread
    over many tasks.
    """
    speaker = F.col("clean_speaker")
    lines = credits.groupBy("id", "season", "episode").agg(
        F.collect_set(F.when(is_named(speaker), speaker)).alias("speakers")
    )
    labelled = lines.join(scores.select("id", "sentiment"), "id", "left")
    order = [F.col("season"), F.col("episode"), F.col("id")]
    placed = sequence_numbers(labelled, order, "place").where(F.size("speakers") > 0)
    before = placed.select(
        "season", "episode", (F.col("place") + 1).alias("place"), F.col("speakers").alias("earlier")
    )
    exchanges = placed.join(before, ["season", "episode", "place"]).select(
        F.inline(_pairs(F.col("earlier"), F.col("speakers"))), "sentiment"
    )
    positive, negative = F.col("positive_replies"), F.col("negative_replies")
    return (
        exchanges.groupBy("speaker_a", "speaker_b")
        .agg(
            F.count(F.lit(1)).alias("exchanges"),
            F.count_if(F.col("sentiment") == "POSITIVE").alias("positive_replies"),
            F.count_if(F.col("sentiment") == "NEGATIVE").alias("negative_replies"),
        )
        .withColumn("sentiment_ratio", guarded_ratio(positive, negative))
    )
