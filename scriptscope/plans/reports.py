"""The whole analysis in one run, published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.plans import presence, sentiment, speakers, words, writers
from scriptscope.plans.inputs import CuratedFolder, Tables
from scriptscope.plans.transcript import curate_lines
from scriptscope.sources.storage import new_folder
from scriptscope.sources.versions import current_version, new_version, publish

ANALYSES = {
    "clean_speakers": speakers.clean_speakers,
    "speaker_leaderboard": speakers.speaker_leaderboard,
    "absence_distribution": presence.absence_distribution,
    "writer_speaker_affinity": writers.writer_speaker_affinity,
    "writer_distinctive_words": words.writer_distinctive_words,
    "speaker_sentiment_profile": sentiment.speaker_sentiment_profile,
    "sentiment_ranking": sentiment.sentiment_ranking,
}


def publish_analyses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the seven main result tables and switch readers over to all of them at once.

    ``target`` is a lasting folder (default: a new one); ``published_table`` reads from it. All tables
    come from one curated copy of the transcript, so they never mix two loads, and its speaker labels
    are cleaned once. Returns each ``table_name`` with its number of ``rows``.
    """
    version = new_version(target or new_folder(spark, "analyses"))
    curate_lines(Tables(spark, folder).raw_lines(), f"{version}/lines", f"{version}/rejected_lines")
    curated = CuratedFolder(folder, f"{version}/lines")
    for name, analysis in ANALYSES.items():
        analysis(spark, curated).write.mode("errorifexists").parquet(f"{version}/{name}")
        if name == "clean_speakers":
            curated = CuratedFolder(folder, curated.lines, credits=f"{version}/{name}")
    publish(spark, version)
    counts = [
        spark.read.parquet(f"{version}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for name in ANALYSES
    ]
    return reduce(DataFrame.unionByName, counts)


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The table ``name`` of the analyses published last in ``target``."""
    return spark.read.parquet(f"{current_version(spark, target)}/{name}")
