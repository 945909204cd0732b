"""Jobs that clean speaker labels and measure who speaks most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.operators import name_typos, presence, speakers
from scriptscope.operators.reuse import materialize
from scriptscope.plans import inputs
from scriptscope.plans.inputs import Tables

LABEL_COLUMNS = inputs.LABEL_COLUMNS


def _resolved(tables: Tables) -> DataFrame:
    return speakers.resolve_credits(tables.lines, tables.aliases)


def fold_case(spark: SparkSession, folder: str) -> DataFrame:
    """Each current line's label and its lower-cased form."""
    return speakers.folded_labels(Tables(spark, folder, ("character",)).lines)


def unify_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Each current line's label with shared-label separators rewritten to commas."""
    return speakers.unified_labels(Tables(spark, folder, ("character",)).lines)


def explode_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """One raw credit per comma-separated piece of each unified label."""
    exploded = speakers.explode_speakers(Tables(spark, folder).lines)
    return exploded.select("id", "piece", "season", "episode", "raw_speaker")


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw credit with its punctuation deleted."""
    exploded = speakers.explode_speakers(Tables(spark, folder).lines)
    return speakers.with_stripped(exploded).select("id", "piece", "raw_speaker", "stripped")


def squish_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Each punctuation-free credit trimmed, inner white space collapsed to one space."""
    exploded = speakers.explode_speakers(Tables(spark, folder).lines)
    squished = speakers.with_squished(speakers.with_stripped(exploded))
    return squished.select("id", "piece", "stripped", "squished")


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Each squished credit name replaced by its alias target, with a matched flag."""
    return _resolved(Tables(spark, folder)).select("id", "piece", "squished", "resolved", "matched")


def title_case(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct resolved name and its title-cased display form."""
    resolved = _resolved(Tables(spark, folder)).where(F.col("resolved").isNotNull())
    distinct = resolved.select("resolved").distinct()
    return distinct.select("resolved", speakers.title_case(F.col("resolved")).alias("titled"))


def clean_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """One credit per named piece of each line's label, with the cleaned speaker name."""
    credits = Tables(spark, folder, (*LABEL_COLUMNS, "text")).credits("text")
    return credits.select("id", "piece", "season", "episode", "character", "text", "clean_speaker")


def named_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """Credits that name a speaker (neither suppressed, empty nor missing)."""
    credits = Tables(spark, folder, (*LABEL_COLUMNS, "text")).credits("text")
    return speakers.named_speakers(credits).select(
        "id", "piece", "season", "episode", "character", "text", "clean_speaker"
    )


def _counts(tables: Tables) -> DataFrame:
    return speakers.count_speakers(speakers.named_speakers(tables.credits()))


def speaker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Credits per named speaker."""
    return _counts(Tables(spark, folder))


def rank_speakers(spark: SparkSession, folder: str) -> DataFrame:
    """Named speakers numbered by falling credits, ties by binary name order."""
    return speakers.rank_speakers(_counts(Tables(spark, folder)))


def speaker_leaderboard(spark: SparkSession, folder: str, main: int = 10) -> DataFrame:
    """Named speakers by falling credits, the top ``main`` flagged as main characters."""
    return speakers.leaderboard(speakers.rank_speakers(_counts(Tables(spark, folder))), main)


def conditional_flags(spark: SparkSession, folder: str, main: int = 10) -> DataFrame:
    """Per named speaker: main-character flag and a flag for missing at least one episode."""
    tables = Tables(spark, folder)
    per_episode = materialize(presence.lines_per_episode(tables.credits()), "lines_per_episode")
    counts = speakers.named_speakers(per_episode).groupBy("clean_speaker")
    counts = counts.agg(F.sum("char_lines_per_episode").alias("n"))
    board = speakers.leaderboard(speakers.rank_speakers(counts), main)
    absences = presence.speaker_absences(per_episode.select("season", "episode").distinct(), per_episode)
    joined = board.join(absences, "clean_speaker", "left")
    absent = F.when(F.col("episodes_with_no_lines") > 0, 1).otherwise(0).cast("int")
    return joined.select("clean_speaker", "main_character", absent.alias("absent_flag"))


def speaker_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct raw labels, distinct named speakers, credits and lines."""
    return speakers.cardinality(Tables(spark, folder).credits()).select(
        "raw_labels", "named_speakers", "credits", "lines"
    )


def approx_speaker_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """As speaker_cardinality for labels and speakers, estimated by HyperLogLog++ sketches."""
    return speakers.approximate_cardinality(Tables(spark, folder).credits())


def label_cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned name: distinct raw labels merged into it, its credits and its lines."""
    return speakers.cleaning_summary(Tables(spark, folder).credits())


def long_label_audit(spark: SparkSession, folder: str, max_length: int = 20) -> DataFrame:
    """Credits whose cleaned name is longer than ``max_length`` characters, for review."""
    return speakers.long_labels(Tables(spark, folder).credits(), max_length)


def alias_usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per alias: credits it rewrote, and whether cleaning can ever produce its key."""
    tables = Tables(spark, folder)
    return speakers.alias_usage(tables.aliases, _resolved(tables))


def load_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The alias table with null targets read as ''; fails when an alias key repeats."""
    return Tables(spark, folder).aliases


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Names one edit away from a more frequent name, with what the alias table knows of them."""
    tables = Tables(spark, folder)
    pieces = speakers.with_squished(speakers.with_stripped(speakers.explode_speakers(tables.lines)))
    names = pieces.where(F.col("squished") != "").groupBy(F.col("squished").alias("name"))
    found = name_typos.suggest_aliases(
        materialize(names.agg(F.count(F.lit(1)).alias("credits")), "label_names")
    )
    known = tables.aliases.select("alias_speaker_name", F.col("correct_name").alias("known_name"))
    return found.join(known, "alias_speaker_name", "left")
