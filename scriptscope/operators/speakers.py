"""From raw speaker labels to credits, and who speaks most.

A credit is one (line, speaker) pair: a line shared by three speakers gives three credits with
the same id, numbered by ``piece`` from the left of the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptscope.functions.labels import (
    fold_case,
    has_unreachable_form,
    squish_whitespace,
    strip_punctuation,
    title_case,
    unify_separators,
)
from scriptscope.operators.ordering import sequence_numbers


def folded_labels(lines: DataFrame) -> DataFrame:
    return lines.select("id", "character", fold_case(F.col("character")).alias("folded"))


def unified_labels(lines: DataFrame) -> DataFrame:
    unified = unify_separators(fold_case(F.col("character")))
    return lines.select("id", "character", unified.alias("unified"))


def explode_speakers(lines: DataFrame) -> DataFrame:
    """One row per comma-separated piece of the unified label, untrimmed, empty pieces kept.

    All input columns are kept; ``piece`` numbers the pieces from 0, and a null label gives one
    row with piece 0 and a null ``raw_speaker``.
    """
    pieces = F.split(unify_separators(fold_case(F.col("character"))), ",", -1)
    exploded = lines.select("*", F.posexplode_outer(pieces).alias("_pos", "raw_speaker"))
    return exploded.withColumn("piece", F.coalesce(F.col("_pos"), F.lit(0)).cast("int")).drop("_pos")


def with_stripped(credits: DataFrame) -> DataFrame:
    return credits.withColumn("stripped", strip_punctuation(F.col("raw_speaker")))


def with_squished(credits: DataFrame) -> DataFrame:
    return credits.withColumn("squished", squish_whitespace(F.col("stripped")))


def with_resolved(credits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``squished`` by its alias target where the alias key equals it exactly.

    Adds ``resolved``, ``matched`` and ``alias_key`` (the matching key, or null). Alias keys are
    unique, so the left join never multiplies credits. The alias table is tiny next to the
    credits; the planner broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffled join otherwise.
    """
    table = aliases.select(
        F.col("alias_speaker_name").alias("alias_key"), F.col("correct_name").alias("_target")
    )
    joined = credits.join(table, credits["squished"] == table["alias_key"], "left")
    matched = F.col("alias_key").isNotNull()
    return (
        joined.withColumn("matched", matched)
        .withColumn("resolved", F.when(matched, F.col("_target")).otherwise(F.col("squished")))
        .drop("_target")
    )


def with_clean_speaker(credits: DataFrame) -> DataFrame:
    return credits.withColumn("clean_speaker", title_case(F.col("resolved")))


def resolve_credits(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every cleaning step of every credit, intermediate columns included."""
    return with_clean_speaker(
        with_resolved(with_squished(with_stripped(explode_speakers(lines))), aliases)
    )


def clean_speakers(lines: DataFrame, aliases: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Credits with ``id, piece, season, episode, character``, the ``keep`` columns and
    ``clean_speaker`` ('' for a suppressed speaker, null for a missing label)."""
    resolved = resolve_credits(lines, aliases)
    return resolved.select("id", "piece", "season", "episode", "character", *keep, "clean_speaker")


def is_named(speaker: Column) -> Column:
    """True for a credit naming a speaker: neither null nor ''."""
    return F.coalesce(speaker != "", F.lit(False))


def named_speakers(credits: DataFrame) -> DataFrame:
    return credits.where(is_named(F.col("clean_speaker")))


def count_speakers(named: DataFrame) -> DataFrame:
    """Credits per named speaker; map-side partial aggregation absorbs a dominant speaker."""
    return named.groupBy("clean_speaker").agg(F.count(F.lit(1)).alias("n"))


def rank_speakers(counts: DataFrame) -> DataFrame:
    """``index_row`` 1..N by falling ``n``, ties broken by binary name order."""
    return sequence_numbers(
        counts, [F.col("n").desc(), F.col("clean_speaker").asc()], "index_row"
    ).select("clean_speaker", "n", "index_row")


def leaderboard(ranked: DataFrame, main: int = 10) -> DataFrame:
    flag = F.when(F.col("index_row") <= main, 1).otherwise(0).cast("int")
    return ranked.select("clean_speaker", "n", "index_row", flag.alias("main_character"))


def long_labels(credits: DataFrame, max_length: int = 20) -> DataFrame:
    """Credits whose cleaned name has more than ``max_length`` code points."""
    length = F.length(F.col("clean_speaker"))
    return credits.where(length > max_length).select(
        "id", "piece", "character", "clean_speaker", length.cast("int").alias("name_length")
    )


def _first_pieces() -> Column:
    """The number of lines: each has exactly one credit with the first piece of its label."""
    return F.count_if(F.col("piece") == 0)


def cardinality(credits: DataFrame) -> DataFrame:
    """One row: distinct raw labels, distinct named speakers, credits and lines."""
    pairs = credits.groupBy("character", "clean_speaker").agg(
        F.count(F.lit(1)).alias("_credits"), _first_pieces().alias("_lines")
    )
    named = F.when(is_named(F.col("clean_speaker")), F.col("clean_speaker"))
    return pairs.agg(
        F.count_distinct("character").alias("raw_labels"),
        F.count_distinct(named).alias("named_speakers"),
        F.coalesce(F.sum("_credits"), F.lit(0)).alias("credits"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
    )


def approximate_cardinality(credits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``cardinality`` for labels and speakers, by HyperLogLog++ sketches merged map-side."""
    named = F.when(is_named(F.col("clean_speaker")), F.col("clean_speaker"))
    return credits.agg(
        F.approx_count_distinct("character", rsd).alias("raw_labels"),
        F.approx_count_distinct(named, rsd).alias("named_speakers"),
        _first_pieces().alias("lines"),
    )


def cleaning_summary(credits: DataFrame) -> DataFrame:
    """Per cleaned name: distinct raw labels merged into it, its credits and its lines.

    A line has one raw label, so it counts once among the lines of that label and name; the
    counts then only add up.
    """
    per_line = credits.groupBy("id", "clean_speaker", "character").agg(F.count(F.lit(1)).alias("_n"))
    per_label = per_line.groupBy("clean_speaker", "character").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_lines")
    )
    return per_label.groupBy("clean_speaker").agg(
        F.count("character").alias("raw_labels"),
        F.sum("_n").alias("credits"),
        F.sum("_lines").alias("lines"),
    )


def alias_usage(aliases: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per alias: credits it rewrote, and whether cleaning can ever produce its key."""
    uses = (
        resolved.where(F.col("matched"))
        .groupBy("alias_key")
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    joined = aliases.join(uses, aliases["alias_speaker_name"] == uses["alias_key"], "left")
    return joined.select(
        "alias_speaker_name",
        "correct_name",
        F.coalesce(F.col("credits"), F.lit(0)).cast("bigint").alias("credits"),
        (~has_unreachable_form(F.col("alias_speaker_name"))).alias("reachable"),
    )
