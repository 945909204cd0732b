"""Words of the spoken text, per credit and per writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptscope.functions.tokens import word_counts, word_tokens
from scriptscope.operators.joins import outer_pairs
from scriptscope.operators.reuse import materialize
from scriptscope.operators.speakers import is_named

# Filler words left out of the word analyses.
FILLER_WORDS = ("yeah", "uh", "hey", "hum")


def tokenize_credits(credits: DataFrame, counted: bool = True) -> DataFrame:
    """One row per (credit, word) with ``n`` the occurrences of the word in the credit's text.

    Words are counted within each text, so a task keeps no table of the words it has met. That takes
    longer than finding them: where ``n`` is summed over many credits anyway, ``counted=False`` gives
    every occurrence a row of its own with ``n`` 1.
    """
    place = ["id", "piece", "season", "episode"]
    if counted:
        return credits.select(*place, F.inline(word_counts(F.col("text"))))
    words = credits.select(*place, F.explode(word_tokens(F.col("text"))).alias("word"))
    return words.withColumn("n", F.lit(1).cast("bigint"))


def spread_credits(credits: DataFrame) -> DataFrame:
    """The credits dealt over all shuffle partitions, for word counts over many credits.

    Hardly two credits of a task share an episode and a word, so a task that counts words by episode
    keeps nearly all of its words in memory. Spark sizes tasks by their short texts, not by these
    words; a fixed number of partitions is not merged into larger tasks again.
    """
    partitions = int(credits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return credits.repartition(partitions, "id", "piece")


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokens whose word is in no stop-word list (exact comparison)."""
    listed = stop_words.select("word")
    return tokens.join(listed, "word", "left_anti").select(*tokens.columns)


def drop_filler(tokens: DataFrame, filler: Sequence[str] = FILLER_WORDS) -> DataFrame:
    return tokens.where(~F.col("word").isin(list(filler)))


def speaker_name_words(credits: DataFrame) -> DataFrame:
    """Distinct words of the named speakers' names, tokenized like the text."""
    names = credits.where(is_named(F.col("clean_speaker"))).select("clean_speaker").distinct()
    return names.select(F.explode(word_tokens(F.col("clean_speaker"))).alias("word")).distinct()


def episode_words(tokens: DataFrame) -> DataFrame:
    """Word occurrences ``n`` per (season, episode, word)."""
    return tokens.groupBy("season", "episode", "word").agg(F.sum("n").alias("n"))


def words_with_writers(writers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per (season, episode, writer, word): writer copies times word occurrences.

    Token counts are summed per episode and word before the join. A writer of an episode with
    no kept word gives one row with word null and n its copies; words of an episode with no
    writer row give writer null.
    """
    # Stored once: the outer pairing reads it twice (join and episodes present), and recomputing
    # it would tokenize the whole text a second time.
    per_episode = materialize(
        tokens.groupBy("season", "episode", "word").agg(F.sum("n").alias("_occ")), "episode_words"
    )
    table = writers.select("season", "episode", "writer", F.col("n").alias("_copies"))
    paired = outer_pairs(per_episode, table, ["season", "episode"])
    n = F.coalesce(F.col("_copies"), F.lit(1)) * F.coalesce(F.col("_occ"), F.lit(1))
    return paired.select("season", "episode", "writer", "word", n.cast("bigint").alias("n"))


def writer_word_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("writer", "word").agg(F.sum("n").cast("bigint").alias("n"))


def speaker_word_counts(
    named: DataFrame, stop_words: DataFrame, filler: Sequence[str] = FILLER_WORDS
) -> DataFrame:
    """Kept word occurrences per (clean_speaker, word) over the text of named credits.

    Words are counted per credit, so a shared line counts for each of its speakers. The
    aggregate combines map-side, so a speaker holding a large share of the lines sends one row
    per word and task through the shuffle.
    """
    tokens = named.select("clean_speaker", F.explode(word_tokens(F.col("text"))).alias("word"))
    kept = drop_filler(drop_stop_words(tokens, stop_words), filler)
    return kept.groupBy("clean_speaker", "word").agg(F.count(F.lit(1)).alias("n"))
