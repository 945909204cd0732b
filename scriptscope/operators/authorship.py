"""Suggest the writers of unsigned episodes by comparing words with those of known writers.

For writer i and word w, n_iw are the uses of w in i's episodes, N_i their sum, a_w the uses of w in
all episodes and A their sum. An episode's score for i is the mean over its word uses of
``ln((n_iw + a_w) / (N_i + A)) - ln(a_w / A)``, which equals ``ln(1 + n_iw / a_w) + ln(A / (N_i + A))``.
A word that i never used adds only the second term, the same for all words, so just the words that an
episode shares with a writer are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptscope.operators.reuse import materialize

EPISODE = ["season", "episode"]


def suggest_writers(uses: DataFrame, credited: DataFrame, best: int = 3) -> DataFrame:
    """The ``best`` writers for every episode without one: ``season, episode, writer, words, score,
    position``.

    ``uses`` (``season, episode, word, n``) are stored word counts, ``credited`` the known writers of
    each episode. Positions go by falling score rounded to 9 decimals, ties by name. Writers who
    share no word with an episode are not suggested for it.
    """
    by_writer = materialize(
        uses.join(credited, EPISODE).groupBy("writer", "word").agg(F.sum("n").alias("own")),
        "writer_words",
    )
    everywhere = uses.groupBy("word").agg(F.sum("n").alias("all"))
    total = uses.agg(F.sum("n")).scalar()
    sizes = by_writer.groupBy("writer").agg(F.sum("own").alias("size"))
    unsigned = uses.join(credited, EPISODE, "left_anti")
    lengths = unsigned.groupBy(*EPISODE).agg(F.sum("n").alias("words"))
    gains = (
        unsigned.join(everywhere, "word")
        .join(by_writer, "word")
        .groupBy(*EPISODE, "writer")
        .agg(F.sum(F.col("n") * F.log1p(F.col("own") / F.col("all"))).alias("gain"))
    )
    score = F.col("gain") / F.col("words") - F.log1p(F.col("size") / total)
    order = Window.partitionBy(*EPISODE).orderBy(F.round("score", 9).desc(), "writer")
    return (
        gains.join(lengths, EPISODE)
        .join(sizes, "writer")
        .select(*EPISODE, "writer", "words", score.alias("score"))
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= best)
    )
