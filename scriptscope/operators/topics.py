"""Topics of episodes, learned from their words, and how much each writer dwells on them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptscope.operators.reuse import materialize

TOPICS = 8
# Topics are told by the words with most uses; rarer ones say little about an episode's subject.
VOCABULARY = 5_000
TOP_WORDS = 10
ITERATIONS = 40
# Episodes looked at in each iteration, roughly.
SAMPLE = 2_000
EPISODE = ["season", "episode"]


def common_words(uses: DataFrame, size: int = VOCABULARY) -> list[str]:
    """The ``size`` most used words that occur in more than one episode, ties in binary order."""
    totals = uses.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("episodes"))
    chosen = totals.where("episodes > 1").orderBy(F.desc("n"), "word").limit(size)
    return [row["word"] for row in chosen.collect()]


def word_vectors(uses: DataFrame, words: list[str]) -> DataFrame:
    """Per episode with one of ``words``: ``features``, the uses of each word, and their sum ``n``."""
    spark = uses.sparkSession
    places = spark.createDataFrame(list(enumerate(words)), "place int, word string")

    # One call per episode, on at most as many pairs as there are words.
    @F.udf(VectorUDT())
    def vector(places, uses):
        return Vectors.sparse(len(words), places, uses)

    # Plain numbers reach Python much faster than pairs do.
    pairs = F.sort_array(F.collect_list(F.struct("place", F.col("n").cast("double").alias("uses"))))
    episodes = uses.join(F.broadcast(places), "word").groupBy(*EPISODE)
    found = episodes.agg(pairs.alias("pairs"), F.sum("n").alias("n"))
    return found.select(*EPISODE, vector("pairs.place", "pairs.uses").alias("features"), "n")


def learn_topics(vectors: DataFrame, topics: int = TOPICS, iterations: int = ITERATIONS) -> LDAModel:
    # Every iteration passes over all episodes to pick its own, so they are decoded once for all.
    kept = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        episodes = max(1, kept.count())
        return LDA(
            k=topics, maxIter=iterations, optimizer="online", subsamplingRate=min(1.0, SAMPLE / episodes), seed=1
        ).fit(kept)
    finally:
        kept.unpersist()


def writer_topics(uses: DataFrame, credited: DataFrame, topics: int = TOPICS) -> DataFrame:
    """One row per writer and topic: ``writer, topic, share, topic_words``.

    ``uses`` (``season, episode, word, n``) are stored word counts, ``credited`` the writers of each
    episode. ``share`` is the part of the words of a writer's episodes that belongs to the topic, each
    co-writer counting fully; a writer's shares sum to one. ``topic_words`` are the topic's likeliest
    words. Writers without an episode that has a common word have no rows.
    """
    spark = uses.sparkSession
    words = common_words(uses)
    if not words:
        return spark.createDataFrame(
            [], "writer string, topic int, share double, topic_words array<string>"
        )
    # The learner and the shares below both read the vectors.
    vectors = materialize(word_vectors(uses, words), "episode_vectors")
    model = learn_topics(vectors, topics)
    described = [
        (row["topic"], [words[i] for i in row["termIndices"]])
        for row in model.describeTopics(TOP_WORDS).collect()
    ]
    named = spark.createDataFrame(described, "topic int, topic_words array<string>")
    mixed = model.transform(vectors).select(
        *EPISODE, "n", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "part")
    )
    return (
        mixed.join(credited, EPISODE)
        .groupBy("writer", "topic")
        .agg((F.sum(F.col("n") * F.col("part")) / F.sum("n")).alias("share"))
        .join(F.broadcast(named), "topic")
        .select("writer", "topic", "share", "topic_words")
    )
