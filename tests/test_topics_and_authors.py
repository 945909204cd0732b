"""Topics and likely writers on small made-up episodes."""

from __future__ import annotations

from collections import defaultdict

import pytest

from scriptscope.operators.authorship import suggest_writers
from scriptscope.operators.topics import writer_topics
from scriptscope.operators.writers import credited_writers
from scriptscope.plans import words

USES = "season int, episode int, word string, n bigint"


def test_topics_separate_two_vocabularies(spark):
    words = {k: [f"{name}{i}" for i in range(15)] for k, name in enumerate(("sea", "law"))}
    uses = [(1, e, w, 3 + i % 4) for e in range(40) for i, w in enumerate(words[e % 2])]
    credited = [(1, e, "Nell" if e % 2 else "Omar") for e in range(40)] + [(1, 40, "No words")]
    got = writer_topics(
        spark.createDataFrame(uses, USES), spark.createDataFrame(credited, "season int, episode int, writer string"), 2
    ).collect()
    shares = {(r.writer, r.topic_words[0][:3]): r.share for r in got}
    assert len(got) == 4 and shares["Omar", "sea"] > 0.95 and shares["Nell", "law"] > 0.95
    assert all(abs(sum(r.share for r in got if r.writer == w) - 1) < 1e-9 for w in ("Omar", "Nell"))
    assert all(len({w[:3] for w in r.topic_words}) == 1 for r in got)


def test_no_words_give_no_topics_and_no_writers(spark):
    none = spark.createDataFrame([], USES)
    credited = spark.createDataFrame([(1, 1, "Omar")], "season int, episode int, writer string")
    assert writer_topics(none, credited).count() == suggest_writers(none, credited).count() == 0


def test_unsigned_episodes_point_to_the_writer_with_their_words(spark):
    metadata = [(1, e, " Omar ;;" if e % 2 else "Nell;Omar ") for e in range(6)] + [(2, 1, None), (2, 2, " ; ")]
    credited = credited_writers(spark.createDataFrame(metadata, "season int, episode int, writer string"))
    pairs = defaultdict(set)
    for r in credited.collect():
        pairs[r.episode].add(r.writer)
    assert pairs == {e: {"Omar"} if e % 2 else {"Nell", "Omar"} for e in range(6)}
    uses = [(1, e, w, 5) for e in range(6) for w in (("law", "case") if e % 2 else ("sea", "ship"))]
    uses += [(2, 1, "sea", 4), (2, 1, "ship", 1), (2, 2, "case", 2), (2, 2, "unheard", 1)]
    got = suggest_writers(spark.createDataFrame(uses, USES), credited, 1).collect()
    assert {(r.season, r.episode, r.writer, r.words, r.position) for r in got} == {(2, 1, "Nell", 5, 1), (2, 2, "Omar", 3, 1)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_writers_topic_shares_sum_to_one(spark, request, which):
    rows = words.writer_topics(spark, request.getfixturevalue(which)).collect()
    totals = defaultdict(float)
    for r in rows:
        totals[r.writer] += r.share
    assert len(rows) == 8 * len(totals) > 8 and all(abs(t - 1) < 1e-6 for t in totals.values())


def test_learning_topics_reads_the_episodes_once(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import functions as F

    from scriptscope.operators.topics import learn_topics

    read = spark.sparkContext.accumulator(0)

    @F.udf(VectorUDT())
    def vector(i):
        read.add(1)
        return Vectors.sparse(4, [i % 4], [2.0])

    learn_topics(spark.range(20).select(vector("id").alias("features")), topics=2, iterations=5)
    assert read.value == 20
