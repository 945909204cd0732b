"""Laws that hold whatever the data: bounds of approximate counts, independence from the
partition count, and sums that must agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from scriptscope.plans import presence, speakers, words
from tests.compare import assert_same_rows, rows_of_spark


def test_approximate_cardinality_within_five_percent(spark, small_dir):
    exact = speakers.speaker_cardinality(spark, small_dir).collect()[0]
    approx = speakers.approx_speaker_cardinality(spark, small_dir).collect()[0]
    assert approx.lines == exact.lines
    for name in ("raw_labels", "named_speakers"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    jobs = (speakers.rank_speakers, presence.sort_results, words.writer_word_counts)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [rows_of_spark(job(spark, odd_dir)) for job in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [rows_of_spark(job(spark, odd_dir)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for job, a, b in zip(jobs, few, many):
        assert_same_rows(a, b, job.__name__)


def test_credits_cover_lines_and_counts_add_up(spark, odd_dir):
    card = speakers.speaker_cardinality(spark, odd_dir).collect()[0]
    assert card.credits >= card.lines
    per_episode = presence.lines_per_episode(spark, odd_dir)
    assert per_episode.agg(F.sum("char_lines_per_episode")).collect()[0][0] == card.credits
    named = speakers.named_speakers(spark, odd_dir).count()
    assert speakers.speaker_counts(spark, odd_dir).agg(F.sum("n")).collect()[0][0] == named


def test_present_plus_absent_is_all_episodes(spark, odd_dir):
    episodes = presence.episode_list(spark, odd_dir).count()
    absent = presence.speaker_absences(spark, odd_dir)
    present = (
        speakers.named_speakers(spark, odd_dir)
        .select("clean_speaker", "season", "episode").distinct()
        .groupBy("clean_speaker").agg(F.count(F.lit(1)).alias("present"))
    )
    rows = absent.join(present, "clean_speaker").collect()
    assert rows and all(r.present + r.episodes_with_no_lines == episodes for r in rows)


def test_histogram_counts_every_speaker(spark, odd_dir):
    total = presence.absence_histogram(spark, odd_dir).agg(F.sum("speakers")).collect()[0][0]
    assert total == speakers.speaker_counts(spark, odd_dir).count()
