"""Histogram bins, support limits and dense positions."""

from __future__ import annotations

from pyspark.sql import functions as F

from scriptscope.operators.ordering import sequence_numbers
from scriptscope.operators.presence import below_limit, right_closed_histogram


def histogram(spark, values, width=10):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    return [(r.bin_lo, r.bin_hi, r.speakers) for r in right_closed_histogram(df, "x", width).orderBy("bin_lo").collect()]


def test_bins_close_on_the_right(spark):
    assert histogram(spark, [0, 5, 6, 15, 16]) == [(-5, 5, 2), (5, 15, 2), (15, 25, 1)]


def test_empty_bins_are_rows(spark):
    assert histogram(spark, [1, 45]) == [(-5, 5, 1), (5, 15, 0), (15, 25, 0), (25, 35, 0), (35, 45, 1)]


def test_histogram_counts_sum_to_rows(spark):
    values = [3, 7, 11, 12, 59, 60, 61, 184]
    assert sum(c for _, _, c in histogram(spark, values)) == len(values)


def test_no_rows_for_no_values(spark):
    assert histogram(spark, []) == []


def test_support_limit_is_strict(spark):
    df = spark.createDataFrame([("a", 184), ("b", 185)], "clean_speaker string, episodes_with_no_lines bigint")
    assert [r.clean_speaker for r in below_limit(df, 185).collect()] == ["a"]


def test_sequence_numbers_are_dense_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k")).repartition(13)
    numbered = sequence_numbers(df, [F.col("k").asc()], "pos", partitions=6)
    rows = sorted((r.k, r.pos) for r in numbered.collect())
    assert [p for _, p in rows] == list(range(1, 5001))


def test_sequence_numbers_descending_with_ties_broken(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "name string, n bigint")
    numbered = sequence_numbers(df, [F.col("n").desc(), F.col("name").asc()], "pos", partitions=3)
    assert sorted((r.pos, r.name) for r in numbered.collect()) == [(1, "c"), (2, "a"), (3, "b")]
