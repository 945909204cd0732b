"""Weighted log-odds with an informative Dirichlet prior, and per-group top lists.

For observed (set i, feature w, n_iw) rows: alpha_w = sum_i n_iw, y_iw = n_iw + alpha_w,
y_w = sum_i y_iw, n_i = sum_w y_iw and Y = sum of all y_iw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptscope.functions.stats import log_odds_score
from scriptscope.operators.ordering import sequence_numbers
from scriptscope.operators.reuse import materialize

SCORE = "log_odds_weighted"


def weighted_log_odds(
    counts: DataFrame, set_col: str, feature_col: str, n_col: str = "n", stored: bool = True
) -> DataFrame:
    """Add ``log_odds_weighted`` to every (set, feature, n) row.

    With ``stored`` the counts are written once and read back, since the feature window, the
    per-set sums and the grand total all read them.

    The feature marginals use a window by feature, whose partitions hold at most one row per
    set. The set marginals are a grouped sum joined back (null-safe, so a null set is a set of
    its own): a window by set would put a dominant set's whole vocabulary in one task. ``Y`` is
    a scalar subquery over the per-set sums.
    """
    if stored:
        counts = materialize(counts, "log_odds_counts")
    by_feature = Window.partitionBy(feature_col)
    n = F.col(n_col)
    alpha = F.sum(n).over(by_feature)
    sets = F.count(F.lit(1)).over(by_feature)
    priors = counts.select("*", alpha.alias("_alpha"), sets.alias("_sets")).select(
        "*",
        (n + F.col("_alpha")).alias("_y_iw"),
        (F.col("_alpha") * (F.col("_sets") + 1)).alias("_y_w"),
    )
    per_set = priors.groupBy(set_col).agg(F.sum("_y_iw").alias("_n_i"))
    total = per_set.agg(F.sum("_n_i")).scalar()
    sums = per_set.withColumnRenamed(set_col, "_set")
    joined = priors.join(sums, priors[set_col].eqNullSafe(sums["_set"]), "inner")
    score = log_odds_score(F.col("_y_iw"), F.col("_n_i"), F.col("_y_w"), total)
    return joined.select(*counts.columns, score.alias(SCORE))


def top_k_per_group(scored: DataFrame, group_col: str, k: int = 10, score_col: str = SCORE) -> DataFrame:
    """Rows whose rank within the group is at most ``k``; ties at the cut are all kept.

    Ranks use the score rounded to 6 decimals (+Infinity highest, null last). Spark plans the
    ``rank <= k`` filter as a group limit before the shuffle, so a large group is cut down
    map-side.
    """
    rounded = F.round(F.col(score_col), 6)
    order = Window.partitionBy(group_col).orderBy(rounded.desc_nulls_last())
    ranked = scored.withColumn("rank", F.rank().over(order))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def order_within_group(
    df: DataFrame, group_col: str, feature_col: str, score_col: str = SCORE
) -> DataFrame:
    """Add ``position`` 1..rows of the group by rising rounded score (null last), then by
    feature in binary order (null first)."""
    rounded = F.round(F.col(score_col), 6)
    order = Window.partitionBy(group_col).orderBy(
        rounded.asc_nulls_last(), F.col(feature_col).asc_nulls_first()
    )
    return df.withColumn("position", F.row_number().over(order).cast("int"))


def rank_frequent(
    scored: DataFrame, set_col: str, feature_col: str, min_n: int, score_col: str = SCORE
) -> DataFrame:
    """The scored rows with ``n >= min_n``, numbered together by falling rounded score.

    +Infinity comes first and null last; ties go by set, then feature, in binary order with nulls
    first. The cut comes after scoring, so it never changes a score.
    """
    order = [
        F.round(F.col(score_col), 6).desc_nulls_last(),
        F.col(set_col).asc_nulls_first(),
        F.col(feature_col).asc_nulls_first(),
    ]
    placed = sequence_numbers(scored.where(F.col("n") >= min_n), order, "position")
    return placed.withColumn("position", F.col("position").cast("int"))
