"""Quality verdicts on documents from word statistics and robust outlier distances.

A document first has to pass two plain rules: enough words, and not mostly repeated phrases. The
rest is judged against its own kind. For every language and source, the minimum covariance
determinant (MCD) estimate gives the centre and covariance of four log-scaled statistics over the
most central three quarters of the documents, so junk cannot widen the limits that are meant to
catch it. Documents at a large Mahalanobis distance from that centre are rejected.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null and empty texts have no words and fail. Null languages and sources are
groups of their own. Groups with under MIN_GROUP documents are judged with the other small groups
of their language; if those are too few as well, with such documents of all languages.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm.corpus import WHITE, WHITE_RUN, documents, text_or_empty
from scriptscope.operators.reuse import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_GROUP = 50
CENTRAL_SHARE = 0.75
STEPS = 3
# Squared distance beyond which a document is an outlier. Texts are not quite normal, so this is well
# beyond the distance that one normal document in 200,000 passes (30).
MAX_DISTANCE = 50.0
_CHI2_MEDIAN = 3.357

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Each statistic with the smallest standard deviation it is given, so that one that hardly ever
# varies (no symbols in nearly all texts) does not turn the first exception into an outlier.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("ln(1 + 100 * n_symbols / n_words)", 0.5),
    "dup_lines": ("ln(1 + 100 * n_dup_lines / n_words)", 0.5),
    "repeats": ("ln(1 + 100 * n_repeat_words / n_words)", 0.5),
}
_NAMES = list(STATISTICS)
_PAIRS = list(combinations_with_replacement(range(len(_NAMES)), 2))
_GROUP = ["group_lang", "group_source"]


def word_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the counts ``COUNTS`` (bigint).

    ``word_chars`` are the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words inside three-word windows found at least twice in the text.
    """
    own = [c for c in docs.columns if c not in {"text", *COUNTS}]
    bare = F.btrim(text_or_empty(), F.lit(WHITE))
    lines = F.filter(F.split(text_or_empty(), "\n", -1), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    base = docs.select(
        *own,
        F.transform(F.split(bare, WHITE_RUN), lambda w: F.xxhash64(w)).alias("_hashes"),
        F.length(F.regexp_replace(bare, WHITE_RUN, "")).cast("bigint").alias("word_chars"),
        (F.length(bare) - F.length(F.regexp_replace(bare, r"[#*$%&|<>]+", "")))
        .cast("bigint")
        .alias("n_symbols"),
        lines.alias("_lines"),
    )
    # A window's hash fills the upper bits and its position the lower ones, so sorting plain
    # numbers brings equal windows together. Position bits replace hash bits, so the windows found
    # are compared again by their whole hashes.
    sized = base.select(
        "*",
        F.when(F.col("word_chars") == 0, 0).otherwise(F.size("_hashes")).alias("_size"),
        F.expr("length(bin(size(_hashes)))").alias("_bits"),
    )
    packed = sized.select(
        "*",
        F.expr(
            """sort_array(transform(
                 if(_size < 3, array(), sequence(0, _size - 3)),
                 i -> coalesce(shiftleft(xxhash64(get(_hashes, i), get(_hashes, i + 1),
                                                  get(_hashes, i + 2)), _bits) | i, 0L)))"""
        ).alias("_windows"),
    )
    likely = packed.select(
        "*",
        F.expr(
            """sort_array(transform(
                 transform(
                   filter(_windows, (x, i) ->
                     coalesce(shiftright(x, _bits) = shiftright(get(_windows, i - 1), _bits), false)
                     or coalesce(shiftright(x, _bits) = shiftright(get(_windows, i + 1), _bits), false)),
                   x -> int(x & (shiftleft(1L, _bits) - 1))),
                 p -> struct(xxhash64(get(_hashes, p), get(_hashes, p + 1), get(_hashes, p + 2)) as h, p)))"""
        ).alias("_likely"),
    )
    repeated = likely.select(
        "*",
        F.expr(
            """sort_array(transform(
                 filter(_likely, (x, i) -> coalesce(x.h = get(_likely, i - 1).h, false)
                                        or coalesce(x.h = get(_likely, i + 1).h, false)),
                 x -> x.p))"""
        ).alias("_repeated"),
    )
    return repeated.select(
        *own,
        F.col("_size").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(
            """aggregate(transform(_repeated, (p, i) ->
                 least(3, coalesce(get(_repeated, i + 1) - p, 3))), 0L, (a, x) -> a + x)"""
        ).alias("n_repeat_words"),
    )


def _distance(prefix: str = "") -> Column:
    """Squared Mahalanobis distance by forward substitution in the covariance's Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"chol_{i}_{j}") * z
        solved.append(rest / F.col(f"chol_{i}_{i}"))
    total = F.lit(0.0)
    for z in solved:
        total = total + z * z
    return total


def _with_cholesky(estimates: DataFrame) -> DataFrame:
    """Add the lower Cholesky factor ``chol_i_j`` of the covariances ``cov_j_i``."""
    for i in range(len(_NAMES)):
        for j in range(i + 1):
            rest = F.col(f"cov_{j}_{i}")
            for k in range(j):
                rest = rest - F.col(f"chol_{i}_{k}") * F.col(f"chol_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"chol_{j}_{j}")
            estimates = estimates.withColumn(f"chol_{i}_{j}", value)
    return estimates


def _estimates(members: DataFrame) -> DataFrame:
    """Means and covariances of the statistics per group, variances raised by their floor."""
    sums = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(_NAMES)]
    for i, j in _PAIRS:
        floor = STATISTICS[_NAMES[i]][1] ** 2 if i == j else 0.0
        sums.append((F.covar_pop(_NAMES[i], _NAMES[j]) + F.lit(floor)).alias(f"cov_{i}_{j}"))
    return materialize(_with_cholesky(members.groupBy(*_GROUP).agg(*sums)), "mcd_estimates")


def _first_estimates(stats: DataFrame) -> DataFrame:
    """Start from medians and median absolute deviations, which junk hardly moves."""
    medians = materialize(
        stats.groupBy(*_GROUP).agg(
            *[F.percentile_approx(name, 0.5).alias(f"mean_{i}") for i, name in enumerate(_NAMES)]
        ),
        "mcd_medians",
    )
    spread = stats.join(medians, _GROUP).groupBy(*_GROUP).agg(
        *[F.first(f"mean_{i}").alias(f"mean_{i}") for i in range(len(_NAMES))],
        *[
            F.percentile_approx(F.abs(F.col(name) - F.col(f"mean_{i}")), 0.5).alias(f"mad_{i}")
            for i, name in enumerate(_NAMES)
        ],
    )
    for i, j in _PAIRS:
        value = F.lit(0.0)
        if i == j:
            value = F.pow(1.4826 * F.col(f"mad_{i}"), 2) + F.lit(STATISTICS[_NAMES[i]][1] ** 2)
        spread = spread.withColumn(f"cov_{i}_{j}", value)
    return materialize(_with_cholesky(spread), "mcd_start")


def robust_distances(stats: DataFrame, steps: int = STEPS) -> DataFrame:
    """``stats`` with ``distance``: the squared robust distance from the centre of its group.

    Each step keeps the ``CENTRAL_SHARE`` of every group nearest to the current centre and
    estimates centre and covariance anew from those, which never raises the determinant.
    """
    estimates = _first_estimates(stats)
    for _ in range(steps):
        placed = stats.join(estimates, _GROUP).withColumn("distance", _distance())
        limits = materialize(
            placed.groupBy(*_GROUP).agg(
                F.percentile_approx("distance", CENTRAL_SHARE, 1000).alias("limit")
            ),
            "mcd_limits",
        )
        estimates = _estimates(placed.join(limits, _GROUP).where("distance <= limit"))
    placed = stats.join(estimates, _GROUP).withColumn("distance", _distance())
    # The central part varies less than the whole; bring the median to that of normal data.
    medians = materialize(
        placed.groupBy(*_GROUP).agg(F.percentile_approx("distance", 0.5, 1000).alias("median")),
        "mcd_scale",
    )
    return placed.join(medians, _GROUP).withColumn(
        "distance", F.col("distance") / F.greatest(F.lit(1.0), F.col("median") / _CHI2_MEDIAN)
    )


def quality_verdicts(
    docs: DataFrame, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT
) -> DataFrame:
    """Per row: ``doc_id``, the counts, ``base_failed``, ``kept`` and ``distance``.

    ``distance`` is null for rows that fail the plain rules.
    """
    counted = materialize(
        word_counts(docs.select("doc_id", "text", "lang", "source")).withColumn(
            "base_failed",
            (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")),
        ),
        "word_counts",
    )
    named = counted.select(
        "*",
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("_lang"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
    )
    judged = ~F.col("base_failed") & (F.col("n_words") > 0)
    passed = named.where(judged)
    sizes = passed.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_members"))
    large = F.col("_members") >= MIN_GROUP
    groups = sizes.withColumn("group_source", F.when(large, F.col("_source")).otherwise("*"))
    pooled = groups.groupBy("_lang", "group_source").agg(F.sum("_members").alias("_pooled"))
    enough = F.col("_pooled") >= MIN_GROUP
    judged_groups = materialize(
        groups.join(pooled, ["_lang", "group_source"]).select(
            "_lang",
            "_source",
            F.when(enough, F.col("_lang")).otherwise("*").alias("group_lang"),
            F.when(enough, F.col("group_source")).otherwise("*").alias("group_source"),
        ),
        "quality_groups",
    )
    stats = passed.join(judged_groups, ["_lang", "_source"]).select(
        "doc_id",
        *COUNTS,
        *_GROUP,
        *[F.expr(formula).alias(name) for name, (formula, _) in STATISTICS.items()],
    )
    columns = ["doc_id", *COUNTS]
    verdicts = robust_distances(stats).select(
        *columns,
        F.lit(False).alias("base_failed"),
        (F.col("distance") <= MAX_DISTANCE).alias("kept"),
        "distance",
    )
    return verdicts.unionByName(
        named.where(~judged).select(
            *columns,
            "base_failed",
            (~F.col("base_failed")).alias("kept"),
            F.lit(None).cast("double").alias("distance"),
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the verdict for every document of ``folder``."""
    return quality_verdicts(documents(spark, folder))
