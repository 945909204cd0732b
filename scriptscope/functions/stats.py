"""Numeric expressions with defined results where plain arithmetic would fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_INFINITY = float("inf")


def log_odds_score(y_iw: Column, n_i: Column, y_w: Column, total: Column) -> Column:
    """Weighted log-odds with an informative prior (Monroe, Colaresi and Quinn, 2008).

    ``y_iw`` is a set's count of a feature plus the prior, ``n_i`` the set's sum of those,
    ``y_w`` the feature's sum over sets and ``total`` the sum of everything. The score is
    ``(ln(y_iw / (n_i - y_iw)) - ln(y_w / (total - y_w))) / sqrt(1 / y_iw + 1 / y_w)``.
    It is null when the feature is everything (``y_w = total``) and +Infinity when the set
    has only this feature (``n_i = y_iw``); the guards come first, so no division by zero runs.
    """
    y_iw, n_i, y_w, total = (c.cast("double") for c in (y_iw, n_i, y_w, total))
    delta = F.log(y_iw / (n_i - y_iw)) - F.log(y_w / (total - y_w))
    score = delta / F.sqrt(F.lit(1.0) / y_iw + F.lit(1.0) / y_w)
    return (
        F.when(y_w == total, F.lit(None).cast("double"))
        .when(n_i == y_iw, F.lit(POSITIVE_INFINITY))
        .otherwise(score)
    )


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double: +Infinity for x/0 with x > 0, null for 0/0."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(den != 0, num / den)
        .when(num > 0, F.lit(POSITIVE_INFINITY))
        .otherwise(F.lit(None).cast("double"))
    )


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when ``whole`` is zero or null."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
