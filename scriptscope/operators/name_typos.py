"""Find speaker names that look like misspellings of more frequent names.

Two names are neighbours if a single edit turns one into the other: a character inserted, deleted
or replaced, or two adjacent ones swapped. Neighbours always have a form in common that lacks at
most one character, so names meet in a join on those forms instead of being compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(name: Column) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def _without(name: Column, i: Column) -> Column:
    return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))


def _shortened(name: Column) -> Column:
    """Hashes of ``name`` and of every form that lacks one character, with the name's digits."""
    places = F.sequence(F.lit(1), F.length(name))
    forms = F.concat(F.array(name), F.transform(places, lambda i: _without(name, i)))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(_digits(name), form)))


def _swapped(a: Column, b: Column) -> Column:
    """Whether swapping two adjacent characters of ``a`` gives ``b``."""

    def swap(i: Column) -> Column:
        return F.concat(
            F.substring(a, F.lit(1), i - 1),
            F.substring(a, i + 1, F.lit(1)),
            F.substring(a, i, F.lit(1)),
            F.substring(a, i + 2, F.length(a)),
        )

    places = F.when(F.length(a) > 1, F.sequence(F.lit(1), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    return (F.length(a) == F.length(b)) & F.exists(places, lambda i: swap(i) == b)


def suggest_aliases(names: DataFrame) -> DataFrame:
    """For each of ``names`` (``name, credits``) with a more frequent neighbour, the most frequent one.

    Names with different digits are never neighbours. Ties go to the first name in binary order.
    """
    forms = names.select("name", "credits", F.explode(_shortened(F.col("name"))).alias("form"))
    others = forms.select(F.col("name").alias("other"), F.col("credits").alias("other_credits"), "form")
    name, other = F.col("name"), F.col("other")
    one_edit = (F.levenshtein(name, other) == 1) | _swapped(name, other)
    pairs = forms.join(others, "form").where(F.col("other_credits") > F.col("credits"))
    best = F.min(F.struct((-F.col("other_credits")).alias("falling"), "other"))
    return (
        pairs.where(one_edit & (_digits(name) == _digits(other)))
        .groupBy("name", "credits")
        .agg(best.alias("best"))
        .select(
            F.col("name").alias("alias_speaker_name"),
            "credits",
            F.col("best.other").alias("suggested_name"),
            (-F.col("best.falling")).alias("suggested_credits"),
        )
    )
