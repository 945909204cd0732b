"""Word tokenizing of spoken text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of letters, marks and digits, optionally joined by a straight or curly
# apostrophe to further runs, so "don’t" stays whole while "3.5" gives "3" and "5". The runs are
# possessive: a shorter one never matches more, so the search need not remember where to go back to.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:['’][\p{L}\p{M}\p{N}]++)*+"


def word_tokens(text: Column) -> Column:
    """Array of the lower-cased words of ``text``; null text gives null, blank text an empty array."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def word_counts(text: Column) -> Column:
    """Array of ``(word, n)``: the different words of ``text`` with their occurrences; null text gives null.

    Equal words are neighbours once sorted, so each word's count is the distance to the next word's
    first place. That takes no more memory than one text.
    """

    def firsts(words: Column) -> Column:
        placed = F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
        # Before the first word there is nothing to compare with, hence the null-safe comparison.
        new = F.filter(placed, lambda x: ~F.get(words, x["at"] - 1).eqNullSafe(x["word"]))
        return F.struct(new.alias("new"), F.size(words).alias("size"))

    def distances(found: Column) -> Column:
        def counted(x: Column, k: Column) -> Column:
            end = F.coalesce(F.get(found["new"], k + 1)["at"], found["size"])
            return F.struct(x["word"].alias("word"), (end - x["at"]).cast("bigint").alias("n"))

        return F.transform(found["new"], counted)

    return _computed_once(_computed_once(F.sort_array(word_tokens(text)), firsts), distances)


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once per row however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
