"""Column expressions used by the operators. All of them stay JVM-side (no Python UDFs)."""

from scriptscope.functions.labels import (
    SEPARATORS,
    fold_case,
    squish_whitespace,
    strip_punctuation,
    title_case,
    unify_separators,
)
from scriptscope.functions.stats import guarded_ratio, log_odds_score
from scriptscope.functions.tokens import WORD_PATTERN, word_tokens

__all__ = [
    "SEPARATORS",
    "WORD_PATTERN",
    "fold_case",
    "guarded_ratio",
    "log_odds_score",
    "squish_whitespace",
    "strip_punctuation",
    "title_case",
    "unify_separators",
    "word_tokens",
]
