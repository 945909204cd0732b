"""Speaker-label cleaning steps, as column expressions.

The order of use matters: fold case, unify separators, split on commas, strip punctuation,
squish white space, resolve aliases, title-case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of shared labels, each rewritten to ", " in this order (plain text, not patterns).
SEPARATORS = ("&", ", and ", " and ", "/")

# Unicode punctuation: general category P (. , ' ’ # ( ) - ! ? and the like).
PUNCTUATION = r"\p{P}"

# Unicode white space (the White_Space property): the Z categories (space, no-break space,
# line and paragraph separators) plus tab, line feed, vertical tab, form feed, carriage return
# and next line.
WHITE_SPACE = r"[\p{Z}\t\n\x0B\f\r\x{85}]"


def fold_case(label: Column) -> Column:
    """Lower-case by Unicode rules; null stays null."""
    return F.lower(label)


def unify_separators(label: Column) -> Column:
    """Rewrite every shared-label separator to ', ' so that a comma split finds all speakers."""
    out = label
    for separator in SEPARATORS:
        out = F.replace(out, F.lit(separator), F.lit(", "))
    return out


def strip_punctuation(name: Column) -> Column:
    """Delete every punctuation character, inserting nothing."""
    return F.regexp_replace(name, PUNCTUATION, "")


def squish_whitespace(name: Column) -> Column:
    """Trim Unicode white space and collapse inner runs of it to one ASCII space."""
    trimmed = F.regexp_replace(name, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.regexp_replace(trimmed, f"{WHITE_SPACE}+", " ")


def title_case(name: Column) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(name)


def has_unreachable_form(key: Column) -> Column:
    """True when cleaning could never produce ``key``: it holds punctuation, an upper-case letter,
    edge or doubled white space, or white space other than an ASCII space."""
    return (
        key.rlike(PUNCTUATION)
        | key.rlike(r"\p{Lu}")
        | key.rlike(f"^{WHITE_SPACE}|{WHITE_SPACE}$")
        | key.rlike(f"{WHITE_SPACE}{{2}}")
        | key.rlike(r"[\p{Z}\t\n\x0B\f\r\x{85}&&[^ ]]")
    )
