"""Validation and de-duplication of raw transcript rows.

Raw rows can be exact replays (same id and ingested_at) or later corrections of a line (same id,
newer ingested_at). The current version of a line is its valid row with the greatest
ingested_at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ("id", "season", "episode", "ingested_at")
LINE_COLUMNS = (
    "id",
    "season",
    "episode",
    "character",
    "text",
    "text_w_direction",
    "episode_name",
    "director",
    "writer",
    "imdb_rating",
    "ingested_at",
)


def is_valid_line() -> Column:
    """A row is valid when its keys are present and season and episode are at least 1."""
    present = F.col("id").isNotNull() & F.col("ingested_at").isNotNull()
    numbered = (F.col("season") >= 1) & (F.col("episode") >= 1)
    return F.coalesce(present & numbered, F.lit(False))


def invalid_reason() -> Column:
    """Why a row is rejected, or null for a valid row."""
    return (
        F.when(F.col("id").isNull(), "null id")
        .when(F.col("ingested_at").isNull(), "null ingested_at")
        .when(F.col("season").isNull(), "null season")
        .when(F.col("episode").isNull(), "null episode")
        .when(F.col("season") < 1, "season below 1")
        .when(F.col("episode") < 1, "episode below 1")
    )


def invalid_lines(raw: DataFrame) -> DataFrame:
    """The rejected rows with a ``reason`` column, for a quarantine table."""
    # Written out, not as the negated test of valid rows, so that the file scan can apply it.
    keys_missing = F.col("id").isNull() | F.col("ingested_at").isNull()
    numbers_missing = F.col("season").isNull() | F.col("episode").isNull()
    invalid = keys_missing | numbers_missing | (F.col("season") < 1) | (F.col("episode") < 1)
    return raw.where(invalid).withColumn("reason", invalid_reason())


def current_lines(
    raw: DataFrame, columns: Sequence[str] | None = None, versions: bool = False
) -> DataFrame:
    """One row per line id: the valid row with the latest ``ingested_at``.

    ``columns`` limits the carried attributes (``id`` always comes first; None carries all of
    them, an empty list none), so a job that needs only labels never moves the text through the
    shuffle. With ``versions`` the result gets the number of distinct ``ingested_at`` values of
    the id's valid rows.

    Without ``versions`` this is one aggregate by ``id`` whose ``max_by`` combines map-side, so a
    line replayed many times costs one row per task in the shuffle. Versions are counted from
    the narrow (id, ingested_at) keys and joined on. Either way the result is hash-partitioned by ``id``,
    which lets later id-keyed steps (splitting labels, tokenizing, scoring) run without another
    shuffle.
    """
    wanted = [c for c in (LINE_COLUMNS if columns is None else columns) if c != "id"]
    row = F.struct(*[F.col(c) for c in wanted], F.col("ingested_at").alias("_at"))
    valid = raw.where(is_valid_line())
    latest = valid.groupBy("id").agg(F.max_by(row, F.col("ingested_at")).alias("_row"))
    if versions:
        # Counted on the (id, ingested_at) keys alone, so the wide rows still move once; both
        # sides come out hash-partitioned by id and join without another shuffle of the rows.
        counts = (
            valid.select("id", "ingested_at").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
        )
        latest = latest.join(counts, "id")
    out = [F.col("id"), *[F.col(f"_row.{c}").alias(c) for c in wanted]]
    if versions:
        out.append(F.col("versions"))
    return latest.select(*out)
