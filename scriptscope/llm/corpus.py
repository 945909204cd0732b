"""Shared column expressions and table access for document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.sources.tables import read_table

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder`` with its five columns."""
    return read_table(spark, folder, "documents", DOCUMENT_COLUMNS)


def fold(doc_id: Column, parts: int) -> Column:
    """The document's fold: the CRC-32 of its id as decimal text, modulo ``parts``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> list[Column]:
    """Two bigint columns that name a row: the id (null: the smallest bigint) and a text hash.

    The hash keeps rows apart that repeat a ``doc_id`` with other text; equal rows share a key,
    and whatever is derived from the text is the same for them.
    """
    return [
        F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("key_id"),
        F.xxhash64(text_or_empty()).alias("key_text"),
    ]


KEY = ["key_id", "key_text"]


def broadcast_if_small(stored: DataFrame, max_rows: int, *lists: str) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``max_rows`` rows.

    Eight elements of the array columns ``lists`` weigh as much as a row, so long arrays cannot make
    a table of few rows large. Beyond the limit, Spark joins it by shuffling both sides; the result
    is the same.
    """
    weight = F.lit(8)
    for name in lists:
        weight += F.greatest(F.size(name), F.lit(0))
    total = stored.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(stored) if total <= 8 * max_rows else stored
