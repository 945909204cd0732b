"""Drop lines that many documents share, keeping them in one document only.

Lines are compared by a key: the line without white space at both ends, with A-Z lower-cased.
Keys travel as 128-bit hashes, range-partitioned on (key, document) and sorted by document and
position, so that a line found in a third of all documents is spread over many partitions. Each
partition streams the first occurrence of a key in each document; only one small row per key and
partition is combined further. What comes back per document is a sparse bitmap of kept lines,
not text.

Null and empty texts are one empty line. A row with a null ``doc_id`` counts as the document with
the smallest id. Rows that repeat a ``doc_id`` count as one document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptscope.llm.corpus import (
    KEY,
    WHITE,
    broadcast_if_small,
    documents,
    row_key,
    text_or_empty,
)
from scriptscope.operators.reuse import materialize

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
# Shared lines are broadcast up to this many (24 bytes each); beyond, Spark shuffles the lines. The same
# holds for the bitmaps of documents that lose lines, their blocks weighed in, and the documents.
BROADCAST_ROWS = 500_000
_HASH = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """The line without surrounding white space, A-Z lower-cased and nothing else changed."""
    bare = F.btrim(line, F.lit(WHITE))
    # lower() is exact and fast for plain ASCII; elsewhere it would also fold other letters.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """One row per document that loses lines: ``key_id, key_text, keep``.

    ``keep`` maps a block of 64 line positions to its keep bits. Blocks and documents that lose
    nothing are left out.
    """
    exploded = docs.select(*row_key(), F.posexplode(_lines(text_or_empty())).alias("pos", "line"))
    keyed = exploded.select(*KEY, "pos", line_key(F.col("line")).alias("key"))
    lines = materialize(
        keyed.where(F.length("key") >= min_length).select(
            *KEY,
            "pos",
            F.xxhash64("key").alias("hash_a"),
            F.xxhash64(F.lit("second"), F.col("key")).alias("hash_b"),
        ),
        "line_hashes",
    )
    by_document = Window.partitionBy(*_HASH, "key_id").orderBy("pos")
    first_in_document = (
        lines.repartitionByRange(*_HASH, "key_id")
        .sortWithinPartitions(*_HASH, "key_id", "pos")
        .withColumn("nth", F.row_number().over(by_document))
        .where("nth = 1")
    )
    shared = (
        first_in_document.groupBy(*_HASH)
        .agg(F.count(F.lit(1)).alias("documents"), F.max("key_id").alias("holder"))
        .where(F.col("documents") >= min_documents)
        .select(*_HASH, "holder")
    )
    # Small tables of shared lines go to the lines, so that a very common line is never gathered.
    shared = broadcast_if_small(materialize(shared, "shared_lines"), BROADCAST_ROWS)
    lost = lines.join(shared, _HASH).where("key_id != holder")
    bit = F.expr("shiftleft(1L, pos % 64)")
    blocks = lost.groupBy(*KEY, F.expr("pos div 64").alias("block")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    return blocks.groupBy(*KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("keep")
    )


def drop_shared_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with the kept lines as ``text`` plus ``n_lines`` and ``n_dropped`` (bigint).

    A line whose key has at least ``min_length`` code points and is found in at least
    ``min_documents`` documents stays only in the document with the largest id. A null text of
    a document that loses nothing stays null.
    """
    bitmaps = materialize(keep_bitmaps(docs, min_length, min_documents), "line_bitmaps")
    own = [c for c in docs.columns if c not in {"n_lines", "n_dropped"}]
    # Likewise, small bitmaps go to the documents, so that no text is shuffled.
    bitmaps = broadcast_if_small(bitmaps, BROADCAST_ROWS, "keep")
    joined = docs.select(*own, *row_key()).join(bitmaps, KEY, "left")
    kept = F.filter(
        _lines(F.col("text")),
        lambda _, i: F.coalesce(
            F.getbit(F.try_element_at("keep", F.floor(i / 64)), (i % 64).cast("int")) == 1,
            F.lit(True),
        ),
    )
    counted = joined.withColumns(
        {
            "n_lines": F.size(_lines(text_or_empty())).cast("bigint"),
            "kept_lines": F.when(F.col("keep").isNotNull(), kept),
        }
    )
    return counted.select(
        *[c for c in own if c != "text"],
        F.when(F.col("keep").isNull(), F.col("text"))
        .otherwise(F.array_join("kept_lines", "\n"))
        .alias("text"),
        "n_lines",
        F.when(F.col("keep").isNull(), F.lit(0))
        .otherwise(F.col("n_lines") - F.size("kept_lines"))
        .cast("bigint")
        .alias("n_dropped"),
    ).select(*own, "n_lines", "n_dropped")


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, the lines it loses, and the SHA-256 of what is left."""
    kept = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty(), 256).alias("kept_sha256")
    )
