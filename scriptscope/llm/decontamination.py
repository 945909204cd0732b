"""Find documents that contain passages of benchmark items, tolerating replaced words.

Words are runs of letters and digits, lower-cased. Three fixed masks each look at six words of a
window. Whichever three of fifteen words are replaced, one of the masks fits between them, so
hashing every window of the benchmark and of the documents under all masks finds every shared
passage. Equal hashes only propose an alignment of item and document; the aligned words are then
compared one by one, for all alignments of a document and an item in one row.

Null and empty texts match nothing. Fewer than twelve equal words are no evidence. Rows that
repeat an item or a document each count with their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm.corpus import KEY, documents, row_key, text_or_empty
from scriptscope.operators.reuse import materialize
from scriptscope.sources.tables import read_table

# Of PASSAGE aligned words, at least MATCHED must be equal.
PASSAGE = 15
MATCHED = 12
# Any MATCHED of PASSAGE positions contain one of these masks, moved along.
MASKS = ((0, 1, 3, 5, 6, 7), (0, 1, 2, 8, 9, 11), (0, 1, 2, 8, 9, 10))
# Benchmark hashes are broadcast up to this many rows (24 bytes each); beyond, Spark shuffles.
BROADCAST_ROWS = 1_000_000


def word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(df: DataFrame) -> DataFrame:
    """Explode ``words`` into ``pos`` and ``seed``, a row per mask and window."""
    words, pos = F.col("words"), F.col("pos")
    shortest = min(mask[-1] for mask in MASKS)
    starts = F.sequence(F.lit(0), F.size(words) - shortest - 1)
    seeds = [
        F.when(
            pos + mask[-1] < F.size(words),
            F.xxhash64(F.lit(n), *[F.get(words, pos + k) for k in mask]),
        )
        for n, mask in enumerate(MASKS)
    ]
    keep = [c for c in df.columns if c != "words"]
    return (
        df.select(*keep, "words", F.explode(F.when(F.size(words) >= MATCHED, starts)).alias("pos"))
        .select(*keep, "pos", F.explode(F.array(*seeds)).alias("seed"))
        .where(F.col("seed").isNotNull())
    )


def _compared(start: Column) -> Column:
    """Compare ``words`` with ``doc_words`` from ``start`` on: ``matched`` equal words in all, and
    ``best``, the most among ``PASSAGE`` neighbours."""

    def equal(i: Column) -> Column:
        same = F.get("doc_words", start + i) == F.get("words", i)
        return F.when(same, 1).otherwise(0)

    def step(so_far: Column, i: Column) -> Column:
        near = so_far["near"] + equal(i) - equal(i - PASSAGE)
        return F.struct(
            near.alias("near"),
            F.greatest(so_far["best"], near).alias("best"),
            (so_far["matched"] + equal(i)).alias("matched"),
        )

    none = F.struct(*[F.lit(0).alias(name) for name in ("near", "best", "matched")])
    return F.aggregate(F.sequence(F.lit(0), F.size("words") - 1), none, step)


def _shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, row key, ``item_id`` and ``found``, the best alignment that shares a passage."""
    items = materialize(
        benchmark.select("item_id", word_hashes(text_or_empty()).alias("words")).where(
            F.size("words") >= MATCHED
        ),
        "benchmark_words",
    )
    item_seeds = materialize(
        _seeds(items.select("item_id", F.xxhash64("words").alias("item_key"), "words"))
        .select("item_key", F.col("pos").alias("item_pos"), "seed")
        .distinct(),
        "benchmark_seeds",
    )
    if item_seeds.count() <= BROADCAST_ROWS:
        item_seeds = F.broadcast(item_seeds)
    texts = docs.select("doc_id", *row_key(), "text")
    worded = texts.select(*KEY, word_hashes(text_or_empty()).alias("words"))
    hits = materialize(
        _seeds(worded)
        .join(item_seeds, "seed")
        .select(*KEY, "item_key", (F.col("pos") - F.col("item_pos")).alias("start"))
        .distinct()
        .groupBy(*KEY, "item_key")
        .agg(F.collect_list("start").alias("starts")),
        "benchmark_hits",
    )
    item_words = items.select("item_id", F.xxhash64("words").alias("item_key"), "words")
    aligned = (
        texts.join(hits, KEY)
        .select("doc_id", *KEY, "item_key", "starts", word_hashes(text_or_empty()).alias("doc_words"))
        .join(item_words, "item_key")
    )
    compared = F.transform("starts", lambda s: F.struct(s.alias("start"), _compared(s).alias("words")))
    passages = F.transform(
        F.filter(compared, lambda a: a["words"]["best"] >= MATCHED),
        lambda a: F.struct(
            a["words"]["matched"].cast("bigint").alias("matched_words"),
            a["start"].cast("bigint").alias("start"),
            F.size("words").cast("bigint").alias("item_words"),
        ),
    )
    return aligned.select("doc_id", *KEY, "item_id", F.array_max(passages).alias("found")).where(
        F.col("found").isNotNull()
    )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Columns: ``doc_id, item_id, start`` (word position in the document where the item would
    begin), ``matched_words, item_words`` (bigint). A passage is shared if, in some fifteen
    aligned words (or all words of a shorter item), at least twelve are equal.
    """
    return (
        _shared_passages(docs, benchmark)
        .groupBy("doc_id", "item_id")
        .agg(F.max("found").alias("found"))
        .select("doc_id", "item_id", "found.start", "found.matched_words", "found.item_words")
    )


def rows_with_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The distinct row keys of ``docs`` whose own text shares a passage with an item."""
    return _shared_passages(docs, benchmark).select(*KEY).distinct()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` that share a passage with its ``benchmark`` items."""
    return benchmark_overlaps(documents(spark, folder), read_table(spark, folder, "benchmark"))
