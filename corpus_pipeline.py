"""Clean a corpus for language-model training and encode it, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns of
``documents``; the last returns their token ids. ``folder`` holds the tables that stages look things
up in (``labels``, ``benchmark``). ``run`` writes what a stage returns and reads it back for the
next, so a failure never repeats a finished stage. An empty corpus passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    sentence_pieces,
    toxicity,
)
from scriptscope.llm.byte_pair import tokenizer_path
from scriptscope.llm.corpus import DOCUMENT_COLUMNS, KEY, documents, row_key
from scriptscope.operators.reuse import materialize
from scriptscope.sources.tables import read_table


# Rows that a Python worker gets at a time. Texts can be long, and Spark's default would put most of a
# partition into memory several times over.
BATCH_ROWS = 500


def _short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score is at least ``toxicity.REJECT_AT``."""
    _short_batches(spark)
    model = toxicity.fit(documents(spark, folder), read_table(spark, folder, "labels"), F.lit(True))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("score") < toxicity.REJECT_AT).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many documents share; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    changed = F.when(F.col("n_dropped") > 0, F.length("text").cast("bigint"))
    return kept.withColumn("n_chars", F.coalesce(changed, "n_chars")).select(*DOCUMENT_COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near duplicates.

    Rows are told apart by a number of their own, since ids may be null (which counts as the
    smallest) or repeat. Of rows with equal id and text, one stays, also if the text is empty.
    """
    _short_batches(spark)
    number = F.monotonically_increasing_id().alias("row")
    rows = materialize(docs.select(*DOCUMENT_COLUMNS, *row_key(), number), "numbered_documents")
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "text"))
    kept = (
        classes.select(F.col("doc_id").alias("row"), "class_id")
        .join(rows.select("row", *KEY), "row")
        .groupBy("class_id")
        .agg(F.min(F.struct("key_id", "row", "key_text")).alias("first"))
        .groupBy("first.key_id", "first.key_text")
        .agg(F.min("first.row").alias("row"))
    )
    others = materialize(rows.select("row").join(kept, "row", "left_anti"), "similar_documents")
    return rows.join(others, "row", "left_anti").select(*DOCUMENT_COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = decontamination.rows_with_passages(docs, read_table(spark, folder, "benchmark"))
    leaked = materialize(found, "leaked_documents")
    keyed = docs.select(*DOCUMENT_COLUMNS, *row_key())
    return keyed.join(leaked, KEY, "left_anti").select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    _short_batches(spark)
    return sentence_pieces.encode_documents(docs, tokenizer_path(sentence_pieces.MODEL)).select(
        "doc_id", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
