"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes adds the counts of the documents as they are now and subtracts the counts they
had before, so inserts, deletes and revisions are all the same sum. Only these sums are stored, a
few rows per batch; totals are the sum over all batches and never need the corpus again.

A batch first writes its sums to a new folder under a random attempt name, then one commit row to
another. Totals read, for every batch, only the attempt that was committed first. Attempts share no
folder that one of them could clean up, so a batch that is sent again after a failure, or twice at
once, counts once.

Null sources and languages are groups of their own; null and empty texts count as documents with
no tokens. A group whose documents are all gone is left out of the totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm.byte_pair import word_ids
from scriptscope.llm.corpus import text_or_empty

KEYS = ["source", "lang", "tokenizer"]
_SUMS = "batch string, source string, lang string, tokenizer string, documents bigint, tokens bigint, attempt string"
_COMMITS = "batch string, committed_at timestamp, attempt string"


def count_tokens(docs: DataFrame, path: str, version: str) -> DataFrame:
    """Per row: ``doc_id, source, lang, tokenizer, n_tokens`` under the tokenizer file ``path``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(path)
        width = 2 if encoder.kind == "H" else 4
        for batch in batches:
            counts = [len(packed) // width for packed in encoder.packed(batch["text"])]
            yield batch[["doc_id", "source", "lang"]].assign(n_tokens=counts)

    counted = docs.select("doc_id", "source", "lang", text_or_empty().alias("text")).mapInPandas(
        run, "doc_id bigint, source string, lang string, n_tokens bigint"
    )
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


def commit_changes(
    root: str, batch: str, after: DataFrame, before: DataFrame | None = None
) -> None:
    """Add a batch to the totals in ``root``.

    ``after`` holds the new counts of inserted and revised documents, ``before`` the earlier
    counts of revised and deleted ones, both as ``count_tokens`` returns them.
    """
    spark = after.sparkSession
    attempt = f"attempt=a{uuid.uuid4().hex}"

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *KEYS,
            F.lit(sign).cast("bigint").alias("documents"),
            (F.col("n_tokens") * sign).alias("tokens"),
        )

    changes = signed(after, 1)
    if before is not None:
        changes = changes.unionByName(signed(before, -1))
    sums = changes.groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    sums.select(F.lit(batch).alias("batch"), *KEYS, "documents", "tokens").write.parquet(
        f"{root}/sums/{attempt}"
    )
    spark.range(1).select(
        F.lit(batch).alias("batch"), F.current_timestamp().alias("committed_at")
    ).write.parquet(f"{root}/commits/{attempt}")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """The current ``documents`` and ``tokens`` per source, language and tokenizer version."""
    commits = spark.read.schema(_COMMITS).parquet(f"{root}/commits")
    first = commits.groupBy("batch").agg(
        F.min(F.struct("committed_at", "attempt")).getField("attempt").alias("attempt")
    )
    sums = spark.read.schema(_SUMS).parquet(f"{root}/sums")
    return (
        sums.join(first, ["batch", "attempt"])
        .groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
