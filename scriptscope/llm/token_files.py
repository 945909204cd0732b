"""Token ids of a corpus in compact binary blocks, in ascending document order.

Documents are range-partitioned on ``doc_id``, encoded, and written as blocks of about a million
ids. A block ranks its ids by frequency and stores ranks instead of ids: one byte for the 256 most
frequent ones, two to four for others. The byte counts, two bits each, are kept apart from the
bytes, so numpy finds every rank's place by one table lookup per four ranks and a running sum.
Each block carries its rank table and can be read alone. Blocks are rows of a Parquet table, so
that writing survives lost tasks and works on any store Spark reaches:

``shard, block``             place in document order
``ranked_ids``               the block's ids, most frequent first (32-bit, little-endian)
``doc_ids, lengths``         documents of the block and their numbers of ids, end id included
``control, data``            byte counts and bytes of the ranks

Every document ends with ``end_id``; null and empty texts hold nothing else. Rows that repeat a
``doc_id`` are documents of their own, next to each other. A null ``doc_id`` comes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptscope.llm.byte_pair import VOCABULARY, tokenizer_path, word_ids
from scriptscope.llm.corpus import documents, text_or_empty
from scriptscope.sources.storage import new_folder

BLOCK_IDS = 1_000_000
_BLOCKS = (
    "shard int, block int, ranked_ids binary, doc_ids array<bigint>, lengths array<bigint>, "
    "control binary, data binary"
)
# Byte counts of the four ranks that each control byte describes.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Rank ``ids`` by falling frequency; return the ranked ids, control bytes and data bytes."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    ranked = used[np.argsort(-counts[used], kind="stable")]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    quads[: len(ids)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    filled = np.arange(4, dtype=np.uint8) <= extra[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[filled]
    return ranked.astype("<u4"), control.tobytes(), data.tobytes()


def unpack(ranked: np.ndarray, control: bytes, data: bytes, size: int) -> np.ndarray:
    """The ids that ``pack`` was given; ``size`` is their number."""
    counts = _COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:size]
    ends = np.cumsum(counts, dtype=np.int64)
    starts = ends - counts
    stored = np.frombuffer(data, np.uint8)
    ranks = stored[starts].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(counts > byte)
        if not len(longer):
            break
        ranks[longer] |= stored[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranked[ranks]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` with the byte-level BPE ``tokenizer`` file and write blocks to ``path``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(tokenizer)
        shard = TaskContext.get().partitionId()
        names: list[int | None] = []
        parts: list[np.ndarray] = []
        held = block = 0
        end = np.array([end_id], encoder.kind)

        def row() -> pd.DataFrame:
            ranked, control, data = pack(np.concatenate(parts))
            lengths = [len(parts[i]) + 1 for i in range(0, len(parts), 2)]
            fields = (shard, block, ranked.tobytes(), names, lengths, control, data)
            return pd.DataFrame([fields], columns=[c.split()[0] for c in _BLOCKS.split(", ")])

        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc_id, packed in zip(ids, encoder.packed(batch["text"]), strict=True):
                names.append(doc_id)
                parts += [np.frombuffer(packed, encoder.kind), end]
                held += len(parts[-2]) + 1
                if held >= BLOCK_IDS:
                    yield row()
                    names, parts, held, block = [], [], 0, block + 1
        if parts:
            yield row()

    ordered = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInPandas(run, _BLOCKS).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``."""
    return _read(spark, path, "ids array<bigint>", lambda ids: ids.astype(np.int64))


def _read(spark: SparkSession, path: str, column: str, convert) -> DataFrame:
    blocks = spark.read.parquet(path)
    sizes = blocks.select(
        "shard", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n")
    )
    # Offsets of shards (one row each) and, inside each shard, of its blocks.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_shard"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sizes.withColumn("before_block", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(shards, "shard")
        .select("shard", "block", (F.col("before_shard") + F.col("before_block")).alias("offset"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(np.frombuffer(row.ranked_ids, "<u4"), row.control, row.data, int(ends[-1]))
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, "Int64"),
                        "start": row.offset + ends - lengths,
                        "n_tokens": lengths,
                        column.split()[0]: [convert(part) for part in np.split(ids, ends[:-1])],
                    }
                )

    spark_columns = f"doc_id bigint, start bigint, n_tokens bigint, {column}"
    return blocks.join(offsets, ["shard", "block"]).mapInPandas(run, spark_columns)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of ``folder`` as token files and describe what is read back from them.

    Per document: ``doc_id, start, n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as 32-bit
    little-endian integers.
    """
    path = f"{new_folder(spark, 'token_files')}/blocks"
    write_token_files(documents(spark, folder), path, tokenizer_path(VOCABULARY))
    return _read(spark, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.tobytes()))
