"""How conversations share their beginnings, as the nodes of one prefix trie.

Different conversations, sorted by their turns, are cut into ranges. Every range becomes a z-fast trie
of its own (see ``fast_trie``) whose edges are expanded to one row per depth. Neighbouring ranges have
only the nodes above their border in common; those few are added up, all others are final. Equal
conversations are counted before, so neither a very common conversation nor a very common first turn
ends up in one task.

Turns are ordered by their number, nulls first and ties by a digest of role and text. Null roles and
texts are empty. Rows without a ``conv_id`` belong to no conversation and are left out. Only digests
travel: 20 bytes per turn, and one row per conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptscope.llm.corpus import broadcast_if_small
from scriptscope.llm.fast_trie import TURN, FastTrie, common_turns, prefix_digests
from scriptscope.operators.reuse import materialize

# Turns of different conversations in one trie.
TRIE_TURNS = 1_000_000
# Ids of equal conversations are listed in blocks of so many.
ID_BLOCK = 4096
BROADCAST_ROWS = 500_000
_NODES = """key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint,
    n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"""


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, ``TURN`` bytes for each turn in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    element = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))
    turns = F.sort_array(F.collect_list(F.struct("turn", element.alias("element"))))
    return (
        conversations.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.unhex(F.array_join(turns.getField("element"), "")).alias("path"))
    )


def _different(paths: DataFrame) -> DataFrame:
    """Per different ``path``: ``members, first`` and ``ends``, the digest of its sorted ids."""
    blocks = paths.groupBy("path", F.expr(f"conv_id div {ID_BLOCK}").alias("block")).agg(
        F.count(F.lit(1)).alias("members"),
        F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["path", "members", "first", "ends"]
        path = members = first = digest = None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.path == path:
                    members += row.members
                    digest.update(b",")
                else:
                    if digest:
                        rows.append((path, members, first, digest.hexdigest()))
                    path, members, first, digest = row.path, row.members, row.first, hashlib.sha256()
                digest.update(row.ids.encode())
            yield pd.DataFrame(rows, columns=columns)
        if digest:
            yield pd.DataFrame([(path, members, first, digest.hexdigest())], columns=columns)

    ordered = blocks.repartition("path").sortWithinPartitions("path", "block")
    return ordered.mapInPandas(run, "path binary, members bigint, first bigint, ends string")


def _trie_nodes(own: pd.DataFrame, border: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range. Those shared with a neighbour have a ``key`` and are partial."""
    least, most, before, after = border.loc[0, ["least", "most", "before", "after"]]
    earlier: set[bytes] = set()
    later: set[bytes] = set()
    extended = None
    if before is not None:
        earlier.update(prefix_digests(least)[: common_turns(before, least) + 1])
    if after is not None:
        keys = prefix_digests(most)
        later.update(keys[: common_turns(most, after) + 1])
        extended = keys[-1] if keys[-1] in later else None
    shared = earlier | later
    trie = FastTrie()
    trie.insert(own[["path", "members", "first", "ends"]].itertuples(index=False, name=None))
    rows = []
    for keys, depth, node, ends, children, leaves, saved, parent in trie.nodes(earlier, extended):
        key = keys[depth] if keys[depth] in shared else None
        above = keys[depth - 1] if depth and keys[depth - 1] in shared else None
        rows.append(
            (key, above, node.first, depth, parent, node.members, children, leaves, saved, ends)
        )
    columns = [part.split()[0] for part in _NODES.split(",")]
    found = pd.DataFrame(rows, columns=columns)
    return found.astype({"parent_conv_id": "Int64"})


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations ``conv_id, path``, the empty one included.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, its number of turns;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``; ``n_children``;
    ``n_leaves``, the beginnings below that no conversation continues; ``saved_tokens``, the code
    points that storing each shared turn once saves below; ``ends_sha256``, a digest of the ids of
    the conversations that end here.
    """
    spark = paths.sparkSession
    different = materialize(_different(paths), "different_conversations")
    turns = different.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // TURN // TRIE_TURNS)
    ranged = materialize(
        different.repartitionByRange(ranges, "path").withColumn("part", F.spark_partition_id()),
        "ordered_conversations",
    )
    # A row per range: its own borders and those of the neighbours.
    order = Window.orderBy("part")
    borders = (
        ranged.groupBy("part")
        .agg(F.min("path").alias("least"), F.max("path").alias("most"))
        .withColumn("before", F.lag("most").over(order))
        .withColumn("after", F.lead("least").over(order))
    )
    nodes = materialize(
        ranged.groupBy("part").cogroup(borders.groupBy("part")).applyInPandas(_trie_nodes, _NODES),
        "trie_nodes",
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    firsts = [F.max(c).alias(c) for c in ("parent_key", "depth", "ends_sha256")]
    shared = materialize(
        nodes.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("conv_id").alias("conv_id"), *firsts, *sums),
        "shared_trie_nodes",
    )
    columns = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    final = nodes.where(F.col("key").isNull()).select("conv_id", "parent_conv_id", "parent_key", *columns)
    every = final.unionByName(shared.select("conv_id", F.lit(None).alias("parent_conv_id"), "parent_key", *columns))
    above = broadcast_if_small(
        shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above")), BROADCAST_ROWS
    )
    placed = every.where(F.col("parent_key").isNotNull()).join(above, "parent_key")
    placed = placed.withColumn("parent_conv_id", F.col("_above")).drop("_above")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return (
        every.where(F.col("parent_key").isNull())
        .unionByName(placed)
        .select("conv_id", "depth", "parent_conv_id", *columns[1:-1], ends)
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The shared beginnings (see ``prefix_nodes``) of ``conv_id, turn, role, text``."""
    return prefix_nodes(conversation_paths(conversations))
