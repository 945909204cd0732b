"""Group texts whose five-word shingles have a Jaccard similarity of at least 0.8.

Candidates come from a forest of MinHash tries. A text has one label per trie: ``LEVELS`` minimum
hashes of a byte each, most significant first, so that texts with a common prefix are neighbours in
the sorted trie. The search starts at whole labels and shortens the prefix level by level, until two
texts at exactly the wanted similarity meet in some trie with probability ``RECALL``. At every
length, only prefixes whose texts are not yet tied together are looked at. There, full signatures
(the labels of all tries) are compared, and texts that seem similar are tied. Under longer prefixes,
texts are compared with the first one only, which ties large groups in linear work. Under the shortest,
all texts outside the largest tied group are compared with all others. Weak likeness therefore never
chains texts into one group, however large the corpus.

Inside the tied groups every pair is verified on its exact shingle sets. Large prefixes and groups are
cut into blocks, and each pair of blocks is a piece of bounded size that returns a row per text,
not per pair.

Words are separated by white space and compared in lower case. Texts of one to four words have one
shingle, the whole text; null and empty texts have none and resemble nothing. Rows that repeat a
``doc_id`` are parts of one document, which resembles whatever one of them does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm.components import connected_components
from scriptscope.llm.corpus import (
    WHITE,
    WHITE_RUN,
    broadcast_if_small,
    documents,
    text_or_empty,
)
from scriptscope.operators.reuse import materialize

SHINGLE = 5
SIMILARITY = 0.8
TREES = 32
LEVELS = 8
RECALL = 0.9999
# Full signatures may fall short of the wanted similarity by so many standard deviations.
DEVIATIONS = 5
SEED = 11
# A block of a candidate group holds about so many texts and words.
BLOCK_TEXTS = 256
BLOCK_WORDS = 1_000_000
# A task compares the signatures of about so many texts at a time.
BUNDLE_TEXTS = 4096
# Ids of candidates are broadcast up to this many (8 bytes each); beyond, Spark shuffles texts.
BROADCAST_ROWS = 500_000
_COLUMNS = 4096
_PAIRS = 20_000


def prefix_length(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix under which texts of ``similarity`` meet in some trie often enough."""
    length = LEVELS
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, from the hashes of its words."""
    words = np.asarray(words, np.int64).view(np.uint64)
    size = min(SHINGLE, len(words))
    if not size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = _mixed(total + words[k : k + len(total)])
    return np.unique(total)


def trie_labels(shingles: np.ndarray) -> np.ndarray:
    """Per trie, the label of a text: a byte of each of ``LEVELS`` minimum hashes, as a bigint."""
    random = np.random.default_rng(SEED)
    factors = random.integers(0, 2**63, (TREES * LEVELS, 1), np.uint64) * 2 + 1
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start : start + 512] * factors).min(1), out=least)
    return (_mixed(least) >> np.uint64(56)).astype(np.uint8).view(">i8").astype(np.int64)


def _word_hashes() -> Column:
    bare = F.btrim(F.lower(text_or_empty()), F.lit(WHITE))
    hashes = F.transform(F.split(bare, WHITE_RUN), lambda w: F.xxhash64(w))
    return F.when(bare == "", F.array().cast("array<bigint>")).otherwise(hashes)


def _signatures(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch["id"], batch["words"], strict=True):
                shingles = shingle_hashes(words)
                if len(shingles):
                    order = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                    sums = shingles.sum(), _mixed(shingles * np.uint64(3) + order).sum()
                    labels = trie_labels(shingles)
                    rows.append((doc_id, *np.array(sums, np.uint64).view(np.int64), len(words), labels))
            yield pd.DataFrame(rows, columns=["id", "set_a", "set_b", "n_words", "labels"])

    return docs.select(_id(), _word_hashes().alias("words")).mapInPandas(
        run, "id bigint, set_a bigint, set_b bigint, n_words bigint, labels array<bigint>"
    )


def _id() -> Column:
    return F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("id")


def _prefixes(texts: DataFrame, length: int, *columns: str) -> DataFrame:
    """``tree, prefix`` of the given length for every text and trie, with ``columns``."""
    return texts.select(*columns, F.posexplode("labels").alias("tree", "label")).select(
        *columns, "tree", F.shiftrightunsigned("label", 8 * (LEVELS - length)).alias("prefix")
    )


def _sharing(texts: DataFrame, length: int) -> DataFrame:
    """``id, labels`` of the texts that share a prefix of ``length`` with another one."""
    prefixes = _prefixes(texts, length, "id")
    shared = prefixes.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = broadcast_if_small(
        materialize(shared.select("tree", "prefix"), "shared_prefixes"), BROADCAST_ROWS
    )
    ids = prefixes.join(shared, ["tree", "prefix"], "left_semi").select("id").distinct()
    return texts.select("id", "labels").join(ids, "id", "left_semi")


def ties_in_bundle(bundle: pd.DataFrame, least: float) -> pd.DataFrame:
    """Tie texts of equal ``piece`` whose signatures agree in at least the share ``least``.

    ``bundle`` has ``piece, part, id, labels``; the texts of a piece are compared across its two parts.
    Returns ``a, b``: a text and the one that stands for its ties.
    """
    bundle = bundle.sort_values("piece", kind="stable")
    piece, part, ids = (bundle[name].to_numpy() for name in ("piece", "part", "id"))
    codes = np.stack(bundle["labels"].to_list()).astype(">i8").view(np.uint8)
    ends = np.searchsorted(piece, piece, "right")
    left, right = [], []
    rows = np.arange(len(ids))
    for distance in range(1, len(ids)):
        rows = rows[rows + distance < ends[rows]]
        if not len(rows):
            break
        meant = rows[part[rows] != part[rows + distance]]
        for start in range(0, len(meant), _PAIRS):
            some = meant[start : start + _PAIRS]
            alike = some[(codes[some] == codes[some + distance]).mean(1) >= least]
            left.append(alike)
            right.append(alike + distance)
    root = np.arange(len(ids))
    if left:
        i, j = np.concatenate(left), np.concatenate(right)
        before = None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            root = root[root]
    tied = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]})


def _ties(texts: DataFrame, length: int, similarity: float, thorough: bool) -> DataFrame:
    """``a, b``: ties between similar texts under common prefixes of ``length``.

    ``texts`` has ``id, labels, component``. Prefixes whose texts are all in one component are left
    out, and of prefixes with the same texts in several tries, one is looked at. Its texts are compared
    with those that ask: if ``thorough``, all outside its largest component, otherwise its first text.
    """
    prefixes = _prefixes(texts, length, "id", "component")
    groups = (
        prefixes.groupBy("tree", "prefix", "component")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("id").alias("first"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
        )
        .groupBy("tree", "prefix")
        .agg(
            F.sum("n").alias("n"),
            F.max("n").alias("largest"),
            F.max_by("component", "n").alias("main"),
            F.min("first").alias("first"),
            F.bit_xor("members").alias("members"),
        )
        .where("largest < n")
        .groupBy("n", "first", "members")
        .agg(F.min(F.struct("tree", "prefix", "main", "largest")).alias("group"))
        .withColumn("asking", F.col("n") - F.col("group.largest") if thorough else F.lit(1))
        .select(
            "group.tree",
            "group.prefix",
            "group.main",
            "first",
            F.ceil(F.col("asking") / BLOCK_TEXTS).alias("blocks"),
            F.ceil(F.col("n") / BLOCK_TEXTS).alias("chunks"),
            (F.col("asking") * F.col("chunks") + F.col("n") * F.col("blocks")).alias("rows"),
        )
    )
    groups = materialize(groups, "open_prefixes")
    bundles = (groups.agg(F.sum("rows")).first()[0] or 0) // BUNDLE_TEXTS + 1

    def parts(count: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)

    def place(block: Column, chunk: Column, part: int) -> Column:
        return F.struct(block.alias("block"), chunk.alias("chunk"), F.lit(part).alias("part"))

    asks = F.col("component") != F.col("main") if thorough else F.col("id") == F.col("first")
    block, chunk = (F.pmod(F.xxhash64("id"), count) for count in ("blocks", "chunks"))
    asking = F.when(asks, F.transform(parts("chunks"), lambda c: place(block, c, 0)))
    answering = F.transform(parts("blocks"), lambda b: place(b, chunk, 1))
    pieces = (
        prefixes.join(
            broadcast_if_small(groups.drop("rows"), BROADCAST_ROWS), ["tree", "prefix"]
        )
        .select("id", "tree", "prefix", F.inline(F.concat(answering, F.coalesce(asking, F.array()))))
        .select("id", F.xxhash64("tree", "prefix", "block", "chunk").alias("piece"), "part")
        .join(texts.select("id", "labels"), "id")
    )
    room = DEVIATIONS * (similarity * (1 - similarity) / (TREES * LEVELS)) ** 0.5

    def run(bundle: pd.DataFrame) -> pd.DataFrame:
        return ties_in_bundle(bundle, similarity - room)

    return pieces.groupBy(F.pmod("piece", F.lit(bundles)).alias("bundle")).applyInPandas(
        run, "a bigint, b bigint"
    )


def candidate_groups(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``id, component`` for texts (``id, labels``) that the forest ties to others."""
    shortest = prefix_length(similarity)
    sharing = materialize(_sharing(texts, shortest), "texts_with_shared_prefixes")
    groups = sharing.select("id", F.col("id").alias("component")).limit(0)
    for length in range(LEVELS, shortest - 1, -1):
        placed = sharing.join(groups, "id", "left").select(
            "id", "labels", F.coalesce("component", "id").alias("component")
        )
        ties = materialize(_ties(placed, length, similarity, length == shortest), "similar_signatures")
        if not ties.isEmpty():
            known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
            groups = connected_components(ties.unionByName(known))
    return groups


def links_in_block(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Verify the pairs of a block: ``id, tied_to, links`` for the texts that have a link.

    ``block`` has ``id``, ``words`` and ``part``; if both parts 0 and 1 occur, only pairs across
    them are meant.
    """
    rows = zip(block["id"], block["words"], strict=True)
    repeated = pd.Series([(i, hash(np.asarray(w).tobytes())) for i, w in rows]).duplicated()
    block = block[~repeated.to_numpy(bool)]
    sets = [shingle_hashes(words) for words in block["words"]]
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    inside = shared[place]
    row, column = row[inside], column[place[inside]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        part = np.zeros((len(sets), _COLUMNS), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = common >= similarity * union - 1e-6
    ids, parts = block["id"].to_numpy(), block["part"].to_numpy()
    linked &= ids[:, None] != ids[None, :]
    if parts.any() and not parts.all():
        linked &= parts[:, None] != parts[None, :]
    root = np.arange(len(sets))
    while True:  # spread the smallest row number along the links
        near = np.where(linked, root[None, :], len(sets)).min(1)
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            break
        root = new
    links = linked.sum(1)
    found = links > 0
    return pd.DataFrame({"id": ids[found], "tied_to": ids[root[found]], "links": links[found]})


def _verified(docs: DataFrame, texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``id, tied_to, links`` from all pairs of texts inside the candidate ``groups``."""
    sized = groups.join(texts.select("id", "n_words"), "id")
    blocks = sized.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_words") / BLOCK_WORDS)
        ).alias("blocks")
    )
    members = materialize(
        groups.join(blocks, "component").select(
            "id", "component", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("own")
        ),
        "near_duplicate_candidates",
    )
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    paired = (
        docs.select(_id(), "text")
        .join(members, "id")
        .select("id", _word_hashes().alias("words"), "component", "own", other.alias("other"))
        .select(
            "id",
            "words",
            "component",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("part"),
        )
    )

    def run(block: pd.DataFrame) -> pd.DataFrame:
        return links_in_block(block[block["words"].map(len) > 0], similarity)

    return paired.groupBy("component", "low", "high").applyInPandas(
        run, "id bigint, tied_to bigint, links bigint"
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links, n_copies``.

    ``class_id`` is the smallest ``doc_id`` among all documents that chains of similar texts
    connect. ``n_links`` counts the other different texts that resemble this one, ``n_copies``
    the documents with the same shingles, itself included.
    """
    signatures = materialize(_signatures(docs), "minhash_signatures")
    texts = materialize(
        signatures.groupBy("set_a", "set_b").agg(
            F.min("id").alias("id"),
            F.count(F.lit(1)).alias("n_copies"),
            F.max("n_words").alias("n_words"),
            F.first("labels").alias("labels"),
        ),
        "different_texts",
    )
    groups = candidate_groups(texts, similarity)
    verified = materialize(_verified(docs, texts, groups, similarity), "near_duplicate_links")
    classes = connected_components(verified.select(F.col("id").alias("a"), F.col("tied_to").alias("b")))
    links = verified.groupBy("id").agg(F.sum("links").alias("n_links"))
    described = (
        texts.select("set_a", "set_b", "id", "n_copies")
        .join(classes, "id", "left")
        .join(links, "id", "left")
        .select(
            "set_a",
            "set_b",
            F.coalesce("component", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            "n_copies",
        )
    )
    placed = signatures.select("id", "set_a", "set_b").join(described, ["set_a", "set_b"])
    placed = placed.groupBy("id").agg(
        F.min("class_id").alias("class_id"),
        F.max("n_links").alias("n_links"),
        F.max("n_copies").alias("n_copies"),
    )
    return docs.select("doc_id", _id()).join(placed, "id", "left").select(
        "doc_id",
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("bigint").alias("n_copies"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents of ``folder``."""
    return near_duplicate_classes(documents(spark, folder))
