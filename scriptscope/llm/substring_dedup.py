"""Remove every byte that lies in a 400-byte string found anywhere else in the corpus.

Sorting the suffixes at all positions would multiply the corpus. Instead, each 400-byte string
names one of its first 200 positions as its anchor, by the smallest hash of eight bytes. Equal
strings have equal anchors, and neighbouring strings mostly share one, so a text has about one
anchor per hundred bytes. An anchor matters only if the 200 bytes after it occur again; for those,
the suffix at the anchor is sorted.

The sort is a distributed merge sort. Tasks sort the suffixes of their own texts into runs and cut
them at common splitters. Suffixes of a run that agree in all the bytes that count, after the anchor
and before it, become one with a list of their places, so a passage that very many texts quote stays
small. Runs are exchanged front-coded, without the prefix each suffix shares with the one before, and
merged in loser trees that start every comparison behind the known prefix. The
merged order also gives the length each suffix shares with its neighbours. With the bytes before the
anchors, that tells the first and last string around an anchor that occurs again. All bytes between
belong to one of those strings, since they start less than 400 bytes apart.

Texts with an exact copy are removed whole (from 400 bytes) and take part once. Null and empty texts
have no bytes. Rows that repeat a ``doc_id`` are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm.corpus import broadcast_if_small, documents, text_or_empty
from scriptscope.llm.suffix_merge import front_code, front_decode, merge_runs
from scriptscope.operators.reuse import materialize

LENGTH = 400
CORE = LENGTH // 2
_GRAM = 8
# Longer texts are searched for anchors in pieces of this size.
PIECE = 1 << 20
# Suffixes a task sorts into one run, and about how many one merging task gets.
RUN_SUFFIXES = 100_000
MERGE_SUFFIXES = 40_000
# Rows of positions or spans that are broadcast, their arrays weighed in; beyond, texts are shuffled to them.
BROADCAST_ROWS = 500_000
# Groups up to this size are compared pair by pair, larger ones by hashes.
SMALL_GROUP = 256
TEXT = ["text_a", "text_b"]
_RUN = "part int, shared binary, sizes binary, tails binary, before_shared binary, before_sizes binary, before_tails binary, times binary, text_a binary, text_b binary, anchors binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _grams(codes: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    grams = codes.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
    return grams


def find_anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of all strings of ``LENGTH`` bytes, and hashes of the ``CORE`` bytes from them."""
    anchors, cores = [], []
    for start in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        codes = np.frombuffer(data, np.uint8)[start : start + PIECE + LENGTH - 1]
        grams = _grams(codes)
        place = np.arange(len(grams), dtype=np.uint64)
        least = (_mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | place
        width = 1
        while width < CORE:
            step = min(width, CORE - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        least = least[: len(codes) - LENGTH + 1]
        own = np.unique(least[np.flatnonzero(np.diff(least, prepend=~least[:1]))] & np.uint64(0xFFFFFFFF))
        own = own.astype(np.int64)
        total = np.zeros(len(own), np.uint64)
        for k in range(0, CORE, _GRAM):
            total = _mixed(total * np.uint64(3) + grams[own + k])
        anchors.append(own + start)
        cores.append(total.view(np.int64))
    if not anchors:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found, first = np.unique(np.concatenate(anchors), return_index=True)
    return found, np.concatenate(cores)[first]


def _head(data: bytes, anchor: int) -> int:
    return int.from_bytes(data[anchor : anchor + 7], "big")


def _anchor_table(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, text in batch.itertuples(index=False):
                data = text.encode("utf-8", "replace")
                found, cores = find_anchors(data)
                rows.append((a, b, found, cores, [_head(data, i) for i in found.tolist()]))
            yield pd.DataFrame(rows, columns=[*TEXT, "anchors", "cores", "heads"])

    return texts.mapInPandas(
        run, "text_a bigint, text_b bigint, anchors array<bigint>, cores array<bigint>, heads array<bigint>"
    )


def _runs(texts: DataFrame, splitters: list[int]) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at ``anchors``, cut at ``splitters``."""

    def coded(found: list[tuple]) -> Iterator[pd.DataFrame]:
        found.sort()
        heads = [int.from_bytes(suffix[:7], "big") for suffix, *_ in found]
        parts = np.searchsorted(np.array(splitters, np.int64), np.array(heads, np.int64), "right")
        cuts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
        for low, high in zip(cuts, [*cuts[1:], len(found)], strict=True):
            suffixes, before, a, b, anchors = zip(*found[low:high], strict=True)
            contexts = list(zip(suffixes, before, strict=True))
            new = [k for k, c in enumerate(contexts) if not k or c != contexts[k - 1]]
            times = np.diff([*new, len(contexts)])
            suffixes, before = zip(*[contexts[k] for k in new], strict=True)
            numbers = [np.array(x, "<i8").tobytes() for x in (times, a, b, anchors)]
            row = (int(parts[low]), *front_code(suffixes), *front_code(before), *numbers)
            yield pd.DataFrame([row], columns=[c.split()[0] for c in _RUN.split(", ")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        for batch in batches:
            for a, b, text, anchors in batch.itertuples(index=False):
                data = text.encode("utf-8", "replace")
                for i in anchors:
                    i = int(i)
                    before = data[max(0, i - CORE + 1) : i][::-1]
                    found.append((data[i : i + LENGTH], before, a, b, i))
                    if len(found) >= RUN_SUFFIXES:
                        yield from coded(found)
                        found = []
        if found:
            yield from coded(found)

    return texts.mapInPandas(run, _RUN)


def repeated_offsets(
    shared: np.ndarray, before: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in sorted order, how far before each anchor repeated strings start.

    ``shared[i]`` is the prefix length that suffix ``i`` shares with the one before it; ``before``
    holds the bytes before the anchors, nearest first. Returns the smallest and largest distance
    between an anchor and the start of a repeated string (largest -1: there is none).
    """
    count = len(before)
    lengths = np.array([len(b) for b in before])
    left = np.zeros((count, CORE), np.uint8)
    for i, b in enumerate(before):
        left[i, : len(b)] = np.frombuffer(b, np.uint8)
    low, high = np.full(count, LENGTH), np.full(count, -1)
    starts = np.flatnonzero(shared < CORE)
    sizes = np.diff([*starts, count])
    large = np.repeat(sizes > SMALL_GROUP, sizes)

    def found(rows: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> None:
        np.minimum.at(low, rows, nearest)
        np.maximum.at(high, rows, farthest)

    rows, common = np.flatnonzero(~large), np.full(count, LENGTH)
    for distance in range(1, SMALL_GROUP):
        rows = rows[rows + distance < count]
        common[rows] = np.minimum(common[rows], shared[rows + distance])
        rows = rows[common[rows] >= CORE]
        if not len(rows):
            break
        for start in range(0, len(rows), 20_000):
            some = rows[start : start + 20_000]
            other = some + distance
            differ = left[some] != left[other]
            same = np.where(differ.any(1), differ.argmax(1), CORE)
            same = np.minimum(same, np.minimum(lengths[some], lengths[other]))
            nearest = np.maximum(0, LENGTH - common[some])
            fits = nearest <= same
            found(some[fits], nearest[fits], same[fits])
            found(other[fits], nearest[fits], same[fits])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        rows = np.arange(start, start + size)
        hashes = np.zeros(size, np.uint64)
        for offset in range(CORE):
            if offset:
                hashes = _mixed(hashes * np.uint64(3) + left[rows, offset - 1] + np.uint64(1))
            group = np.cumsum(shared[rows] < LENGTH - offset).astype(np.uint64)
            fits = np.flatnonzero(lengths[rows] >= offset)
            keys = _mixed(hashes[fits] + group[fits] * np.uint64(0x9E3779B97F4A7C15))
            _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
            again = rows[fits[counts[place] > 1]]
            found(again, np.full(len(again), offset), np.full(len(again), offset))
    return low, high


def _merged_spans(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one part and return the repeated span around each anchor."""
    codes = list(zip(runs["shared"], runs["sizes"], runs["tails"], strict=True))
    befores = [
        [b for _, b in front_decode(coded)]
        for coded in zip(runs["before_shared"], runs["before_sizes"], runs["before_tails"], strict=True)
    ]
    offsets = np.cumsum([0, *[len(b) for b in befores]])
    given = [0] * len(codes)
    order, shared, before = [], [], []
    for run, known in merge_runs(codes):
        order.append(offsets[run] + given[run])
        before.append(befores[run][given[run]])
        shared.append(known)
        given[run] += 1
    offset = np.empty((2, len(order)), np.int64)
    offset[:, order] = repeated_offsets(np.array(shared), before)
    low, high = offset
    # A suffix found several times in its run repeats with everything around it.
    times = np.concatenate([np.frombuffer(x, "<i8") for x in runs["times"]])
    sizes = np.concatenate([np.frombuffer(n, "<u2").astype(int) + np.frombuffer(t, "<u2") for n, t, _ in codes])
    room = np.array([len(b) for own in befores for b in own])
    whole = (times > 1) & (LENGTH - sizes <= room)
    low[whole], high[whole] = (LENGTH - sizes)[whole], room[whole]
    low, high = np.repeat(low, times), np.repeat(high, times)
    a, b, anchors = (
        np.concatenate([np.frombuffer(x, "<i8") for x in runs[name]]) for name in (*TEXT, "anchors")
    )
    hit = high >= 0
    return pd.DataFrame(
        {
            "text_a": a[hit],
            "text_b": b[hit],
            "start": (anchors - high)[hit],
            "end": (anchors - low + LENGTH)[hit],
        }
    )


def _text_key() -> list:
    text = text_or_empty()
    return [F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit("second"), text).alias("text_b")]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``text_a, text_b, copies, starts, ends`` for texts with a copy or a repeated span.

    ``copies`` counts the rows with the text; ``starts`` and ``ends`` are the separate spans of bytes
    to remove, in order.
    """
    keys = materialize(
        docs.where(F.octet_length("text") >= LENGTH).select(
            *_text_key(), F.coalesce("doc_id", F.lit(-(2**63))).alias("id")
        ),
        "text_keys",
    )
    copies = keys.groupBy(*TEXT).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = materialize(copies.where("copies > 1"), "copied_texts")
    others = materialize(
        keys.join(copies, TEXT).where("id != first").select(*TEXT, "id"), "other_copies"
    )
    long_texts = docs.where(F.octet_length("text") >= LENGTH).select(
        *_text_key(), "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("id")
    )
    once = long_texts.join(
        broadcast_if_small(others, BROADCAST_ROWS), [*TEXT, "id"], "left_anti"
    ).drop("id")
    anchors = materialize(_anchor_table(once), "anchors")
    single = anchors.select(*TEXT, F.inline(F.arrays_zip("anchors", "cores", "heads")))
    # Stored, so that a core which a large share of all texts hold is broadcast or, beyond that,
    # split by Spark's skew join instead of gathered in one task.
    again = materialize(
        single.groupBy("cores").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cores"),
        "repeated_cores",
    )
    chosen = materialize(
        single.join(broadcast_if_small(again, BROADCAST_ROWS), "cores")
        .groupBy(*TEXT)
        .agg(F.collect_list("anchors").alias("anchors"), F.collect_list("heads").alias("heads")),
        "repeated_anchors",
    )
    total = chosen.agg(F.sum(F.size("anchors"))).first()[0] or 0
    splitters: list[int] = []
    if parts := total // MERGE_SUFFIXES:
        shares = [k / (parts + 1) for k in range(1, parts + 1)]
        heads = chosen.select(F.explode("heads").alias("head"))
        splitters = sorted(set(heads.agg(F.percentile_approx("head", shares)).first()[0] or []))
    with_anchors = once.join(
        broadcast_if_small(chosen.select(*TEXT, "anchors"), BROADCAST_ROWS, "anchors"), TEXT
    ).select(*TEXT, "text", "anchors")
    spans = (
        _runs(with_anchors, splitters)
        .groupBy("part")
        .applyInPandas(_merged_spans, "text_a bigint, text_b bigint, start bigint, end bigint")
    )
    return copies.select(*TEXT, "copies").join(joined_spans(spans), TEXT, "full")


def joined_spans(spans: DataFrame) -> DataFrame:
    """Per text of ``spans`` (``text_a, text_b, start, end``): ``starts, ends`` with overlaps joined.

    A long repeated passage has a span for each of its anchors. Joined, it takes two numbers whatever
    its length.
    """
    ordered = spans.groupBy(*TEXT).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With n spans begun before a start, all of them are over if the n-th smallest end lies before it.
    apart = F.zip_with(
        F.slice("starts", 2, F.size("starts")),
        "ends",
        lambda start, end: F.struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(apart, lambda gap: gap["end"] < gap["start"])
    return ordered.select(*TEXT, "starts", "ends", gaps.alias("gaps")).select(
        *TEXT,
        F.concat(F.slice("starts", 1, 1), F.col("gaps.start")).alias("starts"),
        F.concat(F.col("gaps.end"), F.slice("ends", -1, 1)).alias("ends"),
    )


def cut_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the given spans, and the number of separate runs that were removed."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) == 1).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes, n_removed, n_spans`` and the ``kept`` bytes."""
    spans = materialize(repeated_spans(docs), "repeated_spans")
    joined = docs.select("doc_id", text_or_empty().alias("text"), *_text_key()).join(
        broadcast_if_small(spans, BROADCAST_ROWS, "starts", "ends"), TEXT, "left"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, copies, starts, ends in zip(
                batch["text"], batch["copies"], batch["starts"], batch["ends"], strict=True
            ):
                kept = data = text.encode("utf-8", "replace")
                runs = 0
                if copies > 1:
                    kept, runs = b"", 1
                elif starts is not None and len(starts):
                    kept, runs = cut_spans(data, np.asarray(starts, int), np.asarray(ends, int))
                rows.append((len(data), len(data) - len(kept), runs, kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return joined.select(
        "doc_id", "text", F.coalesce("copies", F.lit(1)).alias("copies"), "starts", "ends"
    ).mapInPandas(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document of ``folder`` loses, and the SHA-256 of the bytes it keeps."""
    return remove_repeated(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
