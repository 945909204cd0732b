"""Toxicity scores from averaged embeddings of character n-grams.

A passage is the bag of the character n-grams of its words. Every n-gram has a small embedding,
found by hash; their average goes through a linear softmax. Embeddings and softmax are trained
together in numpy. A misspelt or inflected word shares most n-grams with the words seen in
training, so it scores like them. Embeddings start at zero, so n-grams never met in training add
nothing.

A few insults vanish in the average of a long text, so a text is scored as its worst passage of
about sixteen words. Labels hold for whole texts only; training therefore starts on whole texts and
then, epoch by epoch, learns from the passage of each text that scores highest so far.

Training takes at most ``LEARN_ROWS`` labelled rows of each class, picked by a hash of their id,
with texts of at most ``LEARN_BYTES`` bytes. Scoring reads every whole text. Null and empty texts,
and texts without letters, get the share of toxic rows among the labelled ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm.corpus import documents, fold
from scriptscope.sources.tables import read_table

LEARN_ROWS = 1_500
LEARN_BYTES = 100_000
REJECT_AT = 0.7
SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
WIDTH = 8
NO_GRAM = 1 << BUCKET_BITS
# Length of a passage and distance between passages, in bytes of text.
PASSAGE = 96
STEP = 48
# Epochs over the learned rows, more of them if that gives fewer than MIN_UPDATES batches; one in
# six, at the start, is on whole texts.
EPOCHS = 12
MIN_UPDATES = 360
BATCH = 50
RATE = 0.1
GRAM_RATE = 0.5
SEED = 7
_NO_LETTERS = re.compile(r"[\W\d_]+")


def gram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the n-grams of the lower-cased words: a row per position, a column per size.

    Word borders count as characters. Places without an n-gram hold ``NO_GRAM``.
    """
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words:
        return np.empty((0, len(SIZES)), np.int32)
    codes = np.frombuffer(f" {words} ".encode("utf-8", "replace"), np.uint8)
    spaces = np.cumsum(codes == 32, dtype=np.int32)
    found = np.full((len(codes), len(SIZES)), NO_GRAM, np.int32)
    packed = codes.astype(np.uint64)
    for size in range(2, min(SIZES[-1], len(codes)) + 1):
        packed = packed[:-1] | codes[size - 1 :].astype(np.uint64) << np.uint64(8 * (size - 1))
        if size in SIZES:
            one_word = spaces[size - 2 : len(codes) - 1] == spaces[: len(codes) - size + 1]
            mixed = packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
            column = found[: len(packed), SIZES.index(size)]
            np.copyto(column, mixed.astype(np.int32), where=one_word)
    return found


def passage_averages(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The average weight of the n-grams in every passage, ``STEP`` positions apart."""
    starts = np.arange(0, max(1, len(grams) - PASSAGE + STEP), STEP)
    ends = np.minimum(starts + PASSAGE, len(grams))
    sums = np.concatenate([[0.0], np.cumsum(weights[grams].sum(1, dtype=np.float64))])
    counts = np.concatenate([[0], np.cumsum((grams != NO_GRAM).sum(1))])
    return (sums[ends] - sums[starts]) / np.maximum(1, counts[ends] - counts[starts])


@dataclass
class ToxicityModel:
    """``weights``: each bucket's embedding times the softmax weights, as one log-odds value."""

    weights: np.ndarray
    bias: float
    no_text: float

    def score(self, text: str | None) -> float:
        grams = gram_buckets(text)
        if not len(grams):
            return self.no_text
        worst = float(passage_averages(grams, self.weights).max())
        return float(1 / (1 + np.exp(-np.clip(self.bias + worst, -60, 60))))


def train(texts: list[str], labels: list[int], toxic_share: float) -> ToxicityModel:
    """Fit on ``texts`` with labels 0 and 1; ``toxic_share`` is the score of a text without words."""
    random = np.random.default_rng(SEED)
    grams = [gram_buckets(text) for text in texts]
    target = np.eye(2)[np.asarray(labels, int)] if texts else np.empty((0, 2))
    embeddings = np.zeros((WIDTH, NO_GRAM + 1), np.float32)
    squares = np.full_like(embeddings, 1e-8)
    softmax = random.normal(0, 1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2)
    learned = np.flatnonzero([len(g) > 0 for g in grams])
    epochs = 0
    if len(set(labels)) == 2 and len(learned):
        epochs = max(EPOCHS, -(-MIN_UPDATES * BATCH // len(learned)))
    for epoch in range(epochs):
        random.shuffle(learned)
        for chosen in np.split(learned, range(BATCH, len(learned), BATCH)):
            weights = (softmax[:, 1] - softmax[:, 0]) @ embeddings
            bags = []
            for i in chosen:
                passage = grams[i]
                if epoch >= epochs // 6:
                    start = int(passage_averages(passage, weights).argmax()) * STEP
                    passage = passage[start : start + PASSAGE]
                bags.append(passage[passage != NO_GRAM])
            sizes = np.array([len(bag) for bag in bags])
            buckets, place = np.unique(np.concatenate(bags), return_inverse=True)
            row = np.repeat(np.arange(len(bags)), sizes)
            share = 1 / np.maximum(1, sizes)
            average = np.stack(
                [np.bincount(row, e[buckets][place], len(bags)) * share for e in embeddings], 1
            )
            logits = average @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            error = chance / chance.sum(1, keepdims=True) - target[chosen]
            back = error @ softmax.T * share[:, None]
            softmax -= (RATE * average.T @ error / len(chosen)).astype(np.float32)
            bias -= RATE * error.mean(0)
            for k in range(WIDTH):
                slope = np.bincount(place, back[row, k], len(buckets))
                squares[k, buckets] += slope**2
                embeddings[k, buckets] -= GRAM_RATE * slope / np.sqrt(squares[k, buckets])
    weights = (softmax[:, 1] - softmax[:, 0]) @ embeddings
    return ToxicityModel(weights.astype(np.float32), float(bias[1] - bias[0]), toxic_share)


def fit(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = LEARN_ROWS) -> ToxicityModel:
    """Train on the rows of ``docs`` that meet ``learn`` and have a ``toxic`` label of 0 or 1."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").where(learn)
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    short = docs.select("doc_id", "text").where(F.octet_length("text") <= LEARN_BYTES)
    toxic, clean = (
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        for label in (1, 0)
    )
    picked = toxic.unionByName(clean)
    sample = sorted(short.join(picked, "doc_id").select("doc_id", "text", "toxic").toLocalIterator())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([r["text"] for r in sample], [r["toxic"] for r in sample], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic), replacing any such column."""
    # The model is a megabyte whatever the corpus; it is broadcast once per executor.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return docs.withColumn("score", score(F.coalesce(F.col("text"), F.lit(""))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``, learning from two thirds of its labels.

    ``held_out`` marks the documents that were never learned from.
    """
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit(docs, read_table(spark, folder, "labels"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= REJECT_AT, 1).otherwise(0).alias("predicted"),
    )
