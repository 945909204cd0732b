"""A sentiment classifier trained in Spark ML on saved labels."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptscope.functions.stats import share
from scriptscope.functions.tokens import word_tokens
from scriptscope.operators.sentiment import LABELS, SCORE_NAMES

# Lines learned from, about; more rows hardly move a linear model.
LEARN_ROWS = 200_000
BUCKETS = 1 << 14


def with_features(lines: DataFrame) -> DataFrame:
    """Add what the classifier reads of ``text``: ``_features``, and ``_worded``, whether it has a word.

    Lines that have them already stay as they are, so lines that are learned from several times can
    be stored with them and their texts split into words once.
    """
    if "_features" in lines.columns:
        return lines
    words = F.coalesce(word_tokens(F.col("text")), F.array().cast("array<string>"))
    hashed = HashingTF(numFeatures=BUCKETS, inputCol="_words", outputCol="_features").transform(
        lines.withColumn("_words", words)
    )
    return hashed.withColumn("_worded", F.size("_words") > 0).drop("_words")


def labelled_lines(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """``id, text, sentiment`` of the lines with a saved label and a text."""
    labels = scores.select("id", "sentiment").where(F.col("sentiment").isin(list(LABELS)))
    return lines.select("id", "text").where(F.col("text").isNotNull()).join(labels, "id")


def train_classifier(
    lines: DataFrame, scores: DataFrame, rows: int = LEARN_ROWS
) -> LogisticRegressionModel | None:
    """Fit a classifier to the lines (``id, text``) with a saved label, or to about ``rows`` of them.

    Lines are picked by a hash of their id, so every task decides on its own lines and no task
    gathers the picked ones.
    """
    labelled = scores.where(F.col("sentiment").isNotNull()).count()
    if labelled > rows:
        scores = scores.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(rows / labelled * (1 << 30)))
    return fit_classifier(labelled_lines(lines, scores))


def fit_classifier(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit label probabilities to the words of all ``labelled`` lines; None if there are none."""
    place = F.array_position(F.array(*map(F.lit, LABELS)), F.col("sentiment")) - 1
    labelled = with_features(labelled).select("_features", place.cast("double").alias("_label"))
    if labelled.isEmpty():
        return None
    learner = LogisticRegression(
        featuresCol="_features", labelCol="_label", family="multinomial", maxIter=30, regParam=0.001
    )
    return learner.fit(labelled)


def classify_lines(lines: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``id``, the likeliest label, the four scores and ``error`` for every line.

    A text without words has no label and no scores; without a model, no line has.
    """
    names = [label.lower() for label in LABELS]
    if model is None:
        empty = [F.lit(None).cast("double").alias(name) for name in SCORE_NAMES]
        missing = F.lit("no labelled line to learn from").alias("error")
        return lines.select("id", F.lit(None).cast("string").alias("sentiment"), *empty, missing)
    scored = model.setProbabilityCol("_probability").transform(with_features(lines))
    worded = F.col("_worded")
    chances = scored.withColumn("_chances", vector_to_array("_probability"))
    best = F.get(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int"))
    return chances.select(
        "id",
        F.when(worded, best).alias("sentiment"),
        *[
            F.when(worded, F.coalesce(F.get("_chances", F.lit(names.index(name))), F.lit(0.0))).alias(name)
            for name in SCORE_NAMES
        ],
        F.lit(None).cast("string").alias("error"),
    )


def predict_held_out(labelled: DataFrame, folds: int = 2) -> DataFrame:
    """``labelled`` lines (``id, text, sentiment``) with the label ``predicted`` for each of them
    by a classifier trained on the lines of the other folds.

    Where the other folds are empty there is nothing to learn from, and the label is NEUTRAL.
    """
    fold = F.pmod(F.xxhash64("id"), F.lit(folds))
    parts = []
    for k in range(folds):
        own = labelled.where(fold == k)
        guesses = classify_lines(own, fit_classifier(labelled.where(fold != k)))
        parts.append(guesses.select("id", F.coalesce("sentiment", F.lit("NEUTRAL")).alias("predicted")))
    return labelled.join(reduce(DataFrame.unionByName, parts), "id")


def label_quality(predictions: DataFrame) -> DataFrame:
    """Precision and recall of ``predicted`` for each of the four labels in ``sentiment``."""
    counts = predictions.groupBy("sentiment", "predicted").agg(F.count(F.lit(1)).alias("n"))
    rows = []
    for label in LABELS:
        known, guessed = F.col("sentiment") == label, F.col("predicted") == label
        sums = [
            F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
            for which in (known, guessed, known & guessed)
        ]
        names = ("lines", "predicted_lines", "correct_lines")
        rows.append(F.struct(F.lit(label).alias("sentiment"), *[c.alias(n) for c, n in zip(sums, names, strict=True)]))
    return counts.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows")).select(
        "*",
        share(F.col("correct_lines"), F.col("predicted_lines")).alias("precision"),
        share(F.col("correct_lines"), F.col("lines")).alias("recall"),
    )
