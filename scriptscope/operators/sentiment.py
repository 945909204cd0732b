"""Sentiment of lines and speakers.

Lines are scored once each, by id. ``score_lines`` applies a word-lexicon rule entirely in
Spark; ``score_with_model`` runs any caller-supplied batch classifier through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptscope.functions.stats import guarded_ratio, share
from scriptscope.functions.tokens import word_tokens
from scriptscope.operators.speakers import is_named
from scriptscope.sources.scores import LABELS, SCORE_NAMES

SCORE_SCHEMA = "id bigint, sentiment string, mixed double, negative double, neutral double, positive double"


def polar_words(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows as (lower-cased word, polarity), duplicates removed."""
    return lexicon.select(F.lower(F.col("word")).alias("word"), F.col("polarity")).distinct()


def rule_scores(p: Column, q: Column) -> dict[str, Column]:
    """The lexicon rule for ``p`` positive and ``q`` negative hits.

    Weights: positive 2p, negative 2q, mixed 3*min(p, q), neutral 1; each score is its weight
    over their sum, and the label is the heaviest, MIXED winning any tie.
    """
    positive = F.lit(2.0) * p
    negative = F.lit(2.0) * q
    mixed = F.lit(3.0) * F.least(p, q)
    neutral = F.lit(1.0)
    total = positive + negative + mixed + neutral
    top = F.greatest(positive, negative, neutral)
    label = (
        F.when(mixed >= top, "MIXED")
        .when(positive == top, "POSITIVE")
        .when(negative == top, "NEGATIVE")
        .otherwise("NEUTRAL")
    )
    return {
        "sentiment": label,
        "mixed": mixed / total,
        "negative": negative / total,
        "neutral": neutral / total,
        "positive": positive / total,
    }


def score_lines(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Label and four scores per line id; null text or text without a word gives nulls.

    Words are exploded, matched against the lexicon by a left join (broadcast when the lexicon
    is small, which the planner checks) and counted back per id. ``lines`` should have unique
    ids (current lines), which also leaves them partitioned by id, so the count needs no shuffle.
    """
    words = lines.select("id", F.explode_outer(word_tokens(F.col("text"))).alias("word"))
    hits = words.join(polar_words(lexicon), "word", "left")
    per_line = hits.groupBy("id").agg(
        F.count("word").alias("_words"),
        F.count_if(F.col("polarity") > 0).alias("_p"),
        F.count_if(F.col("polarity") < 0).alias("_q"),
    )
    rule = rule_scores(F.col("_p").cast("double"), F.col("_q").cast("double"))
    has_words = F.col("_words") > 0
    return per_line.select(
        "id",
        *[F.when(has_words, rule[name]).alias(name) for name in ("sentiment", *SCORE_NAMES)],
    )


def unscored_lines(lines: DataFrame, saved: DataFrame) -> DataFrame:
    """Lines whose id has no saved score row (failed scorings count as saved)."""
    return lines.join(saved.select("id"), "id", "left_anti")


# A batch scorer takes a Series of texts and returns a frame with one row per text and the
# columns sentiment, mixed, negative, neutral and positive.
BatchScorer = Callable[[pd.Series], pd.DataFrame]

MODEL_SCHEMA = SCORE_SCHEMA + ", error string"


def _empty_result(ids: pd.Series, errors: Sequence[str | None]) -> pd.DataFrame:
    out = pd.DataFrame({"id": ids.to_numpy(), "sentiment": pd.Series([None] * len(ids), dtype=object)})
    for name in SCORE_NAMES:
        out[name] = float("nan")
    out["error"] = list(errors)
    return out


def _score_strict(scorer: BatchScorer, batch: pd.DataFrame) -> pd.DataFrame:
    result = scorer(batch["text"])
    if len(result) != len(batch):
        raise ValueError(f"scorer returned {len(result)} rows for {len(batch)} texts")
    out = pd.DataFrame({"id": batch["id"].to_numpy()})
    out["sentiment"] = result["sentiment"].to_numpy()
    for name in SCORE_NAMES:
        out[name] = result[name].astype("float64").to_numpy()
    out["error"] = None
    return out


def _score_batch(scorer: BatchScorer, batch: pd.DataFrame) -> pd.DataFrame:
    """Score a batch at once; if that fails, score its rows one by one and record failures."""
    try:
        return _score_strict(scorer, batch)
    except Exception:
        pass
    rows = []
    for index in range(len(batch)):
        single = batch.iloc[index : index + 1]
        try:
            rows.append(_score_strict(scorer, single))
        except Exception as exc:
            rows.append(_empty_result(single["id"], [f"{type(exc).__name__}: {exc}"]))
    return pd.concat(rows, ignore_index=True)


def score_with_model(lines: DataFrame, scorer: BatchScorer) -> DataFrame:
    """Run ``scorer`` over Arrow batches of (id, text) in every partition.

    A batch that fails is retried row by row; a row that still fails gets null label and
    scores and its message in ``error``, and the job goes on.
    """

    # Ship this module's helpers with the task, so workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _score_batch(scorer, batch)

    return lines.select("id", "text").mapInPandas(run, MODEL_SCHEMA)


def lines_with_scores(credits: DataFrame, scores: DataFrame) -> DataFrame:
    """Credits with their line's score, both sides kept: a score with no line gives one row
    with piece and clean_speaker null. ``scores`` must hold one row per id."""
    joined = credits.select("id", "piece", "clean_speaker").join(scores, "id", "full")
    return joined.select("id", "piece", "clean_speaker", "sentiment", *SCORE_NAMES)


def scored_only(credit_scores: DataFrame) -> DataFrame:
    return credit_scores.where(F.col("sentiment").isNotNull())


def sentiment_counts(scored: DataFrame) -> DataFrame:
    """Per named speaker: scored credits and credits per label (MIXED only in the total)."""
    return label_counts(scored.where(is_named(F.col("clean_speaker"))), ["clean_speaker"])


def share_columns() -> list[Column]:
    total = F.col("total_lines")
    return [
        share(F.col("positive_lines"), total).alias("perc_positive"),
        share(F.col("negative_lines"), total).alias("perc_negative"),
        share(F.col("neutral_lines"), total).alias("perc_neutral"),
    ]


def ratio_column() -> Column:
    return guarded_ratio(F.col("positive_lines"), F.col("negative_lines")).alias("sentiment_ratio")


def label_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: rows with a label in total and per label (MIXED only in the total)."""
    label = F.col("sentiment")
    return rows.groupBy(*keys).agg(
        F.count(label).alias("total_lines"),
        F.count_if(label == "POSITIVE").alias("positive_lines"),
        F.count_if(label == "NEUTRAL").alias("neutral_lines"),
        F.count_if(label == "NEGATIVE").alias("negative_lines"),
    )


def sentiment_profile(counts: DataFrame, key: str = "clean_speaker") -> DataFrame:
    return counts.select(
        key,
        "total_lines",
        "positive_lines",
        "neutral_lines",
        "negative_lines",
        *share_columns(),
        ratio_column(),
    )
