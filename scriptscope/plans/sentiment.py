"""Jobs that score lines and profile how positive each speaker is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.operators import conversations, sentiment, writers
from scriptscope.operators import mood as moods
from scriptscope.operators.audits import score_coverage
from scriptscope.operators.ordering import sequence_numbers
from scriptscope.operators.presence import episode_list
from scriptscope.operators.reuse import materialize
from scriptscope.operators.speakers import named_speakers
from scriptscope.operators.sentiment_model import (
    classify_lines,
    fit_classifier,
    label_quality,
    labelled_lines,
    predict_held_out,
    train_classifier,
    with_features,
)
from scriptscope.plans.inputs import EPISODE_COLUMNS, Tables
from scriptscope.sources.scores import (
    append_score_table,
    invalid_scores,
    read_score_table,
    saved_scores,
    write_score_table,
)
from scriptscope.sources.storage import new_folder
from scriptscope.sources.versions import new_version, publish

# Label count columns of a sentiment profile.
LABEL_COUNTS = ("total_lines", "positive_lines", "neutral_lines", "negative_lines")


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Label and four scores for every current line, by the lexicon rule, once per line."""
    tables = Tables(spark, folder, ("text",))
    return sentiment.score_lines(tables.lines, tables.lexicon())


def write_scores(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score every line once and save the scores, without text; returns the rows read back.

    ``target`` is the folder of a lasting score table (default: a new one). Writing again adds a
    version that replaces the earlier ones; ``current_version`` finds it for later reads and for
    ``append_new_scores``.
    """
    path = new_version(target or new_folder(spark, "line_scores"))
    write_score_table(score_sentiment(spark, folder), path)
    publish(spark, path)
    return read_score_table(spark, path)


def load_saved_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Valid saved scores, one row per id; invalid rows are written to a quarantine table."""
    raw = Tables(spark, folder).raw_scores()
    invalid_scores(raw).write.mode("errorifexists").parquet(
        f"{new_folder(spark, 'score_quarantine')}/rows"
    )
    return saved_scores(raw)


def append_new_scores(spark: SparkSession, folder: str, saved_path: str) -> DataFrame:
    """Score the current lines that have no row in the saved score table at ``saved_path`` and
    append them to it; returns the appended rows.

    The new rows are first written to a staging table of their own and read back, so the
    returned rows stay the same after the append (a lazy plan would find them saved already).
    """
    tables = Tables(spark, folder, ("text",))
    saved = saved_scores(read_score_table(spark, saved_path))
    fresh = sentiment.score_lines(
        sentiment.unscored_lines(tables.lines, saved), tables.lexicon()
    )
    staging = f"{new_folder(spark, 'new_scores')}/scores"
    write_score_table(fresh, staging)
    staged = read_score_table(spark, staging)
    append_score_table(staged, saved_path)
    return staged


def score_with_model(
    spark: SparkSession, folder: str, scorer: sentiment.BatchScorer | None = None
) -> DataFrame:
    """Score every current line with a trained classifier.

    By default the classifier is trained on the saved labels in Spark ML and runs there. A
    ``scorer`` of the caller's own runs in Arrow batches instead; rows it fails on get a null
    label and an ``error`` message.
    """
    tables = Tables(spark, folder, ("text",))
    if scorer is not None:
        return sentiment.score_with_model(tables.lines, scorer)
    return classify_lines(tables.lines, train_classifier(tables.lines, tables.scores()))


def train_sentiment_classifier(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a classifier on all saved labels, save it, and report its quality on unseen lines.

    The saved Spark ML model goes to the new path ``target`` (default: a new folder). The quality
    comes from classifiers that never saw the lines they are judged on.
    """
    tables = Tables(spark, folder, ("text",))
    # Three classifiers learn from these lines, each in many passes.
    labelled = with_features(labelled_lines(tables.lines, tables.scores())).where("_worded").drop("text")
    labelled = materialize(labelled, "labelled_lines")
    if model := fit_classifier(labelled):
        model.save(target or f"{new_folder(spark, 'sentiment_classifier')}/model")
    return label_quality(predict_held_out(labelled))


def speaker_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """How often each two speakers talk with each other, and how positive their replies are."""
    tables = Tables(spark, folder)
    return conversations.conversations(tables.credits(), tables.scores())


def speaker_mood_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each speaker grows more positive or more negative over the show, with the error."""
    tables = Tables(spark, folder)
    return moods.mood_trend(named_speakers(tables.credits()), tables.scores(), episode_list(tables.lines))


def _credit_scores(tables: Tables) -> DataFrame:
    return sentiment.lines_with_scores(tables.credits(), tables.scores())


def lines_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every credit with its line's saved score, and scores without a line."""
    return _credit_scores(Tables(spark, folder))


def scored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Credits whose line has a saved sentiment label."""
    return sentiment.scored_only(_credit_scores(Tables(spark, folder)))


def _counts(tables: Tables) -> DataFrame:
    # Credits without a score drop out of the counts, so an inner join gives the same rows
    # as the full join followed by the label filter, and lets the planner skip the outer side.
    credits = tables.credits().select("id", "clean_speaker")
    scores = tables.scores().where(F.col("sentiment").isNotNull()).select("id", "sentiment")
    return sentiment.sentiment_counts(credits.join(scores, "id", "inner"))


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per named speaker: scored credits in total and per label."""
    return _counts(Tables(spark, folder))


def sentiment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per named speaker: positive, negative and neutral shares of its scored credits."""
    return _counts(Tables(spark, folder)).select("clean_speaker", *sentiment.share_columns())


def sentiment_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per named speaker: positive over negative credits, defined for zero denominators."""
    return _counts(Tables(spark, folder)).select("clean_speaker", sentiment.ratio_column())


def _profile(tables: Tables) -> DataFrame:
    return sentiment.sentiment_profile(_counts(tables))


def speaker_sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Scored credits, label counts, shares and positive-to-negative ratio per named speaker."""
    return _profile(Tables(spark, folder))


def order_by_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled speakers with a position by rising positive-to-negative ratio."""
    profile = _profile(Tables(spark, folder))
    order = [F.col("sentiment_ratio").asc_nulls_last(), F.col("clean_speaker").asc()]
    return sequence_numbers(profile, order, "position").select(
        "clean_speaker", "sentiment_ratio", "position"
    )


def sentiment_ranking(spark: SparkSession, folder: str, more_than: int = 500) -> DataFrame:
    """Speakers with over ``more_than`` scored credits by rising ratio, flagged when positive
    credits outnumber negative ones."""
    profile = _profile(Tables(spark, folder)).where(F.col("total_lines") > more_than)
    order = [F.col("sentiment_ratio").asc_nulls_last(), F.col("clean_speaker").asc()]
    ranked = sequence_numbers(profile, order, "position")
    return ranked.select(
        "clean_speaker",
        "total_lines",
        "sentiment_ratio",
        (F.col("sentiment_ratio") > 1).alias("net_positive"),
        "position",
    )


def writer_sentiment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of the lines of each writer's episodes: scored lines, label counts, shares and
    positive-to-negative ratio per writer.

    Each current line with a saved label counts once, whoever speaks it; every co-writer of the
    episode gets full credit, and an episode listed twice in its metadata counts twice. Labels
    are counted per episode first, so the join pairs a few writer rows with one row per episode.
    """
    tables = Tables(spark, folder, EPISODE_COLUMNS)
    scores = tables.scores().where(F.col("sentiment").isNotNull()).select("id", "sentiment")
    # One pass over the current lines gives, per episode attribute row, both its label counts
    # and the writer list; it is stored since both sides read it, so the lines are
    # de-duplicated once.
    labelled = tables.lines.join(scores, "id", "left")
    per_row = materialize(sentiment.label_counts(labelled, EPISODE_COLUMNS), "episode_labels")
    per_episode = (
        per_row.groupBy("season", "episode")
        .agg(*[F.sum(c).alias(c) for c in LABEL_COUNTS])
        .where(F.col("total_lines") > 0)
    )
    episode_writers = writers.explode_writers(per_row)
    paired = per_episode.join(episode_writers, ["season", "episode"], "inner")
    copies = F.col("n")
    totals = paired.groupBy("writer").agg(
        *[F.sum(copies * F.col(c)).cast("bigint").alias(c) for c in LABEL_COUNTS]
    )
    return sentiment.sentiment_profile(totals, "writer")


def score_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where saved scores and current lines do not match one to one, with the reason."""
    tables = Tables(spark, folder, ())
    return score_coverage(tables.lines, tables.raw_scores())

