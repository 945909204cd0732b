"""Saved per-line sentiment scores: validation, de-duplication, and CSV or Parquet storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.sources.tables import SCORE_COLUMNS, require_columns

LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")
SCORE_NAMES = ("mixed", "negative", "neutral", "positive")
SCORE_CSV_SCHEMA = "id bigint, sentiment string, mixed double, negative double, neutral double, positive double"
SUM_TOLERANCE = 1e-6


def is_valid_score() -> Column:
    """A labelled row needs a known label and four scores in [0, 1] summing to 1.

    A row without a label is a failed scoring and is kept whatever its scores.
    """
    scores = [F.col(name) for name in SCORE_NAMES]
    complete = F.lit(True)
    for s in scores:
        complete = complete & s.isNotNull() & (s >= 0.0) & (s <= 1.0)
    total = scores[0] + scores[1] + scores[2] + scores[3]
    labelled = F.col("sentiment").isin(list(LABELS)) & complete & (F.abs(total - 1.0) <= SUM_TOLERANCE)
    return F.col("id").isNotNull() & F.coalesce(F.col("sentiment").isNull() | labelled, F.lit(False))


def invalid_scores(raw: DataFrame) -> DataFrame:
    return raw.where(~is_valid_score())


def saved_scores(raw: DataFrame) -> DataFrame:
    """One valid score row per id (rows of one id are identical, so any of them).

    Every column is taken from the row with the greatest hash of the whole row, so the picked
    values always come from one row. The label travels as its position in ``LABELS`` (valid
    labels are known or null), which keeps every aggregate buffer fixed-width: Spark hash
    aggregates the scores, combining copies map-side, instead of sorting them.
    """
    require_columns(raw, SCORE_COLUMNS, "line_scores")
    valid = raw.select(*SCORE_COLUMNS).where(is_valid_score())
    code = F.array_position(F.array(*[F.lit(label) for label in LABELS]), F.col("sentiment"))
    coded = valid.select(
        "id",
        F.when(F.col("sentiment").isNotNull(), code).cast("int").alias("_label"),
        *SCORE_NAMES,
        F.xxhash64(*SCORE_COLUMNS).alias("_pick"),
    )
    per_id = coded.groupBy("id").agg(
        F.max_by("_label", "_pick").alias("_label"),
        *[F.max_by(name, "_pick").alias(name) for name in SCORE_NAMES],
    )
    label = F.lit(None).cast("string")
    for position, name in enumerate(LABELS, start=1):
        label = F.when(F.col("_label") == position, F.lit(name)).otherwise(label)
    return per_id.select("id", label.alias("sentiment"), *SCORE_NAMES)


def write_score_table(scores: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write scores without any text column to a new ``path`` (an existing path is an error).

    CSV files get a header, and null fields are written as empty fields that read back as null.
    """
    table = scores.select(*SCORE_COLUMNS)
    writer = table.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def append_score_table(scores: DataFrame, path: str) -> None:
    """Add score rows to the Parquet table at ``path``; existing files are left untouched."""
    scores.select(*SCORE_COLUMNS).write.mode("append").parquet(path)


def read_score_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a score table. CSV may carry a leading row-name column, which is dropped, and
    writes missing values as empty or ``NA``; both read back as null."""
    if fmt != "csv":
        return spark.read.parquet(path).select(*SCORE_COLUMNS)
    header = spark.read.option("header", True).csv(path).columns
    names = [c for c in header]
    raw = spark.read.csv(path, header=True, nullValue="NA", inferSchema=False)
    lowered = {c.lower(): c for c in names}
    out = []
    for name, kind in SCORE_COLUMNS.items():
        source = lowered.get(name)
        if source is None:
            raise ValueError(f"score CSV at {path} lacks column {name}")
        out.append(F.when(F.col(source) == "", None).otherwise(F.col(source)).cast(kind).alias(name))
    return raw.select(*out)
