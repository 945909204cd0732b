"""Reports on how the raw inputs fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptscope.operators.lines import is_valid_line


def score_coverage(lines: DataFrame, raw_scores: DataFrame) -> DataFrame:
    """Ids where lines and saved score rows do not match one to one.

    status is 'orphan' (score rows, no line), 'unscored' (line, no score row), 'failed' (the
    line's score rows have no label) or 'repeated' (two or more labelled rows); score_rows is
    the id's number of score rows.
    """
    per_id = raw_scores.groupBy("id").agg(
        F.count(F.lit(1)).alias("score_rows"), F.count("sentiment").alias("_labelled")
    )
    present = lines.select("id", F.lit(True).alias("_line"))
    joined = present.join(per_id, "id", "full")
    status = (
        F.when(F.col("_line").isNull(), "orphan")
        .when(F.col("score_rows").isNull(), "unscored")
        .when(F.col("_labelled") == 0, "failed")
        .when(F.col("score_rows") >= 2, "repeated")
    )
    return joined.select(
        "id",
        status.alias("status"),
        F.coalesce(F.col("score_rows"), F.lit(0)).cast("bigint").alias("score_rows"),
    ).where(F.col("status").isNotNull())


def load_report(raw: DataFrame) -> DataFrame:
    """One row: raw rows, replayed rows, corrected ids, invalid rows, current lines, and
    current lines with a null label or text.

    Three grouped passes: by (id, ingested_at) to collapse replays, by id to find the current
    version, then a global sum of partial counts. Every aggregate buffer is fixed-width (the
    null flags are separate booleans, not a struct), so both keyed passes are hash aggregates.
    """
    valid = is_valid_line()
    versions = raw.groupBy("id", "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(~valid).alias("_invalid"),
        F.max(valid.cast("int")).alias("_valid"),
        F.any_value(F.col("character").isNull()).alias("_null_label"),
        F.any_value(F.col("text").isNull()).alias("_null_text"),
    )
    usable = F.col("_valid") == 1
    per_id = versions.groupBy("id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("_rows") - 1).alias("_replayed"),
        F.sum("_invalid").alias("_invalid"),
        F.count(F.when(F.col("ingested_at").isNotNull(), F.lit(1))).alias("_stamps"),
        F.max_by(F.col("_null_label"), F.when(usable, F.col("ingested_at"))).alias("_latest_label"),
        F.max_by(F.col("_null_text"), F.when(usable, F.col("ingested_at"))).alias("_latest_text"),
        F.max(usable.cast("int")).alias("_current"),
    )
    is_current = F.col("_current") == 1
    return per_id.agg(
        F.sum("_rows").cast("bigint").alias("raw_rows"),
        F.sum("_replayed").cast("bigint").alias("replayed_rows"),
        F.count_if(F.col("id").isNotNull() & (F.col("_stamps") >= 2)).cast("bigint").alias("corrected_ids"),
        F.sum("_invalid").cast("bigint").alias("invalid_rows"),
        F.count_if(is_current & F.col("id").isNotNull()).cast("bigint").alias("current_lines"),
        F.count_if(is_current & F.col("id").isNotNull() & F.col("_latest_label")).cast("bigint").alias("null_labels"),
        F.count_if(is_current & F.col("id").isNotNull() & F.col("_latest_text")).cast("bigint").alias("null_texts"),
    )
