"""Speaker alias tables: cleaned label -> correct name, an empty target meaning "no speaker"."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.sources.tables import ALIAS_COLUMNS, read_table, require_columns

ALIAS_CSV_SCHEMA = "alias_speaker_name string, correct_name string"


def load_aliases(raw: DataFrame) -> DataFrame:
    """Aliases with a null target read as '' and a ``suppressed`` flag.

    A repeated alias key fails the job: rows are grouped by key, and a key with more than one
    row raises an error when the plan runs, so no result is returned. The grouping runs over
    the small alias table only, in the same plan that broadcasts it.
    """
    require_columns(raw, ALIAS_COLUMNS, "speaker_aliases")
    per_key = raw.groupBy("alias_speaker_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("correct_name").alias("correct_name")
    )
    # The check is a filter, so it runs whatever columns the reader of the result asks for.
    unique = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.lit("speaker alias table repeats an alias_speaker_name")).cast("boolean"),
    ).otherwise(F.lit(True))
    target = F.coalesce(F.col("correct_name"), F.lit(""))
    return per_key.where(unique).select(
        "alias_speaker_name",
        target.alias("correct_name"),
        (target == "").alias("suppressed"),
    )


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return load_aliases(read_table(spark, folder, "speaker_aliases", ALIAS_COLUMNS))


def read_alias_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column alias CSV with a header; columns are taken by position.

    CRLF line ends, quoted fields and a missing final newline are handled by the CSV reader.
    An empty target field arrives as null, which ``load_aliases`` turns into ''.
    """
    raw = spark.read.csv(path, header=True, schema=ALIAS_CSV_SCHEMA, enforceSchema=True)
    return load_aliases(raw)
