"""Table layouts and a Parquet reader that checks them.

A table in a folder is the Parquet data set ``<folder>/<name>.parquet`` (a file or a directory
of part files). Only the columns a job names are read, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Required columns and their Spark SQL types, per table.
TRANSCRIPT_COLUMNS = {
    "id": "bigint",
    "season": "int",
    "episode": "int",
    "character": "string",
    "text": "string",
    "text_w_direction": "string",
    "episode_name": "string",
    "director": "string",
    "writer": "string",
    "imdb_rating": "double",
    "ingested_at": "timestamp",
}
ALIAS_COLUMNS = {"alias_speaker_name": "string", "correct_name": "string"}
SCORE_COLUMNS = {
    "id": "bigint",
    "sentiment": "string",
    "mixed": "double",
    "negative": "double",
    "neutral": "double",
    "positive": "double",
}
STOP_WORD_COLUMNS = {"word": "string", "lexicon": "string"}
ROLE_COLUMNS = {"writer": "string", "clean_speaker": "string"}
LEXICON_COLUMNS = {"word": "string", "polarity": "int"}


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def require_columns(df: DataFrame, columns: dict[str, str], table: str) -> DataFrame:
    """Check that ``df`` has every column of ``columns`` with its type; return it unchanged."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, kind in columns.items():
        if name not in found:
            problems.append(f"missing column {name} ({kind})")
        elif found[name] != kind and not (kind == "timestamp" and found[name] == "timestamp_ntz"):
            problems.append(f"column {name} is {found[name]}, expected {kind}")
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: dict[str, str] | None = None
) -> DataFrame:
    """Read table ``name`` of ``folder``, check its layout and keep only the checked columns."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is None:
        return df
    require_columns(df, columns, name)
    return df.select(*columns)
