"""Store an intermediate result once when several parts of a plan read it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scriptscope.sources.storage import new_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint directory and read it back.

    These folders lie under ``intermediate``, apart from results, and may expire once no job that
    was running when they were written is left.

    Used for small aggregates that a plan reads several times (a scalar subquery and the main
    query, say): without it each reader recomputes the whole lineage from the raw tables. The
    written table also cuts the lineage, so a lost executor never forces that recomputation.
    """
    path = f"{new_folder(df.sparkSession, f"intermediate/{name}")}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
