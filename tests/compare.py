"""Compare a Spark result with a DuckDB reference query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("script_lines", "line_scores", "speaker_aliases", "stop_words", "sentiment_lexicon", "writer_roles")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if math.isinf(value):
            return value
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.UTC).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    picked = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in picked) for row in result.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str) -> None:
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
        f"  expected but missing: {missing}\n  returned but unexpected: {extra}"
    )
