"""Versions of stored results in one lasting folder, of which readers see the newest complete one.

A version is written to a folder of its own and published afterwards by one small file. Until then
readers keep the version before it, so a run that fails changes nothing for them. A version counts
even if all its tables are empty.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "published_at timestamp, version string"


def new_version(target: str) -> str:
    """A new folder for the next version of what is kept in ``target``."""
    stamp = dt.datetime.now(dt.UTC).strftime("v%Y%m%dT%H%M%S.%f")
    return f"{target.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make the folder ``version`` (from ``new_version``) the one that readers see."""
    target, name = version.rsplit("/", 1)
    now = spark.range(1).select(F.current_timestamp().alias("published_at"))
    now.coalesce(1).write.parquet(f"{target}/published/{name}")


def current_version(spark: SparkSession, target: str) -> str:
    """The folder of the version published last."""
    published = spark.read.schema(_PUBLISHED).parquet(f"{target.rstrip('/')}/published")
    newest = published.agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]
    return f"{target.rstrip('/')}/version={newest}"
