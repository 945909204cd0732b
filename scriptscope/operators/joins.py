"""Join shapes the jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outer_pairs(many: DataFrame, few: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of ``many`` and ``few`` on ``keys``, with ``few`` the side that has only a
    handful of rows per key (episode writers, say).

    Written as ``many LEFT JOIN few`` plus the ``few`` rows whose key ``many`` lacks. The left
    join streams ``many`` and buffers only the few matching rows per key (or broadcasts ``few``),
    so a key that holds a large share of ``many`` never has to fit in one task's memory, as it
    would in a sort-merge full outer join; adaptive execution can also split it.
    Columns: ``keys``, then the other columns of ``many``, then those of ``few``.
    """
    keys = list(keys)
    many_cols = [c for c in many.columns if c not in keys]
    few_cols = [c for c in few.columns if c not in keys]
    matched = many.join(few, keys, "left")
    present = many.select(*keys).distinct()
    lonely = few.join(present, keys, "left_anti").select(
        *keys, *[F.lit(None).cast(many.schema[c].dataType).alias(c) for c in many_cols], *few_cols
    )
    return matched.select(*keys, *many_cols, *few_cols).unionByName(lonely)
