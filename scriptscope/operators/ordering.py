"""Dense positions 1..N in a total order, without a single-partition window.

A global ``row_number()`` window moves every row into one task. Here the rows are instead
range-partitioned on the order key and sorted within each range; each row's position is the
number of rows in earlier ranges (a running sum over one count per range, a table whose size is
the number of partitions) plus its place inside its own range.

The range bounds come from a sample of the input, and the input order after a shuffle varies
between runs, so two evaluations of the same plan can cut the ranges differently. The tagged
rows are therefore written once and both the range sizes and the positions are read from that
stored copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptscope.operators.reuse import materialize

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the row's
# place inside the partition in the lower 33 bits.
_ROW_BITS = 33


def sequence_numbers(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` (bigint): 1 + the number of rows before this one in ``order``.

    ``order`` must be total (a unique key), so the numbering is deterministic.
    """
    # Without a fixed count, adaptive execution may merge neighbouring small ranges, which
    # keeps them in order.
    ranged = (
        df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_row_id"),
        ),
        "ranked_rows",
    )
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    numbered = tagged.join(F.broadcast(offsets), "_range")
    inside = F.col("_row_id") - F.shiftleft(F.col("_range").cast("bigint"), _ROW_BITS)
    position = (F.col("_offset") + inside + F.lit(1)).cast("bigint")
    return numbered.withColumn(name, position).drop("_range", "_row_id", "_offset")
