"""Running credit counts per named speaker over a stream of transcript rows.

Labels are cleaned in Spark (split, strip, squish, alias join against the static alias table,
title-case). A streaming aggregation keyed by line id then keeps, in Spark's state store, the
set of credits of every version of the line seen so far, each tagged with ``seen_at``, the
timestamp of the micro-batch that delivered it (Spark fixes it per batch and logs it with the
batch's offsets, so a replayed batch sees the same value). In update mode each batch emits
only the ids it touched; for those, the version counted before the batch is the newest one
delivered by earlier batches and the version counted after is the newest one overall. When
they differ, the old version's credits get -1 and the new one's +1; late or replayed versions
change nothing. All of this is column work on the JVM side, and a batch costs state lookups
for the ids it touches only.

``foreachBatch`` sums the changes per speaker and appends them to a table partitioned by
``batch_id``; the counts are the sums of those deltas, each batch's rows counted once.
A replayed batch recomputes the same deltas from the same state.

Micro-batches must start in different milliseconds for ``seen_at`` to tell them apart; every
batch writes its offsets and commit logs, which takes far longer than that.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.operators.lines import invalid_lines, is_valid_line
from scriptscope.operators.speakers import clean_speakers, is_named
from scriptscope.streaming.upsert import NO_TABLE, append_batch


def line_versions(stream: DataFrame, aliases: DataFrame) -> DataFrame:
    """Streaming aggregate: per line id, every credit of every version seen so far, as
    ``versions`` (structs of ``ingested_at, seen_at, piece, clean_speaker``), and ``batch_at``,
    the ``seen_at`` of the current batch. Replays of a version are dropped first, so they never
    add to the set."""
    lines = stream.where(is_valid_line()).select("id", "season", "episode", "character", "ingested_at")
    lines = lines.dropDuplicates(["id", "ingested_at"])
    credits = clean_speakers(lines, aliases, keep=("ingested_at",))
    seen = credits.withColumn("seen_at", F.current_timestamp())
    entry = F.struct("ingested_at", "seen_at", "piece", "clean_speaker")
    versions = seen.groupBy("id").agg(F.collect_set(entry).alias("versions"))
    return versions.withColumn("batch_at", F.current_timestamp())


def _credits_of(versions: Column, at: Column) -> Column:
    """Distinct (piece, clean_speaker) credits of the version ingested at ``at``."""
    chosen = F.filter(versions, lambda v: v["ingested_at"] == at)

    def credit(v: Column) -> Column:
        return F.struct(v["piece"].alias("piece"), v["clean_speaker"].alias("clean_speaker"))

    return F.array_distinct(F.transform(chosen, credit))


def _signed(credits: Column, delta: int) -> Column:
    """``credits`` as (clean_speaker, delta) structs."""
    return F.transform(
        credits,
        lambda c: F.struct(
            c["clean_speaker"].alias("clean_speaker"), F.lit(delta).cast("bigint").alias("delta")
        ),
    )


def credit_changes(touched: DataFrame) -> DataFrame:
    """(clean_speaker, +1/-1) for the lines of one batch's update output whose counted version
    changed: the newest version of earlier batches is retracted, the newest overall added."""
    versions = F.col("versions")
    # Not "before": after a restart the clock may be behind that of earlier batches.
    earlier = F.filter(versions, lambda v: v["seen_at"] != F.col("batch_at"))
    after = F.array_max(F.transform(versions, lambda v: v["ingested_at"]))
    before = F.array_max(F.transform(earlier, lambda v: v["ingested_at"]))
    changed = touched.select(before.alias("_before"), after.alias("_after"), "versions").where(
        F.col("_before").isNull() | (F.col("_before") < F.col("_after"))
    )
    removed = F.when(F.col("_before").isNull(), F.array()).otherwise(
        _credits_of(versions, F.col("_before"))
    )
    signed = F.concat(_signed(removed, -1), _signed(_credits_of(versions, F.col("_after")), 1))
    changes = changed.select(F.explode(signed).alias("_c")).select("_c.clean_speaker", "_c.delta")
    return changes.where(is_named(F.col("clean_speaker")))


def store_net_changes(changes: DataFrame, deltas: str, batch_id: int) -> None:
    """Append one batch's (clean_speaker, delta) changes, summed per speaker, to ``deltas``."""
    net = changes.groupBy("clean_speaker").agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
    append_batch(net, deltas, batch_id)


class StoreDeltas:
    """``foreachBatch`` function appending each batch's net change per speaker."""

    def __init__(self, deltas: str):
        self.deltas = deltas

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store_net_changes(credit_changes(batch), self.deltas, batch_id)


def running_counts(spark: SparkSession, deltas: str) -> DataFrame:
    """Current counts: the deltas summed per speaker, each batch's rows counted once."""
    try:
        stored = spark.read.parquet(deltas)
    except AnalysisException as error:
        if error.getCondition() not in NO_TABLE:
            raise
        return spark.createDataFrame([], "clean_speaker string, n bigint")
    once = stored.dropDuplicates(["batch_id", "clean_speaker"])
    totals = once.groupBy("clean_speaker").agg(F.sum("delta").cast("bigint").alias("n"))
    return totals.where(F.col("n") > 0)


def run_counts(
    stream: DataFrame,
    deltas: str,
    quarantine: str,
    aliases: DataFrame,
    checkpoint: str,
    available_now: bool = True,
) -> list:
    """Start the counting and quarantine queries (checkpoints under ``checkpoint``)."""
    counting = (
        line_versions(stream, aliases)
        .writeStream.outputMode("update")
        .foreachBatch(StoreDeltas(deltas))
        .option("checkpointLocation", f"{checkpoint}/counts")
    )
    rejected = (
        invalid_lines(stream)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    if available_now:
        counting = counting.trigger(availableNow=True)
        rejected = rejected.trigger(availableNow=True)
    return [counting.start(), rejected.start()]
