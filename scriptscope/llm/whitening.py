"""Whiten vectors of whole numbers: uncorrelated components of variance one.

Collections of embeddings hold many exact copies. Equal vectors are therefore grouped first, and all
further work is done once for each different vector: a weighted covariance, centred before it is
multiplied out, and the projection on its components. The result is joined back to the rows. Each
different vector weighs one, or as much as it has copies.

Vectors that are null or hold a null are left out. Vectors of different lengths are sets of their own.
Components without variance cannot be whitened and are left out, so a set of equal vectors gives no
rows. Entries are whole numbers of at most 2^40 in size, so that sums stay exact; larger ones count
as that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptscope.operators.reuse import materialize

COMPONENTS = 16
LARGEST = 1 << 40
# Vectors with more than this share of all rows are joined by broadcasting them: at most COMMON.
COMMON = 1000
# Tasks that add up the sums of all others.
MERGES = 32
# Variances below this share of the largest are rounding errors.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Weight and sums of the fitted vectors; ``directions`` are scaled to variance one."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance to the mean, exact."""
        return self.n * x - self.sums


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows of equal vector length with their vectors as a matrix."""
    for batch in batches:
        for _, rows in batch.groupby(batch["x"].map(len)):
            yield rows, np.stack(rows["x"].tolist())


def _added_up(
    vectors: DataFrame, kind: type, value: Callable[[pd.DataFrame, np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Per vector length, the sum of ``value`` over all blocks of ``vectors``.

    Tasks add up their own blocks, a few more tasks those sums; the driver gets ``MERGES`` at most.
    """

    def packed(totals: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame(
            {"size": list(totals), "total": [t.tobytes() for t in totals.values()]}
        )

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for rows, x in _blocks(batches):
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + value(rows, x)
        yield packed(totals)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, total in zip(batch["size"], batch["total"], strict=True):
                totals[size] = totals.get(size, 0) + np.frombuffer(total, kind)
        yield packed(totals)

    layout = "size int, total binary"
    parts = vectors.mapInPandas(own, layout).repartition(MERGES).mapInPandas(merged, layout)
    found: dict[int, np.ndarray] = {}
    for row in parts.toLocalIterator():
        found[row["size"]] = found.get(row["size"], 0) + np.frombuffer(row["total"], kind)
    return found


def fit(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Per vector length, the whitening of the vectors ``x`` under their ``weight``."""
    sums = _added_up(
        distinct,
        np.int64,
        lambda rows, x: np.append(rows["weight"].sum(), (x * rows[["weight"]].to_numpy()).sum(0)),
    )
    models = {
        size: Whitening(int(s[0]), s[1:], np.empty((0, size)), np.empty(0)) for size, s in sums.items()
    }

    def products(rows: pd.DataFrame, x: np.ndarray) -> np.ndarray:
        model = models[x.shape[1]]
        centred = model.centred(x) / model.n
        return ((centred * rows[["weight"]].to_numpy()).T @ centred).ravel()

    for size, total in _added_up(distinct, np.float64, products).items():
        model = models[size]
        covariance = total.reshape(size, size) / model.n
        variances, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-variances)[:components]
        order = order[variances[order] > NO_VARIANCE * np.abs(variances).max(initial=0)]
        model.directions = vectors.T[order] / np.sqrt(variances[order])[:, None]
        model.explained = variances[order] / np.trace(covariance)
    return models


def _whitened(distinct: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """``distinct`` with ``deviation`` and ``whitened``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, x in _blocks(batches):
            model = models[x.shape[1]]
            centred = model.centred(x)
            far = np.square(centred.astype(np.float64)).sum(1) >= 2.0**63 * (1 - 1e-9)
            deviation = pd.array(np.square(centred).sum(1), "Int64")
            deviation[far] = pd.NA
            values = list(centred / model.n @ model.directions.T)
            yield rows.assign(deviation=deviation, whitened=values)

    return distinct.mapInPandas(
        run,
        "x array<bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>",
    )


def _identity_errors(whitened: DataFrame) -> dict[int, float]:
    """Per vector length, how far the covariance of ``whitened`` is from the identity."""

    def products(rows: pd.DataFrame, x: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(rows)), np.stack(rows["whitened"].tolist())])
        return ((z * rows[["weight"]].to_numpy()).T @ z).ravel()

    errors = {}
    for size, total in _added_up(whitened, np.float64, products).items():
        sums = total.reshape((round(len(total) ** 0.5), -1)) / total[0]
        covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
        errors[size] = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    return errors


def whiten(vectors: DataFrame, components: int = COMPONENTS, count_copies: bool = False) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``x``: array of bigint) and component.

    Columns: ``vec_id``; ``component``, from 1 by falling variance; ``n``, the weight of all fitted
    vectors; ``deviation``, the squared distance from the mean times ``n`` squared (exact; null if no
    bigint holds it); ``whitened``, the value of the component; ``explained``, the component's share
    of the variance; ``identity_error``, the largest difference between the covariance of all
    whitened values and the identity.
    """
    spark = vectors.sparkSession
    bound = F.lit(LARGEST)
    rows = vectors.where(F.forall("x", lambda v: v.isNotNull())).select(
        "vec_id", F.transform("x", lambda v: F.greatest(-bound, F.least(v, bound))).alias("x")
    )
    copies = rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    distinct = materialize(copies.withColumn("weight", weight), "different_vectors")
    models = fit(distinct, components)
    whitened = materialize(_whitened(distinct, models), "whitened_vectors")
    errors = _identity_errors(whitened)
    shares = [
        (size, k + 1, model.n, float(share), errors[size])
        for size, model in models.items()
        for k, share in enumerate(model.explained)
    ]
    described = spark.createDataFrame(
        shares, "size int, component int, n bigint, explained double, identity_error double"
    )
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    values = whitened.select("x", "copies", "deviation", "whitened")
    common = F.broadcast(values.where(F.col("copies") > total // COMMON))
    others = rows.join(common.select("x"), "x", "left_anti")
    joined = rows.join(common, "x").unionByName(
        others.join(values.where(F.col("copies") <= total // COMMON), "x")
    )
    return (
        joined.select(
            "vec_id",
            F.size("x").alias("size"),
            "deviation",
            F.posexplode("whitened").alias("component", "whitened"),
        )
        .withColumn("component", F.col("component") + 1)
        .join(F.broadcast(described), ["size", "component"])
        .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    )
