"""Embedding whitening from exact integer sums.

Entries become integers, so that sums over any number of rows are exact and don't depend on
their order. The covariance comes by polarisation: only squares are summed, those of every
dimension and of every sum of two dimensions, because

    cov(i, j) = (var(i + j) - var(i) - var(j)) / 2

Squares are taken after centring at the whole number nearest below the mean; the remaining
fraction is taken off exactly. Each task adds up its own rows and hands on one number for each
pair of dimensions, so neither the shuffle nor Spark's driver sees more than that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.texts import limit_batches
from roadlens.sources.tables import read_table

SCALE, SHIFT, LARGEST = 1024, 100_000, 2 ** 40
WHOLE = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """A fitted transform: ``n`` vectors with the sums ``sums`` by dimension; ``components``
    holds one unit eigenvector a column, by falling eigenvalue ``variances``."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def explained(self) -> np.ndarray:
        """Share of the whole variance that each component holds."""
        return self.variances / max(np.trace(self.covariance), np.finfo(float).tiny)

    def projection(self) -> np.ndarray:
        """Matrix that turns centred vectors into whitened ones; NaN for components without variance."""
        flat = self.variances <= self.variances[:1] * len(self.sums) * np.finfo(float).eps
        return self.components / np.sqrt(np.where(flat, np.nan, self.variances))

    def identity_error(self) -> float:
        """Largest absolute entry of the whitened vectors' covariance minus the identity."""
        turn = self.projection()
        turn = turn[:, ~np.isnan(turn[0])]
        return float(np.abs(turn.T @ self.covariance @ turn - np.eye(turn.shape[1])).max(initial=0))


def whole_vectors(lists: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of ``size`` entries, and their entries as integers.

    Null vectors and those with a null or non-finite entry are left out. An entry ``c`` becomes
    ``floor(1024 * c) + 100000``; scaled entries beyond 2^40 count as 2^40.
    """
    lengths = lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    places = np.flatnonzero(lengths == size)
    rows = values[np.repeat(lengths == size, np.maximum(lengths, 0))].reshape(len(places), size)
    usable = np.isfinite(rows).all(axis=1)
    scaled = np.clip(np.floor(SCALE * rows[usable]), -LARGEST, LARGEST)
    return places[usable], scaled.astype(np.int64) + SHIFT


def exact(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The numbers as machine integers if none is above ``largest``, else as unbounded ones."""
    return numbers if np.abs(numbers).max(initial=0) <= largest else numbers.astype(object)


def sum_dimensions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector size of a partition: the number of vectors and the sum of each dimension."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        lists = batch.column(0)
        for size in lists.value_lengths().unique().drop_null().to_pylist():
            rows = whole_vectors(lists, size)[1]
            n, sums = found.get(size, (0, 0))
            found[size] = n + len(rows), sums + rows.sum(axis=0).astype(object)
    for size, (n, sums) in found.items():
        yield pa.RecordBatch.from_pydict({
            "size": pa.array([size] * size, pa.int32()), "i": pa.array(range(size), pa.int32()),
            "n": pa.array([n] * size, pa.int64()), "total": pa.array(map(Decimal, sums), WHOLE)})


def square_sums(batches: Iterable[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the squares of every centred dimension (i = j) and of every sum of two dimensions."""
    size = len(centre)
    totals = [np.zeros(size - i, object) for i in range(size)]
    for batch in batches:
        rows = exact(whole_vectors(batch.column(0), size)[1] - centre, 2 ** 22)
        for i in range(size):
            pairs = rows[:, i:] + rows[:, i:i + 1]
            pairs[:, 0] = rows[:, i]
            totals[i] += (pairs * pairs).sum(axis=0).astype(object)
    for i in range(size):
        yield pa.RecordBatch.from_pydict({
            "i": pa.array([i] * (size - i), pa.int32()), "j": pa.array(range(i, size), pa.int32()),
            "total": pa.array(map(Decimal, totals[i]), WHOLE)})


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit the transform to all usable vectors of ``column``; None if there are none.

    Vectors of another length than most are left out (of equally frequent lengths, the largest
    counts). Repeated rows count each time.
    """
    lists = vectors.select(column)
    sums = (lists.mapInArrow(sum_dimensions, "size int, i int, n long, total decimal(38,0)")
            .groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "total"))).alias("sums"))
            .filter("n > 0").orderBy(F.desc("n"), F.desc("size")).first())
    if sums is None:
        return None
    n, sums = sums["n"], [int(s["total"]) for s in sums["sums"]]
    centre = [s // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    squares = (lists.mapInArrow(lambda batches: square_sums(batches, np.array(centre)), "i int, j int, total decimal(38,0)")
               .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    # n * (sum of squares) - (sum)^2 is n^2 times the variance, without any rounding.
    spread = {(i, j): n * int(total) - (rest[i] + rest[j] * (i != j)) ** 2 for i, j, total in squares}
    covariance = np.empty((len(sums), len(sums)))
    for i, j in spread:
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    axes = axes[:, order]
    axes *= np.where(axes[np.abs(axes).argmax(axis=0), range(len(order))] < 0, -1, 1)
    return Whitening(n, sums, covariance, axes, np.maximum(variances[order], 0))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whiten every usable vector: ``key``, ``deviation`` and ``whitened``, one entry a component.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)^2``. A component without
    variance has NaN. Vectors that the model can't take give no row; other columns are left out.
    """
    size, turn = len(model.sums), model.projection()
    centre = np.array([s // model.n for s in model.sums])
    rest = np.array([s % model.n for s in model.sums])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = whole_vectors(batch.column(1), size)
            rows = rows - centre
            off = exact(rows, (2 ** 62 // size) ** 0.5 // model.n - 1) * model.n - rest
            total = pa.array((off * off).sum(axis=1)) if off.dtype != object else pa.array(
                [Decimal(int(d)) for d in (off * off).sum(axis=1)], WHOLE)
            white = (rows - rest / model.n) @ turn
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), total.cast(WHOLE),
                 pa.FixedSizeListArray.from_arrays(white.ravel(), turn.shape[1]).cast(pa.list_(pa.float64()))],
                [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(
        apply, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened values of every embedding for the eight components of most variance.

    One row for each usable vector and component: vec_id, component (from 1), n, deviation,
    whitened, explained, identity_error. ``deviation`` is null where it exceeds a long, and
    ``whitened`` where the component has no variance. Without usable vectors there are no rows.
    """
    limit_batches(spark)
    vectors = read_table(spark, folder, "embeddings", ("vec_id", "embedding"))
    columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*map(F.lit, model.explained().tolist()))
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), F.nanvl("value", F.lit(None)).alias("whitened"),
                    shares[F.col("place")].alias("explained"), F.lit(model.identity_error()).alias("identity_error")))
