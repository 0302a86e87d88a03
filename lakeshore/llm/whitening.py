"""Principal components of embeddings, scaled to unit variance.

Entries are first rounded down to multiples of 1 / SCALE. Sums are therefore
exact and don't depend on how the rows are spread. The components are fitted to
each distinct rounded vector once, so copies don't pull them. Only sums by
dimension and one covariance matrix reach the driver, whose size depends on the
length of a vector and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import bound_batches, staged
from lakeshore.llm.eigen import leading_eigenpairs
from lakeshore.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
_LONG = (1 << 63) - 1
WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def _finite(vector: Column) -> Column:
    inside = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(inside, F.lit(False))


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def dimension_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and the exact sum of every dimension of the integer column ``x``."""
    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        n, total = 0, None
        for batch in batches:
            own = _matrix(batch.column(0))
            if len(own):
                # High and low halves are added apart, so no sum leaves 64 bits.
                high, low = (own >> 32).sum(0), (own & 0xFFFFFFFF).sum(0)
                sums = [(int(a) << 32) + int(b) for a, b in zip(high, low)]
                n, total = n + len(own), sums if total is None else [a + b for a, b in zip(total, sums)]
        if n:
            from decimal import Decimal

            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total), pa.int64()),
                 pa.array([Decimal(x) for x in total], pa.decimal128(38, 0))], ["dimension", "n", "total"])

    parts = vectors.select("x").mapInArrow(add, "dimension int, n long, total decimal(38,0)")
    rows = parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return (rows[0]["n"], [int(row["total"]) for row in rows]) if rows else (0, [])


def summed_products(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of y'y, where y is ``change(x)`` preceded by a one.

    Each task sends one small matrix, by rows; equal rows are added in Spark.
    """
    def multiply(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            if len(batch):
                own = change(_matrix(batch.column(0)))
                own = np.column_stack((np.ones(len(own)), own))
                total += own.T @ own
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(width + 1), width + 1), pa.int32()),
                 pa.array(np.tile(np.arange(width + 1), width + 1), pa.int32()), pa.array(total.ravel())], ["i", "j", "part"])

    parts = vectors.select("x").mapInArrow(multiply, "i int, j int, part double")
    sums, found = np.zeros((width + 1, width + 1)), parts.groupBy("i", "j").agg(F.sum("part").alias("part")).toArrow()
    sums[found["i"].to_numpy(), found["j"].to_numpy()] = found["part"].to_numpy()
    return sums


def covariance(sums: np.ndarray) -> np.ndarray:
    """Covariance, divisor n, of nearly centred rows; what is left of their mean is taken off."""
    mean = sums[0, 1:] / sums[0, 0]
    return sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)


def squared_deviation(x: np.ndarray, n: int, totals: list[int]) -> list[int | None]:
    """Exact sum over dimensions of (n * x - total) squared; None beyond 64 bits."""
    most = n * int(np.abs(x.astype(float)).max(initial=0) + 1) + max(map(abs, totals))
    if len(totals) * most ** 2 <= _LONG:
        return ((n * x - np.array(totals)) ** 2).sum(1).tolist()
    exact = [sum((n * value - total) ** 2 for value, total in zip(row, totals)) for row in x.tolist()]
    return [value if value <= _LONG else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, embedding) and leading component.

    ``whitened`` is the row's place along the component, in standard deviations
    of the distinct vectors; ``explained`` the component's share of all variance;
    ``n`` the number of distinct vectors; ``deviation`` the exact squared distance
    of n times the rounded vector from the sum of all, null where that leaves 64
    bits; ``identity_error`` how far the covariance of all whitened values is from
    the identity, at most.

    A vector that is null, holds a null or non-finite entry, is empty, or has
    another length than most (of equally frequent lengths, the least) takes no
    part. Repeated rows all return. Components without variance are left out, so
    an empty table, or one with a single distinct vector, gives no rows. Other
    columns are ignored.
    """
    bound_batches(vectors.sparkSession)
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("e")).where(_finite(F.col("e")) & (F.size("e") > 0))
    lengths = usable.groupBy(F.size("e").alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    width = lengths[0]["length"] if lengths else 0
    rounded = usable.where(F.size("e") == width).select("vec_id", F.transform("e", lambda c: F.floor(c * SCALE)).alias("x"))
    distinct = staged(rounded.select("x").distinct())
    n, totals = dimension_sums(distinct)
    if not n:
        return vectors.sparkSession.createDataFrame([], WHITENED_SCHEMA)
    mean = np.array([total / n for total in totals])
    spread = covariance(summed_products(distinct, lambda x: x - mean, width))
    values, axes = leading_eigenpairs(spread, components)
    # What rounding alone can leave of an eigenvalue is no variance.
    real = values > width * np.finfo(float).eps * max(float(np.trace(spread)), np.finfo(float).tiny)
    values, axes = values[real], axes[real]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], WHITENED_SCHEMA)
    projection, explained = axes.T / np.sqrt(values), values / np.trace(spread)
    whitened = covariance(summed_products(distinct, lambda x: (x - mean) @ projection, len(values)))
    error = float(np.abs(whitened - np.eye(len(values))).max())

    def project(batches: Iterator) -> Iterator:
        import pyarrow as pa

        count = len(values)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()).take(pa.array(each)),
                 pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()), pa.array(np.full(len(each), n)),
                 pa.array(squared_deviation(x, n, totals), pa.int64()).take(pa.array(each)),
                 pa.array(((x - mean) @ projection).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rounded.mapInArrow(project, WHITENED_SCHEMA)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their four leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
