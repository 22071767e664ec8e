"""Whitening of embeddings by shifted CholeskyQR over distributed Gram matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from custlens.llm.common import materialize
from custlens.session import ship_package
from custlens.sources.tables import read_table

PASSES = 3
COMPONENTS = 32
# Below this share of the largest variance a direction counts as having none.
NO_VARIANCE = 1e-16
# The whole-number grid that embeddings are compared on.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
GRID_LIMIT = 2.0**40


class Whitening(NamedTuple):
    """A fitted transform: ``(row - mean) @ axes`` has the identity as its covariance."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    rows: int


def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, width)


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows @ inverse(upper)`` for an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def orthogonalised(rows: np.ndarray, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Centred rows after the triangular solves of the passes so far."""
    rows = rows - mean
    for upper in factors:
        rows = solve_rows(rows, upper)
    return rows


def projected(rows: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return (rows - mean) @ axes


def gram(vectors: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``row' row`` over all rows after ``change``, which makes them ``size`` long.

    Each task adds up its own rows and emits one matrix; Spark adds the
    matrices entry by entry, so only one of them reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = change(vectors_of(batch.column(0), width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    ship_package(vectors.sparkSession)
    parts = vectors.mapInArrow(run, "part ARRAY<DOUBLE>").select(F.posexplode("part").alias("at", "value"))
    summed = {r.at: r.value for r in parts.groupBy("at").agg(F.sum("value").alias("value")).collect()}
    return np.array([summed.get(i, 0.0) for i in range(size * size)]).reshape(size, size)


def shifted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """An upper triangular R with R'R = ``matrix`` plus the smallest shift that rounding asks for."""
    shift = len(matrix) * np.finfo(float).eps * np.trace(matrix)
    while True:
        try:
            return np.linalg.cholesky(matrix + shift * np.eye(len(matrix))).T
        except np.linalg.LinAlgError:
            shift *= 10


def usable_vectors(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows whose vector has a finite number in every place, and the most frequent length (ties: the longest)."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c) < F.lit(float("inf"))))
    whole = rows.where((F.size(vector) > 0) & finite)
    widths = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return whole.where(F.size(vector) == (widths.width if widths else 0))


def fit_whitening(rows: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all rows' vectors: the leading ``components`` by falling variance.

    Each pass orthogonalises the centred rows further: their Gram matrix is
    factored, and the next pass divides by the factor.  Together the factors
    are the R of a QR decomposition; its singular vectors are the principal
    axes.  Small variances stay exact, as the covariance itself is never
    decomposed.  Only matrices of the vectors' length squared reach the driver.

    Vectors must be usable (:func:`usable_vectors`).  Repeated rows count each
    time.  Directions without variance are left out, so there may be fewer
    components; without rows there is no transform (``None``).
    """
    vectors = rows.select(F.col(vector).cast("array<double>").alias("vector"))
    places = vectors.select(F.posexplode("vector").alias("at", "value"))
    means = places.groupBy("at").agg(F.avg("value").alias("mean"), F.count("value").alias("rows")).orderBy("at").collect()
    if not means:
        return None
    mean, n, width = np.array([r.mean for r in means]), means[0].rows, len(means)
    factors: list[np.ndarray] = []
    combined = np.eye(width)
    for _ in range(PASSES):
        matrix = gram(vectors, width, partial(orthogonalised, mean=mean, factors=list(factors)), width)
        if not factors:
            matrix /= n
            if not matrix.any():
                break
        upper = shifted_cholesky(matrix)
        # The first factor also takes in 1 / sqrt(n), so that R'R is the covariance.
        factors.append(upper * (np.sqrt(n) if not factors else 1))
        combined = upper @ combined
    variances = np.zeros(width)
    if factors:
        _, spread, axes = np.linalg.svd(combined)
        variances = spread**2
    kept = np.flatnonzero(variances > NO_VARIANCE * variances.max(initial=0))[:components]
    scaled = axes[kept].T / np.sqrt(variances[kept]) if len(kept) else np.zeros((width, 0))
    return Whitening(mean, scaled, variances[kept], float(variances.sum()), n)


def whiten(rows: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """Add ``whitened``, each row's values on the model's components; all other columns pass through."""
    ship_package(rows.sparkSession)
    at, width = rows.columns.index(vector), len(model.mean)
    target = StructType([*rows.schema.fields, StructField("whitened", ArrayType(DoubleType()))])
    mean, axes = model.mean, model.axes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(target).field("whitened").type
        for batch in batches:
            values = projected(vectors_of(batch.column(at), width), mean, axes)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            made = pa.ListArray.from_arrays(ends, pa.array(values.ravel())).cast(kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=target.names)

    return rows.mapInArrow(run, target)


def identity_error(rows: DataFrame, model: Whitening, vector: str = "vector") -> float:
    """How far the covariance of the whitened rows is from the identity: its largest absolute difference."""
    size = model.axes.shape[1]
    change = partial(projected, mean=model.mean, axes=model.axes)
    covariance = gram(rows.select(vector), len(model.mean), change, size) / model.rows
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def grid_vector(vector: str) -> Column:
    """An embedding on the whole-number grid."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID_STEPS) + F.lit(GRID_ORIGIN).cast("long"))


def squared_deviation(vector: str, rows: int, sums: list[Decimal]) -> Column:
    """The exact sum of ``(rows * x - sum)^2`` over a vector of whole numbers; null beyond 64 bits."""
    known = F.array(*[F.lit(s) for s in sums])
    exact = lambda number: number.cast("decimal(19,0)")
    off = F.zip_with(vector, known, lambda x, s: (exact(x) * exact(F.lit(rows)) - s).try_cast("decimal(19,0)"))
    total = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda sum_, d: (sum_ + d * d).cast("decimal(38,0)"))
    return total.try_cast("long")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the grid, whitened: one row per vector and component."""
    rows = read_table(spark, root, "embeddings")
    in_range = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < GRID_LIMIT, F.lit(False)))
    rows = usable_vectors(rows.where(in_range), "embedding").select("vec_id", grid_vector("embedding").alias("vector"))
    rows = materialize(rows, "grid_vectors")
    model = fit_whitening(rows)
    schema = "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    if model is None:
        return spark.createDataFrame([], schema)
    places = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
    sums = [r.total for r in places.agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("total")).orderBy("at").collect()]
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    long = whiten(rows.withColumn("deviation", squared_deviation("vector", model.rows, sums)), model)
    long = long.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return long.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"),
    )
