"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

A vector is *valid* unless it is null, is empty, or has a null or non-finite entry. Vectors are centred before
multiplication to avoid losing precision to a large common offset. Driver memory depends only on the vector dimension.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, size
from pyspark.sql.types import IntegralType

from skyweave.functions.numeric import is_finite_sql
from skyweave.llm.row_blocks import RowBlocks
from skyweave.sources.scratch import materialize, scratch_scope

# Variances below this fraction of the largest are numerically zero and cannot be scaled to 1.
_NEGLIGIBLE_VARIANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Count, per-dimension sums (exact for integers) and population covariance of a set of vectors."""

    n: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return _mean(self.sums, self.n)

    @classmethod
    def of(cls, vectors: DataFrame) -> "Moments":
        """Compute the moments of a materialized ``vector`` column. Vectors must be valid and of equal length."""
        if not (n := vectors.count()):
            return cls(0, [], np.zeros((0, 0)))
        is_integral = isinstance(
            vectors.schema["vector"].dataType.elementType, IntegralType
        )
        sum_expr = F.sum(col("col").cast("decimal(38, 0)" if is_integral else "double"))
        sums_df = vectors.select(posexplode("vector")).groupBy("pos").agg(sum_expr)
        sums = [
            int(value) if is_integral else value
            for _, value in sorted(sums_df.collect())
        ]
        with scratch_scope(vectors.sparkSession):
            return cls(
                n, sums, RowBlocks(vectors, "vector", _mean(sums, n)).scatter() / n
            )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: input moments, top ``variances`` in descending order, and unit ``axes`` as columns."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int | None = None, column: str = "embedding"
    ) -> "Whitening":
        """Fit on the deduplicated valid vectors, so that duplicates do not bias the principal axes.

        Only vectors of the most common length are used, with ties going to the longer. Zero-variance directions are
        dropped, so there may be fewer than ``n_components``, and none with fewer than two distinct vectors. Each axis
        is signed so its largest-magnitude entry is positive. Axes of equal variance form an arbitrary orthogonal basis.
        """
        with scratch_scope(df.sparkSession):
            vectors = materialize(
                _filter_valid_vectors(df, column)
                .select(col(column).alias("vector"))
                .distinct()
            )
            width_counts = vectors.groupBy(size("vector").alias("width")).count()
            width = width_counts.selectExpr(
                "max_by(width, struct(count, width))"
            ).first()[0]
            moments = Moments.of(vectors.filter(size("vector") == lit(width)))
        variances, axes = np.linalg.eigh(moments.covariance)
        top_indices = np.flatnonzero(
            variances > _NEGLIGIBLE_VARIANCE * variances.max(initial=0)
        )[::-1][:n_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(moments, variances[top_indices], axes[:, top_indices] * signs)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows with a valid vector of the fitted length and add a ``whitened`` column.

        It has one entry per component and replaces any column of that name. Duplicate rows and null ids are preserved.
        """
        df = _filter_valid_vectors(df, column).filter(
            size(column) == len(self.moments.sums)
        )
        if not len(self.variances) or df.isEmpty():
            return df.withColumn("whitened", array().cast("array<double>"))
        return RowBlocks(df, column, self.moments.mean).times(
            self.axes / np.sqrt(self.variances), "whitened"
        )


def identity_error(whitened_df: DataFrame, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and identity, over distinct vectors.

    This measures rounding error on the training data and drift on other data. Returns 0 for empty input.
    """
    with scratch_scope(whitened_df.sparkSession):
        distinct_df = (
            whitened_df.filter("size(whitened) > 0")
            .select(column, "whitened")
            .dropDuplicates([column])
        )
        covariance = Moments.of(
            materialize(distinct_df.selectExpr("whitened AS vector"))
        ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _filter_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.filter(
        f"size(`{column}`) > 0 AND forall(`{column}`, entry -> {is_finite_sql('double(entry)')})"
    )


def _mean(sums: list[int] | list[float], n: int) -> np.ndarray:
    return np.array([total / n for total in sums])
