"""Small models that are fitted on the cluster, saved as JSON and applied as SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyweave.functions.numeric import double_sql


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature, where each feature is an SQL expression."""

    intercept: float
    weights: dict[str, float]

    @property
    def is_constant(self) -> bool:
        """Whether the model is intercept-only because the training data had fewer than three labels or only one class."""
        return not self.weights

    @property
    def score_sql(self) -> str:
        """The SQL expression for a row's linear score."""
        terms = (
            f"{double_sql(weight)} * ({feature})"
            for feature, weight in self.weights.items()
        )
        return f"({' + '.join([double_sql(self.intercept), *terms])})"

    @classmethod
    def regression(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> "LinearModel":
        """Fit a ridge regression, then refit without rows whose absolute residual exceeds five times the median.

        Incorrect matches and failed redshifts produce outlier labels, which would distort a least-squares fit.
        """
        n_rows, mean = df.selectExpr("count(*)", f"nvl(avg({target}), 0)").first()
        if n_rows < 3:
            return cls(mean, {})
        ridge = LinearRegression(solver="normal", regParam=0.1 / n_rows)
        residual_sql = (
            f"abs({target} - {cls._fit(ridge, df, features, target).score_sql})"
        )
        median_residual = df.selectExpr(
            f"percentile_approx({residual_sql}, 0.5)"
        ).first()[0]
        return cls._fit(
            ridge,
            df.filter(f"{residual_sql} <= {double_sql(5 * median_residual)}"),
            features,
            target,
        )

    @classmethod
    def classifier(
        cls, df: DataFrame, features: Sequence[str], label: str
    ) -> "LinearModel":
        """Fit a logistic regression on a boolean label. The model's score is the log-odds."""
        n_true, n_false = df.selectExpr(
            f"count_if({label})", f"count_if(NOT ({label}))"
        ).first()
        if not (n_true and n_false):
            return cls(float(np.log((n_true + 1) / (n_false + 1))), {})
        estimator = LogisticRegression(regParam=3 / (n_true + n_false), tol=1e-3)
        return cls._fit(estimator, df, features, label)

    @classmethod
    def _fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        features: Sequence[str],
        label: str,
    ) -> "LinearModel":
        vector = array_to_vector(
            expr(f"CAST(array({', '.join(features)}) AS array<double>)")
        )
        model = estimator.fit(
            df.select(vector.alias("features"), expr(f"double({label}) AS label"))
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )


def compute_mean_and_covariance(
    df: DataFrame, vector_sql: str, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of a low-dimensional SQL vector expression.

    Both are derived from second moments in a single aggregation, and are zero for empty input.
    """
    mean_products = (
        df.selectExpr(f"array_append({vector_sql}, 1D) AS terms")
        .selectExpr("terms", "posexplode(terms) AS (i, first)")
        .selectExpr("i", "first", "posexplode(terms) AS (j, second)")
        .filter("j <= i")
        .groupBy("i", "j")
        .agg(expr("avg(first * second)"))
    )
    moments = np.zeros((n_dims + 1, n_dims + 1))
    for i, j, moment in mean_products.collect():
        moments[i, j] = moments[j, i] = moment
    mean = moments[n_dims, :n_dims]
    return mean, moments[:n_dims, :n_dims] - np.outer(mean, mean)


@dataclass(frozen=True)
class Projection:
    """A linear projection of mean-centred vectors onto a set of directions."""

    mean: list[float]
    directions: list[list[float]]

    def scores_sql(self, vector_sql: str) -> list[str]:
        """Return SQL expressions that project the mean-centred vector onto each direction."""
        return [
            " + ".join(
                f"({vector_sql}[{i}] - {double_sql(centre)}) * {double_sql(weight)}"
                for i, (centre, weight) in enumerate(zip(self.mean, direction))
            )
            for direction in self.directions
        ]


class PrincipalComponents(Projection):
    """A PCA projection, with components in descending order of explained variance."""

    @classmethod
    def fit(
        cls, df: DataFrame, vector_sql: str, n_dims: int, n_components: int
    ) -> "PrincipalComponents":
        """Fit PCA by eigendecomposition of the covariance matrix, which is small enough for the driver."""
        mean, covariance = compute_mean_and_covariance(df, vector_sql, n_dims)
        _, eigenvectors = np.linalg.eigh(covariance)
        components = eigenvectors.T[::-1][:n_components]
        sign_normalized = [
            axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components
        ]
        return cls(mean.tolist(), [axis.tolist() for axis in sign_normalized])
