"""L1-penalised linear regression (lasso), fitted from moments that Spark computes in one pass.

The squared error of a linear model depends on the data only through means and covariances. A single
scan therefore covers every penalty, feature subset and cross-validation fold, whereas MLlib's
``CrossValidator`` would scan the data twice for each combination.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.numeric import lookup_value
from meterlab.operators.moments import Moments, compute_group_moments, compute_moments

MAX_STEPS = 10_000
OPTIMALITY_TOLERANCE = 1e-10

# Keeps the Newton system non-singular when two features are identical.
_DAMPING = 1e-12


class LinearModel(NamedTuple):
    """An intercept and a weight per feature."""

    intercept: float
    weights: Mapping[str, float]


def linear_prediction(
    models: Mapping[int, LinearModel], meter: Column, features: Sequence[str]
) -> Column:
    """Score each row with its meter's model. The result is null if there is no model or a feature is null."""
    predictions = {
        meter_code: sum(
            (F.col(name) * model.weights[name] for name in features),
            F.lit(model.intercept),
        )
        for meter_code, model in models.items()
    }
    return lookup_value(meter, predictions).cast("double")


@dataclass(frozen=True)
class RegressionProblem:
    """Sufficient statistics for least squares: means and covariances of ``features``, with the target last."""

    features: Sequence[str]
    row_count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_moments(
        cls, features: Sequence[str], moments: Moments
    ) -> RegressionProblem:
        row_count = int(moments.rows[0, 0])
        if (moments.rows != row_count).any():
            raise ValueError("a linear model needs rows without missing values")
        return cls(
            features,
            row_count,
            moments.means[:, 0],
            moments.products / max(row_count, 1),
        )

    @classmethod
    def measure(
        cls, rows: DataFrame, features: Sequence[str], target: str
    ) -> RegressionProblem:
        return cls.from_moments(features, compute_moments(rows, [*features, target]))

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each feature, or 1 for a constant feature."""
        stddevs = np.sqrt(np.diag(self.covariance)[:-1])
        return np.where(stddevs > 0, stddevs, 1.0)

    def standardized(self) -> RegressionProblem:
        """Return the problem with every feature scaled to zero mean and unit variance."""
        scale = np.append(self.deviations, 1.0)
        means = np.append(np.zeros(len(self.features)), self.means[-1])
        return RegressionProblem(
            self.features,
            self.row_count,
            means,
            self.covariance / np.outer(scale, scale),
        )

    def lasso(
        self, penalty: float, features: Sequence[str] | None = None
    ) -> LinearModel:
        """Minimise half the mean squared error plus ``penalty`` times the L1 norm of the weights."""
        names = list(self.features if features is None else features)
        indices = [self.features.index(name) for name in names]
        weights = _solve_lasso(
            self.covariance[np.ix_(indices, indices)],
            self.covariance[indices, -1],
            penalty,
        )
        return LinearModel(
            float(self.means[-1] - weights @ self.means[indices]),
            dict(zip(names, weights.tolist())),
        )

    def rmse(self, model: LinearModel) -> float:
        """Return the root mean squared error of ``model`` on this dataset."""
        residual_weights = np.array(
            [*(model.weights.get(name, 0.0) for name in self.features), -1.0]
        )
        bias = model.intercept + residual_weights @ self.means
        return float(
            np.sqrt(
                max(residual_weights @ self.covariance @ residual_weights, 0.0)
                + bias**2
            )
        )


def compute_regression_per_meter(
    rows: DataFrame, features: Sequence[str], target: str = "target"
) -> dict[int, RegressionProblem]:
    """Build a ``RegressionProblem`` for each meter type in a single scan."""
    moments = compute_group_moments(rows, [*features, target], F.col("meter"))
    return {
        meter: RegressionProblem.from_moments(features, moments[meter])
        for meter in sorted(moments)
    }


class CrossValidation:
    """K-fold cross-validation of lasso models, with rows assigned to folds by ``row_id``."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        num_folds: int,
        target: str = "target",
    ):
        moments = compute_group_moments(
            rows, [*features, target], F.pmod("row_id", F.lit(num_folds))
        )
        self._splits = []
        for validation_fold in sorted(moments):
            if train_moments := [
                moments[fold] for fold in sorted(moments) if fold != validation_fold
            ]:
                train = RegressionProblem.from_moments(
                    features, reduce(Moments.pooled_with, train_moments)
                )
                self._splits.append(
                    (
                        train,
                        RegressionProblem.from_moments(
                            features, moments[validation_fold]
                        ),
                    )
                )

    def mean_rmse(self, penalty: float, features: Sequence[str]) -> float | None:
        """Return the mean validation RMSE across folds, or None if there are fewer than two folds."""
        errors = [
            validation.rmse(train.lasso(penalty, features))
            for train, validation in self._splits
        ]
        return fmean(errors) if errors else None


def _solve_lasso(
    covariance: np.ndarray, target_covariance: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve the lasso by feature-sign search (Lee, Battle, Raina and Ng), exact even for nearly collinear features.

    Each iteration first updates the weight with the largest optimality violation. With signs fixed, the objective
    is quadratic, so Newton steps reach its minimum; a weight that would change sign is set to 0 instead.
    """
    weights = np.zeros(len(target_covariance))
    tolerance = OPTIMALITY_TOLERANCE * np.abs(target_covariance).max()
    for _ in range(MAX_STEPS):
        neg_gradient = target_covariance - covariance @ weights
        violations = np.where(
            weights == 0,
            np.abs(neg_gradient) - penalty,
            np.abs(neg_gradient - penalty * np.sign(weights)),
        )
        coord = violations.argmax()
        if violations[coord] <= tolerance:
            return weights
        partial_residual_cov = (
            neg_gradient[coord] + covariance[coord, coord] * weights[coord]
        )
        weights[coord] = (
            partial_residual_cov - np.clip(partial_residual_cov, -penalty, penalty)
        ) / covariance[coord, coord]
        while (active := np.flatnonzero(weights)).size:
            hessian = covariance[np.ix_(active, active)]
            active_weights = weights[active]
            active_neg_gradient = (
                target_covariance[active]
                - hessian @ active_weights
                - penalty * np.sign(active_weights)
            )
            step = np.linalg.solve(
                hessian + _DAMPING * np.diag(np.diag(hessian)), active_neg_gradient
            )
            overshoot = -step / active_weights
            weights[active] += step / max(overshoot.max(), 1.0)
            if overshoot.max() < 1:
                break
            weights[active[overshoot.argmax()]] = 0.0
    raise ArithmeticError(f"the lasso did not converge in {MAX_STEPS} steps")
