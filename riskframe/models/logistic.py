"""Fit many small logistic regression models to full precision, sharing each pass over the data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 200
# Newton's method converges quadratically, so after a step this small the remaining error is about its square.
STEP_TOLERANCE = 1e-6


@dataclass
class _NewtonSolver:
    """Newton's method for one model. A step that increases the loss is halved and retried."""

    weights: np.ndarray
    step: np.ndarray | float = 0.0
    loss: float = np.inf

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> bool:
        """Update the weights from the current loss and derivatives, and return whether the solver has converged."""
        if loss > self.loss * (1 + 1e-10):
            self.step = self.step / 2
            self.weights = self.weights - self.step
            return False
        scale = np.sqrt(np.diag(hessian))
        self.step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        self.weights, self.loss = self.weights + self.step, loss
        return bool(
            np.all(np.abs(self.step) <= STEP_TOLERANCE * (1 + np.abs(self.weights)))
        )


def lookup_model_values(
    model_col: Column, values_by_model: Mapping[str, Iterable[float]]
) -> Column:
    """Look up the array of values for each row's model, or null if the model has no entry."""
    values_json = json.dumps(
        {name: list(values) for name, values in values_by_model.items()}
    )
    return F.try_element_at(
        F.from_json(F.lit(values_json), "map<string, array<double>>"), model_col
    )


def fit_logistic(
    outcomes: DataFrame,
    model_col: Column,
    models: Iterable[str],
    features: Sequence[str],
    penalty: float = 0.0,
) -> dict[str, list[float]]:
    """Fit each of ``models`` and return its weights for ``features``, followed by the intercept.

    The objective is the logistic loss of ``bad`` out of ``n``, plus an L2 term of ``penalty / 2`` times the sum of
    all squared weights. Each iteration computes the loss, gradient and Hessian of every unconverged model in one
    aggregation, so ``outcomes`` should be materialized. The caller must ensure that a minimum exists.
    """
    terms = [*features, "1d"]
    num_weights = len(terms)
    log_odds = " + ".join(f"_weights[{i}] * {term}" for i, term in enumerate(terms))
    upper = np.triu_indices(num_weights)
    sums = [
        "sum(n * (greatest(_eta, 0d) + log1p(exp(-abs(_eta)))) - bad * _eta)",
        *(f"sum((n * _p - bad) * {term})" for term in terms),
        *(f"sum(n * _p * (1 - _p) * {terms[i]} * {terms[j]})" for i, j in zip(*upper)),
    ]
    solvers = {name: _NewtonSolver(np.zeros(num_weights)) for name in models}
    unconverged = set(solvers)
    for _ in range(MAX_ITERATIONS):
        if not unconverged:
            return {name: solver.weights.tolist() for name, solver in solvers.items()}
        model_stats = (
            outcomes.withColumn(
                "_weights",
                lookup_model_values(
                    model_col, {name: solvers[name].weights for name in unconverged}
                ),
            )
            .filter("_weights is not null")
            .selectExpr("*", f"{log_odds} as _eta", "1 / (1 + exp(-_eta)) as _p")
            .groupBy(model_col)
            .agg(F.expr(f"array({', '.join(sums)})"))
        )
        unconverged = set()
        for name, (loss, *derivatives) in model_stats.collect():
            weights = solvers[name].weights
            hessian = np.zeros((num_weights, num_weights))
            hessian[upper] = hessian.T[upper] = derivatives[num_weights:]
            if not solvers[name].advance(
                loss + penalty * (weights @ weights) / 2,
                derivatives[:num_weights] + penalty * weights,
                hessian + penalty * np.eye(num_weights),
            ):
                unconverged.add(name)
    raise ArithmeticError(
        f"The logistic fit did not converge for {sorted(unconverged)}"
    )
