"""Tail probabilities and confidence intervals, intended for aggregated rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_P_VALUE = 1e-9
SIGNIFICANCE_LEVEL = 0.05
# Critical value of the asymptotic Kolmogorov distribution at the 5% significance level.
KOLMOGOROV_CRITICAL = 1.3581


def _clamp_p_value(p_value_sql: str) -> Column:
    return F.expr(
        f"transform(array({p_value_sql}), p -> if(p < {MIN_P_VALUE}, 0d, if(p > 1, 1d, p)))[0]"
    )


def chi_square_p_value(statistic: str, dof: str | int) -> Column:
    """Compute the chi-square upper-tail probability. The arguments are column names or SQL expressions.

    Evaluates the regularised upper incomplete gamma function, using a power series below the mean and a
    continued fraction above it. The number of terms is sufficient for several thousand degrees of freedom.
    """
    a, x = f"(({dof}) / 2d)", f"(({statistic}) / 2d)"
    log_gamma = f"""aggregate(sequence(0, int({a})), if(({dof}) % 2 = 1, ln(pi()) / 2, 0d),
                              (total, k) -> total + if(k > 0 and k < {a}, ln({a} - k), 0d))"""
    prefactor = f"exp({a} * ln({x}) - {x} - {log_gamma})"
    series = f"aggregate(sequence(500, 1), 1d, (rest, k) -> 1 + rest * {x} / ({a} + k))"
    fraction = f"aggregate(sequence(500, 1), 0d, (rest, k) -> k * ({a} - k) / ({x} + 2 * k + 1 - {a} + rest))"
    return _clamp_p_value(f"""case when {x} is null then null
                 when {x} <= 0 or {a} <= 0 then 1d
                 when {x} < {a} + 1 then 1 - {prefactor} * {series} / {a}
                 else {prefactor} / ({x} + 1 - {a} + {fraction}) end""")


def kolmogorov_p_value(statistic: str) -> Column:
    """Compute the asymptotic Kolmogorov upper-tail probability, using whichever series converges faster."""
    x = f"({statistic})"
    small_x_sum = " + ".join(
        f"exp(-pow({2 * k - 1} * pi() / {x}, 2) / 8)" for k in range(1, 5)
    )
    large_x_sum = " + ".join(
        f"{2 * (-1) ** (k - 1)} * exp(-2 * pow({k} * {x}, 2))" for k in range(1, 7)
    )
    return _clamp_p_value(
        f"case when {x} <= 0 then 1d when {x} < 1 then 1 - sqrt(2 * pi()) / {x} * ({small_x_sum}) else {large_x_sum} end"
    )


def beta_quantile(probability: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute beta distribution quantiles for shape parameters >= 1, at a cost independent of their values.

    The density is smooth and log-concave on the log-odds scale, so the quantile is found by bisection, using
    Gauss-Legendre quadrature for the probability mass on either side of the midpoint.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)
    a, b = a[:, None].astype(float), b[:, None].astype(float)
    bound = 40 * np.sqrt(1 / a + 1 / b)

    def integrate_density(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        offset = start + (end - start) * (nodes + 1) / 2
        log_density = -a * np.log1p(b / (a + b) * np.expm1(-offset)) - b * np.log1p(
            a / (a + b) * np.expm1(offset)
        )
        return (end - start) * (np.exp(log_density) @ weights)[:, None]

    low, high = -bound, bound
    for _ in range(56):
        mid = (low + high) / 2
        too_low = (1 - probability) * integrate_density(
            -bound, mid
        ) < probability * integrate_density(mid, bound)
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    return (a / (a + b * np.exp(-low)))[:, 0]


def clopper_pearson(
    successes: Column, trials: Column, confidence: float = 0.95
) -> Column:
    """Compute the exact two-sided binomial confidence interval as a struct of ``low`` and ``high``."""
    tail = (1 - confidence) / 2

    def interval(n_success: pd.Series, n_trials: pd.Series) -> pd.DataFrame:
        n_success, n_failure = n_success.to_numpy(), (n_trials - n_success).to_numpy()
        low = np.where(
            n_success > 0,
            beta_quantile(tail, np.maximum(n_success, 1), n_failure + 1),
            0.0,
        )
        high = np.where(
            n_failure > 0,
            beta_quantile(1 - tail, n_success + 1, np.maximum(n_failure, 1)),
            1.0,
        )
        return pd.DataFrame({"low": low, "high": high})

    return F.pandas_udf(interval, "low double, high double")(successes, trials)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column, epsilon: float = 1e-6) -> Column:
    """Compute the log-odds of a probability after clipping it to ``[epsilon, 1 - epsilon]``."""
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return F.log(clipped / (1 - clipped))
