"""Recalibrate the probabilities of existing models with Platt scaling or isotonic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import MODEL_NAME
from riskframe.functions.distributions import logit, sigmoid
from riskframe.models.logistic import fit_logistic, lookup_model_values
from riskframe.operators.discrimination import aggregate_by_score
from riskframe.operators.joins import lookup
from riskframe.operators.ordered import SLICE, assign_slices, slice_groups
from riskframe.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SLICES_PER_MERGE = 64


def fit_platt_scaling(outcomes: DataFrame) -> DataFrame:
    """Fit each model's maximum-likelihood ``slope`` and ``intercept`` on the log odds of its scores.

    Also returns the Brier scores before and after calibration. The fitted values are null unless the classes
    overlap, because the likelihood has no finite maximum otherwise.
    """
    score_counts = materialize(
        aggregate_by_score(outcomes, [MODEL_NAME]).withColumn(
            "z", logit(F.col("score"))
        )
    )
    bad_logit = "if(bad > 0, z, null)"
    good_logit = "if(n > bad, z, null)"
    model_stats = score_counts.groupBy(MODEL_NAME).agg(
        F.expr(
            f"min({bad_logit}) < max({good_logit}) and min({good_logit}) < max({bad_logit}) as overlap"
        ),
        F.expr("array(avg(z), stddev_pop(z)) as scale"),
    )
    # Standardise the log odds so the fit stays well conditioned even when scores are tightly clustered.
    scales = {
        row[MODEL_NAME]: row.scale for row in model_stats.where("overlap").collect()
    }
    mean, stddev = (lookup_model_values(F.col(MODEL_NAME), scales)[i] for i in range(2))
    standardised = score_counts.withColumn("x", (F.col("z") - mean) / stddev)
    weights = lookup_model_values(
        F.col(MODEL_NAME), fit_logistic(standardised, F.col(MODEL_NAME), scales, ["x"])
    )

    brier_template = (
        "sum(bad * pow(1 - {0}, 2) + (n - bad) * pow({0}, 2)) / sum(n) as brier_{1}"
    )
    return (
        standardised.withColumn(
            "corrected", sigmoid(weights[0] * F.col("x") + weights[1])
        )
        .groupBy(MODEL_NAME)
        .agg(
            F.sum("n").alias("n_rows"),
            (weights[0] / stddev).alias("slope"),
            (weights[1] - weights[0] * mean / stddev).alias("intercept"),
            F.expr(brier_template.format("score", "before")),
            F.expr(brier_template.format("corrected", "after")),
        )
    )


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent score ranges until their default rates are strictly increasing."""
    blocks = blocks.sort_values("low", ignore_index=True)
    n = blocks["n"].to_numpy()
    bad = blocks["bad"].to_numpy()
    # A non-increasing run always ends up in one block, so pooling runs up front leaves few rows for the loop.
    run_starts = np.flatnonzero(np.diff(bad / n, prepend=-1) > 0)
    pooled: list[tuple[int, int, int]] = []
    for start, size, defaults in zip(
        run_starts,
        np.add.reduceat(n, run_starts).tolist(),
        np.add.reduceat(bad, run_starts).tolist(),
    ):
        while pooled and pooled[-1][2] * size >= defaults * pooled[-1][1]:
            start, prev_size, prev_defaults = pooled.pop()
            size = size + prev_size
            defaults = defaults + prev_defaults
        pooled.append((start, size, defaults))
    starts, sizes, defaults = map(list, zip(*pooled))
    upper_bounds = np.maximum.reduceat(blocks["high"].to_numpy(), starts)
    return blocks.iloc[starts].assign(high=upper_bounds, n=sizes, bad=defaults)


def fit_isotonic(outcomes: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression per model, as score ranges from ``low`` to ``high`` with a ``rate``.

    Pooling is order-independent, so each slice of the sorted scores is pooled in its own task and adjacent slices
    are then merged hierarchically. The rates of the remaining blocks are distinct fractions, so N rows yield at
    most about N^(2/3) blocks.
    """
    score_counts = aggregate_by_score(outcomes, [MODEL_NAME]).selectExpr(
        MODEL_NAME, "score as low", "score as high", "n", "bad"
    )
    blocks, last_slice = slice_groups(score_counts, [MODEL_NAME], "low")
    blocks = blocks.groupBy(MODEL_NAME, SLICE).applyInPandas(
        _pool_adjacent_violators, blocks.schema
    )
    while last_slice:
        last_slice //= SLICES_PER_MERGE
        blocks = blocks.withColumn(
            SLICE, F.expr(f"int({SLICE} div {SLICES_PER_MERGE})")
        )
        blocks = blocks.groupBy(MODEL_NAME, SLICE).applyInPandas(
            _pool_adjacent_violators, blocks.schema
        )
    return blocks.selectExpr(MODEL_NAME, "low", "high", "bad / n as rate")


def apply_isotonic(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated`` to valid scores: constant within a step, linear between steps, and null without a fit.

    Each score gets its step index from a binary search over the lower bounds of its model's steps, so it joins to
    exactly one row even when scores are tightly clustered.
    """
    window = Window.partitionBy(MODEL_NAME).orderBy("low")
    next_step_cols = {
        "end": F.lead("low").over(window),
        "next_rate": F.lead("rate").over(window),
    }
    segments = materialize(
        steps.withColumns({SLICE: F.row_number().over(window) - 1, **next_step_cols})
    )
    boundaries = (
        segments.where(F.col(SLICE) > 0)
        .groupBy(MODEL_NAME)
        .agg(F.sort_array(F.collect_list("low")).alias("_cuts"))
    )
    binned = assign_slices(
        lookup(scores, boundaries, [MODEL_NAME]),
        "score",
        segments.agg(F.max(SLICE)).first()[0] or 0,
    )
    matched = lookup(binned.drop("_cuts"), segments, [MODEL_NAME, SLICE])
    interpolated = (
        "least(next_rate, rate + (next_rate - rate) * ((score - high) / (end - high)))"
    )
    return matched.selectExpr(
        *scores.columns,
        f"if(score <= high or end is null, rate, {interpolated}) as calibrated",
    )
