"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module computes value
counts first, uses running totals to give each distinct value its range of positions, and evaluates each quantile
on the row covering its position. Positions are integers, so floating-point error never moves a row across a boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordered import running_totals
from riskframe.operators.reshape import pad_missing_features, melt_finite


def cuts_before(position: str, num_bins: int) -> str:
    """Return SQL counting the quantile cuts (0 to ``num_bins``) of ``n_total`` rows before a zero-based position."""
    last_cut = f"coalesce(({num_bins} * ({position}) - 1) div nullif(n_total - 1, 0), {num_bins})"
    return f"int(if({position} = 0, 0, least({last_cut}, {num_bins}) + 1))"


def cuts_through(position: str, num_bins: int) -> str:
    """Like :func:`cuts_before`, but include the quantiles at the position itself."""
    return f"int(coalesce(({num_bins} * ({position})) div nullif(n_total - 1, 0), {num_bins}) + 1)"


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null ``value`` with its count ``n``."""
    return (
        df.filter("value is not null")
        .groupBy(*group_cols, "value")
        .agg(F.expr("count(*) as n"))
    )


def quantiles(counts: DataFrame, group_cols: Sequence[str], num_bins: int) -> DataFrame:
    """Return the linearly interpolated ``quantile`` at ``cut_no / num_bins`` for ``cut_no`` 0 to ``num_bins``.

    ``counts`` is the output of :func:`value_counts`. ``n_below`` counts the values strictly below the quantile, and
    ``n_total`` counts all values in the group.
    """
    start_cut = cuts_before("n_through - n", num_bins)
    end_cut = cuts_before("n_through", num_bins)
    quantile_rows = running_totals(
        counts, group_cols, ["value"], ["n"], where=f"{start_cut} < {end_cut}"
    )
    fraction = f"(((n_total - 1) * cut_no - {num_bins} * (n_through - 1)) / {num_bins})"
    return (
        quantile_rows.selectExpr(
            "*", f"explode(sequence({start_cut}, {end_cut} - 1)) as cut_no"
        )
        .selectExpr(
            "*",
            f"if({fraction} > 0, value + {fraction} * (next_value - value), value) as quantile",
        )
        .selectExpr(
            *group_cols,
            "cut_no",
            "quantile",
            "if(quantile > value, n_through, n_through - n) as n_below",
            "n_total",
        )
    )


def medians(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``median`` and ``n_values`` from the output of :func:`value_counts`."""
    median_rows = quantiles(counts, group_cols, 2).filter("cut_no = 1")
    return median_rows.selectExpr(
        *group_cols, "quantile as median", "n_total as n_values"
    )


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each feature's finite values."""
    long_df = melt_finite(df, features)
    moments = long_df.groupBy("feature").agg(
        F.expr("count(*) as n_values"),
        F.expr("avg(value) as mean_value"),
        F.expr("stddev_samp(value) as std_value"),
    )
    quartile_cols = ("min_value", "p25", "p50", "p75", "max_value")
    pivot_exprs = (
        F.expr(f"max(if(cut_no = {k}, quantile, null)) as {name}")
        for k, name in enumerate(quartile_cols)
    )
    quartiles = (
        quantiles(value_counts(long_df, ["feature"]), ["feature"], 4)
        .groupBy("feature")
        .agg(*pivot_exprs)
    )
    return pad_missing_features(moments.join(quartiles, "feature"), features).fillna(
        {"n_values": 0}
    )
