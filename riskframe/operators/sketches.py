"""Single-pass approximate aggregations with known error bounds. Only sketches are shuffled.

A very large table produces too many sketches for one task to merge, so they are merged per input shard first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    APPLICANT_ID,
    LOAN_ID,
    finite_or_null,
    finite_sql,
)
from riskframe.functions.dates import offset_month
from riskframe.functions.literals import double_array_sql, quoted, text_sql

SHARDS = 128
# At this size the KLL rank error is below 0.0002 with 99% confidence, and practically never reaches 0.001.
QUANTILE_SKETCH_SIZE = 16_000
SCORE_ACCURACY, SCORE_POINTS = 10_000, 4_000
# 2**14 hashes per sketch: exact up to that many values, and a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14


def _shard_id() -> Column:
    return F.spark_partition_id() % SHARDS


def approximate_deciles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's percentiles at ``pct`` 0, 10 ... 100. The minimum and maximum are exact."""
    summary_exprs = (
        f"""struct({text_sql(name)} as column_name, count({value}) as n, min({value}) as low, max({value}) as high,
                   kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE}) as sketch)"""
        for name, value in zip(columns, map(quoted, columns))
    )
    per_shard = (
        df.selectExpr(*(f"{finite_sql(name)} as {quoted(name)}" for name in columns))
        .groupBy(_shard_id())
        .agg(F.expr(f"array({', '.join(summary_exprs)}) as summaries"))
        .selectExpr("inline_outer(summaries)")
        .filter("n > 0")
    )
    probabilities = ", ".join(f"{k / 10}d" for k in range(1, 10))
    inner_deciles = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}), array({probabilities}))"
    return (
        per_shard.groupBy("column_name")
        .agg(
            F.expr("sum(n) as n_values"),
            F.expr(
                f"concat(array(min(low)), {inner_deciles}, array(max(high))) as deciles"
            ),
        )
        .selectExpr("*", "posexplode_outer(deciles) as (decile, quantile_value)")
        .selectExpr("column_name", "10 * decile as pct", "n_values", "quantile_value")
    )


def approximate_auc(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate AUC and the full Kolmogorov-Smirnov statistic from unaggregated outcomes, each to within 0.0005.

    In each shard, a class is summarised by 4,000 evenly spaced quantiles from a sketch with a rank error of 0.0001.
    Its CDF error is therefore at most 1/8000 + 0.0001, regardless of ties or skew, and the error of either metric
    is at most the sum over both classes. A group retains at most about a million points.
    """
    probabilities = double_array_sql(
        (k + 0.5) / SCORE_POINTS for k in range(SCORE_POINTS)
    )
    class_quantiles = outcomes.groupBy(*group_cols, "bad", _shard_id()).agg(
        F.expr("count(*) as size"),
        F.expr(
            f"percentile_approx(score, {probabilities}, {SCORE_ACCURACY}) as points"
        ),
    )
    # Weight each point by the full row count of its class and shard, so the sums remain integers.
    score_weights = (
        class_quantiles.withColumn("score", F.explode("points"))
        .groupBy(*group_cols, "score")
        .agg(F.expr("sum(bad * size) as bad"), F.expr("sum((1 - bad) * size) as good"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("score")
    cdf_cols = {
        f"{c}_share": F.try_divide(
            F.sum(c).over(cumulative_window), F.sum(c).over(group_window)
        )
        for c in ("bad", "good")
    }
    auc_numerator = (
        "sum(bad * good_share) - try_divide(sum(double(bad) * good), 2 * sum(good))"
    )
    return (
        score_weights.withColumns(cdf_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr(f"sum(bad + good) div {SCORE_POINTS} as n_rows"),
            F.expr(f"sum(bad) div {SCORE_POINTS} as n_default"),
            F.expr(
                f"coalesce(try_divide({auc_numerator}, sum(bad)), 0.5d) as auc_estimate"
            ),
            F.expr("coalesce(max(abs(bad_share - good_share)), 0d) as ks_estimate"),
        )
    )


def approximate_monthly_activity(payments: DataFrame) -> DataFrame:
    """Estimate distinct counts of loans and customers with an instalment due, per month and over 'all' months.

    A theta sketch depends only on the set of input values, so duplicate or reordered rows do not affect the
    estimates, and the overall count comes from the union of the monthly sketches.
    """
    id_cols = {"loans": LOAN_ID, "customers": APPLICANT_ID}
    sketch_aggs = [
        F.theta_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
        for name, column in id_cols.items()
    ]
    merge_aggs = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(
            F.theta_union_agg(name, DISTINCT_SKETCH_BITS).alias(name)
            for name in id_cols
        ),
    ]
    monthly = (
        payments.groupBy(
            offset_month(finite_or_null("days_instalment")).alias("month"), _shard_id()
        )
        .agg(F.count("*").alias("n_rows"), *sketch_aggs)
        .filter("month is not null")
        .groupBy(F.date_format("month", "yyyy-MM").alias("due_period"))
        .agg(*merge_aggs)
    )
    periods = monthly.unionByName(
        monthly.agg(F.lit("all").alias("due_period"), *merge_aggs)
    )
    return periods.select(
        "due_period",
        "n_rows",
        *(F.theta_sketch_estimate(name).alias(f"{name}_estimate") for name in id_cols),
    )
