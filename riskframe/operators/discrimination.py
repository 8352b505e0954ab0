"""Exact rank-based metrics for scored outcomes: AUC, curves, decile tables and derived statistics.

All metrics come from one table of cumulative counts: a row per group and distinct score, with the number of cases
and defaults at or below that score. Each row's decile and contribution to every metric follow from that row alone,
so no quantile edges are joined back and any number of models or segments is evaluated in one query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.distributions import chi_square_p_value
from riskframe.operators.ordered import running_totals
from riskframe.operators.quantiles import cuts_before, cuts_through

DECILES = 10
VARIANCE_EPSILON = 1e-10

# Number of pairs of a default at this score and a lower-scored non-default. Ties count as half a pair.
_CONCORDANT_PAIRS_SQL = "bad * (n_through - bad_through - (n - bad) / 2)"
# Predicted positives and true positives when the row's score is used as the threshold.
_FLAGGED = "(n_total - n_through + n)"
_CAUGHT = "(bad_total - bad_through + bad)"


def aggregate_by_score(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate outcomes to one row per group and distinct score."""
    return outcomes.groupBy(*group_cols, "score").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad")
    )


def cumulative_score_counts(
    outcomes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute running and overall totals of cases (``n``), defaults (``bad``) and distinct scores (``step``)."""
    score_counts = aggregate_by_score(outcomes, group_cols).withColumn("step", F.lit(1))
    return running_totals(score_counts, group_cols, ["score"], ["n", "bad", "step"])


def _auc_sql(concordant_pairs: str) -> str:
    return f"coalesce(try_divide(sum({concordant_pairs}), double(sum(bad)) * sum(n - bad)), 0.5d) as auc"


def auc_gini(cum_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts, AUC and Gini coefficient per group. The AUC is 0.5 if only one class is present."""
    totals = cum_counts.groupBy(*group_cols).agg(
        F.expr("sum(bad) as n_default"),
        F.expr("sum(n - bad) as n_non_default"),
        F.expr(_auc_sql(_CONCORDANT_PAIRS_SQL)),
    )
    return totals.withColumn("gini", 2 * F.col("auc") - 1)


def _curve_points(cum_counts: DataFrame) -> DataFrame:
    """Number the scores in descending order. The highest also yields point 0, which has no predicted positives."""
    point_no_sql = "explode(if(step_through = step_total, array(0L, 1L), array(step_total - step_through + 1)))"
    return cum_counts.withColumn("point_no", F.expr(point_no_sql)).withColumn(
        "threshold", F.expr("if(point_no > 0, score, null)")
    )


def roc_points(cum_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the false and true positive rates of ``score >= threshold`` at every distinct score."""
    return _curve_points(cum_counts).selectExpr(
        *group_cols,
        "point_no",
        "threshold",
        f"try_divide(if(point_no = 0, 0, {_FLAGGED} - {_CAUGHT}), n_total - bad_total) as fpr",
        f"try_divide(if(point_no = 0, 0, {_CAUGHT}), bad_total) as tpr",
    )


def precision_recall(cum_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision and recall of ``score >= threshold`` at every distinct score, for groups with defaults."""
    return _curve_points(cum_counts.filter("bad_total > 0")).selectExpr(
        *group_cols,
        "point_no",
        "threshold",
        f"if(point_no = 0, 1d, {_CAUGHT} / {_FLAGGED}) as precision_value",
        f"if(point_no = 0, 0d, {_CAUGHT} / bad_total) as recall_value",
        "bad_total / n_total as baseline",
    )


def quantile_bins(
    cum_counts: DataFrame, group_cols: Sequence[str], bins: int = DECILES
) -> DataFrame:
    """Aggregate by ``bin_no``, the number of interior quantiles (including duplicates) strictly below the score.

    ``new_edges`` counts the distinct quantiles above the minimum that lie between this bin and the next.
    """
    edges_before = cuts_before("n_through - n", bins)
    edges_before_next = cuts_before("n_through", bins)
    edges_through = cuts_through("n_through - 1", bins)
    previous_precision = (
        "coalesce(try_divide(bad_total - bad_through, n_total - n_through), 1d)"
    )
    return cum_counts.groupBy(
        *group_cols, F.expr(f"greatest({edges_before} - 1, 0) as bin_no")
    ).agg(
        F.expr("sum(n) as n"),
        F.expr("sum(bad) as bad"),
        F.expr("count(*) as n_scores"),
        F.expr("sum(n * score) as score_sum"),
        F.expr(
            "sum(bad * pow(1 - score, 2) + (n - bad) * pow(score, 2)) as squared_error"
        ),
        F.expr(f"sum({_CONCORDANT_PAIRS_SQL}) as wins"),
        F.expr(
            f"sum(bad * ({_CAUGHT} / {_FLAGGED} + {previous_precision}) / 2) as precision_sum"
        ),
        F.expr(
            f"sum(int(n_through > n and {edges_through} > {edges_before}) + {edges_before_next} - {edges_through}) as new_edges"
        ),
    )


def score_buckets(
    cum_counts: DataFrame, group_cols: Sequence[str], bins: int = DECILES
) -> DataFrame:
    """Aggregate by ``bucket_no``: right-closed intervals between distinct quantiles, including the minimum.

    Adds the cumulative share of each class in this bucket and all higher ones.
    """
    lower_bins = (
        Window.partitionBy(*group_cols)
        .orderBy("bin_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_no = F.zeroifnull(F.sum("new_edges").over(lower_bins)).cast("int")
    sum_cols = (
        "n",
        "bad",
        "n_scores",
        "score_sum",
        "squared_error",
        "wins",
        "precision_sum",
    )
    buckets = (
        quantile_bins(cum_counts, group_cols, bins)
        .withColumn("bucket_no", bucket_no)
        .groupBy(*group_cols, "bucket_no")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.expr("sum(abs(bad - score_sum)) as gap_sum"),
            F.expr("max(abs(bad - score_sum) / n) as widest_gap"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    desc_window = group_window.orderBy(F.desc("bucket_no"))
    class_counts = {
        "cum_bad_share": F.col("bad"),
        "cum_good_share": F.col("n") - F.col("bad"),
    }
    return buckets.withColumns(
        {
            name: F.try_divide(F.sum(n).over(desc_window), F.sum(n).over(group_window))
            for name, n in class_counts.items()
        }
    )


def decile_table(
    cum_counts: DataFrame, group_cols: Sequence[str], bins: int = DECILES
) -> DataFrame:
    """Return default and non-default counts per bucket, their cumulative shares, and the group's KS statistic."""
    ks = F.max(F.expr("abs(cum_bad_share - cum_good_share)")).over(
        Window.partitionBy(*group_cols)
    )
    buckets = score_buckets(cum_counts, group_cols, bins).withColumn(
        "ks", F.zeroifnull(ks)
    )
    return buckets.selectExpr(
        *group_cols,
        "bucket_no",
        "bad as n_bad",
        "n - bad as n_good",
        "cum_bad_share",
        "cum_good_share",
        "ks",
    )


def score_metrics(
    cum_counts: DataFrame, group_cols: Sequence[str], bins: int = DECILES
) -> DataFrame:
    """Compute discrimination and calibration metrics, one row per group.

    Select only the metrics you need, as Spark prunes the rest. The Hosmer-Lemeshow test uses ``bins - 2``
    degrees of freedom even when ties result in fewer buckets.
    """
    hl_term = f"pow(bad - score_sum, 2) / (score_sum * greatest(1 - score_sum / n, 0d) + {VARIANCE_EPSILON})"
    metrics = (
        score_buckets(cum_counts, group_cols, bins)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) as n_rows"),
            F.expr("sum(bad) / sum(n) as default_rate"),
            F.expr("sum(score_sum) / sum(n) as mean_score"),
            F.expr(_auc_sql("wins")),
            F.expr("coalesce(max(abs(cum_bad_share - cum_good_share)), 0d) as ks"),
            F.expr("sum(squared_error) / sum(n) as brier"),
            F.expr("try_divide(sum(precision_sum), sum(bad)) as pr_auc"),
            F.expr("int(count(*)) as n_buckets"),
            F.expr(f"if(sum(n_scores) > 1, sum({hl_term}), 0d) as hl_chi2"),
            F.expr("sum(gap_sum) / sum(n) as ece"),
            F.expr("max(widest_gap) as mce"),
        )
    )
    return metrics.withColumns(
        {
            "gini": 2 * F.col("auc") - 1,
            "hl_p_value": chi_square_p_value("hl_chi2", bins - 2),
        }
    )
