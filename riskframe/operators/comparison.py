"""Model ranking and grading. The input has one row of metrics per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    MODEL_NAME,
    arg_min,
    grade_above,
    grade_below,
    round_metric,
)
from riskframe.functions.distributions import SIGNIFICANCE_LEVEL
from riskframe.operators.scores import model_level

PERFORMANCE_BANDS = ("Excellent", "Good", "Fair", "Poor")


def _metric_direction() -> Column:
    """Return 1 if a higher ``metric`` is better, or -1 for the Brier score, where lower is better."""
    return F.when(F.col("metric") == "brier", -1).otherwise(1)


def _unpivot_metrics(metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Unpivot to one row per model and metric, adding a ``penalty`` that is lowest for the best model."""
    unpivoted = metrics.unpivot(MODEL_NAME, list(metric_names), "metric", "value")
    return unpivoted.withColumn(
        "penalty", -_metric_direction() * round_metric(F.col("value"))
    )


def rank_models(metrics: DataFrame) -> DataFrame:
    """Return each model's performance band and rank for AUC, KS and Brier score."""
    auc, ks, brier = (round_metric(F.col(name)) for name in ("auc", "ks", "brier"))
    return metrics.select(
        MODEL_NAME,
        model_level(),
        "auc",
        "ks",
        "brier",
        grade_above(auc, [0.8, 0.7, 0.6], PERFORMANCE_BANDS).alias("auc_band"),
        grade_above(ks, [0.4, 0.3, 0.2], PERFORMANCE_BANDS).alias("ks_band"),
        grade_below(brier, [0.1, 0.2], ["Excellent", "Good", "Poor"]).alias(
            "brier_band"
        ),
        F.rank().over(Window.orderBy(auc.desc())).alias("auc_rank"),
        F.rank().over(Window.orderBy(ks.desc())).alias("ks_rank"),
        F.rank().over(Window.orderBy(brier)).alias("brier_rank"),
    )


def summarise_stacking_levels(metrics: DataFrame) -> DataFrame:
    """Summarise each metric per stacking level, with the best model and the improvement over the previous level."""
    level_stats = (
        _unpivot_metrics(metrics, ["auc", "ks", "brier"])
        .groupBy(model_level(), "metric")
        .agg(
            F.count("*").cast("int").alias("n_models"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            arg_min(MODEL_NAME, F.col("penalty")).alias("best_model"),
        )
    )
    previous_mean = F.lag("mean_value").over(
        Window.partitionBy("metric").orderBy("model_level")
    )
    return level_stats.withColumn(
        "improvement_pct",
        _metric_direction() * 100 * (F.try_divide("mean_value", previous_mean) - 1),
    )


def best_model_per_metric(metrics: DataFrame) -> DataFrame:
    """Return the best model for each metric, its value, and the gap between the best and worst values."""
    best = F.min(F.struct("penalty", MODEL_NAME, "value"))
    gap = F.max("value") - F.min("value")
    return (
        _unpivot_metrics(metrics, ["auc", "gini", "ks", "brier"])
        .groupBy("metric")
        .agg(
            best[MODEL_NAME].alias("leader"),
            best["value"].alias("best_value"),
            gap.alias("gap"),
            F.try_divide(100 * gap, F.avg("value")).alias("gap_pct"),
        )
    )


def summarise_goodness_of_fit(metrics: DataFrame) -> DataFrame:
    """Return each model's Hosmer-Lemeshow verdict and the distribution of verdicts within its stacking level."""
    level_window = Window.partitionBy("model_level")
    is_good_fit = F.col("p_value") > SIGNIFICANCE_LEVEL
    hl_results = metrics.select(
        MODEL_NAME,
        model_level(),
        "n_buckets",
        "hl_chi2",
        F.col("hl_p_value").alias("p_value"),
    )
    return hl_results.withColumns(
        {
            "verdict": F.when(is_good_fit, "Good").otherwise("Poor"),
            "level_good": F.count_if(is_good_fit).over(level_window).cast("int"),
            "level_poor": F.count_if(~is_good_fit).over(level_window).cast("int"),
            "level_good_share": F.avg(is_good_fit.cast("int")).over(level_window),
        }
    )
