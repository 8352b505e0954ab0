"""Performance evaluation of the default risk models in use: per-model metrics and model comparisons."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import MODEL_NAME
from riskframe.operators import comparison, cutoffs, discrimination, fairness
from riskframe.operators.histograms import histogram
from riskframe.operators.reshape import prepend_literal_columns, union_all
from riskframe.operators.scores import class_separation, score_coverage
from riskframe.operators.sketches import approximate_auc
from riskframe.plans.outcomes import (
    BY_MODEL,
    read_cumulative_score_counts,
    read_outcomes,
)
from riskframe.runtime import run_concurrently, materialize
from riskframe.sources.store import SPLITS, Store
from riskframe.sources.tables import read_table

log = logging.getLogger(__name__)

SCORE_BINS = 20
# Decimal places in the saved report: the default and per-metric overrides.
DECIMALS = 5
FEWER_DECIMALS = {"optimal_cutoff": 3, "hl_chi2": 3, "hl_p_value": 3}


def _model_metrics(
    spark: SparkSession, data_dir: str, bins: int = discrimination.DECILES
) -> DataFrame:
    return discrimination.score_metrics(
        read_cumulative_score_counts(spark, data_dir), BY_MODEL, bins
    )


def _histogram(outcomes: DataFrame, bins: int) -> DataFrame:
    count_exprs = {
        "n_rows": F.col("n"),
        "n_default": F.col("bad"),
        "n_non_default": F.col("n") - F.col("bad"),
    }
    return histogram(
        outcomes.withColumnRenamed("score", "value"), BY_MODEL, bins, count_exprs
    ).drop("width")


def round_for_report(metrics: DataFrame) -> DataFrame:
    """Round performance metrics to the number of decimal places used in saved reports."""
    double_columns = [
        name for name, data_type in metrics.dtypes if data_type == "double"
    ]
    return metrics.withColumns(
        {
            name: F.round(name, FEWER_DECIMALS.get(name, DECIMALS))
            for name in double_columns
        }
    )


def performance_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scores: str | None = None,
    labels: str | None = None,
    bins: int = discrimination.DECILES,
    thresholds: int = cutoffs.THRESHOLDS,
) -> DataFrame:
    """Report discrimination, calibration and cutoff metrics for each model's held-out scores.

    Also writes the ROC and precision-recall curves, a score histogram, and the confusion matrix at the optimal
    cutoff. ``scores`` and ``labels`` are Parquet or CSV paths that override the default tables.
    """
    store = Store(spark, output)
    cumulative_counts = materialize(
        read_cumulative_score_counts(spark, data_dir, scores, labels)
    )
    cutoff_counts = materialize(
        cutoffs.cutoff_cells(cumulative_counts, BY_MODEL, thresholds)
    )

    def write_metrics() -> DataFrame:
        metrics = materialize(
            cutoffs.performance_metrics(
                cumulative_counts, cutoff_counts, BY_MODEL, bins, thresholds
            )
        )
        store.save_report("performance_metrics", round_for_report(metrics), BY_MODEL)
        return metrics

    def write_confusion_matrix() -> None:
        matrices = cutoffs.compare_cutoffs(cutoff_counts, BY_MODEL, thresholds)
        store.save_report(
            "confusion_matrix", matrices.filter("cutoff_kind = 'optimal'"), BY_MODEL
        )

    tasks = [
        write_metrics,
        write_confusion_matrix,
        lambda: store.save_report(
            "score_histogram",
            _histogram(cumulative_counts, SCORE_BINS),
            [MODEL_NAME, "bin_no"],
        ),
        lambda: store.save_csv(
            "roc_points", discrimination.roc_points(cumulative_counts, BY_MODEL)
        ),
        lambda: store.save_csv(
            "precision_recall_points",
            discrimination.precision_recall(cumulative_counts, BY_MODEL),
        ),
    ]
    return run_concurrently(spark, tasks)[0]


def fairness_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scores: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    """Compare each model's approval and error rates by gender and 10-year age band at its best-F1 cutoff.

    Also writes the report as CSV. ``scores`` and ``labels`` are paths that override the default tables.
    """
    outcomes = read_outcomes(
        spark, data_dir, scores, labels, ["code_gender", "days_birth"]
    )
    optimal_cutoffs = cutoffs.best_cutoffs(
        cutoffs.cutoff_cells(outcomes, BY_MODEL), BY_MODEL
    )
    protected_attributes = {
        "gender": F.col("code_gender"),
        "age": 10 * F.floor(-F.col("days_birth").cast("bigint") / 3650),
    }
    report = materialize(
        fairness.compute_fairness_metrics(
            outcomes, materialize(optimal_cutoffs), protected_attributes
        )
    )
    Store(spark, output).save_report(
        "fairness_report", report, [MODEL_NAME, "attribute", "group_value"]
    )
    return report


def auc_gini_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and Gini coefficient."""
    return discrimination.auc_gini(
        read_cumulative_score_counts(spark, data_dir), BY_MODEL
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and unbinned KS statistic to within 0.0005, without sorting the scores."""
    return approximate_auc(read_outcomes(spark, data_dir), BY_MODEL)


def ks_decile_table(
    spark: SparkSession, data_dir: str, bins: int = discrimination.DECILES
) -> DataFrame:
    """Count defaults and non-defaults by model and score decile, with cumulative shares and the KS statistic."""
    return discrimination.decile_table(
        read_cumulative_score_counts(spark, data_dir), BY_MODEL, bins
    )


def hosmer_lemeshow_test(
    spark: SparkSession, data_dir: str, bins: int = discrimination.DECILES
) -> DataFrame:
    """Test each model's goodness of fit by score decile and count the well-calibrated models per stacking level."""
    return comparison.summarise_goodness_of_fit(_model_metrics(spark, data_dir, bins))


def f1_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: int = cutoffs.THRESHOLDS
) -> DataFrame:
    """Evaluate evenly spaced decision thresholds for each model and flag the one with the highest F1."""
    cutoff_counts = cutoffs.cutoff_cells(
        read_outcomes(spark, data_dir), BY_MODEL, thresholds
    )
    return cutoffs.threshold_sweep(cutoff_counts, BY_MODEL, thresholds)


def cutoff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's confusion matrices at its best-F1 cutoff and at 0.5."""
    cutoff_counts = cutoffs.cutoff_cells(read_outcomes(spark, data_dir), BY_MODEL)
    return cutoffs.compare_cutoffs(materialize(cutoff_counts), BY_MODEL)


def confusion_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: float = 0.1
) -> DataFrame:
    """Compute each model's confusion matrix when applicants scoring at or above ``cutoff`` are declined."""
    return cutoffs.confusion_matrix(
        read_outcomes(spark, data_dir), BY_MODEL, F.col("score") >= cutoff
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return discrimination.roc_points(
        read_cumulative_score_counts(spark, data_dir), BY_MODEL
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve, with a random classifier's precision as the baseline."""
    return discrimination.precision_recall(
        read_cumulative_score_counts(spark, data_dir), BY_MODEL
    )


def score_histogram(
    spark: SparkSession, data_dir: str, bins: int = SCORE_BINS
) -> DataFrame:
    """Compute a histogram of each model's scores, overall and by target class."""
    return _histogram(materialize(read_outcomes(spark, data_dir)), bins)


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean score between defaults and non-defaults for each model."""
    return class_separation(read_outcomes(spark, data_dir), BY_MODEL)


def _coverage(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    scores, applicants = (
        read_table(spark, data_dir, name)
        for name in (f"{side}_scores", f"application_{side}")
    )
    return prepend_literal_columns(score_coverage(scores, applicants), dataset=side)


def score_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's train and test scores against the applicants and report the score range."""
    return union_all(
        run_concurrently(
            spark, (partial(_coverage, spark, data_dir, split) for split in SPLITS)
        )
    )


def model_comparison_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank and grade all models, and write the ranking along with their score coverage of labelled applicants."""
    store = Store(spark, output)

    def write_ranking() -> DataFrame:
        ranking = materialize(comparison.rank_models(_model_metrics(spark, data_dir)))
        store.save_report("model_comparison", ranking, ["auc_rank", MODEL_NAME])
        return ranking

    def write_coverage() -> None:
        coverage = (
            _coverage(spark, data_dir, "train")
            .select(MODEL_NAME, "n_unscored")
            .collect()
        )
        unscored = {model: count for model, count in sorted(coverage) if count}
        if unscored:
            log.warning(
                "The models are rated on different applicants. Left unscored: %s",
                unscored,
            )
        store.save_json(
            "score_coverage",
            {"all_applicants_scored": not unscored, "unscored": unscored},
        )

    return run_concurrently(spark, [write_ranking, write_coverage])[0]


def stacking_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stacking level's best model and the level's improvement over the previous one."""
    return comparison.summarise_stacking_levels(_model_metrics(spark, data_dir))


def metric_gap_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model for each metric and the metric's range across models."""
    return comparison.best_model_per_metric(_model_metrics(spark, data_dir))
