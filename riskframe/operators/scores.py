"""Join model scores to applicants and their outcomes.

The validation operators all take *outcomes*: rows with a ``score``, the number ``n`` of cases with that score,
and the number ``bad`` of defaults among them. A single labelled score has ``n = 1``, so the same operators
work on both raw and pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    APPLICANT_ID,
    MODEL_NAME,
    TARGET,
    is_probability,
    require_columns,
)

FINAL_MODEL = "L3_final"


def filter_valid_scores(scores: DataFrame, model: str | None = None) -> DataFrame:
    """Keep the rows whose score is a valid probability, optionally for a single model."""
    valid_scores = scores.filter(is_probability())
    return (
        valid_scores
        if model is None
        else valid_scores.filter(F.col(MODEL_NAME) == model)
    )


def model_level() -> Column:
    """Extract a model's stacking level: its name up to the first underscore."""
    return F.substring_index(MODEL_NAME, "_", 1).alias("model_level")


def join_scores_with_labels(
    scores: DataFrame, labels: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Join valid scores to non-null targets and return outcomes, including ``extra_cols`` from ``labels``."""
    require_columns(scores, [APPLICANT_ID, MODEL_NAME, "score"], "The score table")
    require_columns(labels, [APPLICANT_ID, TARGET, *extra_cols], "The label table")
    labelled = labels.filter(F.isnotnull(TARGET)).select(
        APPLICANT_ID, TARGET, *extra_cols
    )
    joined = (
        filter_valid_scores(scores)
        .select(APPLICANT_ID, MODEL_NAME, "score")
        .join(labelled, APPLICANT_ID)
    )
    return joined.selectExpr(
        MODEL_NAME, *extra_cols, "score", "1L as n", f"bigint({TARGET}) as bad"
    )


def score_coverage(scores: DataFrame, applicants: DataFrame) -> DataFrame:
    """Report each model's score range and counts of invalid scores, unmatched scores and unscored applicants."""
    is_valid = F.coalesce(is_probability(), F.lit(False))
    is_matched = F.isnotnull("known")
    joined = scores.join(
        applicants.select(APPLICANT_ID, F.lit(True).alias("known")),
        APPLICANT_ID,
        "left",
    )
    coverage = joined.groupBy(MODEL_NAME).agg(
        F.count("*").alias("n_scores"),
        F.count_if(~is_valid).alias("n_unusable"),
        F.count_if(~is_matched).alias("n_unknown"),
        (applicants.count() - F.count_if(is_valid & is_matched)).alias("n_unscored"),
        F.min(F.when(is_valid, F.col("score"))).alias("min_score"),
        F.max(F.when(is_valid, F.col("score"))).alias("max_score"),
    )
    return coverage.withColumn(
        "aligned", F.expr("n_unusable = 0 and n_unknown = 0 and n_unscored = 0")
    )


def class_separation(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the size and mean score of each class, and the difference between the means."""
    class_stats = outcomes.groupBy(*group_cols).agg(
        F.expr("sum(bad) as n_default"),
        F.expr("sum(n - bad) as n_non_default"),
        F.expr("sum(bad) / sum(n) as prevalence"),
        F.expr("try_divide(sum(score * bad), sum(bad)) as mean_default"),
        F.expr("try_divide(sum(score * (n - bad)), sum(n - bad)) as mean_non_default"),
    )
    return class_stats.withColumn(
        "separation", F.expr("mean_default - mean_non_default")
    )


def blend_scores(scores: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each applicant's valid scores across models."""
    clamped_mean = F.least(F.greatest(F.avg("score"), F.min("score")), F.max("score"))
    per_applicant = filter_valid_scores(scores).groupBy(APPLICANT_ID)
    return per_applicant.agg(
        F.count("*").cast("int").alias("n_models"), clamped_mean.alias("blended_score")
    )
