"""Input for the validation jobs: held-out scores joined with the applicants' default labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import APPLICANT_ID, MODEL_NAME, TARGET
from riskframe.operators.discrimination import cumulative_score_counts
from riskframe.operators.scores import join_scores_with_labels
from riskframe.sources.tables import read_input

BY_MODEL = [MODEL_NAME]


def read_outcomes(
    spark: SparkSession,
    data_dir: str,
    scores: str | None = None,
    labels: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join scores with labels and their ``extra_columns``, reading from ``data_dir`` or the given paths."""
    return join_scores_with_labels(
        read_input(
            spark, data_dir, "train_scores", scores, [APPLICANT_ID, MODEL_NAME, "score"]
        ),
        read_input(
            spark,
            data_dir,
            "application_train",
            labels,
            [APPLICANT_ID, TARGET, *extra_columns],
        ),
        extra_columns,
    )


def read_cumulative_score_counts(
    spark: SparkSession,
    data_dir: str,
    scores: str | None = None,
    labels: str | None = None,
) -> DataFrame:
    return cumulative_score_counts(
        read_outcomes(spark, data_dir, scores, labels), BY_MODEL
    )
