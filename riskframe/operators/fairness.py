"""Fairness metrics that compare model decisions across groups of applicants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import MODEL_NAME
from riskframe.operators.joins import lookup


def compute_fairness_metrics(
    outcomes: DataFrame, cutoffs: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Compute approval and error rates per model and non-null value of each attribute.

    A case is declined if its score is at or above its model's ``optimal_cutoff``. ``approval_ratio`` is a group's
    approval rate divided by that of the attribute's largest group.
    """
    attribute_map = F.create_map(
        *(
            col
            for name, value in attributes.items()
            for col in (F.lit(name), value.cast("string"))
        )
    )
    exploded = lookup(outcomes, cutoffs, [MODEL_NAME]).select(
        "*", F.explode(attribute_map).alias("attribute", "group_value")
    )
    is_approved = "score < optimal_cutoff"
    group_metrics = (
        exploded.filter("group_value is not null")
        .groupBy(
            MODEL_NAME,
            "attribute",
            "group_value",
            F.col("optimal_cutoff").alias("cutoff"),
        )
        .agg(
            F.expr("sum(n) as n_rows"),
            F.expr("sum(bad) / sum(n) as default_rate"),
            F.expr("sum(n * score) / sum(n) as mean_score"),
            F.expr(f"sum(if({is_approved}, n, 0)) / sum(n) as approval_rate"),
            F.expr(
                f"try_divide(sum(if({is_approved}, 0, n - bad)), sum(n - bad)) as false_decline_rate"
            ),
            F.expr(
                f"try_divide(sum(if({is_approved}, bad, 0)), sum(bad)) as missed_default_rate"
            ),
        )
    )
    reference_rate = F.expr(
        "min_by(approval_rate, struct(-n_rows, group_value)) as usual_rate"
    )
    joined = group_metrics.join(
        group_metrics.groupBy(MODEL_NAME, "attribute").agg(reference_rate),
        [MODEL_NAME, "attribute"],
    )
    return joined.selectExpr(
        *group_metrics.columns,
        "try_divide(approval_rate, usual_rate) as approval_ratio",
    )
