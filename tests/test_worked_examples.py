"""Tests for metrics, encodings and calibration against hand-computed values on small datasets, including ties."""

import math

import pytest

from riskframe.models import recalibration
from riskframe.operators.discrimination import cumulative_score_counts, score_metrics
from riskframe.operators.encoding import fit_label_codes, fit_target_encodings
from riskframe.operators.joins import lookup
from riskframe.runtime import create_local_df


def test_rank_and_calibration_metrics(spark):
    # The quartiles are 0.175, 0.3 and 0.5, which gives each pair of tied scores its own bucket.
    rows = [("m", 0.1, 2, 0), ("m", 0.2, 2, 1), ("m", 0.4, 2, 1), ("m", 0.8, 2, 2)]
    outcomes_df = create_local_df(
        spark, rows, "model string, score double, n bigint, bad bigint"
    )

    metrics = score_metrics(
        cumulative_score_counts(outcomes_df, ["model"]), ["model"], bins=4
    ).first()

    chi2 = (
        0.2**2 / (0.2 * 0.9)
        + 0.6**2 / (0.4 * 0.8)
        + 0.2**2 / (0.8 * 0.6)
        + 0.4**2 / (1.6 * 0.2)
    )
    expected = {
        "auc": (2.5 + 3.5 + 4 + 4) / 16,
        "ks": 0.5,
        "hl_chi2": chi2,
        "hl_p_value": math.exp(-chi2 / 2),
        "ece": (0.1 + 0.3 + 0.1 + 0.2) / 4,
        "mce": 0.3,
        "pr_auc": 0.5 + 0.25 * (1 + 3 / 4) / 2 + 0.25 * (3 / 4 + 4 / 6) / 2,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)


def test_target_encodings(spark):
    train_df = create_local_df(
        spark,
        [("a", 1), ("a", 0), ("a", 0), ("a", 0), ("b", 1), (None, 1)],
        "kind string, target int",
    )

    encodings = dict(
        fit_target_encodings(train_df, ["kind"])
        .select("category", "encoding")
        .collect()
    )

    prior = (1 / 4 + 1) / 2
    assert encodings == pytest.approx(
        {"a": (1 + 10 * prior) / 14, "b": (1 + 10 * prior) / 11}
    )


def test_label_codes_for_long_categories_with_common_prefix(spark, as_if_huge):
    categories = [f"{i // 100}{'x' * 500}{i:03d}" for i in range(300)]

    codes_df = fit_label_codes(
        create_local_df(spark, zip(categories), "kind string"), ["kind"]
    )

    assert dict(codes_df.select("encoding", "category").collect()) == dict(
        enumerate(categories)
    )


def test_clustered_scores_each_join_to_one_isotonic_step(spark, monkeypatch):
    steps_df = spark.range(500).selectExpr(
        "'m' model_name", "0.3 + id * 2e-8 low", "low + 1e-8 high", "id / 500 rate"
    )
    scores_df = spark.range(499).selectExpr(
        "'m' as model_name", "id", "0.3 + (id + 0.75) * 2e-8 as score"
    )
    joined_dfs = []
    monkeypatch.setattr(
        recalibration,
        "lookup",
        lambda *args: joined_dfs.append(lookup(*args)) or joined_dfs[-1],
    )

    calibrated = (
        recalibration.apply_isotonic(scores_df, steps_df)
        .orderBy("id")
        .toPandas()
        .calibrated
    )

    assert list(calibrated) == pytest.approx(
        [(step + 0.5) / 500 for step in range(499)]
    )
    assert {df.count() for df in joined_dfs} == {499}
