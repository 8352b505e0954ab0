"""Tests for report job outputs and input validation."""

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import exploration, performance
from riskframe.sources.schemas import RAW_TABLES
from riskframe.sources.store import Store
from tests.helpers import load_outcomes, table, read_output_csv


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "output")


def test_performance_report_reads_csv_paths_and_writes_outputs(
    spark, tiny, tmp_path, store
):
    scores_path = str(tmp_path / "scores.csv")
    labels_path = str(tmp_path / "labels.csv")
    table(tiny, "train_scores").to_csv(scores_path, index=False)
    table(tiny, "application_train")[["target", "sk_id_curr"]].rename(
        columns=str.upper
    ).to_csv(labels_path, index=False)

    report = performance.performance_report(
        spark, str(tmp_path), store.root, scores_path, labels_path
    ).toPandas()

    decimals = dict.fromkeys(report.columns, 5) | dict.fromkeys(
        ["optimal_cutoff", "hl_chi2", "hl_p_value"], 3
    )
    expected = report.round(decimals).sort_values("model_name", ignore_index=True)
    pd.testing.assert_frame_equal(
        read_output_csv(store, "performance_metrics"), expected, rtol=0, atol=1e-12
    )
    outcomes = load_outcomes(tiny)
    n_points = len(outcomes.drop_duplicates(["model_name", "score"])) + len(report)
    assert (
        len(read_output_csv(store, "roc_points"))
        == len(read_output_csv(store, "precision_recall_points"))
        == n_points
    )
    assert read_output_csv(store, "score_histogram").n_rows.sum() == len(outcomes)
    assert read_output_csv(store, "confusion_matrix")[
        ["tn", "fp", "fn", "tp"]
    ].to_numpy().sum() == len(outcomes)


def test_missing_scores_table_raises_with_path(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table at .*nowhere"):
        performance.performance_report(spark, tiny, scores=str(tmp_path / "nowhere"))


def test_model_comparison_reports_unscored_applicant_counts(spark, awkward, store):
    performance.model_comparison_report(spark, awkward, store.root)

    coverage = store.load_json("score_coverage")
    assert not coverage["all_applicants_scored"]
    assert coverage["unscored"]["L4_single"] == 899


def test_exploratory_profile_writes_all_outputs(spark, tiny, store):
    exploration.exploratory_profile(spark, tiny, store.root)

    for name, schema in RAW_TABLES.items():
        assert list(store.load_json(f"schemas/{name}")) == schema.names
        assert read_output_csv(store, f"previews/{name}").shape == (5, len(schema))
    profiles = (
        "missing_value_report",
        "category_default_profile",
        "bureau_category_profile",
        "numeric_histograms",
    )
    assert all(
        len(read_output_csv(store, name))
        for name in (*profiles, "correlation_matrix", "target_distribution")
    )
