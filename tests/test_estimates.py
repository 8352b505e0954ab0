"""Tests for approximation error bounds and the statistical properties of random sampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators.sampling import assign_folds, sample_rows
from riskframe.operators.sketches import (
    approximate_auc,
    approximate_deciles,
    approximate_monthly_activity,
)
from riskframe.plans import exploration, performance
from tests.helpers import assert_same_rows, auc, finite_or_nan, load_outcomes, table


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_deciles_are_within_rank_error_bound(spark, data_dir):
    deciles = (
        exploration.approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("pct")
    )

    for table_name in exploration.LARGE_TABLES:
        for column, series in (
            table(data_dir, table_name).select_dtypes("float32").items()
        ):
            values = np.sort(finite_or_nan(series).dropna())
            actual = deciles[
                (deciles.table_name == table_name) & (deciles.column_name == column)
            ]
            assert list(actual.n_values) == [len(values)] * 11 * bool(len(values))
            if len(values):
                rank_low, rank_high = (
                    np.searchsorted(values, actual.quantile_value, side)
                    for side in ("left", "right")
                )
                target_rank = actual.pct / 100 * len(values)
                tol = 0.001 * len(values) + 1
                assert (
                    (rank_low < rank_high)
                    & (rank_low <= target_rank + tol)
                    & (rank_high >= target_rank - tol)
                ).all()
                assert list(actual.quantile_value.iloc[[0, -1]]) == [
                    values[0],
                    values[-1],
                ]
                assert actual.quantile_value.is_monotonic_increasing


def test_approx_deciles_merge_across_partitions_with_disjoint_ranges(spark):
    sorted_df = spark.range(0, 2_000_000, numPartitions=150).selectExpr(
        "if(id < 1000000, id, null) as x"
    )

    deciles = approximate_deciles(sorted_df, ["x"]).toPandas()

    assert list(deciles.n_values) == [1_000_000] * 11
    np.testing.assert_allclose(deciles.quantile_value, deciles.pct * 10_000, atol=1000)


def assert_close_to_exact(estimates, scores):
    assert len(estimates) == scores.model_name.nunique()
    for row in estimates:
        model_scores = scores[scores.model_name == row.model_name]
        cdfs = pd.crosstab(
            model_scores.score, model_scores.target, normalize="columns"
        ).cumsum()
        assert (row.n_rows, row.n_default) == (
            len(model_scores),
            model_scores.target.sum(),
        )
        assert row.auc_estimate == pytest.approx(
            auc(model_scores.target, model_scores.score), abs=0.0005
        )
        assert row.ks_estimate == pytest.approx(
            (cdfs.max(axis=1) - cdfs.min(axis=1)).max(), abs=0.0005
        )


def test_approx_auc_and_ks(spark, data_dir):
    assert_close_to_exact(
        performance.approx_model_auc(spark, data_dir).collect(), load_outcomes(data_dir)
    )


def test_approx_auc_with_clustered_and_tied_scores(spark):
    scores_df = spark.range(300_000).selectExpr(
        "'bunched' as model_name",
        "int(rand(1) < 0.3) as target",
        "if(id % 3 = 0, 0.5d, 0.5 + round(randn(2) + target, 3) * 1e-11) as score",
    )

    estimates = approximate_auc(
        scores_df.withColumnRenamed("target", "bad"), ["model_name"]
    ).collect()

    assert_close_to_exact(estimates, scores_df.toArrow().to_pandas())


def test_approx_monthly_loan_and_customer_counts(spark, data_dir):
    estimates = exploration.approx_monthly_active_loans(spark, data_dir).collect()

    payments = table(data_dir, "installments_payments")
    payments = payments[np.isfinite(payments.days_instalment)]
    due_dates = pd.Timestamp("2018-01-01") + pd.to_timedelta(
        np.floor(payments.days_instalment).astype(int), "D"
    )
    payments_by_period = {
        "all": payments,
        **dict(list(payments.groupby(due_dates.dt.to_period("M").astype(str)))),
    }
    assert sorted(row.due_period for row in estimates) == sorted(payments_by_period)
    for row in estimates:
        period_payments = payments_by_period[row.due_period]
        assert row.n_rows == len(period_payments)
        assert row.loans_estimate == pytest.approx(
            period_payments.sk_id_prev.nunique(), rel=0.05, abs=2
        )
        assert row.customers_estimate == pytest.approx(
            period_payments.sk_id_curr.nunique(), rel=0.05, abs=2
        )


def test_approx_distinct_counts_ignore_duplicates(spark):
    columns = (
        "id as sk_id_prev",
        "id div 3 as sk_id_curr",
        "-id % 50 as days_instalment",
    )
    payments_df = spark.range(200_000).selectExpr(*columns)
    duplicated_df = payments_df.union(
        payments_df.where("sk_id_prev % 7 = 0")
    ).repartition(5)

    assert_same_rows(
        *(
            approximate_monthly_activity(df).drop("n_rows")
            for df in (payments_df, duplicated_df)
        )
    )


def test_kde_error_is_within_one_percent_of_peak_density(spark, data_dir):
    curves = (
        exploration.density_by_target(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )

    train = table(data_dir, "application_train")
    assert len(curves) == 200 * 8 * train.target.nunique()
    for (feature, target), curve in curves.groupby(["feature", "target"]):
        values = (
            finite_or_nan(train[feature][train.target == target]).dropna().to_numpy()
        )
        bandwidth = 0.7 * values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        exact = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        assert set(curve.n_values) == {len(values)}
        np.testing.assert_allclose(curve.x, grid, atol=1e-6 * bandwidth)
        np.testing.assert_allclose(
            curve.density, exact, atol=0.01 * exact.max(), rtol=0
        )


def test_fold_assignment_depends_on_seed_but_not_partitioning(spark, configure):
    df = spark.range(2000).selectExpr("id as sk_id_curr", "int(id % 9 = 0) as target")
    folds = sorted(assign_folds(df).collect())
    configure({"spark.riskframe.sliceRows": 5})

    assert sorted(assign_folds(df.orderBy(F.rand(1)).repartition(3)).collect()) == folds
    assert sorted(assign_folds(df, seed=7).collect()) != folds


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    population_df = spark.range(100_000).toDF("sk_id_curr")

    def sample_ids(df, seed):
        return sorted(row.sk_id_curr for row in sample_rows(df, 2000, seed).collect())

    sample = sample_ids(population_df, 42)
    assert len(set(sample)) == 2000
    assert np.abs(np.bincount(np.array(sample) // 10_000) - 200).max() < 60
    assert (
        sample_ids(population_df.repartition(3), 42)
        == sample
        != sample_ids(population_df, 43)
    )
