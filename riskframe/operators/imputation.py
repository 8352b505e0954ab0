"""Missing value imputation with exact medians and modes, and standard scaling for linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    IS_TRAIN,
    finite_sql,
    numeric_features,
    replace_columns,
    categorical_features,
)
from riskframe.functions.literals import double_sql, quoted
from riskframe.operators.quantiles import medians, value_counts
from riskframe.operators.reshape import (
    melt_finite_indexed,
    melt_finite,
    count_train_test,
    melt_non_null_categorical,
)
from riskframe.runtime import create_local_df

UNKNOWN_CATEGORY = "Unknown"


def category_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each group and non-null ``category``."""
    return (
        df.filter("category is not null")
        .groupBy(*group_cols, "category")
        .agg(F.expr("count(*) as n"))
    )


def modes(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``mode`` and ``n_values`` per group of :func:`category_counts` output, breaking ties by sort order."""
    return counts.groupBy(*group_cols).agg(
        F.expr("min(struct(-n, category)).category as mode"),
        F.expr("sum(n) as n_values"),
    )


def build_imputation_table(train_test: DataFrame) -> DataFrame:
    """Compute ``n_missing`` and ``median_value`` or ``mode_value`` per feature, ``fitted_on`` 'train' and 'all' rows."""
    numeric = numeric_features(train_test)
    categorical = categorical_features(train_test)
    key_cols = ["fitted_on", "feature"]

    def count_by_scope(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        scopes_sql = (
            "stack(2, 'train', n_train, 'all', n_train + n_test) as (fitted_on, n)"
        )
        return count_train_test(df, group_cols).selectExpr(*group_cols, scopes_sql)

    numeric_counts = count_by_scope(
        melt_finite(train_test, numeric, [IS_TRAIN]), ["feature", "value"]
    ).filter("n > 0")
    categorical_counts = count_by_scope(
        melt_non_null_categorical(train_test, categorical, [IS_TRAIN]),
        ["feature", "category"],
    ).filter("n > 0")
    fill_values = medians(numeric_counts, key_cols).unionByName(
        modes(categorical_counts, key_cols), allowMissingColumns=True
    )
    row_counts = count_by_scope(train_test, []).collect()
    all_features = create_local_df(
        train_test.sparkSession,
        [
            (scope, feature, n_rows, feature in categorical)
            for scope, n_rows in row_counts
            for feature in (*numeric, *categorical)
        ],
        "fitted_on string, feature string, n_rows bigint, is_text boolean",
    )
    return all_features.join(F.broadcast(fill_values), key_cols, "left").selectExpr(
        *key_cols,
        "n_rows - coalesce(n_values, 0) as n_missing",
        "median as median_value",
        f"if(is_text, coalesce(mode, '{UNKNOWN_CATEGORY}'), null) as mode_value",
    )


def fit_medians(
    df: DataFrame, features: Sequence[str], default: float | None = None
) -> dict[str, float | None]:
    """Return each feature's median, or ``default`` if it has no finite values."""
    counts = value_counts(melt_finite_indexed(df, features), ["feature_no"])
    median_by_feature = {
        features[row.feature_no]: row.median
        for row in medians(counts, ["feature_no"]).collect()
    }
    return {feature: median_by_feature.get(feature, default) for feature in features}


def fit_modes(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """Return each feature's most frequent category, or 'Unknown' if it has no non-null values."""
    counts = category_counts(melt_non_null_categorical(df, features), ["feature"])
    mode_by_feature = {
        row.feature: row.mode for row in modes(counts, ["feature"]).collect()
    }
    return {
        feature: mode_by_feature.get(feature, UNKNOWN_CATEGORY) for feature in features
    }


def impute_numeric(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double, replacing null and non-finite values with ``fill_values``."""
    return replace_columns(
        df,
        {
            c: f"coalesce({finite_sql(c)}, {double_sql(fill)})"
            for c, fill in fill_values.items()
        },
    )


def impute_categorical(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(quoted(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fit_standard_scaler(
    df: DataFrame, features: Sequence[str]
) -> dict[str, tuple[float | None, float]]:
    """Return each feature's mean and population standard deviation; the latter is 1 for a constant feature."""
    moments = melt_finite(df, features).groupBy("feature")
    moments = moments.agg(
        F.expr("if(min(value) = max(value), min(value), avg(value)) as mean"),
        F.expr("if(min(value) = max(value), 1d, stddev_pop(value)) as deviation"),
    )
    scaler_params = {
        row.feature: (row.mean, row.deviation) for row in moments.collect()
    }
    return {feature: scaler_params.get(feature, (None, 1.0)) for feature in features}


def standardise(
    df: DataFrame, scaler_params: Mapping[str, tuple[float | None, float]]
) -> DataFrame:
    """Centre and scale the given columns. Non-finite values become null."""
    scaled = {
        name: f"try_divide({finite_sql(name)} - {double_sql(mean)}, {double_sql(stddev)})"
        for name, (mean, stddev) in scaler_params.items()
    }
    return replace_columns(df, scaled)
