"""Getting to know the raw tables: gaps, categories, distributions and correlations."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    TARGET,
    float_features,
    numeric_features,
    categorical_features,
)
from riskframe.operators import missing, profiling
from riskframe.operators.correlation import pairwise_correlations, related_to
from riskframe.operators.histograms import histogram, kernel_density
from riskframe.operators.reshape import melt_finite, prepend_literal_columns, union_all
from riskframe.operators.sketches import (
    approximate_deciles,
    approximate_monthly_activity,
)
from riskframe.runtime import run_concurrently, materialize
from riskframe.sources.schemas import RAW_TABLES
from riskframe.sources.store import Store
from riskframe.sources.tables import read_table

# The amounts and day offsets whose distributions are worth a look.
DISTRIBUTIONS = {
    "application_train": (
        "amt_income_total",
        "amt_credit",
        "amt_goods_price",
        "amt_annuity",
        "days_birth",
        "days_employed",
        "days_registration",
        "days_id_publish",
    ),
    "bureau": (
        "amt_credit_sum",
        "amt_credit_sum_debt",
        "amt_credit_sum_limit",
        "amt_credit_sum_overdue",
        "days_credit",
    ),
}
# Numeric columns that are profiled as categories, beside the address flags that start with "reg_".
COUNTS_AND_FLAGS = ("cnt_children", "cnt_fam_members", "flag_mobil", "flag_emp_phone")
LARGE_TABLES = (
    "application_train",
    "bureau",
    "previous_application",
    "installments_payments",
)
PREVIEW_ROWS = 5


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def exploratory_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Size up all raw tables, and write their schemas, previews, gaps, categories, histograms and correlations."""
    store = Store(spark, output)
    tables = _read_raw_tables(spark, data_dir)

    def describe_table(name: str) -> None:
        store.save_json(f"schemas/{name}", dict(tables[name].dtypes))
        store.save_csv(f"previews/{name}", tables[name].limit(PREVIEW_ROWS))

    def write(query: Callable[[SparkSession, str], DataFrame]) -> None:
        store.save_csv(query.__name__, query(spark, data_dir))

    def size_up() -> DataFrame:
        gaps = materialize(missing.count_missing_values(tables))
        store.save_report(
            "missing_value_report",
            missing.rank_columns_by_missingness(gaps),
            ["table_name", "rank_no"],
        )
        return missing.profile_tables(tables, gaps)

    queries = (
        target_distribution,
        category_default_profile,
        bureau_category_profile,
        numeric_histograms,
        correlation_matrix,
    )
    steps = [
        size_up,
        *(partial(write, query) for query in queries),
        *(partial(describe_table, n) for n in RAW_TABLES),
    ]
    return run_concurrently(spark, steps)[0]


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each raw table that hold nulls or NaN, worst first."""
    return missing.rank_columns_by_missingness(
        missing.count_missing_values(_read_raw_tables(spark, data_dir))
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which columns of each raw table are missing together, and in how many rows."""
    return missing.summarise_missing_patterns(_read_raw_tables(spark, data_dir))


def training_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check train and test applications for gaps, infinities, constant features and class balance."""
    return union_all(
        prepend_literal_columns(
            profiling.validate_inputs(
                read_table(spark, data_dir, f"application_{side}")
            ),
            dataset=side,
        )
        for side in ("train", "test")
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled applicants who did and did not default."""
    return profiling.target_distribution(
        read_table(spark, data_dir, "application_train")
    )


def category_default_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the size, default rate and risk rank of every category of the applicants' categorical features."""
    train = read_table(spark, data_dir, "application_train")
    address_flags = [name for name in train.columns if name.startswith("reg_")]
    return profiling.category_risk(
        train, [*categorical_features(train), *COUNTS_AND_FLAGS, *address_flags]
    )


def bureau_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relate the state and type of bureau credits to the default rate of their holders."""
    bureau, train = (
        read_table(spark, data_dir, name) for name in ("bureau", "application_train")
    )
    return profiling.credit_category_risk(
        bureau, train, ["credit_active", "credit_type"]
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Give histograms of the main amounts and day offsets of applications and bureau credits."""
    values = union_all(
        prepend_literal_columns(
            melt_finite(read_table(spark, data_dir, name), features), table_name=name
        )
        for name, features in DISTRIBUTIONS.items()
    )
    return histogram(values, ["table_name", "feature"], bins).drop("width")


def density_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give smoothed distributions of amounts and day offsets, for defaulted and other applicants apart."""
    train = read_table(spark, data_dir, "application_train").withColumn(
        TARGET, F.col(TARGET).cast("int")
    )
    return kernel_density(
        melt_finite(train, DISTRIBUTIONS["application_train"], [TARGET]),
        ["feature", TARGET],
    )


def _application_correlations(
    spark: SparkSession, data_dir: str, target_first: bool
) -> DataFrame:
    train = read_table(spark, data_dir, "application_train")
    columns = [TARGET, *sorted(numeric_features(train))]
    return pairwise_correlations(
        train, columns if target_first else sorted(columns)
    ).drop("a", "b")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the correlation of every pair of numeric application columns, the target included."""
    return _application_correlations(spark, data_dir, target_first=False)


def target_correlations(
    spark: SparkSession, data_dir: str, at_least: float = 0.03
) -> DataFrame:
    """Find the numeric features that are related to default, and show how they relate to each other."""
    return related_to(
        materialize(_application_correlations(spark, data_dir, target_first=True)),
        TARGET,
        at_least,
    )


def instalment_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans and customers of the payment ledger exactly, and give its date range."""
    return profiling.ledger_cardinality(
        read_table(spark, data_dir, "installments_payments")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of every float column of the large tables, where exact ones cost too much."""
    tables = {name: read_table(spark, data_dir, name) for name in LARGE_TABLES}
    return union_all(
        prepend_literal_columns(
            approximate_deciles(table, float_features(table)), table_name=name
        )
        for name, table in tables.items()
    )


def approx_monthly_active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many loans and customers had an instalment due in each month, and overall."""
    return approximate_monthly_activity(
        read_table(spark, data_dir, "installments_payments")
    )
