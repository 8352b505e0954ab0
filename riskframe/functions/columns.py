"""Helpers for selecting columns by type, and column expressions shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from riskframe.functions.literals import quoted

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
TARGET = "target"
IS_TRAIN = "is_train"
MODEL_NAME = "model_name"
NON_FEATURE_COLUMNS = (IS_TRAIN, APPLICANT_ID, TARGET, "fold")

DIVISOR_EPSILON = 1e-5


def feature_columns(
    df: DataFrame, data_type: type | tuple[type, ...] = DataType
) -> list[str]:
    """Return the names of the feature columns of the given type, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in NON_FEATURE_COLUMNS
    ]


def numeric_features(df: DataFrame) -> list[str]:
    return feature_columns(df, NumericType)


def float_features(df: DataFrame) -> list[str]:
    return feature_columns(df, (FloatType, DoubleType))


def categorical_features(df: DataFrame) -> list[str]:
    return feature_columns(df, StringType)


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` listing the missing columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing)}")
    return df


def finite_sql(name: str) -> str:
    """Build the SQL for :func:`finite_or_null`. Spark orders NaN above infinity, so one comparison excludes both."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, null)"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinities with null."""
    return F.expr(finite_sql(name))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns with SQL expressions, preserving column order."""
    return df.selectExpr(
        *(
            f"{expressions[c]} as {quoted(c)}" if c in expressions else quoted(c)
            for c in df.columns
        )
    )


def is_probability(name: str = "score") -> Column:
    """Check that a score is in [0, 1]. Null, NaN and error codes such as -1 do not pass."""
    return F.expr(f"{name} >= 0 and {name} <= 1")


def divide_with_epsilon(numerator: Column, divisor: Column) -> Column:
    """Divide after adding a small epsilon to the divisor, so the ratio is defined for zero amounts."""
    return F.try_divide(numerator, divisor + DIVISOR_EPSILON)


def divide_or_default(
    numerator: Column, divisor: Column, default: float = 0.0
) -> Column:
    """Divide two columns, returning ``default`` where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, divisor), F.lit(default))


def round_metric(value: Column) -> Column:
    """Round a metric to nine decimal places so that floating-point summation order does not affect rankings."""
    return F.round(value, 9)


def round_significant_digits(value: Column) -> Column:
    """Round to nine significant digits. Like :func:`round_metric`, but for values of any magnitude."""
    return F.format_string("%.8e", value).try_cast("double")


def grade_below(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold that ``value`` is below, else the last label. Nulls are preserved."""
    grades = [
        F.when(value < threshold, label) for threshold, label in zip(thresholds, labels)
    ]
    return F.coalesce(*grades, F.when(value.isNotNull(), labels[-1]))


def grade_above(
    value: Column, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold that ``value`` exceeds, else the last label. Nulls are preserved."""
    return grade_below(-value, [-threshold for threshold in thresholds], labels)


def arg_min(label: str, value: Column) -> Column:
    """Aggregate to the ``label`` of the row with the minimum non-null ``value``, breaking ties by smallest label."""
    return F.min(F.when(value.isNotNull(), F.struct(value.alias("_value"), label)))[
        label
    ]
