"""Tests for name sanitisation, SQL literals, CSV splitting and distribution functions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.functions.delimited import split_csv_fields
from riskframe.functions.distributions import (
    beta_quantile,
    chi_square_p_value,
    kolmogorov_p_value,
)
from riskframe.functions.literals import (
    double_sql,
    double_array_sql,
    quoted,
    string_array_sql,
)
from riskframe.functions.names import sanitise_column_names, safe_file_name
from riskframe.runtime import create_local_df


def evaluate(spark, column, ddl, rows):
    return [
        row[0] for row in create_local_df(spark, rows, ddl).select(column).collect()
    ]


def test_sanitised_column_names_are_valid_and_unique():
    names = ["amount (net)", "2nd.try", "rate%", "Rate", "rate", "mode<lambda>", "%"]

    assert sanitise_column_names(names) == [
        "amount__net_",
        "F_2nd_try",
        "rate",
        "Rate_1",
        "rate_2",
        "mode_lambda_",
        "F_",
    ]


def test_sanitised_file_names_do_not_collide(spark):
    raw_names = ["a/b", "a b", "a_b", "..", "x" * 5000]

    file_names = evaluate(
        spark, safe_file_name(F.col("text")), "text string", zip(raw_names)
    )

    assert len(set(file_names)) == len(raw_names)
    assert all("/" not in name and len(name) < 100 for name in file_names)


def test_sql_literals_round_trip(spark):
    strings = ["it's", "back\\slash", "é😀", ""]
    numbers = [0.1 + 0.2, -1e-310, 1e308]

    df = spark.sql(
        f"select {string_array_sql(strings)}, {double_array_sql(numbers)}, {double_sql(1 / 3)} as {quoted('a`b.c')}"
    )

    assert tuple(df.first()) == (strings, numbers, 1 / 3)
    assert df.columns[2] == "a`b.c"


def test_csv_lines_are_split_without_trimming(spark):
    # Synthetic lines; the last three are intentionally truncated inside a quoted field.
    cases = {
        "a, b ,": ["a", " b ", ""],
        "": [""],
        '"x,y","say ""hi""",""': ["x,y", 'say "hi"', ""],
        'five" tall,z': ['five" tall', "z"],
        '"' + "long," * 20_000 + '"': ["long," * 20_000],
        'a,"open': None,
        '"still "" open': None,
        '"' + '""' * 20_000: None,
    }

    assert evaluate(
        spark, split_csv_fields(F.col("line")), "line string", zip(cases)
    ) == list(cases.values())


def exact_chi_square_tail(statistic: float, dof: int) -> float:
    x = statistic / 2
    orders = np.arange(dof % 2 / 2, dof / 2)
    terms = (
        math.exp(order * math.log(x) - x - math.lgamma(order + 1)) for order in orders
    )
    return dof % 2 * math.erfc(math.sqrt(x)) + sum(terms)


def test_chi_square_p_value(spark):
    cases = [
        (dof * factor, dof)
        for dof in (1, 2, 3, 8, 57, 99)
        for factor in (1e-3, 0.9, 1.1, 2.0, 30.0)
    ]
    rows = [*cases, (0.0, 4), (None, 4)]

    *p_values, null_result = evaluate(
        spark, chi_square_p_value("x", "degrees"), "x double, degrees bigint", rows
    )

    expected = [
        p_value if p_value >= 1e-9 else 0
        for p_value in (exact_chi_square_tail(*case) for case in cases)
    ]
    assert p_values == pytest.approx([*expected, 1], rel=1e-9)
    assert null_result is None


def test_kolmogorov_p_value(spark):
    points = [0.2, 0.5, 0.999, 1.0, 1.3581, 3.0]

    *p_values, null_result = evaluate(
        spark, kolmogorov_p_value("x"), "x double", zip([*points, 0.0, 9.0, None])
    )

    expected = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 200))
        for x in points
    ]
    assert p_values == pytest.approx([*expected, 1, 0], rel=1e-9)
    assert null_result is None


def test_beta_quantile_is_accurate_for_billions_of_rows():
    a = np.array([1, 1e9, 8e8])
    b = np.array([1e9, 1, 9.2e9])

    quantiles = beta_quantile(0.025, a, b)

    normal_approx = 0.08 - 1.959964 * math.sqrt(0.08 * 0.92 / 1e10)
    assert quantiles == pytest.approx(
        [-math.expm1(math.log(0.975) / 1e9), 0.025**1e-9, normal_approx], rel=1e-7
    )
