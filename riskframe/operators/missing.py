"""Missing value profiling. A value is missing if it is null or NaN.

Each table is scanned once to count its combinations of missing columns. All other statistics derive from those counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from riskframe.functions.literals import quoted, string_array_sql
from riskframe.operators.reshape import prepend_literal_columns, union_all
from riskframe.runtime import create_local_df, materialize

# Columns per bit mask. Short masks keep the generated expressions shallow.
MASK_BITS = 16


def _is_missing_sql(field: StructField) -> str:
    name = quoted(field.name)
    return (
        f"({name} is null or isnan({name}))"
        if isinstance(field.dataType, FractionalType)
        else f"{name} is null"
    )


def _count_missing_patterns(df: DataFrame) -> DataFrame:
    """Return the row count ``n_rows`` for each combination of missing columns, listed in the array ``gaps``."""
    fields = df.schema.fields
    masks = {
        f"mask_{start}": " | ".join(
            f"if({_is_missing_sql(field)}, {1 << bit}, 0)"
            for bit, field in enumerate(fields[start : start + MASK_BITS])
        )
        for start in range(0, len(fields), MASK_BITS)
    }
    counts = (
        df.selectExpr(*(f"{mask} as {name}" for name, mask in masks.items()))
        .groupBy(*masks)
        .count()
    )
    is_set = f"bit_get(array({', '.join(masks)})[int(i div {MASK_BITS})], i % {MASK_BITS}) = 1"
    return counts.selectExpr(
        f"filter({string_array_sql(df.columns)}, (name, i) -> {is_set}) as gaps",
        "count as n_rows",
    )


def _count_missing_patterns_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        prepend_literal_columns(_count_missing_patterns(table), table_name=name)
        for name, table in tables.items()
    )


def summarise_missing_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each observed set of ``missing_columns`` per table, with its row count and percentage of the table."""
    patterns = materialize(_count_missing_patterns_by_table(tables))
    table_totals = patterns.groupBy("table_name").agg(
        F.expr("sum(n_rows) as table_rows")
    )
    return patterns.join(F.broadcast(table_totals), "table_name").selectExpr(
        "table_name",
        "array_join(gaps, ' ') as missing_columns",
        "size(gaps) as n_columns",
        "n_rows",
        "100 * n_rows / table_rows as share_pct",
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values (``n``) per column. A null ``column_name`` holds the row total and ``complete_rows``."""
    return (
        _count_missing_patterns_by_table(tables)
        .selectExpr("*", "explode(array_append(gaps, null)) as column_name")
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(n_rows) as n"),
            F.expr("sum(if(size(gaps) = 0, n_rows, 0)) as complete_rows"),
        )
    )


def rank_columns_by_missingness(counts: DataFrame) -> DataFrame:
    """Rank the columns with missing values within each table, given the output of :func:`count_missing_values`."""
    with_totals = counts.selectExpr(
        "*", "max(n) over (partition by table_name) as table_rows"
    )
    return with_totals.filter("column_name is not null").selectExpr(
        "table_name",
        "column_name",
        "n as n_missing",
        "100 * n / table_rows as pct_missing",
        "row_number() over (partition by table_name order by n desc, column_name) as rank_no",
    )


def profile_tables(tables: Mapping[str, DataFrame], counts: DataFrame) -> DataFrame:
    """Summarise the size and completeness of each table, including empty ones, from :func:`count_missing_values`."""
    column_counts = create_local_df(
        counts.sparkSession,
        [
            (name, len(df.columns), sum(dtype == "string" for _, dtype in df.dtypes))
            for name, df in tables.items()
        ],
        "table_name string, n_columns int, n_text_columns int",
    )
    table_totals = counts.groupBy("table_name").agg(
        F.expr("max(n) as n_rows"),
        F.expr("sum(if(column_name is null, 0, n)) as missing_cells"),
        F.expr("int(count(column_name)) as columns_with_missing"),
        F.expr("sum(complete_rows) as complete_rows"),
    )
    profiles = column_counts.join(
        F.broadcast(table_totals), "table_name", "left"
    ).fillna(0)
    return profiles.select(
        "table_name",
        "n_rows",
        "n_columns",
        "n_text_columns",
        "missing_cells",
        "columns_with_missing",
        "complete_rows",
    )
