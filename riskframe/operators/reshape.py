"""Reshape wide tables to long format, so that one grouped query can aggregate every column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import IS_TRAIN, finite_or_null
from riskframe.functions.literals import quoted, text_sql, string_array_sql


def melt(
    df: DataFrame,
    feature_exprs: Mapping[str, str],
    id_cols: Sequence[str],
    value_col: str,
    dtype: str,
) -> DataFrame:
    """Unpivot to one row per input row and feature. ``feature_exprs`` maps features to SQL of type ``dtype``.

    Packing the values into one array leaves a narrow row to explode, which runs about twice as fast as ``unpivot``.
    ``posexplode_outer`` stops Spark from building the array a second time just to check that it is not empty.
    """
    if not feature_exprs:
        return df.selectExpr(
            *id_cols, "string(null) as feature", f"cast(null as {dtype}) as {value_col}"
        ).limit(0)
    packed = df.selectExpr(
        *id_cols, f"array({', '.join(feature_exprs.values())}) as _cells"
    )
    exploded = packed.selectExpr(
        *id_cols, "posexplode_outer(_cells) as (_position, _cell)"
    )
    return exploded.selectExpr(
        *id_cols,
        f"{string_array_sql(feature_exprs)}[_position] as feature",
        f"_cell as {value_col}",
    )


def melt_raw_numeric(
    df: DataFrame, features: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, ``feature`` and a double ``value``, keeping nulls, NaN and infinities."""
    return melt(
        df,
        {feature: f"double({quoted(feature)})" for feature in features},
        id_cols,
        "value",
        "double",
    )


def melt_numeric(
    df: DataFrame, features: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`melt_raw_numeric`, but replace non-finite values with null."""
    return melt_raw_numeric(df, features, id_cols).withColumn(
        "value", finite_or_null("value")
    )


def melt_finite(
    df: DataFrame, features: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`melt_raw_numeric`, but keep only finite values."""
    return melt_raw_numeric(df, features, id_cols).filter("abs(value) < double('inf')")


def melt_finite_indexed(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like :func:`melt_finite`, but identify each feature by its index ``feature_no``, a cheaper key than its name."""
    values_sql = ", ".join(f"double({quoted(feature)})" for feature in features)
    packed = df.selectExpr(f"cast(array({values_sql}) as array<double>) as _cells")
    return packed.selectExpr("posexplode_outer(_cells) as (feature_no, value)").filter(
        "abs(value) < double('inf')"
    )


def melt_categorical(
    df: DataFrame, features: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, ``feature`` and ``category``, keeping nulls."""
    return melt(
        df,
        {feature: quoted(feature) for feature in features},
        id_cols,
        "category",
        "string",
    )


def melt_non_null_categorical(
    df: DataFrame, features: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`melt_categorical`, but drop null categories."""
    return melt_categorical(df, features, id_cols).filter("category is not null")


def count_train_test(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the training and test rows in each group as ``n_train`` and ``n_test``."""
    count_exprs = F.expr(f"count_if({IS_TRAIN}) as n_train"), F.expr(
        f"count_if(not {IS_TRAIN}) as n_test"
    )
    return df.groupBy(*group_cols).agg(*count_exprs)


def pad_missing_features(summary: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from ``summary``, which has at most one row per feature."""
    all_features = summary.sparkSession.sql(
        f"select explode({string_array_sql(features)}) as feature"
    )
    return all_features.join(F.broadcast(summary), "feature", "left")


def pad_missing_bins(
    counts: DataFrame, group_cols: Sequence[str], bin_col: str, num_bins: int
) -> DataFrame:
    """Pad each group to bins 0 to ``num_bins - 1``. All other columns are counts, set to 0 in the added bins."""
    measures = [name for name in counts.columns if name not in (*group_cols, bin_col)]
    bin_map = F.map_from_entries(F.collect_list(F.struct(bin_col, F.struct(*measures))))
    dense = counts.groupBy(*group_cols).agg(bin_map.alias("_bins"))
    dense = dense.withColumn(
        bin_col, F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return dense.selectExpr(
        *group_cols,
        bin_col,
        *(f"coalesce(_bins[{bin_col}].{m}, 0) as {m}" for m in measures),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend constant columns that identify a DataFrame's rows in a union."""
    return df.selectExpr(
        *(f"{text_sql(value)} as {name}" for name, value in literals.items()), "*"
    )
