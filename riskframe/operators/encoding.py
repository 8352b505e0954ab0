"""Categorical encoding: label encoding and smoothed target encoding.

A free-text column can have as many categories as the table has rows, so mappings are kept as DataFrames with the
columns ``feature``, ``category`` and ``encoding``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import IS_TRAIN, TARGET, replace_columns
from riskframe.functions.literals import (
    double_sql,
    double_array_sql,
    quoted,
    text_sql,
    string_array_sql,
)
from riskframe.operators.joins import lookup, row_bytes_sql
from riskframe.operators.ordered import with_row_index
from riskframe.operators.reshape import melt_categorical, melt_non_null_categorical
from riskframe.runtime import materialize

NULL_CATEGORY = "nan"
SMOOTHING = 10.0

# A feature's mapping is inlined in the query plan if it is within both of these limits.
INLINE_CATEGORIES, INLINE_BYTES = 128, 32_768


def _collect_small_mappings(
    mapping: DataFrame, features: Sequence[str]
) -> dict[str, dict]:
    """Collect mappings that are known to be small to the driver, ordered by descending category frequency."""
    inline_mappings: dict[str, dict] = {feature: {} for feature in features}
    entries = mapping.filter(f"array_contains({string_array_sql(features)}, feature)")
    for entry in sorted(entries.collect(), key=lambda row: -row.n_rows):
        inline_mappings[entry.feature][entry.category] = entry.encoding
    return inline_mappings


def apply_mapping(
    df: DataFrame, mapping: DataFrame, sql_builders: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Encode the string columns in ``sql_builders``. Each builder maps the encoding's SQL to the output SQL.

    The encoding is null for unmatched categories. Small mappings are inlined as map literals. Each large one
    requires a join, which is broadcast if the mapping fits.
    """
    sizes = mapping.groupBy("feature").agg(
        F.expr("count(*) as n"), F.expr(f"sum({row_bytes_sql(mapping)}) as size")
    )
    too_large = sizes.filter(f"n > {INLINE_CATEGORIES} or size > {INLINE_BYTES}")
    large_sizes = {row.feature: row.size for row in too_large.collect()}
    inline_mappings = _collect_small_mappings(
        mapping, [feature for feature in sql_builders if feature not in large_sizes]
    )
    map_type = f"map<string, {dict(mapping.dtypes)['encoding']}>"

    joined, inline_lookups, output_exprs = df, {}, {}
    for index, feature in enumerate(sql_builders):
        encoding_col = f"_encoding_{index}"
        if feature in inline_mappings:
            map_literal = F.from_json(
                F.lit(json.dumps(inline_mappings[feature])), map_type
            )
            inline_lookups[encoding_col] = F.try_element_at(
                map_literal, F.expr(quoted(feature))
            )
        else:
            entries = mapping.filter(f"feature = {text_sql(feature)}").select(
                "category", "encoding"
            )
            joined = lookup(
                joined,
                entries.toDF(feature, encoding_col),
                [feature],
                table_bytes=large_sizes[feature],
            )
        output_exprs[feature] = sql_builders[feature](encoding_col)
    return replace_columns(joined.withColumns(inline_lookups), output_exprs).selectExpr(
        *map(quoted, df.columns)
    )


def fit_label_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign each feature's categories a zero-based index in code point order. Nulls are treated as 'nan'."""
    melted = melt_categorical(df, features).fillna({"category": NULL_CATEGORY})
    counts = melted.groupBy("feature", "category").agg(F.count("*").alias("n_rows"))
    return materialize(with_row_index(counts, ["feature"], ["category"], "encoding"))


def label_encode(df: DataFrame, codes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace string columns with their label codes, using -1 for unseen categories."""
    filled = replace_columns(
        df, {name: f"coalesce({quoted(name)}, '{NULL_CATEGORY}')" for name in features}
    )
    return apply_mapping(
        filled, codes, dict.fromkeys(features, "coalesce({}, -1)".format)
    )


def _smooth_target_rates(
    counts: DataFrame, group_cols: Sequence[str], smoothing: float
) -> DataFrame:
    """Shrink each category's target rate toward the unweighted mean of its group (feature, or feature and fold)."""
    rates = counts.withColumn("mean_target", F.col("bad") / F.col("n_rows"))
    priors = rates.groupBy(*group_cols).agg(F.avg("mean_target").alias("prior"))
    rate = F.col("mean_target")
    shrinkage = smoothing / (F.col("n_rows") + smoothing)
    encoded = rates.join(F.broadcast(priors), list(group_cols)).withColumn(
        "encoding", rate + shrinkage * (F.col("prior") - rate)
    )
    return encoded.drop("bad")


def _count_category_outcomes(
    train: DataFrame, features: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    grouped = melt_non_null_categorical(train, features, [TARGET, *extra_keys]).groupBy(
        "feature", "category", *extra_keys
    )
    return grouped.agg(F.count("*").alias("n_rows"), F.sum(TARGET).alias("bad"))


def fit_target_encodings(
    train: DataFrame, features: Sequence[str], smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute each category's default rate, with ``smoothing`` pseudo-observations at its feature's ``prior``."""
    return _smooth_target_rates(
        _count_category_outcomes(train, features), ["feature"], smoothing
    )


def target_encode(
    df: DataFrame, encodings: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace string columns with fitted target encodings.

    Null and unseen categories fall back to the mean encoding of their feature, except that nulls stay null in rows
    flagged ``is_train``. A feature with no encodings is cast to double, falling back to 0.
    """
    means = dict(encodings.groupBy("feature").agg(F.avg("encoding")).collect())
    use_fallback = f"not {IS_TRAIN}" if IS_TRAIN in df.columns else "true"

    def build_sql(feature: str, encoding: str) -> str:
        as_double = f"try_cast({quoted(feature)} as double)"
        fallback = (
            double_sql(means[feature])
            if feature in means
            else f"if(abs({as_double}) < double('inf'), {as_double}, 0d)"
        )
        return f"coalesce({encoding}, if({use_fallback}, {fallback}, null))"

    return apply_mapping(
        df, encodings, {feature: partial(build_sql, feature) for feature in features}
    )


def target_encode_out_of_fold(
    train: DataFrame,
    features: Sequence[str],
    n_folds: int,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Replace string columns with target encodings fitted on the rows outside each row's ``fold``.

    Rows are aggregated once per category and fold, and each count is then reused for all other folds.
    """
    other_folds = F.expr(
        f"explode(array_remove(sequence(0, {n_folds - 1}), int(fold)))"
    )
    counts = (
        _count_category_outcomes(train, features, ["fold"])
        .withColumn("fold", other_folds)
        .groupBy("feature", "category", "fold")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("bad").alias("bad"))
    )
    encodings = materialize(
        _smooth_target_rates(counts, ["feature", "fold"], smoothing)
    )
    per_fold = F.expr(
        f"array({', '.join(f'avg(if(fold = {k}, encoding, null))' for k in range(n_folds))})"
    )
    means = dict(encodings.groupBy("feature").agg(per_fold).collect())
    mapping = encodings.groupBy("feature", "category").agg(
        per_fold.alias("encoding"), F.sum("n_rows").alias("n_rows")
    )

    def build_sql(feature: str, encodings_by_fold: str) -> str:
        fallback = double_array_sql(
            mean or 0.0 for mean in means.get(feature, [0.0] * n_folds)
        )
        return f"coalesce({encodings_by_fold}[fold], {fallback}[fold])"

    return apply_mapping(
        train,
        materialize(mapping),
        {feature: partial(build_sql, feature) for feature in features},
    )
