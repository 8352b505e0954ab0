"""SQL fragments shared by the ``*_sql`` modules, which define each query's expected result in plain DuckDB SQL.

The reference queries are written for clarity, not speed, and share no logic with the Spark jobs. The tests compare
the two. Every fragment here is a scalar expression or a parenthesised subquery.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql.types import DataType, FloatType, NumericType, StringType, StructType

from riskframe.sources.schemas import APPLICATION_TEST


def columns_of_type(schema: StructType, dtype: type[DataType]) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, dtype)]


NUMERIC_COLUMNS = [
    name
    for name in columns_of_type(APPLICATION_TEST, NumericType)
    if name != "sk_id_curr"
]
FLOAT_COLUMNS = columns_of_type(APPLICATION_TEST, FloatType)
STRING_COLUMNS = columns_of_type(APPLICATION_TEST, StringType)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(column: str) -> str:
    return f"if(isfinite({column}::double), {column}::double, null)"


def safe_ratio(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator} + 1e-5, 0)"


def day(offset: str) -> str:
    return f"(date '2018-01-01' + floor({offset})::int)"


def month(offset: str) -> str:
    return f"date_trunc('month', {day(offset)})::date"


def names(features: Sequence[str]) -> str:
    return f"(select unnest({list(features)}) as feature)"


def cells(
    relation: str, id_cols: str, features: Sequence[str], dtype: str = "double"
) -> str:
    """Unpivot to one ``cell`` per input row and ``feature``, keeping nulls."""
    return f"""(
        from (select {id_cols}, columns({list(features)})::{dtype} from {relation})
        unpivot include nulls (cell for feature in ({", ".join(features)})))"""


APPLICANTS = """(
    select true as is_train, * from application_train
    union all by name
    select false as is_train, * from application_test)"""

NUMERIC_VALUES = f"(select *, {finite_or_null('cell')} as value from {cells(APPLICANTS, 'is_train, sk_id_curr, target', NUMERIC_COLUMNS)})"
CATEGORICAL_VALUES = f"(select *, cell as category from {cells(APPLICANTS, 'is_train, sk_id_curr, target', STRING_COLUMNS, 'varchar')})"

# DuckDB may evaluate a comparison from Parquet statistics, which exclude NaN, so check for NaN explicitly.
IS_VALID_SCORE = "isfinite(score) and score between 0 and 1"

OUTCOMES = f"""(
    select * replace (target::int as target)
    from train_scores join application_train using (sk_id_curr)
    where {IS_VALID_SCORE})"""


def usable(scores: str) -> str:
    return f"(select *, score as value from {scores} where {IS_VALID_SCORE})"


def quantiles(relation: str, group_by: str, value_col: str, num_bins: int = 10) -> str:
    """Compute each group's linearly interpolated quantiles as ``cuts``, and deduplicate them as ``edges``."""
    index = f"(len(v) - 1) * k // {num_bins} + 1"
    quantile_expr = f"v[{index}] + (len(v) - 1) * k % {num_bins} / {num_bins} * (v[least({index} + 1, len(v))] - v[{index}])"
    return f"""(
        select {group_by}, list_transform(range({num_bins + 1}), lambda k: {quantile_expr}) as cuts,
               list_sort(list_distinct(cuts)) as edges
        from (select {group_by}, list({value_col} order by {value_col}) as v from {relation} where {value_col} is not null group by all))"""


def bucketed(relation: str, group_by: str) -> str:
    """Add each row's score decile as ``bin_no`` (duplicate edges kept) and ``bucket_no`` (duplicate edges dropped)."""
    return f"""(
        select *, len(list_filter(cuts[2:-2], lambda cut: cut < score))::int as bin_no,
               len(list_filter(edges[2:-2], lambda edge: edge < score))::int as bucket_no
        from {relation} join {quantiles(relation, group_by, "score")} using ({group_by}))"""


def accuracy_metrics(relation: str, group_by: str) -> str:
    """Compute class counts, the Brier score and the AUC from average ranks."""
    return f"""(
        select {group_by}, count(*) as n_rows, sum(target)::bigint as n_default, n_rows - n_default as n_non_default,
               avg(score) as mean_score, avg(pow(score - target, 2)) as brier,
               coalesce((sum(place * target) - n_default * (n_default + 1) / 2)
                        / nullif(n_default * n_non_default, 0), 0.5) as auc
        from (select *, rank() over (partition by {group_by} order by score)
                        + (count(*) over (partition by {group_by}, score) - 1) / 2 as place
              from {relation})
        group by {group_by})"""


def p_value(tail_probability: str) -> str:
    return f"if({tail_probability} < 1e-9, 0, {tail_probability})"


def psi_bins(baseline: str, current: str, group_by: str, current_group_by: str) -> str:
    """Compute each sample's share of ``value`` in every baseline bin, and each bin's PSI ``contribution``."""
    bins = f"""(
        select {group_by}, bin_no::int as bin_no, edges[bin_no + 1] as lower_edge, edges[bin_no + 2] as upper_edge,
               bin_no = len(edges) - 2 as is_last
        from (select *, unnest(range(len(edges) - 1)) as bin_no from {quantiles(baseline, group_by, "value")}))"""
    share = "greatest(avg((value >= lower_edge and if(is_last, value <= upper_edge, value < upper_edge))::int), 1e-6)"
    return f"""(
        select *, (expected_share - actual_share) * ln(expected_share / actual_share) as contribution
        from (select {group_by}, bin_no, lower_edge, upper_edge, {share} as expected_share
              from {bins} join {baseline} using ({group_by}) group by all)
        join (select {current_group_by}, bin_no, {share} as actual_share
              from {bins} join {current} using ({group_by}) group by all) using ({group_by}, bin_no))"""


DRIFT_LEVEL = "case when psi < 0.1 then 'LOW' when psi < 0.25 then 'MODERATE' when psi >= 0.25 then 'HIGH' end"


def histogram(relation: str, group_by: str, num_bins: int) -> str:
    """Build equal-width bins for each group and left join the rows whose ``value`` falls in each bin."""
    return f"""(
        with ranges as (
            select {group_by}, min(value) - if(min(value) = max(value), 0.5, 0) as lo,
                   max(value) + if(min(value) = max(value), 0.5, 0) as hi
            from {relation} where value is not null group by all),
        binned as (
            select * exclude (lo, hi), least({num_bins - 1}, floor({num_bins} * (value - lo) / (hi - lo)))::int as bin_no
            from {relation} join ranges using ({group_by}) where value is not null)
        select *, lo + bin_no * (hi - lo) / {num_bins} as lower_edge, lo + (bin_no + 1) * (hi - lo) / {num_bins} as upper_edge
        from (select *, unnest(range({num_bins}))::int as bin_no from ranges) left join binned using ({group_by}, bin_no))"""


def distribution_distances(relation: str, group_by: str) -> str:
    """Compare the train and test distributions of ``value``: counts, means, KS statistic and Wasserstein distance.

    The means and distances are null if either sample has fewer than ten values.
    """
    return f"""(
        with steps as (
            select {group_by}, value, count(value) filter (is_train) as a, count(value) filter (not is_train) as b
            from {relation} group by all),
        gaps as (
            select *, lead(value) over upward - value as width,
                   abs(sum(a) over upward / sum(a) over whole - sum(b) over upward / sum(b) over whole) as gap
            from steps window whole as (partition by {group_by}), upward as (partition by {group_by} order by value))
        select {group_by}, sum(a)::bigint as n_train, sum(b)::bigint as n_test, least(n_train, n_test) >= 10 as checked,
               if(checked, sum(a * value) / n_train, null) as train_mean,
               if(checked, sum(b * value) / n_test, null) as test_mean,
               if(checked, max(gap), null) as ks_stat,
               ks_stat * sqrt(n_train * n_test / (n_train + n_test)) as scaled_ks,
               if(checked, coalesce(sum(gap * width), 0), null) as wasserstein
        from gaps group by {group_by})"""


def correlations(features: Sequence[str]) -> str:
    """Compute pairwise correlations of ``features`` in the training applications, with each pair in both orders."""
    feature_values = f"""(
        select applicant, feature, {finite_or_null("cell")} as value
        from {cells("application_train", "sk_id_curr as applicant", features)})"""
    non_null_filter = "filter (a.value is not null and b.value is not null)"
    has_variance = f"min(a.value) {non_null_filter} < max(a.value) {non_null_filter} and min(b.value) {non_null_filter} < max(b.value) {non_null_filter}"
    return f"""(
        select feature_a, feature_b, coalesce(n_pairs, 0) as n_pairs, correlation
        from (select feature as feature_a, unnest({list(features)}) as feature_b from {names(features)})
        left join (select a.feature as feature_a, b.feature as feature_b, count(*) {non_null_filter} as n_pairs,
                          if({has_variance}, corr(a.value, b.value), null) as correlation
                   from {feature_values} a join {feature_values} b using (applicant) group by all) using (feature_a, feature_b)
        where feature_a <> feature_b)"""
