"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.preparation`."""

from riskframe.plans.common_sql import (
    FLOAT_COLUMNS,
    NUMERIC_VALUES,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    CATEGORICAL_VALUES,
    correlations,
    format_each,
    names,
)


def _pivot_features(value_expr: str, features: list[str]) -> str:
    """Build aggregate expressions that pivot one row per feature into one column per feature."""
    return format_each(
        f"max({value_expr}) filter (feature = '{{0}}') as {{0}}", features
    )


LABEL_ENCODE_CATEGORIES = f"""
select feature, category, row_number() over (partition by feature order by category) - 1 as code, n_rows
from (select feature, coalesce(cell, 'nan') as category, count(*) as n_rows from {CATEGORICAL_VALUES} group by all)
"""


def _target_encodings(relation: str, group_by: str) -> str:
    return f"""
    select *, (mean_target * n_rows + 10 * prior) / (n_rows + 10) as encoding
    from (select {group_by}, category, count(*) as n_rows, avg(target) as mean_target,
                 avg(avg(target)) over (partition by {group_by}) as prior
          from {relation} where is_train and category is not null group by {group_by}, category)
    """


TARGET_ENCODING_MAP = _target_encodings(CATEGORICAL_VALUES, "feature")

TARGET_ENCODE_APPLICANTS = f"""
with encodings as ({TARGET_ENCODING_MAP}),
encoded as (
    select *, try_cast(category as double) as number,
           coalesce(encoding, if(is_train, null, coalesce(usual, if(isfinite(number), number, 0)))) as value
    from {CATEGORICAL_VALUES}
    left join encodings using (feature, category)
    left join (select feature, avg(encoding) as usual from encodings group by all) using (feature))
select is_train, sk_id_curr, {_pivot_features("value", STRING_COLUMNS)} from encoded group by is_train, sk_id_curr
"""

TARGET_ENCODE_OUT_OF_FOLD = f"""
with folded as (select *, ((sk_id_curr % 5 + 5) % 5)::int as own_fold from {CATEGORICAL_VALUES} where is_train),
lent as (select *, unnest(list_filter([0, 1, 2, 3, 4], lambda k: k <> own_fold)) as fold from folded),
encodings as ({_target_encodings("lent", "feature, fold")})
select sk_id_curr, fold, {_pivot_features("coalesce(encoding, usual, 0)", STRING_COLUMNS)}
from (select *, own_fold as fold from folded)
left join encodings using (feature, fold, category)
left join (select feature, fold, avg(encoding) as usual from encodings group by all) using (feature, fold)
group by sk_id_curr, fold
"""


def _expand_fit_scopes(feature_values: str, features: list[str]) -> str:
    return f"""(
        from (select feature, unnest(['train', 'all']) as fitted_on from {names(features)})
        left join (select *, unnest(if(is_train, ['train', 'all'], ['all'])) as fitted_on from {feature_values})
        using (feature, fitted_on))"""


IMPUTATION_VALUES = f"""
select fitted_on, feature, count(sk_id_curr) - count(value) as n_missing, median(value) as median_value,
       null::varchar as mode_value
from {_expand_fit_scopes(NUMERIC_VALUES, NUMERIC_COLUMNS)} group by fitted_on, feature
union all
select fitted_on, feature, sum(n_rows - n_values)::bigint, null,
       coalesce(first(category order by n_values desc, category), 'Unknown')
from (select fitted_on, feature, category, count(sk_id_curr) as n_rows, count(category) as n_values
      from {_expand_fit_scopes(CATEGORICAL_VALUES, STRING_COLUMNS)} group by all)
group by fitted_on, feature
"""


def _impute_missing(scope: str) -> str:
    return f"""
    with fills as (from ({IMPUTATION_VALUES}) where fitted_on = '{scope}')
    from (select is_train, sk_id_curr, {_pivot_features("coalesce(value, median_value)", FLOAT_COLUMNS)}
          from {NUMERIC_VALUES} join fills using (feature) group by is_train, sk_id_curr)
    join (select is_train, sk_id_curr, {_pivot_features("coalesce(category, mode_value)", STRING_COLUMNS)}
          from {CATEGORICAL_VALUES} join fills using (feature) group by is_train, sk_id_curr) using (is_train, sk_id_curr)
    """


IMPUTE_FROM_TRAIN = _impute_missing("train")

IMPUTE_FROM_ALL = _impute_missing("all")

STANDARDISE_FEATURES = f"""
with scales as (
    select feature, avg(value) as centre, if(min(value) = max(value), 1, stddev_pop(value)) as deviation
    from {NUMERIC_VALUES} where is_train group by feature)
select is_train, sk_id_curr, {_pivot_features("(value - centre) / deviation", NUMERIC_COLUMNS)}
from {NUMERIC_VALUES} left join scales using (feature) group by is_train, sk_id_curr
"""


def _top_features_by_spread(relation: str) -> str:
    return f"""
    select feature, (row_number() over (order by printf('%.8e', spread)::double desc, feature))::int as rank_no,
           feature_variance, feature_range, spread
    from (select feature, var_pop(x) as feature_variance, max(x) - min(x) as feature_range,
                 least(feature_variance, feature_range) as spread
          from (select feature, coalesce(value, 0) as x from {relation} where is_train) group by feature)
    qualify rank_no <= 50
    """


VARIANCE_TOP_FEATURES = _top_features_by_spread(NUMERIC_VALUES)

PROCESSED_MODEL_INPUTS = f"""
with prepared as (
    select is_train, sk_id_curr, feature, coalesce(value, middle, 0) as value
    from {NUMERIC_VALUES} join (select feature, median(value) as middle from {NUMERIC_VALUES} group by all) using (feature)
    union all
    select is_train, sk_id_curr, feature, dense_rank() over (partition by feature order by coalesce(cell, 'nan')) - 1
    from {CATEGORICAL_VALUES})
select is_train, sk_id_curr, feature, value as feature_value
from prepared join ({_top_features_by_spread("prepared")}) using (feature)
"""

CORRELATION_FILTER = f"""
with positions as (select feature, list_position({NUMERIC_COLUMNS}, feature) as position_no from {names(NUMERIC_COLUMNS)}),
pairs as (
    select feature_a, feature_b, position_no as earlier_no, abs(correlation) as strength
    from {correlations(NUMERIC_COLUMNS)} join positions on feature = feature_a)
select *, dropped_for is null and sum((dropped_for is null)::int) over (order by position_no) <= 50 as selected
from (select feature, position_no, max(strength) as max_abs_corr,
             first(feature_a order by earlier_no) filter (strength > 0.95) as dropped_for
      from positions left join pairs on feature = feature_b and earlier_no < position_no group by all)
"""
