"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.exploration`."""

from pyspark.sql.types import FractionalType, StringType

from riskframe.plans.common_sql import (
    NUMERIC_VALUES,
    NUMERIC_COLUMNS,
    CATEGORICAL_VALUES,
    cells,
    columns_of_type,
    correlations,
    day,
    finite_or_null,
    histogram,
)
from riskframe.sources.schemas import RAW_TABLES


def _missing_columns(table: str) -> str:
    """Build SQL that lists the null or NaN columns in each row of a table."""
    float_columns = columns_of_type(RAW_TABLES[table], FractionalType)
    missing_checks = (
        f"if({name} is null or {f'isnan({name})' if name in float_columns else 'false'}, '{name}', null)"
        for name in RAW_TABLES[table].names
    )
    return f"""select '{table}' as table_name, list_filter([{", ".join(missing_checks)}], lambda gap: gap is not null) as gaps
               from {table}"""


_MISSING_COLUMNS = f"({' union all '.join(map(_missing_columns, RAW_TABLES))})"
_COLUMN_COUNTS = ", ".join(
    f"('{name}', {len(schema)}, {len(columns_of_type(schema, StringType))})"
    for name, schema in RAW_TABLES.items()
)

MISSING_VALUE_REPORT = f"""
select table_name, column_name, n_missing, 100 * n_missing / n_rows as pct_missing,
       (row_number() over (partition by table_name order by n_missing desc, column_name))::int as rank_no
from (select *, count(*) as n_missing from (select table_name, unnest(gaps) as column_name from {_MISSING_COLUMNS}) group by all)
join (select table_name, count(*) as n_rows from {_MISSING_COLUMNS} group by all) using (table_name)
"""

MISSING_VALUE_PATTERNS = f"""
select table_name, array_to_string(gaps, ' ') as missing_columns, len(gaps)::int as n_columns, count(*) as n_rows,
       100 * count(*) / sum(count(*)) over (partition by table_name) as share_pct
from {_MISSING_COLUMNS} group by table_name, gaps
"""

EXPLORATORY_PROFILE = f"""
select table_name, count(gaps) as n_rows, n_columns, n_text_columns,
       coalesce(sum(len(gaps)), 0)::bigint as missing_cells,
       coalesce(list_unique(flatten(list(gaps))), 0)::int as columns_with_missing,
       count(*) filter (len(gaps) = 0) as complete_rows
from (values {_COLUMN_COUNTS}) shapes(table_name, n_columns, n_text_columns) left join {_MISSING_COLUMNS} using (table_name)
group by table_name, n_columns, n_text_columns
"""

TRAINING_DATA_VALIDATION = f"""
with features as (
    select is_train, count(*) filter (cell is null or isnan(cell)) as gaps, count(*) filter (isinf(cell)) as infinities,
           min(value) as low, max(value) as high, count(value) as n_finite
    from {NUMERIC_VALUES} group by is_train, feature),
sizes as (
    select true as is_train, count(*) as n_rows, count(*) filter (target = 1) as n_default from application_train
    union all
    select false, count(*), null from application_test)
select if(is_train, 'train', 'test') as dataset, n_rows, coalesce(sum(gaps), 0)::bigint as n_missing,
       coalesce(sum(infinities), 0)::bigint as n_infinite, min(low) as min_value, max(high) as max_value,
       (count(*) filter (n_finite > 1 and low = high and infinities = 0))::int as n_zero_variance,
       n_default, n_rows - n_default as n_non_default, n_missing + n_infinite + n_zero_variance > 0 as has_warning
from sizes left join features using (is_train) group by is_train, n_rows, n_default
"""

TARGET_DISTRIBUTION = """
select target::int as target, count(*) as n_rows, 100 * count(*) / sum(count(*)) over () as share_pct
from application_train group by target
"""

CATEGORY_DEFAULT_PROFILE = f"""
with members as (
    select feature, category, target from {CATEGORICAL_VALUES} where is_train
    union all
    select feature, trunc(value)::hugeint::varchar, target from {NUMERIC_VALUES}
    where is_train and (feature in ('cnt_children', 'cnt_fam_members', 'flag_mobil', 'flag_emp_phone')
                        or starts_with(feature, 'reg_')))
select feature, category, count(*) as n_rows, 100 * count(*) / (select count(*) from application_train) as share_pct,
       avg(target) as default_rate, rank() over (partition by feature order by sum(target) / count(*) desc) as risk_rank
from members where category is not null group by feature, category
"""

BUREAU_CATEGORY_PROFILE = f"""
select feature, cell as category, count(*) as n_credits, count(distinct sk_id_curr) as n_customers,
       count(target) as n_labelled, avg(target) as default_rate
from {cells("bureau", "sk_id_curr", ["credit_active", "credit_type"], "varchar")}
left join application_train using (sk_id_curr) where cell is not null group by all
"""

_CREDIT_FEATURES = "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue days_credit".split()

NUMERIC_HISTOGRAMS = f"""
with amounts as (
    select 'application_train' as table_name, feature, value from {NUMERIC_VALUES}
    where is_train and feature in ('amt_income_total', 'amt_credit', 'amt_goods_price', 'amt_annuity', 'days_birth',
                                   'days_employed', 'days_registration', 'days_id_publish')
    union all
    select 'bureau', feature, {finite_or_null("cell")} from {cells("bureau", "sk_id_bureau", _CREDIT_FEATURES)})
select table_name, feature, bin_no, lower_edge, upper_edge, count(value) as n_rows
from {histogram("amounts", "table_name, feature", 100)} group by all
"""

CORRELATION_MATRIX = f"""
from {correlations(["target", *NUMERIC_COLUMNS])} where feature_a < feature_b
"""

TARGET_CORRELATIONS = f"""
with pairs as {correlations(["target", *NUMERIC_COLUMNS])},
related as (select feature_b from pairs where feature_a = 'target' and abs(correlation) >= 0.03)
from pairs
where feature_b in (from related) and (feature_a = 'target' or feature_a in (from related) and feature_a < feature_b)
"""

INSTALMENT_KEY_CARDINALITY = f"""
select count(*) as n_rows, count(distinct sk_id_prev) as n_loans, count(distinct sk_id_curr) as n_customers,
       count(distinct (sk_id_prev, sk_id_curr)) as n_loan_customer_pairs,
       {day(f"min({finite_or_null('days_instalment')})")} as first_due, {day(f"max({finite_or_null('days_instalment')})")} as last_due
from installments_payments
"""
