"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.vintages`."""

from riskframe.plans.common_sql import (
    OUTCOMES,
    accuracy_metrics,
    cells,
    day,
    format_each,
    finite_or_null,
    month,
    names,
)

_MEASURES = ("days_instalment", "days_entry_payment", "amt_instalment", "amt_payment")
_PAYMENTS = f"(select sk_id_prev, sk_id_curr, {format_each(finite_or_null('{0}') + ' as {0}', _MEASURES)} from installments_payments)"

LOANS = f"""(
    select sk_id_prev, count(*) as loan_rows, {month("min(days_instalment)")} as loan_month,
           avg(days_entry_payment - days_instalment) as mean_delay_days,
           avg(amt_payment / nullif(amt_instalment, 0)) as mean_paid_ratio,
           avg(days_entry_payment) - avg(days_instalment) as delay_of_means,
           avg(amt_payment) / nullif(avg(amt_instalment), 0) as ratio_of_means
    from {_PAYMENTS} group by sk_id_prev)"""

LOAN_PAYMENT_BEHAVIOUR = f"""
select holders.*, mean_delay_days, mean_paid_ratio
from (select sk_id_prev, sk_id_curr, count(*) as n_rows, {day("min(days_instalment)")} as origination_date,
             {month("min(days_instalment)")} as vintage_month
      from {_PAYMENTS} group by sk_id_prev, sk_id_curr) holders
join {LOANS} using (sk_id_prev)
"""

_VINTAGES = f"""(
    select vintage_month, count(*) as num_loans, count(distinct sk_id_curr) as num_customers,
           avg(target) as default_rate, avg(mean_delay_days) as mean_delay_days, avg(mean_paid_ratio) as mean_paid_ratio
    from ({LOAN_PAYMENT_BEHAVIOUR}) left join application_train using (sk_id_curr)
    where vintage_month is not null group by vintage_month)"""

VINTAGE_REPORT = f"""
with scored as (
    select vintage_month, score, target
    from ({LOAN_PAYMENT_BEHAVIOUR}) join {OUTCOMES} using (sk_id_curr) where model_name = 'L3_final')
select vintages.*, if(n_rows > 20 and n_default > 0 and n_non_default > 0, auc, null) as auc
from {_VINTAGES} vintages left join {accuracy_metrics("scored", "vintage_month")} using (vintage_month)
"""

VINTAGE_LABELLED_LOANS = f"""
select loan_month as vintage_month, count(*) as num_loans, count(distinct sk_id_curr) as num_customers,
       avg(target) as default_rate, avg(delay_of_means) as mean_delay_days, avg(ratio_of_means) as mean_paid_ratio
from {LOANS}
join (select distinct sk_id_prev, sk_id_curr from installments_payments) using (sk_id_prev)
join application_train using (sk_id_curr)
where loan_month is not null group by all
"""

VINTAGE_INSIGHTS = f"""
select count(*)::int as n_vintages, coalesce(sum(num_loans), 0)::bigint as total_loans,
       avg(default_rate) as avg_default_rate, min(default_rate) as min_default_rate,
       max(default_rate) as max_default_rate, avg(mean_delay_days) as avg_delay_days,
       first(vintage_month order by default_rate desc, vintage_month) filter (default_rate >= 0) as riskiest_vintage,
       first(vintage_month order by default_rate, vintage_month) filter (default_rate >= 0) as safest_vintage,
       first(vintage_month order by num_loans desc, vintage_month) as busiest_vintage,
       {finite_or_null("corr(default_rate, mean_delay_days)")} as default_delay_correlation
from {_VINTAGES}
"""


def _summary_stats(
    relation: str, key: str, metrics: list[str], count_alias: str
) -> str:
    return f"""
    select feature as metric, count(cell) as {count_alias}, avg(cell) as mean_value, stddev_samp(cell) as std_value,
           min(cell) as min_value, quantile_cont(cell, 0.25) as p25, quantile_cont(cell, 0.5) as p50,
           quantile_cont(cell, 0.75) as p75, max(cell) as max_value
    from {names(metrics)} left join {cells(relation, key, metrics)} using (feature) group by feature
    """


_BEHAVIOUR_METRICS = ["mean_delay_days", "mean_paid_ratio"]

LOAN_BEHAVIOUR_SUMMARY = _summary_stats(
    LOANS, "sk_id_prev", _BEHAVIOUR_METRICS, "n_loans"
)

VINTAGE_METRIC_SUMMARY = _summary_stats(
    _VINTAGES,
    "vintage_month",
    ["num_loans", "num_customers", "default_rate", *_BEHAVIOUR_METRICS],
    "n_vintages",
)
