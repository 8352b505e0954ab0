"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.features`."""

from riskframe.plans.common_sql import (
    APPLICANTS,
    FLOAT_COLUMNS,
    format_each,
    finite_or_null,
    safe_ratio,
    quantiles,
)

MERGED_APPLICANT_TABLE = f"""
with credits as (
    select sk_id_curr, avg(days_credit) as buro_days_credit_mean, var_samp(days_credit) as buro_days_credit_var,
           min(days_credit) as buro_days_credit_min, max(days_credit) as buro_days_credit_max,
           coalesce(sum(amount), 0) as buro_amt_credit_sum_sum, avg(amount) as buro_amt_credit_sum_mean,
           max(amount) as buro_amt_credit_sum_max,
           coalesce(first(credit_active order by n_alike desc, credit_active), 'Unknown') as buro_credit_active_mode
    from (select *, {finite_or_null("amt_credit_sum")} as amount,
                 count(credit_active) over (partition by sk_id_curr, credit_active) as n_alike
          from bureau)
    group by sk_id_curr),
requests as (
    select sk_id_curr, avg(amount) as prev_amt_credit_mean, coalesce(sum(amount), 0) as prev_amt_credit_sum,
           max(amount) as prev_amt_credit_max, avg(if(name_contract_status = 'Approved', 1, 0)) as prev_approval_rate
    from (select *, {finite_or_null("amt_credit")} as amount from previous_application) group by sk_id_curr)
from (select is_train, sk_id_curr, target::int as target from {APPLICANTS})
left join credits using (sk_id_curr) left join requests using (sk_id_curr)
"""

ENGINEERED_FEATURE_TABLE = f"""
with clean as (
    select 1 as everyone, is_train, sk_id_curr, days_birth, {format_each(finite_or_null("{0}") + " as {0}", FLOAT_COLUMNS)}
    from {APPLICANTS})
select is_train, sk_id_curr,
       {safe_ratio("amt_credit", "ext_source_3")} as amt_credit_div_extsrc3,
       {safe_ratio("amt_annuity", "ext_source_3")} as amt_annuity_div_extsrc3,
       {safe_ratio("amt_goods_price", "ext_source_3")} as amt_goods_price_div_extsrc3,
       {safe_ratio("amt_income_total", "ext_source_3")} as amt_income_total_div_extsrc3,
       {safe_ratio("amt_credit", "amt_annuity")} as credit_to_annuity,
       {safe_ratio("amt_annuity", "amt_credit")} as annuity_to_credit,
       {safe_ratio("amt_credit", "amt_goods_price")} as credit_goods_ratio,
       amt_goods_price - amt_credit as goods_minus_credit,
       {safe_ratio("amt_annuity", "amt_income_total")} as annuity_income_ratio,
       {safe_ratio("amt_credit", "amt_income_total")} as credit_income_ratio,
       trunc(-days_birth / 365)::int as age_years,
       if(region_population_relative is null, null,
          len(list_filter(edges[2:-2], lambda edge: edge < region_population_relative)))::int as region_cat
from clean left join {quantiles("clean", "everyone", "region_population_relative", 5)} using (everyone)
"""

BUREAU_DEBT_RATIO = f"""
select sk_id_curr, count(*) as n_credits, coalesce(sum({finite_or_null("amt_credit_sum_debt")}), 0) as debt_sum,
       coalesce(sum({finite_or_null("amt_credit_sum")}), 0) as credit_sum,
       {safe_ratio("debt_sum", "credit_sum")} as debt_over_total_credit
from bureau group by sk_id_curr
"""

ESTIMATED_INTEREST_RATE = f"""
select sk_id_prev, sk_id_curr, {safe_ratio("annuity * term - credit", "credit")} as estimated_interest_rate
from (select *, {finite_or_null("amt_annuity")} as annuity, {finite_or_null("cnt_payment")} as term, {finite_or_null("amt_credit")} as credit
      from previous_application)
"""

PREVIOUS_CREDIT_RECENCY = f"""
select sk_id_curr, len(latest) as n_requests, list_avg(latest[1:2]) as recent2_avg,
       list_avg(latest[1:4]) as recent4_avg, list_avg(latest[1:6]) as recent6_avg, earliest[1] as early1_avg,
       list_avg(earliest[1:3]) as early3_avg, latest[1] as lag_1, latest[2] as lag_2, latest[3] as lag_3
from (select sk_id_curr, list({finite_or_null("amt_credit")} order by days_decision desc, sk_id_prev) as latest,
             list({finite_or_null("amt_credit")} order by days_decision, sk_id_prev) as earliest
      from previous_application group by sk_id_curr)
"""


def _recent_payment_averages(
    table: str, prefix: str, amount_col: str, time_col: str
) -> str:
    return f"""(
        select sk_id_curr, list_avg(latest[1:3]) as {prefix}_recent3_avg, list_avg(latest[1:6]) as {prefix}_recent6_avg
        from (select sk_id_curr, list({amount_col}::double order by {time_col} desc, sk_id_prev, {amount_col} desc) as latest
              from {table} where isfinite({amount_col}) and isfinite({time_col}) group by sk_id_curr))"""


RECENT_PAYMENT_AVERAGES = f"""
from (select is_train, sk_id_curr from {APPLICANTS})
left join {_recent_payment_averages("installments_payments", "inst", "amt_payment", "days_entry_payment")} using (sk_id_curr)
left join {_recent_payment_averages("pos_cash_balance", "pos", "amt_payment_current", "months_balance")} using (sk_id_curr)
left join {_recent_payment_averages("credit_card_balance", "cc", "amt_payment_current", "months_balance")} using (sk_id_curr)
"""

BUREAU_STATUS_HISTORY = """
with months as (
    select sk_id_bureau, months_balance::int as months_balance,
           max(coalesce(list_position(['1', '2', '3', '4', '5'], status), 0)) as grade
    from bureau_balance group by all)
select sk_id_curr, count(distinct sk_id_bureau) as n_credits,
       count(distinct sk_id_bureau) filter (grade >= 0) as n_reported, count(grade) as n_months,
       count(*) filter (grade > 0) as n_overdue_months, avg((grade > 0)::int) as overdue_share,
       max(grade) as worst_grade, max(months_balance) filter (grade > 0) as last_overdue_month
from bureau left join months using (sk_id_bureau) group by sk_id_curr
"""
