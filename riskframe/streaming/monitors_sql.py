"""DuckDB reference SQL for the output of :mod:`riskframe.streaming.monitors` after all files are processed."""

from riskframe.plans.common_sql import DRIFT_LEVEL, psi_bins, usable
from riskframe.plans.vintages_sql import LOANS

_EVENTS = f"(select distinct *, make_timestamp(epoch_us(scored_at))::date as score_day from {usable('score_log')})"

STREAM_SCORE_PSI_DAILY = f"""
with totals as (
    select model_name, score_day, sum(contribution) as total
    from {psi_bins(usable("train_scores"), _EVENTS, "model_name", "model_name, score_day")} group by all),
days as (select model_name, score_day, count(*) as n_scores, avg(score) as mean_score from {_EVENTS} group by all)
select *, {DRIFT_LEVEL} as drift_level
from (select days.*,
             if(model_name in (select model_name from {usable("train_scores")}), coalesce(total, 0), null) as psi
      from days left join totals using (model_name, score_day))
"""

STREAM_LATEST_SCORES = f"""
select sk_id_curr, model_name, event_id, score, scored_at,
       count(*) over (partition by sk_id_curr, model_name) as n_events
from {_EVENTS}
qualify row_number() over (partition by sk_id_curr, model_name order by scored_at desc, event_id desc) = 1
"""

STREAM_VINTAGE_MONITOR = f"""
select loan_month as vintage_month, count(*) as num_loans, sum(loan_rows)::bigint as n_rows,
       avg(mean_delay_days) as mean_delay_days, avg(mean_paid_ratio) as mean_paid_ratio
from {LOANS} where loan_month is not null group by all
"""
