"""DuckDB reference SQL for the queries in :mod:`riskframe.plans.calibration`."""

from riskframe.plans.common_sql import (
    OUTCOMES,
    STRING_COLUMNS,
    CATEGORICAL_VALUES,
    accuracy_metrics,
    bucketed,
    names,
)


def _calibration_gaps(relation: str, group_by: str) -> str:
    return f"""(
        select {group_by}, bin_no, count(*) as n, abs(avg(target) - avg(score)) as gap
        from {bucketed(relation, group_by)} group by all)"""


def _calibration_errors(relation: str, group_by: str) -> str:
    return f"""(
        select {group_by}, n_rows, brier, auc, ece, mce
        from {accuracy_metrics(relation, group_by)}
        join (select {group_by}, sum(n * gap) / sum(n) as ece, max(gap) as mce from {_calibration_gaps(relation, group_by)} group by all)
        using ({group_by}))"""


CALIBRATION_REPORT = f"""
with weights as (select model_name, least(9, floor(10 * score)) as bin_no, count(*) as w from {OUTCOMES} group by all),
reweighted as (
    select model_name, if(count(*) = 10, sum(gap * coalesce(w, 0)) / sum(n), null) as ece_compat
    from {_calibration_gaps(OUTCOMES, "model_name")} left join weights using (model_name, bin_no) group by model_name)
select *, case when round(ece, 9) < 0.05 then 'excellent' when round(ece, 9) < 0.10 then 'good'
               else 'recalibrate' end as verdict
from {_calibration_errors(OUTCOMES, "model_name")} join reweighted using (model_name)
"""

CALIBRATION_BY_SEGMENT = f"""
with segmented as (
    select model_name, name_education_type as segment, score, target from {OUTCOMES} where segment is not null)
from {_calibration_errors("segmented", "model_name, segment")}
"""

CALIBRATION_SCORE_VARIANTS = f"""
with variants as (
    select unnest([1, 2, 3]) as variant_no, unnest([s, least(1, s * 1.2), s * 0.8 + 0.1]) as score, target
    from (select score as s, target from {OUTCOMES} where model_name = 'L3_final'))
select ['original', 'overconfident', 'conservative'][variant_no] as variant_name, brier, auc, ece, mce,
       row_number() over (order by round(ece, 9), variant_no) = 1 as is_best
from {_calibration_errors("variants", "variant_no")}
"""

SEGMENT_CALIBRATION_INSIGHTS = f"""
with members as (from {CATEGORICAL_VALUES} where is_train and category is not null),
large as (
    select feature, category from members group by feature, category
    qualify count(*) >= if(max(count(*)) over (partition by feature) >= 1000, 1000, 500)),
scored as (
    select feature, category, score, target
    from members join large using (feature, category)
    join (select sk_id_curr, score from {OUTCOMES} where model_name = 'L3_final') using (sk_id_curr))
select feature, count(ece)::int as n_segments, (count(*) filter (ece > 0.10))::int as n_flagged,
       avg(ece) as mean_ece, min(ece) as min_ece, max(ece) as max_ece, stddev_samp(ece) as std_ece,
       first(category order by round(ece, 9), category) as best_segment,
       first(category order by round(ece, 9) desc, category) as worst_segment,
       case when mean_ece < 0.05 then 'EXCELLENT' when mean_ece < 0.10 then 'GOOD'
            when mean_ece < 0.15 then 'MODERATE' when mean_ece >= 0.15 then 'POOR' end as quality
from {names(STRING_COLUMNS)} left join {_calibration_errors("scored", "feature, category")} using (feature)
group by feature
"""
