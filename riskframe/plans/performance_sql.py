"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.performance`."""

from riskframe.plans.common_sql import (
    APPLICANTS,
    IS_VALID_SCORE,
    OUTCOMES,
    accuracy_metrics,
    bucketed,
    histogram,
    p_value,
)

_LEVEL = "split_part(model_name, '_', 1)"

AUC_GINI_BY_MODEL = f"""
select model_name, n_default, n_non_default, auc, 2 * auc - 1 as gini from {accuracy_metrics(OUTCOMES, "model_name")}
"""

_BUCKETS = f"""(
    select model_name, bucket_no, count(*) as n, sum(target)::bigint as n_bad, n - n_bad as n_good,
           sum(score) as expected, max(len(edges)) as n_edges
    from {bucketed(OUTCOMES, "model_name")} group by model_name, bucket_no)"""

KS_DECILE_TABLE = f"""
select *, coalesce(max(abs(cum_bad_share - cum_good_share)) over (partition by model_name), 0) as ks
from (select model_name, bucket_no, n_bad, n_good,
             sum(n_bad) over downward / nullif(sum(n_bad) over whole, 0) as cum_bad_share,
             sum(n_good) over downward / nullif(sum(n_good) over whole, 0) as cum_good_share
      from {_BUCKETS}
      window whole as (partition by model_name), downward as (partition by model_name order by bucket_no desc))
"""

_HOSMER_LEMESHOW_STATS = f"""(
    select *, {p_value("exp(-hl_chi2 / 2) * (1 + hl_chi2 / 2 + pow(hl_chi2, 2) / 8 + pow(hl_chi2, 3) / 48)")} as p_value
    from (select model_name, count(*)::int as n_buckets,
                 sum(if(n_edges = 1, 0, pow(n_bad - expected, 2) / (expected * (1 - expected / n) + 1e-10))) as hl_chi2
          from {_BUCKETS} group by all))"""

HOSMER_LEMESHOW_TEST = f"""
select model_name, {_LEVEL} as model_level, n_buckets, hl_chi2, p_value, if(p_value > 0.05, 'Good', 'Poor') as verdict,
       (sum((p_value > 0.05)::int) over level)::int as level_good,
       (sum((p_value <= 0.05)::int) over level)::int as level_poor,
       avg((p_value > 0.05)::int) over level as level_good_share
from {_HOSMER_LEMESHOW_STATS} window level as (partition by {_LEVEL})
"""


def _confusion_counts(predicted_positive: str) -> str:
    return f"""
        count(*) filter (not {predicted_positive} and target = 0) as tn, count(*) filter ({predicted_positive} and target = 0) as fp,
        count(*) filter (not {predicted_positive} and target = 1) as fn, count(*) filter ({predicted_positive} and target = 1) as tp,
        coalesce(tp / nullif(tp + fp, 0), 0) as precision_value, coalesce(tp / nullif(tp + fn, 0), 0) as recall_value,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1"""


F1_THRESHOLD_SWEEP = f"""
select model_name, step_no, step_no / 99 as threshold, tp, fp, fn, f1,
       tp + fn > 0 and tn + fp > 0
       and row_number() over (partition by model_name order by f1 desc, step_no) = 1 as is_best
from (select model_name, step_no, {_confusion_counts("score > step_no / 99")}
      from (select model_name, score, target, unnest(range(100))::int as step_no from {OUTCOMES})
      group by model_name, step_no)
"""

_BEST_CUTOFFS = f"""(
    select model_name, coalesce(max(threshold) filter (is_best), 0.5) as optimal_cutoff,
           coalesce(max(f1) filter (is_best), 0) as max_f1
    from ({F1_THRESHOLD_SWEEP}) group by all)"""

CUTOFF_COMPARISON = f"""
with cutoffs as (
    select model_name, unnest(['default', 'optimal']) as cutoff_kind, unnest([0.5, optimal_cutoff]) as threshold
    from {_BEST_CUTOFFS})
select *, 100 * (f1 / nullif(lag(f1) over (partition by model_name order by cutoff_kind), 0) - 1) as f1_gain_pct
from (select model_name, cutoff_kind, threshold, {_confusion_counts("score >= threshold")}
      from {OUTCOMES} join cutoffs using (model_name) group by model_name, cutoff_kind, threshold)
"""

FAIRNESS_REPORT = f"""
with members as (
    select model_name, optimal_cutoff as cutoff, score, target, score < optimal_cutoff as approved,
        unnest(['gender', 'age']) as attribute,
        unnest([code_gender, (10 * floor(-days_birth::bigint / 3650))::bigint::varchar]) as group_value
    from train_scores join application_train using (sk_id_curr) join {_BEST_CUTOFFS} using (model_name)
    where isfinite(score) and score between 0 and 1
), rates as (
    select model_name, attribute, group_value, cutoff, count(*) as n_rows, avg(target) as default_rate,
        avg(score) as mean_score, avg(approved::int) as approval_rate,
        avg(1 - approved::int) filter (target = 0) as false_decline_rate,
        avg(approved::int) filter (target = 1) as missed_default_rate
    from members where group_value is not null group by model_name, attribute, group_value, cutoff)
select *, approval_rate / nullif(first_value(approval_rate) over (
    partition by model_name, attribute order by n_rows desc, group_value), 0) as approval_ratio
from rates
"""

CONFUSION_AT_CUTOFF = f"""
select model_name, {_confusion_counts("score >= 0.1")} from {OUTCOMES} group by model_name
"""

_CURVE = f"""(
    with points as (
        select model_name, score as threshold, row_number() over downward as point_no,
               sum(sum(target)) over downward as tp, sum(sum(1 - target)) over downward as fp,
               sum(sum(target)) over whole as bad, sum(sum(1 - target)) over whole as good
        from {OUTCOMES} group by model_name, score
        window whole as (partition by model_name), downward as (partition by model_name order by score desc))
    from points
    union all
    select model_name, null, 0, 0, 0, bad, good from points where point_no = 1)"""

ROC_CURVE_POINTS = f"""
select model_name, point_no, threshold, fp / nullif(good, 0) as fpr, tp / nullif(bad, 0) as tpr from {_CURVE}
"""

PRECISION_RECALL_POINTS = f"""
select model_name, point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) as precision_value,
       tp / bad as recall_value, bad / (bad + good) as baseline
from {_CURVE} where bad > 0
"""

SCORE_HISTOGRAM = f"""
select model_name, bin_no, lower_edge, upper_edge, count(value) as n_rows,
       count(*) filter (target = 1) as n_default, count(*) filter (target = 0) as n_non_default
from {histogram(f"(select model_name, target, score as value from {OUTCOMES})", "model_name", 20)} group by all
"""

SCORE_SEPARATION = f"""
select model_name, count(*) filter (target = 1) as n_default, count(*) filter (target = 0) as n_non_default,
       avg(target) as prevalence, avg(score) filter (target = 1) as mean_default,
       avg(score) filter (target = 0) as mean_non_default, mean_default - mean_non_default as separation
from {OUTCOMES} group by model_name
"""

SCORE_COVERAGE_CHECK = f"""
with scores as (
    select *, coalesce({IS_VALID_SCORE}, false) as usable
    from (select true as is_train, * from train_scores union all select false, * from test_scores)),
known as (select is_train, sk_id_curr, true as is_known from {APPLICANTS})
select if(is_train, 'train', 'test') as dataset, model_name, count(*) as n_scores,
       count(*) filter (not usable) as n_unusable, count(*) - count(is_known) as n_unknown,
       coalesce(max(n_applicants), 0) - count(is_known) filter (usable) as n_unscored,
       min(score) filter (usable) as min_score, max(score) filter (usable) as max_score,
       n_unusable + n_unknown + n_unscored = 0 as aligned
from scores
left join known using (is_train, sk_id_curr)
left join (select is_train, count(*) as n_applicants from known group by all) using (is_train)
group by is_train, model_name
"""

_METRICS = f"""(
    select *, 2 * auc - 1 as gini
    from {accuracy_metrics(OUTCOMES, "model_name")}
    join (select model_name, max(ks) as ks from ({KS_DECILE_TABLE}) group by all) using (model_name))"""

PERFORMANCE_REPORT = f"""
with strips as (
    select model_name, (recall_value - lag(recall_value) over curve)
                       * (precision_value + lag(precision_value) over curve) / 2 as area
    from ({PRECISION_RECALL_POINTS}) window curve as (partition by model_name order by point_no))
select model_name, n_rows, auc, gini, ks, brier, hl_chi2, p_value as hl_p_value, precision_value as precision_at_half,
       recall_value as recall_at_half, f1 as f1_at_half, pr_auc, optimal_cutoff, max_f1
from {_METRICS}
join {_HOSMER_LEMESHOW_STATS} using (model_name)
join {_BEST_CUTOFFS} using (model_name)
join (select model_name, {_confusion_counts("score > 0.5")} from {OUTCOMES} group by model_name) using (model_name)
left join (select model_name, sum(area) as pr_auc from strips group by all) using (model_name)
"""

MODEL_COMPARISON_REPORT = f"""
select model_name, {_LEVEL} as model_level, auc, ks, brier,
       case when a > 0.8 then 'Excellent' when a > 0.7 then 'Good' when a > 0.6 then 'Fair' else 'Poor' end as auc_band,
       case when k > 0.4 then 'Excellent' when k > 0.3 then 'Good' when k > 0.2 then 'Fair' else 'Poor' end as ks_band,
       case when b < 0.1 then 'Excellent' when b < 0.2 then 'Good' else 'Poor' end as brier_band,
       (rank() over (order by a desc))::int as auc_rank, (rank() over (order by k desc))::int as ks_rank,
       (rank() over (order by b))::int as brier_rank
from (select *, round(auc, 9) as a, round(ks, 9) as k, round(brier, 9) as b from {_METRICS})
"""

_BY_METRIC = f"""(
    select model_name, metric, value, if(metric = 'brier', -1, 1) as direction
    from {_METRICS} unpivot (value for metric in (auc, gini, ks, brier)))"""
_BEST_FIRST = "order by direction * round(value, 9) desc, model_name"

STACKING_LEVEL_SUMMARY = f"""
select * exclude (direction),
       direction * 100 * (mean_value / nullif(lag(mean_value) over levels, 0) - 1) as improvement_pct
from (select {_LEVEL} as model_level, metric, direction, count(*)::int as n_models, avg(value) as mean_value,
             stddev_samp(value) as std_value, min(value) as min_value, max(value) as max_value,
             first(model_name {_BEST_FIRST}) as best_model
      from {_BY_METRIC} where metric <> 'gini' group by all)
window levels as (partition by metric order by model_level)
"""

METRIC_GAP_LEADERS = f"""
select metric, first(model_name {_BEST_FIRST}) as leader, first(value {_BEST_FIRST}) as best_value,
       max(value) - min(value) as gap, 100 * gap / nullif(avg(value), 0) as gap_pct
from {_BY_METRIC} group by metric
"""
