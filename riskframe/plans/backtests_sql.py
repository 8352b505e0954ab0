"""DuckDB reference SQL for the queries in :mod:`riskframe.plans.backtests`."""

from riskframe.plans.common_sql import (
    NUMERIC_VALUES,
    NUMERIC_COLUMNS,
    accuracy_metrics,
    day,
    distribution_distances,
    usable,
)

_WINDOWS = f"""
dated as (
    select sk_id_curr, target::int as target, {day("max(days_decision)")} as decided
    from application_train join previous_application using (sk_id_curr) group by sk_id_curr, target),
splits as (
    select as_of::date as as_of, (as_of - interval 18 months)::date as train_start,
           (as_of + interval 3 months)::date as test_end
    from (select unnest(generate_series(date_trunc('month', min(decided)) + interval 18 months,
                                        date_trunc('month', max(decided)) - interval 3 months,
                                        interval 3 months)) as as_of
          from dated)),
members as (
    select as_of, sk_id_curr, target, decided < as_of as is_train
    from splits join dated on decided >= train_start and decided < test_end)"""

ROLLING_SPLITS = f"""
with {_WINDOWS}
select as_of, train_start, test_end, count(*) filter (is_train) as train_obs,
       count(*) filter (not is_train) as test_obs, count(*) filter (is_train and target = 1) as train_defaults,
       count(*) filter (not is_train and target = 1) as test_defaults, test_obs >= 5000 as kept
from splits left join members using (as_of) group by as_of, train_start, test_end
"""

BACKTEST_FROZEN_SCORES = f"""
with {_WINDOWS},
scored as (from members join {usable("train_scores")} using (sk_id_curr)),
rated as {accuracy_metrics("scored", "as_of, model_name, is_train")}
select as_of, model_name, coalesce(earlier.n_rows, 0) as train_obs, later.n_rows as test_obs,
       coalesce(earlier.auc, 0.5) as train_auc, later.auc as test_auc, test_auc - train_auc as auc_change,
       later.brier as test_brier, later.mean_score, later.n_default / later.n_rows as default_rate
from (from rated where not is_train) later left join (from rated where is_train) earlier using (as_of, model_name)
"""

BACKTEST_FEATURE_DRIFT = f"""
with {_WINDOWS},
samples as (from members join (select sk_id_curr, feature, value from {NUMERIC_VALUES} where is_train) using (sk_id_curr))
select as_of, feature, coalesce(n_train, 0) as n_train, coalesce(n_test, 0) as n_test, ks_stat,
       scaled_ks > 1.3581 as drifted
from (select as_of, unnest({NUMERIC_COLUMNS}) as feature from splits)
left join {distribution_distances("samples", "as_of, feature")} using (as_of, feature)
"""
