"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.stability`."""

from riskframe.plans.common_sql import (
    DRIFT_LEVEL,
    NUMERIC_VALUES,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
    CATEGORICAL_VALUES,
    histogram,
    names,
    p_value,
    psi_bins,
    quantiles,
    distribution_distances,
    usable,
)

SCORE_PSI_BINS = f"""
select *, {DRIFT_LEVEL} as drift_level
from (select *, sum(contribution) over (partition by model_name) as psi
      from {psi_bins(usable("train_scores"), usable("test_scores"), "model_name", "model_name")})
"""

FEATURE_PSI = f"""
with earlier as (select feature, value from {NUMERIC_VALUES} where is_train and value is not null),
later as (select feature, value from {NUMERIC_VALUES} where not is_train and value is not null)
select feature, coalesce(len(edges) - 1, 0)::int as n_bins,
       if(edges is not null and feature in (select feature from later), coalesce(total, 0), null) as psi
from {names(NUMERIC_COLUMNS)}
left join {quantiles("earlier", "feature", "value")} using (feature)
left join (select feature, sum(contribution) as total
           from {psi_bins("earlier", "later", "feature", "feature")} group by all) using (feature)
"""

_DISTRIBUTION_DISTANCES = distribution_distances(
    f"(from {NUMERIC_VALUES} union all by name from {names(NUMERIC_COLUMNS)})",
    "feature",
)
_KOLMOGOROV_TAIL = """if(scaled_ks < 0.05, 1, list_sum(list_transform(
    range(1, 200), lambda k: 2 * pow(-1, k - 1) * exp(-2 * pow(k * scaled_ks, 2)))))"""

NUMERIC_FEATURE_DRIFT = f"""
select feature, n_train, n_test, checked, train_mean, test_mean,
       abs(train_mean - test_mean) / (abs(train_mean) + 1e-6) as mean_shift,
       ks_stat, {p_value(_KOLMOGOROV_TAIL)} as ks_p_value, wasserstein
from {_DISTRIBUTION_DISTANCES}
"""

_CATEGORY_SHARES = f"""(
    select *, sum(n_train) over whole as train_total, sum(n_test) over whole as test_total,
           n_train / nullif(train_total, 0) as train_share, n_test / nullif(test_total, 0) as test_share,
           (n_train + n_test) / (train_total + test_total) as pooled_share,
           if(count(*) over whole = 2, 0.5, 0) as correction
    from (select feature, category, count(*) filter (is_train) as n_train, count(*) filter (not is_train) as n_test
          from {CATEGORICAL_VALUES} where category is not null group by all)
    window whole as (partition by feature))"""

_CHI_SQUARE_TERM = "pow(greatest(abs(n_{0} - {0}_total * pooled_share) - correction, 0), 2) / ({0}_total * pooled_share)"
_JS_DIVERGENCE_TERM = "if(n_{0} = 0, 0, {0}_share * log2(nullif(2 * {0}_share, 0) / (train_share + test_share)))"
_CHI_SQUARE_TAIL = """(case when chi2_stat = 0 or (checked and n_categories = 1) then 1 when chi2_stat > 600 then 0
    else 1 - list_sum(list_transform(range(800), lambda k: exp(((n_categories - 1) / 2 + k) * ln(chi2_stat / 2)
                                     - chi2_stat / 2 - lgamma((n_categories + 1) / 2 + k)))) end)"""

CATEGORICAL_FEATURE_DRIFT = f"""
select feature, n_categories, checked, chi2_stat, {p_value(_CHI_SQUARE_TAIL)} as chi2_p_value, js_distance
from (select feature, count(category) as n_categories,
             coalesce(n_categories <= 100 and sum(n_train) > 0 and sum(n_test) > 0, false) as checked,
             if(checked, sum({_CHI_SQUARE_TERM.format("train")} + {_CHI_SQUARE_TERM.format("test")}), null) as chi2_stat,
             if(checked, sqrt(greatest(sum({_JS_DIVERGENCE_TERM.format("train")} + {_JS_DIVERGENCE_TERM.format("test")}) / 2, 0)), null)
                 as js_distance
      from {names(STRING_COLUMNS)} left join {_CATEGORY_SHARES} using (feature) group by feature)
"""

_FEATURE_DRIFT = f"""(
    select 'numerical' as feature_kind, feature, checked, ks_stat as drift, scaled_ks > 1.3581 as drifted
    from {_DISTRIBUTION_DISTANCES}
    union all
    select 'categorical', feature, checked, js_distance, chi2_p_value < 0.05 from ({CATEGORICAL_FEATURE_DRIFT}))"""

TOP_DRIFTED_FEATURES = f"""
select feature_kind, (row_number() over by_drift)::int as rank_no, feature, drift
from {_FEATURE_DRIFT} where checked
window by_drift as (partition by feature_kind order by round(drift, 9) desc, feature)
qualify rank_no <= 3
"""

STABILITY_REPORT = f"""
select *, case when n_checked = 0 then 'N/A' when drift_pct > 30 or score_psi > 0.25 then 'High'
               when drift_pct > 10 or score_psi > 0.1 then 'Medium' else 'Low' end as severity
from (select (select coalesce(max(psi), 0) from ({SCORE_PSI_BINS}) where model_name = 'L3_final') as score_psi,
             (count(*) filter (checked))::int as n_checked, (count(*) filter (not checked))::int as n_skipped,
             (count(*) filter (drifted))::int as n_drifted,
             coalesce(100 * n_drifted / nullif(n_checked, 0), 0) as drift_pct
      from {_FEATURE_DRIFT})
"""

CATEGORY_SHIFT_TABLE = f"""
select feature, category, (row_number() over by_size)::int as rank_no, n_train, n_test, train_share, test_share
from {_CATEGORY_SHARES} window by_size as (partition by feature order by n_train + n_test desc, category)
qualify rank_no <= 20
"""

NUMERIC_DRIFT_HISTOGRAMS = f"""
select feature, if(is_train, 'train', 'test') as dataset, bin_no, lower_edge, count(value) as n_rows,
       count(value) / sum(count(value)) over (partition by feature, is_train) / ((hi - lo) / 30) as density
from {histogram(NUMERIC_VALUES, "feature, is_train", 30)}
group by feature, is_train, bin_no, lower_edge, lo, hi
"""
