"""DuckDB SQL equivalents of the queries in :mod:`riskframe.plans.training` that do not fit a model."""

from riskframe.plans.common_sql import usable

BLEND_LEVEL2_SCORES = f"""
select sk_id_curr, count(*)::int as n_models, avg(score) as blended_score
from {usable("test_scores")} where starts_with(model_name, 'L2_') group by all
"""
