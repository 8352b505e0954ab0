"""Tests that wide-table operations apply the codegen method size limit and restore the caller's session config."""

import math

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from riskframe.operators.imputation import fit_medians
from riskframe.runtime import (
    METHOD_LIMIT,
    compiled_methods,
    create_local_df,
    materialize,
)
from riskframe.sources.store import Store


def probe_task_method_limit(session):
    """Return a single-row DataFrame containing the method size limit its task sees at execution time."""
    limit_udf = F.udf(
        lambda _: TaskContext.get().getLocalProperty(METHOD_LIMIT),
        "string",
        useArrow=False,
    )
    return session.range(1, numPartitions=1).select(limit_udf("id").alias("bytes"))


@pytest.mark.parametrize("named, in_force", [(None, "8000"), ("20000", "20000")])
def test_materialize_applies_default_method_limit_unless_configured(
    spark, named, in_force
):
    session = spark.newSession()
    if named:
        session.conf.set(METHOD_LIMIT, named)

    assert materialize(probe_task_method_limit(session)).first().bytes == in_force
    assert session.conf.get(METHOD_LIMIT, None) == named


def test_stored_stage_applies_default_method_limit(spark, tmp_path):
    session = spark.newSession()

    stage_df = Store(session, tmp_path).stage(
        "features", lambda: probe_task_method_limit(session), {}
    )

    assert stage_df.first().bytes == "8000"
    assert session.conf.get(METHOD_LIMIT, None) is None


def test_method_limit_is_restored_when_outermost_context_exits_with_error(spark):
    session = spark.newSession()

    with pytest.raises(LookupError), compiled_methods(session):
        materialize(session.range(1))
        assert session.conf.get(METHOD_LIMIT) == "8000"
        raise LookupError

    assert session.conf.get(METHOD_LIMIT, None) is None


def test_medians_map_to_correct_features_when_column_has_no_finite_values(spark):
    rows = [(None, 1, 8.0), (math.nan, 2, math.inf), (-math.inf, 9, 5.0)]
    df = create_local_df(spark, rows, "gaps double, `a.b` int, value double")

    assert fit_medians(df, ["value", "gaps", "a.b"], default=0.0) == {
        "value": 6.5,
        "gaps": 0.0,
        "a.b": 2.0,
    }
    assert fit_medians(df, []) == {}
