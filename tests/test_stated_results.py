"""Tests that each job with a reference SQL query returns the same rows as that query."""

import re

import pytest

from riskframe.catalogue import JOBS
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    overlapping_runs,
    explain_plan,
    run_sql,
    get_reference_sql,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]
# Spark session settings, keyed by dataset fixture name.
SETTINGS_BY_DATASET = {
    "small": {},
    "awkward": LARGE_DATA_SETTINGS,
    "sparse": {},
    "empty": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def runs(request, spark):
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SETTINGS_BY_DATASET[request.param].items():
        session.conf.set(key, value)

    def run_job_and_reference(job):
        result_df = JOBS[job](session, data_dir)
        return result_df, result_df.toArrow(), run_sql(data_dir, get_reference_sql(job))

    with overlapping_runs(request, run_job_and_reference) as futures:
        yield futures


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(runs, job):
    result_df, actual, expected = runs[job].result()

    assert_same_rows(actual, expected)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        explain_plan(result_df),
    )
