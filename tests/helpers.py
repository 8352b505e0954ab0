"""Helpers for reading and comparing job results, and reference implementations of the metrics."""

from __future__ import annotations

import contextlib
import importlib
import importlib.util
import io
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from riskframe.catalogue import JOBS
from riskframe.sources.store import Store

MAX_CONCURRENT_JOBS = 6
# Force the large-table code paths on small inputs: split groups into slices and disable broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.riskframe.sliceRows": 2,
    "spark.riskframe.broadcastBytes": -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_reference_sql(job: str) -> str | None:
    """Return a job's reference SQL, or None if it has none."""
    module = JOBS[job].__module__ + "_sql"
    return (
        getattr(importlib.import_module(module), job.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@contextlib.contextmanager
def overlapping_runs(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run(job)`` for every selected test that uses the requesting fixture with its current parameter.

    Planning and scheduling dominate the runtime on small tables, so running jobs concurrently is much faster.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [case["job"] for case in cases if case[request.fixturename] == request.param]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {job: pool.submit(run, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as select * from read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    result, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (result, expected)
    )
    assert result.column_names == expected.column_names
    assert len(result) == len(expected)
    exact_cols = [
        field.name for field in result.schema if not pa.types.is_floating(field.type)
    ]
    if exact_cols:
        result, expected = (
            table.sort_by([(name, "ascending") for name in exact_cols])
            for table in (result, expected)
        )
    for name in result.column_names:
        result_col = result[name]
        expected_col = expected[name]
        assert (
            result_col.type.id == expected_col.type.id
        ), f"{name}: {result_col.type} is not {expected_col.type}"
        if name in exact_cols:
            assert result_col.to_pylist() == expected_col.to_pylist(), name
        else:
            assert (
                result_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                result_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=name,
            )


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def finite_or_nan(values: pd.DataFrame | pd.Series) -> pd.DataFrame | pd.Series:
    return values.astype(float).replace([np.inf, -np.inf], np.nan)


def load_outcomes(data_dir: str) -> pd.DataFrame:
    """Load the valid training scores joined with their targets."""
    scores = table(data_dir, "train_scores").merge(
        table(data_dir, "application_train")[["sk_id_curr", "target"]]
    )
    return scores[scores.score.between(0, 1)].astype({"target": int})


def auc(target, score) -> float:
    is_bad = np.asarray(target) == 1
    n_bad, n_good = is_bad.sum(), (~is_bad).sum()
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    return (
        (ranks[is_bad].sum() - n_bad * (n_bad + 1) / 2) / (n_bad * n_good)
        if n_bad and n_good
        else 0.5
    )


def read_output_csv(store: Store, name: str) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(Path(store.location(name)).rglob("*.csv"))),
        ignore_index=True,
    )
