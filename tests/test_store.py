"""Tests for the result store, upserts, shared scratch space and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskframe.runtime import (
    checkpoint_root,
    run_concurrently,
    create_local_df,
    materialize,
    new_scratch_path,
)
from riskframe.sources.store import Store
from riskframe.sources.upserts import KeyedTable


def test_scratch_paths_and_checkpoints_use_configured_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(str(tmp_path))

    assert materialize(spark.range(3)).count() == 3
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert list(Path(checkpoint_dir).rglob("part-*")) and not list(
        tmp_path.rglob("part-*")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.save("numbers", spark.range(3))

    with pytest.raises(InterruptedError), store.writing("numbers") as path:
        spark.range(99).write.parquet(path)
        raise InterruptedError

    assert store.load("numbers").count() == 3
    assert (
        store.save("numbers", spark.range(5)).count()
        == store.load("numbers").count()
        == 5
    )
    assert Path(path).exists()


def test_stage_is_rebuilt_only_when_inputs_change_or_forced(spark, tmp_path):
    store = Store(spark, tmp_path)

    def run_stage(size, inputs, force=False):
        return store.stage("numbers", lambda: spark.range(size), inputs, force).count()

    assert [
        run_stage(1, {"seed": 1}),
        run_stage(2, {"seed": 1}),
        run_stage(3, {"seed": 2}),
    ] == [1, 1, 3]
    assert run_stage(4, {"seed": 2}, force=True) == 4


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    ddl = "key int, text string"
    table = KeyedTable(
        Store(spark, tmp_path),
        "table",
        ["key"],
        create_local_df(spark, [], ddl).schema,
        max_layers=2,
    )
    expected = {}

    for updates in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {3: "d"},
        {},
        {1: "e", 4: "f"},
    ):
        table.upsert(create_local_df(spark, updates.items(), ddl))
        expected.update(updates)
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())


def test_small_upserts_avoid_full_rewrite_and_keep_layer_count_bounded(spark, tmp_path):
    base_df = spark.range(100_000).selectExpr("id as key", "xxhash64(id) as value")
    KeyedTable(Store(spark, tmp_path), "table", ["key"], base_df.schema).replace(
        base_df.limit(1)
    )
    table = KeyedTable(
        Store(spark, tmp_path),
        "table",
        ["key"],
        base_df.schema,
        max_layers=6,
        retention=2,
    )
    table.replace(base_df)

    for key in range(50):
        table.upsert(create_local_df(spark, [(key, -1)], "key bigint, value bigint"))

    retained_versions = sorted(path.name for path in (tmp_path / "table").iterdir())
    assert (
        retained_versions[:2] == ["v000001", "v000002"] and len(retained_versions) <= 14
    )
    assert next(iter(table.note()["layers"])) == "v000002"
    assert (table.read().count(), table.read().filter("value = -1").count()) == (
        100_000,
        50,
    )
    assert table.rows_of(
        create_local_df(spark, [(7,), (-3,)], "key bigint")
    ).collect() == [(7, -1)]
