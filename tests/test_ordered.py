"""Tests for running totals, quantiles and joins: correctness against brute-force results, and partitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import ordered
from riskframe.operators.joins import lookup, salted_join
from riskframe.operators.ordered import (
    SLICE,
    running_totals,
    slice_groups,
    top_n_per_group,
)
from riskframe.operators.quantiles import quantiles, value_counts
from tests.helpers import assert_same_rows, explain_plan


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=1500),
        "bunched": 0.3 + rng.integers(400, size=900) * 1e-15,
        "tied": np.concatenate([np.zeros(700), rng.exponential(size=301)]),
        "constant": np.full(30, -2.5),
        "pair": np.array([1e-300, 1e300]),
        "single": np.array([4.0]),
    }
    return pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 1_000_000])
def test_running_totals_are_independent_of_slice_size(
    spark, configure, samples, slice_rows
):
    configure({"spark.riskframe.sliceRows": slice_rows})
    counts = samples.groupby(["name", "value"]).size().rename("n").reset_index()
    null_key_df = spark.createDataFrame(counts).replace("spread", None, "name")

    totals = (
        running_totals(null_key_df, ["name"], ["value"], ["n"])
        .fillna("spread")
        .toPandas()
    )

    groups = counts.groupby("name")
    expected = counts.assign(
        n_through=groups.n.cumsum(),
        n_total=groups.n.transform("sum"),
        next_value=groups.value.shift(-1),
    )
    pd.testing.assert_frame_equal(
        totals.sort_values(["name", "value"], ignore_index=True),
        expected,
        check_exact=True,
    )


@pytest.mark.parametrize(("slice_rows", "parts"), [(5, 10), (5, 2), (1_000_000, 7)])
def test_quantiles_match_numpy(spark, configure, samples, slice_rows, parts):
    configure({"spark.riskframe.sliceRows": slice_rows})

    cuts = quantiles(
        value_counts(spark.createDataFrame(samples), ["name"]), ["name"], parts
    ).toPandas()

    for name, values in samples.groupby("name").value:
        actual = cuts[cuts.name == name].sort_values("cut_no")
        np.testing.assert_allclose(
            actual["quantile"],
            np.quantile(values, np.arange(parts + 1) / parts),
            atol=1e-12,
        )
        assert list(actual.n_below) == [
            (values < cut).sum() for cut in actual["quantile"]
        ]


def test_large_group_is_split_across_slices(spark, configure):
    configure({"spark.riskframe.sliceRows": 100})
    clustered_df = spark.range(50_000).selectExpr(
        "'only' as name", "if(id % 3 = 0, id, 0.5 + id * 1e-14) as value"
    )

    slice_sizes = (
        slice_groups(clustered_df, ["name"], "value")
        .rows.groupBy(SLICE)
        .count()
        .toPandas()["count"]
    )

    assert slice_sizes.sum() == 50_000
    assert slice_sizes.max() < 1_500


def test_slice_boundary_count_is_capped(spark, configure, monkeypatch):
    configure({"spark.riskframe.sliceRows": 1})
    monkeypatch.setattr(ordered, "MAX_CUTS", 150)

    assert slice_groups(spark.range(5_000), [], "id").last_slice == 150


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("if(id < 900, 0, id) as customer", "id")

    top_df = top_n_per_group(df, ["customer"], [F.desc("id")], 3)

    assert "Partial" in explain_plan(top_df)
    assert sorted(row.id for row in top_df.where("customer = 0").collect()) == [
        897,
        898,
        899,
    ]


@pytest.fixture
def skewed(spark):
    skewed_df = spark.range(0, 6000, numPartitions=8).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id end as key"
    )
    return skewed_df, spark.range(5000).selectExpr("id as key", "id * 2 as doubled")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed

    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    joined = (
        salted_join(*skewed, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )

    assert joined.task.value_counts().max() < 1500
    assert joined[joined.key == 7].task.nunique() > 3
    assert joined[joined.key.isna()].task.nunique() > 3


def test_lookup_broadcasts_only_within_size_threshold(skewed, configure):
    assert "BroadcastHashJoin" in explain_plan(lookup(*skewed, ["key"]))
    configure({"spark.riskframe.broadcastBytes": 1000})
    assert "Broadcast" not in explain_plan(lookup(*skewed, ["key"]))
