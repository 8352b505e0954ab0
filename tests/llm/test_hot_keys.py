"""Test that skewed joins split a hot key holding a third of the rows across several tasks."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import components, jaccard
from riskframe.llm.frames import join_summary
from riskframe.llm.jobs import label_pages

ROWS = 30_000
# Disable broadcast joins and lower the AQE thresholds so a partition of a few kilobytes counts as skewed.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def rows(spark, configure) -> DataFrame:
    """Return IDs starting at 1, with ``key`` set to 0 for every third row and to the ID otherwise."""
    configure(CLUSTER_SETTINGS)
    return spark.range(1, ROWS + 1, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key"
    )


def count_rows_and_detect_skew_join(df: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the executed plan contains an AQE skew join."""
    return (
        len(df.collect()),
        "skew=true" in df._jdf.queryExecution().executedPlan().toString(),
    )


def test_materialised_summary_enables_skew_join_unlike_plain_join(rows):
    summary_df = rows.groupBy("key").agg(F.min("id").alias("least"))

    assert count_rows_and_detect_skew_join(rows.join(summary_df, "key")) == (
        ROWS,
        False,
    )
    assert count_rows_and_detect_skew_join(join_summary(rows, summary_df, "key")) == (
        ROWS,
        True,
    )


def test_large_star_uses_skew_join_for_low_id_hub(rows):
    edges_df = rows.selectExpr(f"id + {ROWS} as node", "key as root")

    assert count_rows_and_detect_skew_join(components._large_stars(edges_df)) == (
        ROWS,
        True,
    )


def test_small_star_uses_skew_join_for_high_id_hub(rows):
    edges_df = rows.selectExpr("key as node", "-id as root")

    assert count_rows_and_detect_skew_join(components._small_stars(edges_df)) == (
        ROWS,
        True,
    )


def test_pair_with_centres_uses_skew_join_for_hot_signature(rows):
    signatures_expr = (
        "array(named_struct('signature', key, 'reach', 120L)) as signatures"
    )
    sets_df = rows.selectExpr(
        "id as doc_id", "100L as size", "1d as centrality", signatures_expr
    )

    assert count_rows_and_detect_skew_join(jaccard._pair_with_centres(sets_df)) == (
        ROWS // 3 - 1,
        True,
    )


def test_label_pages_uses_skew_join_for_hot_doc_id(rows):
    pages_df = rows.selectExpr(
        "concat('https://host', id, '.example/', key, '.html') as url"
    )
    labels_df = rows.selectExpr("key as doc_id", "1 as quality", "0 as toxic")

    assert count_rows_and_detect_skew_join(label_pages(pages_df, labels_df)) == (
        ROWS,
        True,
    )
