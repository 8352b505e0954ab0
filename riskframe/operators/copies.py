"""Deduplication of redelivered rows in batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key in every Arrow batch, without a shuffle or any state."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows on ``key_cols``, which must be non-null.

    In batch queries Spark partially deduplicates before the shuffle. In streaming queries it would send all
    duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """
    return (
        deduplicate_within_batches(df, key_cols) if df.isStreaming else df
    ).dropDuplicates(list(key_cols))
