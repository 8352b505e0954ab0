"""Fold assignment and sampling by key hash, deterministic regardless of row order or task retries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import APPLICANT_ID, TARGET
from riskframe.operators.ordered import with_row_index

SEED = 42
FOLDS = 5


def seeded_hash(seed: int, key_col: str = APPLICANT_ID) -> Column:
    """Return a pseudo-random 64-bit integer per key."""
    return F.xxhash64(F.lit(seed), key_col)


def assign_folds(
    labelled: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign a pseudo-random stratified ``fold``, so that each class's fold sizes differ by at most one."""
    hashed = labelled.select(
        APPLICANT_ID, F.col(TARGET).cast("int"), seeded_hash(seed).alias("ticket")
    )
    indexed = with_row_index(hashed, [TARGET], ["ticket", APPLICANT_ID], "position")
    return indexed.selectExpr(
        APPLICANT_ID, TARGET, f"int(position % {num_folds}) as fold"
    )


def sample_rows(
    df: DataFrame, size: int, seed: int = SEED, key_col: str = APPLICANT_ID
) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes, without replacement, or all rows if there are fewer.

    Hashes more than 20 standard deviations above the expected cutoff are filtered out during the scan, so the
    final sort handles little more than ``size`` rows. Falls back to the full input if too few rows remain.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    key_hash = seeded_hash(seed, key_col)
    fraction = (size + 20 * math.sqrt(size) + 200) / row_count
    candidates = (
        df.filter(key_hash < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return (
        (candidates if candidates.count() >= size else df)
        .orderBy(key_hash, key_col)
        .limit(size)
    )
