"""Lookup joins for large tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from riskframe.functions.literals import quoted
from riskframe.runtime import BROADCAST_BYTES, shuffle_partitions

HOT_KEY_SHARE = 0.001


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Left or inner join ``df`` to a lookup table that has few rows per key, but any number of keys.

    A small lookup table is broadcast, which avoids shuffling ``df``. Otherwise a salted join spreads hot keys across
    all tasks. Unless ``table_bytes`` gives an upper bound on its size, the lookup table is scanned first to measure
    it, so it should be stored or materialized.
    """
    if fits_broadcast(lookup_df, table_bytes):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def row_bytes_sql(df: DataFrame) -> str:
    """Return SQL that estimates the in-memory size of a row of scalars, strings and numeric arrays."""
    size_terms = [f"{8 * (len(df.columns) + 2)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_terms.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_terms.append(f"8L * coalesce(array_size({quoted(field.name)}), 0)")
    return " + ".join(size_terms)


def fits_broadcast(df: DataFrame, table_bytes: int | None = None) -> bool:
    """Whether a table stays within ``spark.riskframe.broadcastBytes``. It is measured unless its size is given."""
    if table_bytes is None:
        table_bytes = df.selectExpr(f"coalesce(sum({row_bytes_sql(df)}), 0)").first()[0]
    return table_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a sort-merge join that salts only the hot keys, replicating their lookup rows for every salt value.

    A one-pass sketch finds at most ``1 / HOT_KEY_SHARE`` keys, including every key above that share of the rows.
    The salt is derived from the input partition id, so identical rows are spread too and retries are deterministic.
    """
    n_salts = shuffle_partitions(df.sparkSession)
    dtypes = dict(lookup_df.dtypes)
    key_hash = f"xxhash64({', '.join(f'cast({quoted(name)} as {dtypes[name]})' for name in join_keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} as key").freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    is_hot = (
        f"{key_hash} in ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )
    salted = df.withColumn(
        "_salt", F.expr(f"if({is_hot}, spark_partition_id() % {n_salts}, 0)")
    )
    replicated = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))")
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
