"""Shared Spark helpers for the corpus operators: materialisation, block assignment and Arrow batch kernels."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.arrays import BATCH_BYTES, ROW_BYTES, split_batches_by_size
from riskframe.runtime import new_scratch_path, register_pickle_by_value
from riskframe.sources.files import FileSystemClient

register_pickle_by_value(__name__)

T = TypeVar("T")
# A kernel returns its result as a sequence of columns: Arrow arrays, NumPy arrays or lists.
Kernel = Callable[..., Sequence]

BLOCK_BYTES = 8 << 20
MAX_HOT_KEYS = 100_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back. The files last until the application ends.

    Downstream stages can then survive executor loss and benefit from column pruning. Upstream shuffle files are
    cleaned up immediately, so a long job only retains them for one step at a time.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    FileSystemClient(spark, scratch_dir).make_temporary(scratch_dir)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(f"{scratch_dir}/rows", compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``summary`` that has one row per ``key``.

    Spark only splits a skewed join when both sides come directly from a shuffle. An aggregate on the join key needs
    no further shuffle, which would leave all rows for a key in one task, so the summary is materialised first.
    """
    return rows.join(materialise(summary), key, how)


def broadcast(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and return a function that tasks call to deserialise it."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast_var.value)


class AliasedFrame:
    """An input DataFrame with positional column aliases, to avoid collisions with an operator's internal columns."""

    def __init__(self, df: DataFrame):
        self.names = {f"_c{position}": name for position, name in enumerate(df.columns)}
        self.rows = df.toDF(*self.names)

    def __getitem__(self, name: str) -> str:
        """Return the alias for a column name, ignoring case."""
        for alias, original in self.names.items():
            if original.lower() == name.lower():
                return alias
        raise ValueError(f"The input lacks the column {name}")

    def other_than(self, names: Iterable[str]) -> list[str]:
        excluded = set(names)
        return [
            alias
            for alias, original in self.names.items()
            if original.lower() not in excluded
        ]

    def restore(
        self, df: DataFrame, added: Sequence[str], dropped: Sequence[str] = ()
    ) -> DataFrame:
        """Select the input columns from ``df`` under their original names, followed by the ``added`` columns."""
        aliases = self.other_than([*added, *dropped])
        return df.select(*aliases, *added).toDF(
            *(self.names[alias] for alias in aliases), *added
        )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def cast_to_schema(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    """Cast a kernel's output columns to the Arrow types that Spark expects."""
    unchunked = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    )
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(unchunked, schema, strict=True)
    ]


def map_text_batches(
    rows: DataFrame, kernel: Kernel, ddl: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``kernel`` to Arrow batches containing about ``batch_bytes`` of ``text`` each."""
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", batch_bytes):
            yield pa.record_batch(cast_to_schema(kernel(batch), schema), schema)

    return rows.mapInArrow(apply_kernel, ddl)


def map_groups(
    rows: DataFrame, by: Sequence[str], kernel: Kernel, ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller must keep groups small enough to fit in memory."""
    schema = arrow_schema(ddl)
    return rows.groupBy(*by).applyInArrow(
        lambda group: pa.table(cast_to_schema(kernel(group), schema), schema), ddl
    )


def annotate(
    docs: AliasedFrame,
    rows: DataFrame,
    kernel: Kernel,
    ddl: str,
    input_cols: Sequence[str] = (),
    keep_text: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the output of ``kernel(texts, *input_cols)`` to the original columns of ``rows``, without a shuffle."""
    schema, text_col = arrow_schema(ddl), docs["text"]
    dropped_cols = [] if keep_text else ["text"]
    passthrough = docs.other_than([*schema.names, *dropped_cols])

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, text_col, batch_bytes):
            outputs = cast_to_schema(
                kernel(batch[text_col], *(batch[name] for name in input_cols)), schema
            )
            yield pa.record_batch(
                [*(batch[name] for name in passthrough), *outputs],
                [*passthrough, *schema.names],
            )

    output_schema = StructType(
        [*rows.select(passthrough).schema, *StructType.fromDDL(ddl)]
    )
    projected = rows.select(*dict.fromkeys([*passthrough, text_col, *input_cols]))
    return docs.restore(
        projected.mapInArrow(apply_kernel, output_schema), schema.names, dropped_cols
    )


def assign_blocks(
    rows: DataFrame, key: Column, block_bytes: int
) -> tuple[DataFrame, int]:
    """Hash rows into blocks of about ``block_bytes`` of ``text``.

    Returns the rows with a ``block`` column, and the number of blocks. Rows with the same 64-bit ``key`` share a
    block unless their total size exceeds ``block_bytes``. Such hot keys are salted with the input partition id,
    which is stable across task retries.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    stats = materialise(
        rows.groupBy(key.alias("key")).agg(
            F.sum(size).alias("bytes"), F.count("*").alias("copies")
        )
    )
    n_blocks = max(
        1, math.ceil((stats.agg(F.sum("bytes")).first()[0] or 0) / block_bytes)
    )
    hot_keys = (
        stats.where(f"copies > 1 and bytes > {block_bytes}")
        .orderBy(F.desc("bytes"), "key")
        .limit(MAX_HOT_KEYS)
    )
    salt = F.when(
        key.isin([row.key for row in hot_keys.collect()]), F.spark_partition_id()
    )
    return (
        rows.withColumn(
            "block", F.pmod(F.xxhash64(key, salt), F.lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )
