"""Helpers for reading tables as file streams and running checkpointed, restartable streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.files import FileSystemClient
from riskframe.sources.schemas import TABLES
from riskframe.sources.store import Store

# These jobs never drop late rows, so state is unbounded. Keep it on disk in RocksDB and upload only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Process a large backlog in batches of this size to limit the work lost if the query is interrupted.
BYTES_PER_BATCH = 256 << 30


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_SETTINGS`` not set on the session. A query keeps the settings it starts with."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving Parquet files using its declared schema."""
    location = f"{data_dir}/{name}.parquet"
    fs = FileSystemClient(spark, location)
    if not fs.exists(location):
        raise FileNotFoundError(f"There is no {location} to stream from")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(TABLES[name]).options(**rate_limit)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        location if fs.is_folder(location) else f"{data_dir}/{{{name}.parquet}}"
    )


def run_stream(
    stream: DataFrame,
    mode: str,
    store: Store,
    handler: Callable[[DataFrame, int], None],
    every_seconds: int | None,
) -> None:
    """Run ``handler`` on each micro-batch until available files are processed, or indefinitely with ``every_seconds``.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent.
    """
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode).trigger(**trigger).foreachBatch(handler)
    )
    with _apply_state_defaults(stream.sparkSession):
        query = writer.option("checkpointLocation", store.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch_idempotent(
    store: Store, name: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to a stored table unless it has already been committed."""
    latest = store.latest(name)
    if latest is None or latest.note["batch_id"] < batch_id:
        store.save(name, batch_df, {"batch_id": batch_id})
