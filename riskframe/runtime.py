"""Session settings, shared scratch space, checkpointing and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


class Setting(NamedTuple):
    """An integer tuning setting that the session configuration can override. These settings never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


CONCURRENT_JOBS = Setting("spark.riskframe.concurrentJobs", 16)
BROADCAST_BYTES = Setting("spark.riskframe.broadcastBytes", 64 << 20)
SLICE_ROWS = Setting("spark.riskframe.sliceRows", 5_000)
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = 8_000

_checkpoint_lock = threading.Lock()
_method_limit_lock = threading.Lock()
_method_limit_holders: list[SparkSession] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if not root:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            root = tempfile.mkdtemp(prefix="riskframe-")
        if current_dir is None or urlsplit(root).path.strip("./") not in current_dir:
            sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/riskframe-{uuid.uuid4().hex}"


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Prevent whole-stage codegen on wide tables from generating methods too large for the JVM to JIT-compile.

    An explicitly configured limit is preserved. Otherwise the limit is unset when the last thread exits the context.
    """
    with _method_limit_lock:
        manages_limit = (
            spark in _method_limit_holders or spark.conf.get(METHOD_LIMIT, None) is None
        )
        if manages_limit:
            spark.conf.set(METHOD_LIMIT, COMPILED_METHOD_BYTES)
            _method_limit_holders.append(spark)
    try:
        yield
    finally:
        if manages_limit:
            with _method_limit_lock:
                _method_limit_holders.remove(spark)
                if spark not in _method_limit_holders:
                    spark.conf.unset(METHOD_LIMIT)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that downstream steps survive executor loss."""
    checkpoint_root(df.sparkSession)
    with compiled_methods(df.sparkSession):
        return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    pool = ThreadPoolExecutor(max_workers or CONCURRENT_JOBS.of(spark))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
