"""Process-wide concurrency limit for model fits, regardless of how callers nest their threads."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from riskframe.runtime import CONCURRENT_JOBS, Setting
from riskframe.session import STARTUP_SETTINGS

BROADCAST_BLOCK_SIZE_KEY = "spark.broadcast.blockSize"
TASKS_PER_CORE = Setting("spark.riskframe.fitTasksPerCore", 4)
MAX_STALE_BLOCKS = Setting("spark.riskframe.staleBlocks", 2_000)
POLL_SECONDS = 0.5

_admission_lock = threading.Lock()
_slots_changed = threading.Condition()
_running_tasks: list[int] = []
_fit_exit_stack = ExitStack()
_blocks_in_use = 0


@contextmanager
def _use_small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, unless it is explicitly configured.

    Each tree level creates three small broadcasts, and Spark zero-fills a whole block for each of them.
    The setting belongs to the SparkContext, so ``spark.conf`` cannot change it.
    """
    conf = spark.sparkContext._jsc.sc().conf()
    with ExitStack() as stack:
        if not conf.contains(BROADCAST_BLOCK_SIZE_KEY):
            conf.set(
                BROADCAST_BLOCK_SIZE_KEY, STARTUP_SETTINGS[BROADCAST_BLOCK_SIZE_KEY]
            )
            stack.callback(conf.remove, BROADCAST_BLOCK_SIZE_KEY)
        yield


def _count_stored_blocks(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().env().blockManager().blockInfoManager().size()


def _await_cleanup(spark: SparkSession) -> None:
    """Block while Spark has a large backlog of stale broadcasts from finished tree levels.

    Spark removes broadcasts one at a time, scanning all stored blocks for each. Once cleanup falls behind, it never
    catches up with running fits, and they keep slowing down. Blocks that remain after all fits finish are treated
    as in use and excluded from later waits.
    """
    global _blocks_in_use
    block_count, max_stale = _count_stored_blocks(spark), MAX_STALE_BLOCKS.of(spark)
    _blocks_in_use = min(_blocks_in_use, block_count)
    if block_count <= _blocks_in_use + max_stale:
        return
    # Spark only detects unreferenced broadcasts after a garbage collection.
    spark._jvm.System.gc()
    while _running_tasks:
        time.sleep(POLL_SECONDS)
        if _count_stored_blocks(spark) <= _blocks_in_use + max_stale // 2:
            return
    spark._jvm.System.gc()
    previous_count = math.inf
    while (block_count := _count_stored_blocks(spark)) < previous_count:
        previous_count = block_count
        time.sleep(POLL_SECONDS)
    _blocks_in_use = block_count


@contextmanager
def fit_slot(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Acquire a slot for a fit over ``tasks`` partitions, blocking until one is available.

    Each fit caches its own copy of the data and reads it for every level of every tree. No new fit starts while the
    running ones have enough tasks to saturate all cores, as it would only spill their cached data to disk.
    """
    max_fits = CONCURRENT_JOBS.of(spark)
    task_limit = TASKS_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    with _admission_lock:
        with _slots_changed:
            _slots_changed.wait_for(
                lambda: len(_running_tasks) < max_fits
                and sum(_running_tasks) < max(task_limit, 1)
            )
        _await_cleanup(spark)
        with _slots_changed:
            if not _running_tasks:
                _fit_exit_stack.enter_context(_use_small_broadcast_blocks(spark))
            _running_tasks.append(tasks)
    try:
        yield
    finally:
        with _slots_changed:
            _running_tasks.remove(tasks)
            _slots_changed.notify_all()
            if not _running_tasks:
                _fit_exit_stack.close()
