"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards fill the table round-robin, each
claiming the next free slot in its permutation. Slot counts therefore differ by at most one, and adding or removing a
shard reassigns few slots among the other shards.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import AliasedFrame

DEFAULT_SLOTS = 65_537
# Bounds the broadcast size of the lookup table, which is independent of the input data.
MAX_SLOTS = 1 << 21


def _iter_slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Iterate over all slots using a hashed start and stride. Any stride visits every slot since ``slots`` is prime."""
    digest = int.from_bytes(
        hashlib.blake2b(str(shard).encode(), digest_size=16).digest()
    )
    start = digest % slots
    stride = (digest >> 64) % (slots - 1) + 1
    return ((start + step * stride) % slots for step in range(slots))


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(shards) <= slots:
        raise ValueError(f"There must be between 1 and {slots} shards")
    table: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard, _iter_slot_permutation(shard, slots)) for shard in shards]
    )
    for shard, permutation in itertools.islice(round_robin, slots):
        table[next(slot for slot in permutation if slot not in table)] = shard
    return [table[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` by hashing ``key``, without a shuffle or reading any other column.

    Rows with the same key, including null, go to the same shard. Duplicate content and large sources are distributed
    like any other rows.
    """
    aliased = AliasedFrame(df)
    shard_array = F.split(
        F.lit(",".join(map(str, build_lookup_table(shards, slots)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    hashed_df = aliased.rows.withColumn(
        "slot", F.pmod(F.xxhash64(aliased[key]), F.lit(slots)).cast("int")
    )
    return aliased.restore(
        hashed_df.join(F.broadcast(lookup_df), "slot", "left"), ["slot", "shard"]
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet under ``folder/shard=N`` and read them back. Large shards are split across files."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
