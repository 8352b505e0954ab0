"""Passage-level deduplication using content-defined chunking.

Chunk boundaries are placed at the local minima of a rolling gear hash. Each boundary depends only on the surrounding
bytes, so a passage is chunked the same way wherever it appears, and an insertion affects only the adjacent chunks.
The first occurrence of each chunk digest is kept.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    is_run_start,
    slice_bytes,
    sliding_min,
    split_ranges,
    unpack_binary_array,
)
from riskframe.llm.frames import map_text_batches, materialise
from riskframe.llm.spans import (
    OWNER,
    OWNER_DDL,
    join_and_remove_spans,
    document_key,
    collect_spans_by_document,
)
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)
# Each byte shifts the 32-bit hash by two bits, so the hash depends only on the last 16 bytes.
GEAR_SHIFT, GEAR_MEMORY = 2, 16
MIN_CHUNK_BYTES, MIN_SPAN_BYTES = 32, 64
# Force a boundary at this multiple of the minimum chunk size if none is found, e.g. in periodic text.
MAX_CHUNK_FACTOR = 8
STRIPE_BYTES = 1 << 16
CHUNK_SCHEMA = f"{OWNER_DDL}, start bigint, length int, digest_high bigint, digest_low bigint, seen_before boolean"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` at each byte, using window doubling."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_MEMORY:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(
            GEAR_SHIFT * window_size
        )
        window_size *= 2
    return hashes


def _find_local_minima(data: np.ndarray, radius: int) -> np.ndarray:
    """Find positions whose hash is the strict minimum within ``radius``. Positions after whitespace take priority."""
    cost = np.append(
        np.uint32(0),
        gear_hashes(data) >> np.uint32(1)
        | (data > 0x20).astype(np.uint32) << np.uint32(31),
    )
    if len(cost) <= 2 * radius:
        return np.empty(0, np.int64)
    window_min = sliding_min(cost, radius)
    centre = cost[radius:-radius]
    return (
        np.flatnonzero(
            (centre < window_min[: len(centre)]) & (centre < window_min[radius + 1 :])
        )
        + radius
    )


def find_chunk_starts(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return chunk start offsets for all texts, about ``2 * min_bytes`` apart and aligned to UTF-8 characters."""
    margin = min_bytes + GEAR_MEMORY
    boundaries = [np.empty(0, np.int64)]
    for stripe_start in range(0, len(data), STRIPE_BYTES):
        minima = _find_local_minima(
            data[stripe_start : stripe_start + STRIPE_BYTES + 2 * margin], min_bytes
        )
        boundaries.append(
            stripe_start + minima[(minima >= margin) & (minima < margin + STRIPE_BYTES)]
        )
    boundaries = np.concatenate(boundaries)
    next_rows = np.searchsorted(offsets, boundaries, "right")
    is_interior = (boundaries - offsets[next_rows - 1] >= margin) & (
        offsets[next_rows] - boundaries >= min_bytes
    )
    boundaries = np.union1d(boundaries[is_interior], offsets)
    parents, starts, _ = split_ranges(
        boundaries[:-1], np.diff(boundaries), MAX_CHUNK_FACTOR * min_bytes
    )
    text_starts = offsets[np.searchsorted(offsets, boundaries[parents], "right") - 1]
    for _ in range(3):
        starts -= (data[starts] & 0xC0 == 0x80) & (starts > text_starts)
    return starts[is_run_start(starts)]


def _hash_chunks(min_bytes: int, batch: pa.RecordBatch) -> list:
    data, offsets = unpack_binary_array(batch["text"])
    starts = find_chunk_starts(data, offsets, min_bytes)
    lengths = np.diff(starts, append=len(data))
    rows = np.searchsorted(offsets, starts, "right") - 1
    digests = b"".join(map(xxhash.xxh3_128_digest, slice_bytes(data, starts, lengths)))
    digest_high, digest_low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    owner = batch["owner"].to_numpy()[rows]
    variant = batch["variant"].to_numpy()[rows]
    start = starts - offsets[rows]

    order = np.lexsort((start, variant, owner, digest_low, digest_high))
    is_new_digest = is_run_start(digest_high[order]) | is_run_start(digest_low[order])
    first_index = np.empty_like(order)
    first_index[order] = order[is_new_digest][np.cumsum(is_new_digest) - 1]
    seen_before = (
        (owner != owner[first_index])
        | (variant != variant[first_index])
        | (start != start[first_index])
    )
    return [owner, variant, start, lengths, digest_high, digest_low, seen_before]


def _find_repeated_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Find chunks that duplicate an earlier one. Each batch deduplicates locally, so it shuffles one row per digest."""
    chunks = materialise(
        map_text_batches(
            docs.select(*document_key(), "text"),
            partial(_hash_chunks, min_bytes),
            CHUNK_SCHEMA,
        )
    )
    occurrence = F.rank().over(
        Window.partitionBy("digest_high", "digest_low").orderBy(*OWNER, "start")
    )
    cross_batch_duplicates = (
        chunks.filter("not seen_before")
        .withColumn("occurrence", occurrence)
        .filter("occurrence > 1")
    )
    duplicates = chunks.filter("seen_before").union(
        cross_batch_duplicates.drop("occurrence")
    )
    return duplicates.selectExpr(*OWNER, "start", "start + length as end")


def _find_long_runs(chunks: DataFrame, min_bytes: int) -> DataFrame:
    """Merge adjacent chunks into runs and keep those of at least ``min_bytes``."""
    doc_window = Window.partitionBy(OWNER).orderBy("start")
    gaps = chunks.withColumn(
        "after_gap", F.col("start") > F.lag("end").over(doc_window)
    )
    runs = gaps.withColumn("run", F.count_if("after_gap").over(doc_window)).groupBy(
        *OWNER, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).filter(
        f"end - start >= {min_bytes}"
    )


def remove_repeated_chunks(
    docs: DataFrame,
    min_chunk_bytes: int = MIN_CHUNK_BYTES,
    min_span_bytes: int = MIN_SPAN_BYTES,
) -> DataFrame:
    """Remove chunks from ``text`` that also occur in a document with a lower id or earlier in the same document.

    Only runs of at least ``min_span_bytes`` are removed, which preserves common phrases. Adds ``n_bytes`` (original
    size), ``n_removed`` and ``spans`` (removed byte ranges). Chunks are compared by 128-bit digest.

    A null text becomes empty, and a null id is treated as 0. Rows with the same id and text count as one document and
    get identical results; other ties on id are broken by a hash of the text.
    """
    if min_chunk_bytes < 4:
        raise ValueError("A chunk must be able to hold any character, so four bytes")
    spans = collect_spans_by_document(
        _find_long_runs(_find_repeated_chunks(docs, min_chunk_bytes), min_span_bytes)
    )
    deduplicated = join_and_remove_spans(docs, materialise(spans))
    return deduplicated.withColumn(
        "kept", F.col("kept").cast("string")
    ).withColumnRenamed("kept", "text")
