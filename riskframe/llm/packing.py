"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Documents are hash-partitioned into shards, and each shard is tokenized and packed in one task. Only documents longer
than the sequence length are split, into full sequences plus a remainder, so no tokens are lost to truncation.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    pack_binary_array,
    to_list_array,
    lengths_to_offsets,
    split_ranges,
)
from riskframe.llm.frames import (
    BLOCK_BYTES,
    broadcast,
    map_groups,
    materialise,
    assign_blocks,
)
from riskframe.llm.tokenizer import Tokenizer, read_ranks
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 2048
SEQUENCE_SCHEMA = (
    "shard int, sequence_no int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, piece_nos array<int>"
)


class OpenBins:
    """Bins indexed by remaining capacity, with a max segment tree over those capacities for best-fit lookup."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, number: int, remaining: int) -> None:
        self._bins[remaining].append(number)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its number and remaining capacity, or None if no bin fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        remaining = node - self._leaves
        number = self._bins[remaining].pop()
        self._refresh(remaining)
        return number, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._greatest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Sizes must be positive; ties are placed in input order."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        number, remaining = open_bins.take_tightest(size) or (n_bins, capacity)
        bins[item], offsets[item], n_bins = (
            number,
            capacity - remaining,
            max(n_bins, number + 1),
        )
        open_bins.add(number, remaining - size)
    return bins, offsets


class PackedShard(NamedTuple):
    """Token and position matrices with one row per sequence; ``segment_offsets`` maps each row to its segments."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    segment_offsets: np.ndarray
    segment_ends: np.ndarray
    doc_ids: pa.Array
    piece_nos: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, tokenizer: Tokenizer, length: int) -> PackedShard:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        tokens, offsets = tokenizer.encode(docs["text"].combine_chunks())
        doc_indices, starts, sizes = split_ranges(
            offsets[:-1], np.diff(offsets), length
        )
        rows, columns = best_fit_decreasing(sizes, length)
        positions = np.arange(length, dtype="<u2" if length <= 1 << 16 else "<u4")
        input_ids = np.full(
            (rows.max() + 1, length), tokenizer.end_of_text, tokenizer.dtype
        )
        position_ids = np.zeros(input_ids.shape, positions.dtype)
        for row, column, start, size in zip(rows, columns, starts, sizes):
            input_ids[row, column : column + size] = tokens[start : start + size]
            position_ids[row, column : column + size] = positions[:size]
        order = np.lexsort((columns, rows))
        doc_ids = docs["doc_id"].combine_chunks().take(doc_indices[order])
        piece_nos = (starts - offsets[doc_indices]) // length
        return cls(
            input_ids,
            position_ids,
            lengths_to_offsets(np.bincount(rows)),
            (columns + sizes)[order],
            doc_ids,
            piece_nos[order],
        )

    @property
    def n_tokens(self) -> np.ndarray:
        return self.segment_ends[self.segment_offsets[1:] - 1]


def _build_sequence_rows(number: int, shard: PackedShard) -> list:
    n_sequences, length = shard.input_ids.shape
    rows = np.arange(n_sequences + 1)
    segment_offsets = shard.segment_offsets
    return [
        np.full(n_sequences, number),
        rows[:-1],
        shard.n_tokens,
        pack_binary_array(shard.input_ids, rows * length),
        pack_binary_array(shard.position_ids, rows * length),
        to_list_array(
            np.insert(shard.segment_ends, segment_offsets[:-1], 0),
            segment_offsets + rows,
        ),
        to_list_array(shard.doc_ids, segment_offsets),
        to_list_array(shard.piece_nos, segment_offsets),
    ]


def _write_shard_file(folder: str, number: int, shard: PackedShard) -> list:
    """Write a shard to a unique temporary file and rename it, so failed or retried tasks leave no partial shard."""
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **shard._replace(doc_ids=shard.doc_ids.fill_null(-1).to_numpy())._asdict(),
    )
    filesystem, path = FileSystem.from_uri(folder)
    name = f"shard-{number:08d}.npz"
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(buffer.getbuffer())
    filesystem.move(temp_path, f"{path}/{name}")
    return [[number], [name], [len(shard.input_ids)], [int(shard.n_tokens.sum())]]


def _map_shards(
    docs: DataFrame,
    ranks_path: str | None,
    length: int,
    shard_bytes: int,
    emit: Callable[[int, PackedShard], Sequence],
    schema: str,
) -> DataFrame:
    if length < 1:
        raise ValueError("A sequence must hold at least one token")
    broadcast_ranks = broadcast(docs.sparkSession, read_ranks(ranks_path))
    texts = docs.selectExpr("bigint(doc_id) as doc_id", "text")
    shards, _ = assign_blocks(texts, F.xxhash64("doc_id", "text"), shard_bytes)

    def pack_shard(shard: pa.Table) -> Sequence:
        return emit(
            shard["block"][0].as_py(),
            PackedShard.of(shard, Tokenizer(broadcast_ranks()), length),
        )

    return map_groups(shards, ["block"], pack_shard, schema)


def pack_sequences(
    docs: DataFrame,
    ranks_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence, numbered within its ``shard``.

    ``input_ids`` and ``position_ids`` each hold ``length`` little-endian values: uint16 if they fit, otherwise uint32.
    Positions restart at 0 for each segment. Entries after ``n_tokens`` are end-of-text padding with position id 0.
    ``cu_seqlens`` is 0 followed by each segment's end offset; ``doc_ids`` and ``piece_nos`` identify the segments.

    Every row is packed, including duplicates and rows with a null id, and ends with the end-of-text token. A null or
    empty text yields only that token. Invalid UTF-8 is replaced with U+FFFD. Empty input produces no sequences.
    """
    return _map_shards(
        docs, ranks_path, length, shard_bytes, _build_sequence_rows, SEQUENCE_SCHEMA
    )


def write_matrices(
    docs: DataFrame,
    folder: str,
    ranks_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack as in :func:`pack_sequences`, write each :class:`PackedShard` as a NumPy archive, and return a manifest.

    ``folder`` is an absolute path or a URI that PyArrow can reach from every executor. A null id is written as -1.
    """
    manifest_schema = "shard int, file string, n_sequences bigint, n_tokens bigint"
    return materialise(
        _map_shards(
            docs,
            ranks_path,
            length,
            shard_bytes,
            partial(_write_shard_file, folder),
            manifest_schema,
        )
    )
