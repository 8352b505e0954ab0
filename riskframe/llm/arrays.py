"""Vectorised byte and word operations on batches of text stored as flat NumPy arrays.

Throughout this module, ``offsets`` has ``num_rows + 1`` entries, and row ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 4 << 20
# Per-row overhead, so that empty texts also count towards the batch size.
ROW_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``max_length``. Return each part's parent range index, start and length."""
    part_counts = -(-lengths // max_length)
    parents = np.repeat(np.arange(len(starts)), part_counts)
    part_offsets = concat_ranges(np.zeros_like(part_counts), part_counts) * max_length
    return (
        parents,
        starts[parents] + part_offsets,
        np.minimum(lengths[parents] - part_offsets, max_length),
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def in_duplicate_run(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs longer than one, given a mask of run starts."""
    return ~(is_start & np.roll(is_start, -1))


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the window up to ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit hashes. The multiplier is 2**64 divided by the golden ratio."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row, and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = is_run_start(np.searchsorted(offsets, starts, "right"))
    is_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the bytes of ``values`` into an Arrow binary array with one element per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_binary_array` for a binary or string array. Nulls are treated as empty."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    if not len(filled):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    buffer = data.tobytes()
    return [
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                (raw or b"").decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes that match a regex, for use with :func:`in_byte_class`."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


def in_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a batch: ``vocabulary`` indices, row offsets and byte ranges within the batch."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedBatch:
    """Lowercase ASCII letters and tokenize each text into maximal runs of ``word_bytes``."""
    data, text_offsets = unpack_binary_array(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = in_byte_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words_and_gaps = pack_binary_array(
        data, np.append(np.column_stack((starts, ends)), len(data))
    )
    encoded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        ends,
        text_offsets,
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of at most ``max_bytes``, not counting each slice's last row. Texts are never split."""
    for batch in batches:
        row_sizes = (
            pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy() + ROW_BYTES
        )
        starts = np.flatnonzero(
            is_run_start(lengths_to_offsets(row_sizes)[:-1] // max_bytes)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
