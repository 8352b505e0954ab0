"""Remove byte spans from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    pack_binary_array,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_binary_array,
)
from riskframe.llm.frames import AliasedFrame, annotate
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
SPAN_REMOVAL_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)
# Composite document key used across an operator's stages. It distinguishes texts even with duplicate or null ids.
OWNER = ["owner", "variant"]
OWNER_DDL = "owner bigint, variant bigint"


def document_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    return [
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)).alias("owner"),
        F.xxhash64(F.isnull(id_col), text_col).alias("variant"),
    ]


def flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-row span lists to start and end byte offsets relative to the whole batch."""
    row_offsets = offsets[pc.list_parent_indices(spans).to_numpy()]
    flat = pc.list_flatten(spans)
    return (
        row_offsets + flat.field("start").to_numpy(),
        row_offsets + flat.field("end").to_numpy(),
    )


def unflatten_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Invert :func:`flatten_spans`. The spans must be in ascending order."""
    list_offsets = np.searchsorted(starts, offsets)
    row_offsets = offsets[offsets_to_row_indices(list_offsets)]
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts - row_offsets, ends - row_offsets], ["start", "end"]
        ),
        list_offsets,
    )


def _remove_batch_spans(texts: pa.Array, spans: pa.Array) -> list:
    data, offsets = unpack_binary_array(texts)
    starts, ends = merge_spans(*flatten_spans(spans, offsets), offsets)
    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    remaining_bytes = pack_binary_array(data[keep_mask], offsets - removed_before)
    return [
        np.diff(offsets),
        np.diff(removed_before),
        unflatten_spans(starts, ends, offsets),
        remaining_bytes,
    ]


def remove_spans(docs: DataFrame) -> DataFrame:
    """Remove the half-open byte ranges listed in ``spans`` from each row's ``text``.

    ``text`` is replaced by ``n_bytes``, ``n_removed``, ``spans`` (merged into maximal ranges) and ``kept`` (the
    remaining bytes). Null text is treated as empty.
    """
    aliased = AliasedFrame(docs)
    return annotate(
        aliased,
        aliased.rows,
        _remove_batch_spans,
        SPAN_REMOVAL_SCHEMA,
        [aliased["spans"]],
        keep_text=False,
    )


def join_and_remove_spans(docs: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Like :func:`remove_spans`, but join ``spans`` from a table with one row per ``OWNER`` key."""
    aliased = AliasedFrame(docs)
    joined = aliased.rows.select(
        "*", *document_key(aliased["doc_id"], aliased["text"])
    ).join(doc_spans, OWNER, "left")
    return annotate(
        aliased,
        joined,
        _remove_batch_spans,
        SPAN_REMOVAL_SCHEMA,
        ["spans"],
        keep_text=False,
    )


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into a sorted array, whose size is bounded by the document's length."""
    return spans.groupBy(OWNER).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
