"""Exact substring deduplication using a suffix sort limited to the minimum match length.

Shuffling every suffix would move many times the corpus size, so suffixes are partitioned by anchor (see ``radix``):

1. Shuffle only the anchors. If an anchor occurs once, its windows are unique and need no sorting.
2. Fetch and deduplicate the remaining segments. Every window of a duplicated segment is a repeat.
3. Split skewed anchors, which have too many windows for one task, using longer anchors and finally whole windows.
4. Radix-sort the suffixes of each task's anchors, comparing the actual bytes.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    merge_spans,
    concat_ranges,
    slice_bytes,
    unpack_binary_array,
)
from riskframe.llm.frames import map_groups, map_text_batches, materialise
from riskframe.llm.radix import DIGIT_BYTES, split_into_segments, find_repeated_windows
from riskframe.llm.spans import (
    OWNER,
    OWNER_DDL,
    join_and_remove_spans,
    document_key,
    collect_spans_by_document,
)
from riskframe.operators.joins import lookup
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEPTH = 400
SORT_WINDOWS = 1 << 18
# Each split of a skewed anchor reduces the number of candidate substrings per window by this factor.
REFINEMENT = 7
ANCHORS = f"{OWNER_DDL}, start bigint, windows int, anchor bigint, recurs boolean, first_in_batch boolean"
# `settled` marks a known duplicate segment. It is sorted only so that other windows can match against it.
SEGMENTS = f"{OWNER_DDL}, start bigint, anchor bigint, settled boolean, text binary"


def _list_anchors(depth: int, choices: int, batch: pa.RecordBatch) -> list:
    data, offsets = unpack_binary_array(batch["text"])
    segments = split_into_segments(data, offsets, depth, choices)
    first_in_batch = np.zeros(len(segments.rows), bool)
    first_in_batch[np.unique(segments.anchors, return_index=True)[1]] = True
    is_repeated = segments.recurs | np.isin(
        segments.anchors, segments.anchors[~first_in_batch]
    )
    doc_keys = (batch[name].take(segments.rows) for name in OWNER)
    return [
        *doc_keys,
        segments.starts - offsets[segments.rows],
        segments.windows,
        segments.anchors,
        is_repeated,
        first_in_batch,
    ]


def _fetch_segments(depth: int, batch: pa.RecordBatch) -> list:
    data, offsets = unpack_binary_array(batch["text"])
    rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
    candidates = pc.list_flatten(batch["wanted"])
    starts, window_counts = (
        candidates.field(name).to_numpy() for name in ("start", "windows")
    )
    texts = slice_bytes(data, offsets[rows] + starts, window_counts + depth - 1)
    doc_keys = (batch[name].take(rows) for name in OWNER)
    return [
        *doc_keys,
        starts,
        candidates.field("anchor"),
        np.zeros(len(rows), bool),
        texts,
    ]


def _split_segments(depth: int, choices: int, batch: pa.RecordBatch) -> list:
    data, offsets = unpack_binary_array(batch["text"])
    segments = split_into_segments(data, offsets, depth, choices)
    owner, variant, start, is_duplicate = (
        batch[name].take(segments.rows) for name in (*OWNER, "start", "settled")
    )
    starts = start.to_numpy() + segments.starts - offsets[segments.rows]
    return [
        owner,
        variant,
        starts,
        segments.anchors,
        is_duplicate,
        slice_bytes(data, segments.starts, segments.windows + depth - 1),
    ]


def _sort_suffixes(depth: int, segments: pa.Table) -> list:
    """Return the byte spans covered by repeated windows for a group of anchors."""
    segments = segments.sort_by("anchor")
    data, offsets = unpack_binary_array(segments["text"])
    window_counts = np.diff(offsets) - depth + 1
    groups = np.repeat(segments["anchor"].to_numpy(), window_counts)
    repeated = find_repeated_windows(
        data, concat_ranges(offsets[:-1], window_counts), groups, depth
    )
    starts, ends = merge_spans(repeated, repeated + depth, offsets)
    rows = np.searchsorted(offsets, starts, "right") - 1
    shift = segments["start"].to_numpy()[rows] - offsets[rows]
    return [
        *(segments[name].take(rows) for name in (*OWNER, "settled")),
        starts + shift,
        ends + shift,
    ]


def _find_candidate_segments(texts: DataFrame, depth: int, choices: int) -> DataFrame:
    """Return the segments whose anchor repeats. Each batch shuffles an anchor only once, however frequent it is."""
    anchors = materialise(
        map_text_batches(texts, partial(_list_anchors, depth, choices), ANCHORS)
    )
    in_multiple_batches = F.count("*").over(Window.partitionBy("anchor")) > 1
    repeated = anchors.union(
        anchors.filter("first_in_batch").withColumn("recurs", in_multiple_batches)
    ).filter("recurs")
    candidates = repeated.groupBy(OWNER).agg(
        F.collect_set(F.struct("start", "windows", "anchor")).alias("wanted")
    )
    return map_text_batches(
        texts.join(candidates, OWNER), partial(_fetch_segments, depth), SEGMENTS
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments and the spans of the duplicated ones."""
    segments = materialise(
        segments.selectExpr(
            "*", "octet_length(text) as length", "unhex(sha1(text)) as digest"
        )
    )
    location_aggs = (F.min(name).alias(name) for name in (*OWNER, "start"))
    grouped = segments.groupBy("digest", "anchor", "length", "text")
    distinct = materialise(
        grouped.agg(*location_aggs, F.expr("count(*) > 1 or any(settled) as settled"))
    )
    duplicates = segments.filter("not settled").join(
        distinct.filter("settled"), "digest", "left_semi"
    )
    return distinct.drop("digest"), duplicates.selectExpr(
        *OWNER, "start", "start + length as end"
    )


def _find_repeated_spans(texts: DataFrame, depth: int, sort_windows: int) -> DataFrame:
    choices = depth - max(depth // 4, DIGIT_BYTES) + 1
    segments = _find_candidate_segments(texts, depth, choices)
    sortable = []
    spans = []
    window_count = F.sum(F.col("length") - depth + 1)
    while True:
        distinct, duplicate_spans = _deduplicate_segments(segments)
        spans.append(duplicate_spans)
        skewed_anchors = materialise(
            distinct.groupBy("anchor")
            .agg(window_count.alias("crowd"))
            .filter(F.col("crowd") > sort_windows)
        )
        if choices == 1 or skewed_anchors.count() == 0:
            sortable.append(distinct)
            break
        flagged = lookup(distinct, skewed_anchors, ["anchor"])
        choices = max(choices // REFINEMENT, 1)
        sortable.append(flagged.filter("crowd is null").drop("crowd"))
        segments = map_text_batches(
            flagged.filter("crowd > 0"),
            partial(_split_segments, depth, choices),
            SEGMENTS,
        )

    suffixes = reduce(DataFrame.unionByName, sortable)
    num_buckets = max(
        1, math.ceil((suffixes.agg(window_count).first()[0] or 0) / sort_windows)
    )
    bucketed = suffixes.withColumn(
        "sort_no", F.pmod(F.xxhash64("anchor"), F.lit(num_buckets))
    )
    span_schema = f"{OWNER_DDL}, settled boolean, start bigint, end bigint"
    repeated_spans = map_groups(
        bucketed, ["sort_no"], partial(_sort_suffixes, depth), span_schema
    )
    return reduce(
        DataFrame.union, spans, repeated_spans.filter("not settled").drop("settled")
    )


def remove_repeated_windows(
    docs: DataFrame, depth: int = DEPTH, sort_windows: int = SORT_WINDOWS
) -> DataFrame:
    """Remove every substring of ``depth`` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones, and substrings never cross document boundaries.
    ``text`` is replaced by ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges) and ``kept`` (the
    remaining bytes, which may end mid-character). Null text is treated as empty. Each row is a separate document
    regardless of its id, so the substrings of duplicate rows count as repeats.

    ``sort_windows`` is the number of suffixes that a task sorts at a time. It only affects performance.
    """
    if depth < DIGIT_BYTES:
        raise ValueError(f"A repeated string must have at least {DIGIT_BYTES} bytes")
    texts = docs.select(*document_key(), "text").filter(F.octet_length("text") >= depth)
    return join_and_remove_spans(
        docs,
        materialise(
            collect_spans_by_document(_find_repeated_spans(texts, depth, sort_windows))
        ),
    )
