"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, and searches it for every benchmark
n-gram. Documents are never shuffled, and words are compared exactly rather than by hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    byte_class,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from riskframe.llm.fm_index import FMIndex
from riskframe.llm.frames import AliasedFrame, annotate, broadcast, materialise
from riskframe.llm.spans import SPANS_TYPE, flatten_spans, unflatten_spans
from riskframe.operators.joins import row_bytes_sql
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
SHARD_BYTES, BENCHMARK_BYTES = 2 << 20, 8 << 20
DOCUMENT_END, FIRST_WORD = 1, 2
CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, spans {SPANS_TYPE}"
)


class BenchmarkNgrams(NamedTuple):
    """Benchmark n-grams stored as ranges of ``codes``, each with the index of its item in ``item_ids``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> BenchmarkNgrams:
        words = split_words(items["text"], WORD_BYTES)
        word_counts = np.diff(words.offsets)
        ngram_counts = np.where(
            word_counts > 0, np.maximum(word_counts - ngram_size + 1, 1), 0
        )
        rows = offsets_to_row_indices(lengths_to_offsets(ngram_counts))
        ids = items["item_id"].combine_chunks().dictionary_encode()
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        lengths = np.minimum(word_counts, ngram_size)[rows]
        return cls(
            words.vocabulary,
            words.codes,
            starts,
            lengths,
            ids.indices.to_numpy()[rows],
            ids.dictionary,
        )


def _search_shard(
    shipped: Callable[[], BenchmarkNgrams],
    texts: pa.Array,
    items: pa.Array,
    spans: pa.Array,
) -> list:
    """Search one shard for the broadcast n-grams and merge the matches into the existing ``items`` and ``spans``."""
    ngrams = shipped()
    words = split_words(texts, WORD_BYTES)
    index = FMIndex(
        np.insert(words.codes + FIRST_WORD, words.offsets[1:], DOCUMENT_END)
    )
    benchmark_codes = pc.fill_null(
        pc.index_in(words.vocabulary, ngrams.vocabulary), -1
    ).to_numpy()
    symbols = np.zeros(len(ngrams.vocabulary), np.int64)
    symbols[benchmark_codes[benchmark_codes >= 0]] = (
        np.flatnonzero(benchmark_codes >= 0) + FIRST_WORD
    )
    low, high = index.search(symbols[ngrams.codes], ngrams.starts, ngrams.lengths)

    # Deduplicate n-grams shared by multiple items so that each is located only once.
    matched = np.flatnonzero(low < high)
    (low, high, length), item_ngram_ids = np.unique(
        np.stack((low[matched], high[matched], ngrams.lengths[matched])),
        axis=1,
        return_inverse=True,
    )
    ngram_ids = offsets_to_row_indices(lengths_to_offsets(high - low))
    positions = index.locate(concat_ranges(low, high - low))
    doc_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )

    prev_starts, prev_ends = (
        np.searchsorted(words.starts, bounds)
        for bounds in flatten_spans(spans, words.text_offsets)
    )
    starts, ends = merge_spans(
        np.append(positions - doc_indices, prev_starts),
        np.append(positions - doc_indices + length[ngram_ids], prev_ends),
        words.offsets,
    )
    n_hit = np.diff(
        lengths_to_offsets(ends - starts)[np.searchsorted(starts, words.offsets)]
    )
    hit_docs, hit_items = _match_documents_to_items(
        ngram_ids, doc_indices, item_ngram_ids, ngrams.items[matched]
    )
    return [
        np.diff(words.offsets),
        n_hit,
        _append_and_sort_lists(items, hit_docs, ngrams.item_ids.take(hit_items)),
        unflatten_spans(words.starts[starts], words.ends[ends - 1], words.text_offsets),
    ]


def _match_documents_to_items(
    ngram_ids: np.ndarray,
    doc_indices: np.ndarray,
    item_ngram_ids: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document, item) pairs that share an n-gram."""
    ngram_ids, doc_indices = np.divmod(
        np.unique(ngram_ids << 32 | doc_indices), 1 << 32
    )
    starts = np.searchsorted(ngram_ids, item_ngram_ids)
    ends = np.searchsorted(ngram_ids, item_ngram_ids, "right")
    pairs = doc_indices[concat_ranges(starts, ends - starts)] << 32 | np.repeat(
        items, ends - starts
    )
    return np.divmod(np.unique(pairs), 1 << 32)


def _append_and_sort_lists(
    lists: pa.Array, row_indices: np.ndarray, values: pa.Array
) -> pa.Array:
    """Append ``values`` to the lists at ``row_indices``, then sort each list."""
    row_indices = np.append(pc.list_parent_indices(lists).to_numpy(), row_indices)
    entries = pa.table(
        {
            "row": row_indices,
            "value": pa.concat_arrays([pc.list_flatten(lists), values]),
        }
    )
    sorted_values = entries.sort_by([("row", "ascending"), ("value", "ascending")])[
        "value"
    ].combine_chunks()
    return to_list_array(
        sorted_values,
        lengths_to_offsets(np.bincount(row_indices, minlength=len(lists))),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    keep_text: bool = True,
    shard_bytes: int = SHARD_BYTES,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with the n-gram overlap between its full ``text`` and the benchmark items' ``text``.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Every ``ngram_size``-word
    sequence of an item is searched for; shorter items must match in full. Adds the columns ``n_words``, ``n_hit``
    (number of words covered by a match), ``items`` (distinct ``item_id`` values as sorted strings, with null as the
    empty string) and ``spans`` (byte ranges of the maximal runs of matched words, for :func:`spans.remove_spans`).

    A null text on either side has no words. An empty benchmark matches nothing, and duplicate rows get identical
    results. The benchmark's size is computed eagerly; if it exceeds ``benchmark_bytes``, it is broadcast in parts, with
    one pass over the documents per part.
    """
    items = (
        benchmark.selectExpr("coalesce(string(item_id), '') as item_id", "text")
        .dropna()
        .distinct()
    )
    total_bytes = items.selectExpr(f"coalesce(sum({row_bytes_sql(items)}), 0)").first()[
        0
    ]
    num_parts = max(1, math.ceil(total_bytes / benchmark_bytes))
    annotated = docs.withColumns(
        {"items": F.array().cast("array<string>"), "spans": F.array().cast(SPANS_TYPE)}
    )
    for part in range(num_parts):
        ngrams = BenchmarkNgrams.of(
            items.filter(
                F.pmod(F.xxhash64("item_id"), F.lit(num_parts)) == part
            ).toArrow(),
            ngram_size,
        )
        search = partial(_search_shard, broadcast(docs.sparkSession, ngrams))
        aliased = AliasedFrame(annotated)
        df = materialise(aliased.rows) if part else aliased.rows
        match_cols = [aliased["items"], aliased["spans"]]
        annotated = annotate(
            aliased,
            df,
            search,
            CONTAMINATION_SCHEMA,
            match_cols,
            keep_text or part < num_parts - 1,
            shard_bytes,
        )
    return annotated


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and return the remaining rows unchanged."""
    aliased = AliasedFrame(docs)
    annotated = find_contamination(
        aliased.rows.withColumnRenamed(aliased["text"], "text"), benchmark, ngram_size
    )
    return aliased.restore(
        annotated.filter("n_hit = 0").withColumnRenamed("text", aliased["text"]), []
    )
