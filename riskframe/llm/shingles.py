"""Word shingle sets, corpus-wide shingle frequencies, and token-combination signatures for prefix filtering.

A token is the 64-bit hash of a shingle. Tokens are sorted by ascending frequency and grouped into frequency
classes. The rarest class is indexed by single tokens, the next by pairs, and so on (Wang et al., 2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    is_run_start,
    pack_binary_array,
    byte_class,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix_hashes,
    split_words,
    unpack_binary_array,
)
from riskframe.llm.frames import (
    arrow_schema,
    map_groups,
    materialise,
    cast_to_schema,
    assign_blocks,
)
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
# Each class gets one part per this many tokens in a set. Tokens only combine within a part, limiting combinations.
TOKENS_PER_PART = 16
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
TOKEN_COUNT_SCHEMA = "bucket int, block int, keys binary, counts binary"
SIGNATURE_SCHEMA = (
    "doc_id bigint, size bigint, copy_of bigint, centrality double, tokens binary, "
    "signatures array<struct<signature: bigint, reach: bigint>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: ``words`` is the shingle width and ``percent`` the minimum Jaccard similarity.

    ``class_limits`` holds the maximum frequency of each class except the last. It only affects performance.
    """

    words: int = 5
    percent: int = 75
    class_limits: tuple[int, ...] = (100,)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def reach(self, size: int | np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of ``size`` given ``overlap`` shared tokens."""
        return overlap * (100 + self.percent) // self.percent - size

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return math.ceil(Fraction(self.percent * size, 100))

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and the ``reach`` of each, given the tokens it shares with other sets.

        Two matching sets share a signature where each one's reach covers the other's size. This requires both to
        partition the classes identically, so partitioning uses the smaller size rounded down to a power of two,
        and each set emits signatures for every size tier that could apply.
        """
        order = np.lexsort((tokens, frequencies))
        tokens, classes = tokens[order], np.searchsorted(
            self.class_limits, frequencies[order]
        )
        tiers = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        tier_signatures = [
            self._sign_prefix(size, tokens, classes, self._parts(2**tier))
            for tier in tiers
        ]
        signatures, overlaps = map(np.concatenate, zip(*tier_signatures))
        order = np.lexsort((-overlaps, signatures))
        best = order[is_run_start(signatures[order])]
        return signatures[best].view(np.int64), self.reach(size, overlaps[best])

    def _parts(self, size: int) -> int:
        """Return the number of parts per class, capped so that matching sets must share a combination in one part."""
        slack_tokens = max(sum(range(len(self.class_limits) + 1)), 1)
        return min(
            size // TOKENS_PER_PART, (self.least_overlap(size) - 1) // slack_tokens
        )

    def _sign_prefix(
        self, size: int, tokens: np.ndarray, classes: np.ndarray, num_parts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the extended prefix's combinations, each with the maximum overlap if it is the first one shared.

        A token of class ``c`` completes combinations once ``c`` tokens of its part precede it. Until a combination
        is shared, each such token implies one more unshared token. The prefix ends when the minimum overlap can no
        longer be met.
        """
        extra_tokens = classes if num_parts else np.zeros_like(classes)
        part_ids = extra_tokens * num_parts + (
            tokens % np.uint64(max(num_parts, 1))
        ).astype(np.int64)
        part_order = np.argsort(part_ids, kind="stable")
        positions = np.argsort(part_order)
        part_starts = np.searchsorted(part_ids[part_order], part_ids)
        ends_combination = positions - part_starts >= extra_tokens
        overlap = len(tokens) - np.cumsum(ends_combination) + 1
        last_idx = np.flatnonzero(
            ends_combination & (overlap >= self.least_overlap(size))
        )

        signatures, min_positions = tokens[last_idx], positions[last_idx]
        for step in range(extra_tokens[last_idx].max(initial=0)):
            active = extra_tokens[last_idx] > step
            choices = np.where(active, min_positions - part_starts[last_idx], 1)
            min_positions = concat_ranges(part_starts[last_idx], choices)
            signatures, last_idx, active = (
                np.repeat(values, choices) for values in (signatures, last_idx, active)
            )
            signatures = np.where(
                active,
                mix_hashes(signatures) + tokens[part_order[min_positions]],
                signatures,
            )
        return signatures, overlap[last_idx]


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in ascending order, and their offsets.

    A text with at least one word but fewer than ``width`` yields a single token.
    """
    words = split_words(texts, WORD_BYTES)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    # Zero-pad each text so that a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes[words.codes]
    tokens = padded[:-width]
    for shift in range(1, width):
        tokens = mix_hashes(tokens) + padded[shift : shift - width]
    tokens = mix_hashes(tokens[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        tokens[start:end].sort()
    distinct = is_run_start(tokens)
    distinct[offsets[:-1][counts > 0]] = True
    return tokens[distinct], lengths_to_offsets(distinct)[offsets]


def _token_count_keys(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """Build each token's aggregation key from its bucket and its low 32 bits.

    Collisions are harmless: they only inflate a count, and any token order is valid.
    """
    return (tokens >> np.uint64(32)) % np.uint64(buckets) << np.uint64(
        32
    ) | tokens & LOW_32_BITS_MASK


def _count_block_tokens(width: int, buckets: int, docs: pa.Table) -> list:
    """Count the distinct texts in a block that contain each token, packed into one row per bucket."""
    tokens, _ = build_shingle_sets(docs["text"].unique(), width)
    keys, counts = np.unique(_token_count_keys(tokens, buckets), return_counts=True)
    starts = np.flatnonzero(is_run_start(keys >> np.uint64(32)))
    packed = (
        pack_binary_array(values.astype(np.uint32), np.append(starts, len(keys)))
        for values in (keys, counts)
    )
    return [
        keys[starts] >> np.uint64(32),
        np.full(len(starts), docs["block"][0].as_py()),
        *packed,
    ]


def _sum_bucket_counts(tallies: pa.Table) -> list:
    """Return the corpus-wide counts of each block's tokens, omitting tokens that occur only once."""
    (keys, offsets), (counts, _) = unpack_binary_array(
        tallies["keys"], np.uint32
    ), unpack_binary_array(tallies["counts"], np.uint32)
    sorted_keys = np.sort(
        keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    )
    indices = (sorted_keys & LOW_32_BITS_MASK).view(np.int64)
    run_ids = np.cumsum(is_run_start(sorted_keys >> np.uint64(32)))
    totals = np.empty(len(keys), np.uint32)
    totals[indices] = np.minimum(
        np.bincount(run_ids, counts[indices]), LOW_32_BITS_MASK
    )[run_ids]
    shared = np.flatnonzero(totals > 1)
    packed = (
        pack_binary_array(values[shared], np.searchsorted(shared, offsets))
        for values in (keys, totals)
    )
    return [tallies["bucket"], tallies["block"], *packed]


def _lookup_frequencies(
    tokens: np.ndarray, buckets: int, totals: pa.Table
) -> np.ndarray:
    (keys, offsets), (counts, _) = unpack_binary_array(
        totals["keys"], np.uint32
    ), unpack_binary_array(totals["counts"], np.uint32)
    keys = (
        totals["bucket"].to_numpy().astype(np.uint64)[offsets_to_row_indices(offsets)]
        << np.uint64(32)
        | keys
    )
    indices = pc.index_in(pa.array(_token_count_keys(tokens, buckets)), pa.array(keys))
    return pc.fill_null(pa.array(counts).take(indices), 1).to_numpy()


def _compute_block_signatures(
    similarity: SimilarityConfig, buckets: int, docs: pa.Table, totals: pa.Table
) -> list:
    docs = docs.sort_by("doc_id")
    texts = docs["text"].combine_chunks().dictionary_encode()
    text_ids = texts.indices.to_numpy()
    _, first_rows = np.unique(text_ids, return_index=True)
    tokens, offsets = build_shingle_sets(texts.dictionary, similarity.words)
    frequencies = _lookup_frequencies(tokens, buckets, totals)
    sizes = np.diff(offsets)
    shared = np.flatnonzero(frequencies > 1)
    tokens = tokens[shared]
    frequencies = frequencies[shared]
    offsets = np.searchsorted(shared, offsets)

    centrality = np.zeros(len(docs))
    payloads = [None] * len(docs)
    counts = np.zeros(len(docs), np.int64)
    text_signatures = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for text_id in np.flatnonzero(
        (sizes > 0) & (100 * np.diff(offsets) >= similarity.percent * sizes)
    ):
        row = first_rows[text_id]
        token_slice = slice(offsets[text_id], offsets[text_id + 1])
        text_signatures.append(
            similarity.signatures(
                int(sizes[text_id]), tokens[token_slice], frequencies[token_slice]
            )
        )
        counts[row], payloads[row] = (
            len(text_signatures[-1][0]),
            tokens[token_slice].tobytes(),
        )
        centrality[row] = np.log(frequencies[token_slice]).sum() / sizes[text_id]
    signatures = pa.StructArray.from_arrays(
        list(map(np.concatenate, zip(*text_signatures))), ["signature", "reach"]
    )
    copy_of = docs["doc_id"].take(
        pa.array(first_rows[text_ids], mask=sizes[text_ids] == 0)
    )
    return [
        docs["doc_id"],
        sizes[text_ids],
        copy_of,
        centrality,
        payloads,
        to_list_array(signatures, lengths_to_offsets(counts)),
    ]


def compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compute prefix-filter signatures and return one materialized row per document.

    ``size`` is the shingle set size and ``copy_of`` is the lowest id with the same text in the block. Only that
    document gets ``signatures``, and only if enough of its tokens occur elsewhere to allow a match. ``tokens`` holds
    those shared tokens, the only ones that can appear in an intersection. ``centrality`` is the set's mean log
    frequency.

    Texts are shuffled once, into blocks. Token counts are pre-aggregated per block, summed per bucket and joined
    back, so a bucket receives one count per block for a token regardless of its frequency.
    """
    texts = docs.selectExpr("bigint(doc_id) as doc_id", "coalesce(text, '') as text")
    blocks, buckets = assign_blocks(texts, F.xxhash64("text"), block_bytes)
    block_counts = map_groups(
        blocks,
        ["block"],
        partial(_count_block_tokens, similarity.words, buckets),
        TOKEN_COUNT_SCHEMA,
    )
    totals = map_groups(
        block_counts, ["bucket"], _sum_bucket_counts, TOKEN_COUNT_SCHEMA
    ).filter("octet_length(keys) > 0")
    schema = arrow_schema(SIGNATURE_SCHEMA)

    def build_signature_table(block_docs, block_totals):
        return pa.table(
            cast_to_schema(
                _compute_block_signatures(
                    similarity, buckets, block_docs, block_totals
                ),
                schema,
            ),
            schema,
        )

    return materialise(
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(build_signature_table, SIGNATURE_SCHEMA)
    )
