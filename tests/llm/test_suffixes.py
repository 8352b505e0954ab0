"""Test the radix sort and substring deduplication against a brute-force count of all windows."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import suffixes
from riskframe.llm.arrays import concat_ranges, unpack_binary_array
from riskframe.llm.jobs import suffix_dedup
from riskframe.llm.radix import split_into_segments, find_repeated_windows
from riskframe.llm.suffixes import remove_repeated_windows
from tests.helpers import table
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    create_corpus_df,
    edge_case_rows,
    random_text,
    collect_dicts,
)


def reference_substring_dedup(texts, window_size):
    """Yield the byte count, removed byte count, removed span count and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                removed_mask[start : start + window_size] = True
        n_spans = sum(is_removed for is_removed, _ in itertools.groupby(removed_mask))
        yield len(data), removed_mask.sum(), n_spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_reference(actual, input_rows, window_size):
    assert_columns_preserved(actual)
    results = (
        (r["doc_id"], (r["n_bytes"], r["n_removed"], len(r["spans"]), bytes(r["kept"])))
        for r in actual
    )
    doc_ids, texts = zip(*input_rows)
    assert Counter(results) == Counter(
        zip(doc_ids, reference_substring_dedup(texts, window_size))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"ab" * 9, b"\0" * 20]), min_size=30).map(
        b"".join
    ),
    st.integers(8, 30),
)
def test_radix_sort_finds_exactly_the_repeated_windows(text, window_size):
    starts = np.arange(len(text) - window_size + 1)

    repeated = find_repeated_windows(
        np.frombuffer(text, np.uint8), starts, np.zeros_like(starts), window_size
    )

    counts = Counter(text[start : start + window_size] for start in starts)
    assert sorted(repeated) == [
        start for start in starts if counts[text[start : start + window_size]] > 1
    ]


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    long_text = random_text("long", 12_000)
    data, offsets = unpack_binary_array(
        pa.array(
            ["ab" * 100, long_text, "", "tiny", long_text[777:], "x" * 40, "ba" * 70]
        )
    )

    segments = split_into_segments(data, offsets, 40, 25)

    starts = concat_ranges(segments.starts, segments.windows)
    anchor_by_window = {}
    assert list(starts) == [
        start
        for doc_start, doc_end in itertools.pairwise(offsets)
        for start in range(doc_start, doc_end - 39)
    ]
    for start, anchor in zip(starts, np.repeat(segments.anchors, segments.windows)):
        assert (
            anchor_by_window.setdefault(data[start : start + 40].tobytes(), anchor)
            == anchor
        )


def test_substring_dedup_matches_brute_force_reference(spark):
    at_threshold, below_threshold, split_text = (
        random_text(seed, 200, "abcdefgh")[:size]
        for seed, size in (("a", 400), ("b", 399), ("c", 600))
    )
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    texts += [
        random_text("self", 90) + "|" + random_text("self", 90),
        "b" * 400,
        "c" * 401,
        "xyz" * 134,
        "uvw" * 135,
    ]
    texts += [f"{char}{random_text('bytes', 90)}{char}" for char in "éÃ©ũ"]
    texts += [
        apply_random_edits(random_text("base", 400), seed, 3) for seed in range(10)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    assert_matches_reference(
        collect_dicts(remove_repeated_windows(create_corpus_df(spark, rows))), rows, 400
    )


def test_hot_anchors_are_split_into_bounded_sort_groups(spark, monkeypatch):
    passages = [random_text("passage", 40)[:size] for size in (30, 78, 200)]
    rows = [
        (i, f"{random_text(i, 30)}{passages[i % 3]}{random_text(-i - 1, 30)}")
        for i in range(600)
    ]
    group_sizes = []
    original_map_groups = suffixes.map_groups

    def spy_map_groups(segments_df, *args):
        window_counts_df = (
            segments_df.selectExpr("anchor", "length - 79 as windows")
            .groupBy("anchor")
            .sum("windows")
        )
        group_sizes.extend(count for _, count in window_counts_df.collect())
        return original_map_groups(segments_df, *args)

    monkeypatch.setattr(suffixes, "map_groups", spy_map_groups)

    assert_matches_reference(
        collect_dicts(
            remove_repeated_windows(create_corpus_df(spark, rows), 80, sort_windows=300)
        ),
        rows,
        80,
    )
    assert max(group_sizes) <= 300


def test_handles_empty_input_and_rejects_window_size_below_minimum(spark):
    assert remove_repeated_windows(create_corpus_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_windows(create_corpus_df(spark, []), 7)


def test_job_returns_counts_and_hash_of_each_deduplicated_document(spark, tiny):
    docs = table(tiny, "documents").sort_values("doc_id")

    actual = sorted(map(tuple, suffix_dedup(spark, tiny).collect()))

    expected = zip(docs.doc_id, reference_substring_dedup(docs.text, 400))
    assert actual == [
        (doc_id, *counts, hashlib.sha256(remaining).hexdigest())
        for doc_id, (*counts, remaining) in expected
    ]


def test_job_measures_duplicate_length_in_bytes_not_words(spark, tmp_path):
    # The passages are synthetic. Each has over 50 words.
    passages = {size: random_text(size, 200, "abcdefgh")[:size] for size in (399, 400)}
    rows = [
        (10 * size + copy_no, f"{copy_no}{text}{copy_no}")
        for size, text in passages.items()
        for copy_no in (1, 2)
    ]
    create_corpus_df(spark, [*rows, (1, random_text("clean", 300))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    removed_counts = dict(
        suffix_dedup(spark, str(tmp_path)).select("doc_id", "n_removed").collect()
    )

    assert min(len(text.split()) for text in passages.values()) > 50
    assert removed_counts == {1: 0, 3991: 0, 3992: 0, 4001: 400, 4002: 400}
