"""Test that packed sequences round-trip and that best-fit bin packing matches a linear search."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.jobs import packed_tokens
from riskframe.llm.packing import best_fit_decreasing, pack_sequences, write_matrices
from riskframe.llm.tokenizer import Tokenizer, read_ranks
from tests.helpers import table
from tests.llm.corpora import (
    create_invalid_utf8_df,
    create_corpus_df,
    edge_case_rows,
    random_text,
)

PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x85",
    "a",
    "é",
    "漢",
    "7",
    "'s",
    "'",
    ".",
    "🙂",
]
TEXTS = st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]), max_size=12).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_ranks())


def unpack_and_check_segments(sequences, length):
    """Yield ``(doc_id, piece_no, token_ids)`` for each segment, validating position IDs and padding."""
    for row in sequences:
        token_ids, positions = (
            np.frombuffer(packed, "<u2") for packed in (row.input_ids, row.position_ids)
        )
        assert len(token_ids) == len(positions) == length and (
            row.cu_seqlens[0],
            row.cu_seqlens[-1],
        ) == (0, row.n_tokens)
        assert not positions[row.n_tokens :].any()
        for doc_id, piece_no, start, end in zip(
            row.doc_ids, row.piece_nos, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert (positions[start:end] == np.arange(end - start)).all()
            yield doc_id, piece_no, tuple(token_ids[start:end].tolist())


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encoding_distinct_words_matches_full_text_encoding(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts))

    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]
    assert [list(part) for part in np.split(token_ids, offsets[1:-1])] == expected


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 21))
def test_best_fit_assigns_each_item_to_tightest_bin(sizes, capacity):
    bins, offsets = best_fit_decreasing(np.array(sizes, np.int64), capacity)

    remaining_capacity = defaultdict(lambda: capacity)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = min(
            (free for free in remaining_capacity.values() if free >= sizes[item]),
            default=capacity,
        )
        assert remaining_capacity[bins[item]] == best_fit == capacity - offsets[item]
        remaining_capacity[bins[item]] -= sizes[item]


def test_every_row_is_packed_without_loss(spark, tokenizer):
    rows = [
        *edge_case_rows(),
        *((i, random_text(i, i)) for i in range(80)),
        *[(77, random_text("heavy", 30))] * 300,
    ]

    sequences = pack_sequences(
        create_corpus_df(spark, rows), length=128, shard_bytes=30_000
    ).collect()

    encoded = [
        (i, (*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_of_text))
        for i, text in rows
    ]
    expected = [
        (i, start // 128, token_ids[start : start + 128])
        for i, token_ids in encoded
        for start in range(0, len(token_ids), 128)
    ]
    assert Counter(unpack_and_check_segments(sequences, 128)) == Counter(expected)
    assert len({(row.shard, row.sequence_no) for row in sequences}) == len(sequences)
    assert (
        max(
            Counter(
                row.shard for row in sequences for i in row.doc_ids if i == 77
            ).values()
        )
        < 300
    )


def test_written_matrices_match_sequences_regardless_of_partitioning(spark, tmp_path):
    docs_df = create_corpus_df(spark, [(i, random_text(i, 20)) for i in range(90)])
    options = {"length": 200, "shard_bytes": 6000}

    manifest = write_matrices(docs_df, str(tmp_path / "ids"), **options).collect()
    sequences = sorted(pack_sequences(docs_df.repartition(5), **options).collect())

    assert sorted(path.name for path in (tmp_path / "ids").iterdir()) == sorted(
        entry.file for entry in manifest
    )
    assert sum(entry.n_sequences for entry in manifest) == len(sequences)
    for entry in manifest:
        shard_rows, archive = [
            row for row in sequences if row.shard == entry.shard
        ], np.load(tmp_path / "ids" / entry.file)
        assert archive["input_ids"].tobytes() == b"".join(
            row.input_ids for row in shard_rows
        )
        assert archive["position_ids"].tobytes() == b"".join(
            row.position_ids for row in shard_rows
        )
        assert list(archive["segment_ends"]) == [
            end for row in shard_rows for end in row.cu_seqlens[1:]
        ]


def test_handles_empty_input_and_invalid_utf8(spark, tokenizer):
    ((_, _, token_ids),) = unpack_and_check_segments(
        pack_sequences(create_invalid_utf8_df(spark), length=32).collect(), 32
    )

    assert tokenizer.encoding.decode(token_ids[:-1]) == "abc \ufffd\ufffd abd"
    assert pack_sequences(create_corpus_df(spark, [])).count() == 0


def test_job_round_trips_all_documents_with_little_padding(spark, small, tokenizer):
    sequences = packed_tokens(spark, small).collect()
    tokens_by_doc = defaultdict(list)

    for doc_id, _, segment in sorted(unpack_and_check_segments(sequences, 2048)):
        tokens_by_doc[doc_id] += segment

    docs = table(small, "documents")
    decoded = {
        doc_id: tokenizer.encoding.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == dict(zip(docs.doc_id, docs.text))
    assert np.mean([row.n_tokens for row in sequences]) > 0.99 * 2048
