"""Test content-defined chunking against a byte-wise gear hash, and deduplication against a set-based reference."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import unpack_binary_array
from riskframe.llm.chunks import (
    GEAR,
    GEAR_SHIFT,
    find_chunk_starts,
    gear_hashes,
    remove_repeated_chunks,
)
from riskframe.llm.jobs import chunk_dedup
from tests.helpers import table
from tests.llm.corpora import (
    assert_columns_preserved,
    create_invalid_utf8_df,
    apply_random_edits,
    create_corpus_df,
    edge_case_rows,
    random_text,
    collect_dicts,
)


def split_into_chunks(*texts):
    data, offsets = unpack_binary_array(pa.array(texts, pa.string()))
    return [
        chunk.tobytes()
        for chunk in np.split(data, find_chunk_starts(data, offsets, 32))[1:]
    ]


def reference_chunk_dedup(texts):
    seen = set()
    for text in texts:
        flagged = []
        for chunk in split_into_chunks(text):
            flagged.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = (
            (is_duplicate, b"".join(c for _, c in run))
            for is_duplicate, run in itertools.groupby(flagged, lambda x: x[0])
        )
        yield b"".join(
            run for is_duplicate, run in runs if not is_duplicate or len(run) < 64
        ).decode()


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(random_text("gear", 60).encode(), np.uint8)

    expected = itertools.accumulate(
        GEAR[data].tolist(), lambda acc, gear: ((acc << GEAR_SHIFT) + gear) % 2**32
    )

    assert list(gear_hashes(data)) == list(expected)


def test_chunks_are_stable_under_insertions_and_independent_of_other_documents():
    text = random_text("long", 30_000)
    other_texts = [
        "漢字かな" * 300,
        "",
        random_text("unspaced", 300, "漢字かな🙂").replace(" ", ""),
    ]
    chunks = split_into_chunks(text)

    edited_chunks = split_into_chunks(
        "Something new. " + text[:90_000] + "!" + text[90_000:]
    )

    assert (
        b"".join(chunks) == text.encode()
        and 32 <= min(map(len, chunks)) <= max(map(len, chunks)) <= 259
    )
    assert len(set(chunks) - set(edited_chunks)) <= 6
    assert split_into_chunks(*other_texts, text) == [
        chunk for doc in (*other_texts, text) for chunk in split_into_chunks(doc)
    ]
    assert "".join(
        chunk.decode() for chunk in split_into_chunks(*other_texts)
    ) == "".join(other_texts)


def test_removes_duplicate_passages_and_preserves_unique_documents(spark):
    passages = [random_text(("passage", i), 55) for i in range(20)]
    texts = [
        f"{random_text(i, i)} {passages[i % 20]} {random_text(-i - 1, 40)}"
        for i in range(100)
    ]
    texts += [random_text(("clean", i), 200) for i in range(50)] + [
        apply_random_edits(texts[99], 1, 2),
        texts[70],
        "short",
        "short",
    ]

    result = (
        remove_repeated_chunks(create_corpus_df(spark, enumerate(texts)))
        .toPandas()
        .sort_values("doc_id")
    )

    assert list(result.text) == list(reference_chunk_dedup(texts))
    assert list(result.n_removed > 0) == [False] * 20 + [True] * 80 + [False] * 50 + [
        True,
        True,
        False,
        False,
    ]
    assert list(result.n_bytes - result.n_removed) == [
        len(text.encode()) for text in result.text
    ]


def test_handles_edge_case_rows(spark):
    result = collect_dicts(
        remove_repeated_chunks(create_corpus_df(spark, edge_case_rows()))
    )

    assert_columns_preserved(result)
    expected = Counter(
        (doc_id, *reference_chunk_dedup([text])) for doc_id, text in edge_case_rows()
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == expected
    assert remove_repeated_chunks(create_invalid_utf8_df(spark)).select(
        "n_bytes", "n_removed"
    ).first() == (10, 0)
    assert remove_repeated_chunks(create_corpus_df(spark, [])).count() == 0


def test_chunk_dedup_job_matches_reference(spark, small):
    result = chunk_dedup(spark, small).toPandas().sort_values("doc_id")

    assert list(result.text) == list(
        reference_chunk_dedup(table(small, "documents").sort_values("doc_id").text)
    )
