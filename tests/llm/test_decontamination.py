"""Test the FM-index and benchmark contamination detection against brute-force reference implementations."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.decontamination import drop_contaminated, find_contamination
from riskframe.llm.fm_index import FMIndex, suffix_array
from riskframe.llm.jobs import benchmark_contamination
from riskframe.llm.jobs_sql import BENCHMARK_CONTAMINATION
from riskframe.llm.spans import remove_spans
from tests.helpers import assert_same_rows, explain_plan, run_sql
from tests.llm.corpora import (
    ASCII_LOWER,
    assert_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    random_text,
    collect_dicts,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = random_text("question", 25)
BENCHMARK = [
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[5:17])),
    (3, "Short, item!"),
    (3, "Short, item!"),
    (4, "la " * 12),
    (5, "?!"),
    (6, None),
    (None, "nameless item"),
    (7, "ÄÖÜ"),
]
DOCS = [
    *edge_case_rows(),
    (
        1,
        f"{random_text(1, 30)} -- {QUESTION.upper().replace('É', 'é')}. {random_text(2, 30)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, "_".join(QUESTION.split()[9:19])),
    (4, "a short\nITEM short item, and a short items; nameless item"),
    (5, "la " * 40),
    (6, "äöü short"),
    (7, "item"),
]


def reference_contamination(text):
    def tokenize(raw):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw or "").translate(ASCII_LOWER)
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in ((item_id, tokenize(raw)) for item_id, raw in BENCHMARK):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=200),
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    terminated, pattern = [*text, 0], [
        symbol if symbol in text else 0 for symbol in pattern
    ]
    index = FMIndex(np.array(text), sample_every=5)

    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )

    assert list(suffix_array(np.array(terminated))) == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "benchmark_bytes": 250}])
def test_contamination_matches_reference_across_shard_and_benchmark_sizes(spark, sizes):
    result = collect_dicts(
        find_contamination(
            create_corpus_df(spark, DOCS),
            create_corpus_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
            **sizes,
        )
    )

    assert_columns_preserved(result)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(DOCS)
    for row in result:
        assert (row["n_words"], row["n_hit"], row["items"]) == reference_contamination(
            row["text"]
        ), row["doc_id"]


def test_remove_spans_removes_only_contaminated_passages(spark):
    contamination_df = find_contamination(
        create_corpus_df(spark, DOCS),
        create_corpus_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
    )

    cleaned = {
        row.doc_id: bytes(row.kept).decode()
        for row in remove_spans(contamination_df).collect()
    }

    assert cleaned[1] == f"{random_text(1, 30)} -- . {random_text(2, 30)}"
    assert (cleaned[4], cleaned[5], cleaned[7], cleaned[9000]) == (
        "a , and a short items; ",
        " ",
        "item",
        "",
    )


def test_drops_only_contaminated_documents(spark):
    docs_df = create_corpus_df(spark, DOCS[-7:]).selectExpr("*", "'mine' as items")

    clean_df = drop_contaminated(
        docs_df, create_corpus_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )

    assert clean_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.items) for row in clean_df.collect()) == [
        (2, "mine"),
        (6, "mine"),
        (7, "mine"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            create_corpus_df(spark, []),
            create_corpus_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    assert drop_contaminated(
        create_corpus_df(spark, DOCS), create_corpus_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(DOCS)


def test_contamination_job_matches_reference_sql_without_shuffle(spark, tiny):
    result = benchmark_contamination(spark, tiny)

    assert_same_rows(result, run_sql(tiny, BENCHMARK_CONTAMINATION))
    assert "Exchange" not in explain_plan(result)
