"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

from collections import Counter

import corpus_pipeline
from riskframe.runtime import create_local_df
from riskframe.sources.store import Store
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    create_corpus_df,
    random_text,
    collect_dicts,
)

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string"
QUESTION = random_text("question", 20, "abcdefg")


def write_tables(spark, data_dir, docs, benchmark_items):
    create_corpus_df(spark, docs, CORPUS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    doc_specs = [
        ("abcdefg", "xa", "big"),
        ("tuvwxyz", "xb", "big"),
        ("abcdefg", None, "small"),
        ("tuvwxyz", "xb", None),
    ]
    clean = [
        (
            i,
            random_text(i, 3000 if i == 1 else 100, doc_specs[i % 4][0]),
            *doc_specs[i % 4][1:],
        )
        for i in range(80)
    ]
    unknown_language = [
        (100, None, "xa", "big"),
        (101, "", None, None),
        (102, "1 2 3", "xb", "big"),
        (None,) * 4,
    ]
    duplicates = [
        (200, *clean[0][1:]),
        (201, apply_random_edits(clean[4][1], 1, 1), "xa", "small"),
        clean[8],
    ]
    contaminated = [
        (300, f"{random_text('before', 50, 'abcdefg')} {QUESTION}", "xa", "big")
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + unknown_language + duplicates + contaminated,
        [(1, QUESTION)],
    )

    sequences = corpus_pipeline.run(spark, data_dir, str(tmp_path / "run")).collect()

    stage_outputs = [
        collect_dicts(Store(spark, tmp_path / "run").load(name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    language_filtered, deduplicated, decontaminated, mixed = (
        Counter(tuple(row.values())[:4] for row in rows) for rows in stage_outputs
    )
    assert_columns_preserved(stage_outputs[-1])
    assert (language_filtered, deduplicated, decontaminated) == tuple(
        map(Counter, (clean + duplicates + contaminated, clean + contaminated, clean))
    )
    word_counts = Counter()
    for _, text, _, source in mixed.elements():
        word_counts[source] += len(text.split())
    assert set(mixed) < set(clean)
    for source, weight in (("big", 5), ("small", 2), (None, 1)):
        assert abs(word_counts[source] - 10_900 * weight / 8) <= 50
    packed_doc_ids = [
        doc_id
        for row in sequences
        for doc_id, piece_no in zip(row.doc_ids, row.piece_nos)
        if piece_no == 0
    ]
    assert Counter(packed_doc_ids) == Counter(row[0] for row in mixed.elements())


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
