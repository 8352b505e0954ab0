"""Test source targets against an iterative redistribution reference, and sample sizes against their targets."""

import re
from collections import Counter

import numpy as np
import pytest

from riskframe.llm.jobs import source_mix
from riskframe.llm.mixing import allocate_copies, cyclic_weights, mix_sources
from riskframe.runtime import create_local_df
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_rows, explain_plan, table
from tests.llm.corpora import (
    assert_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    collect_dicts,
)

SOURCED = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def size_of(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    counts = {
        "B": 3,
        "a": 1500,
        "b": 300,
        "é": 160,
        "\uff5e": 60,
        "🙂": 500,
        "": 400,
        None: 200,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    generated_rows = [
        (i, "w " * int(rng.lognormal(3.5, 1) + 1), source)
        for i, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        *((doc_id, text, "a") for doc_id, text in edge_case_rows()),
        (-1, "", "wordless"),
    ]


def test_allocation_approximates_capped_targets_regardless_of_query_plan(
    spark, configure, rows
):
    docs_df = create_corpus_df(spark, rows, SOURCED).selectExpr("*", "'old' as size")
    allocated = allocate_copies(docs_df, cyclic_weights(docs_df, (5, 2, 1))).toArrow()

    actual = allocated.to_pylist()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in actual:
        sizes[row["source"]] += size_of(row["text"])
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    targets = reference_targets(sizes)
    assert_columns_preserved(actual)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(rows)
    assert sum(targets[source] == 3 * size for source, size in sizes.items()) >= 3
    for row in actual:
        target = targets[row["source"]]
        source_size = sizes[row["source"]]
        assert (row["size"], row["source_size"]) == (size_of(row["text"]), source_size)
        assert row["target"] == pytest.approx(target)
        assert (
            abs(row["copies"] - target / source_size) < 1
            if row["size"]
            else row["copies"] == 0
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.01)

    configure(LARGE_DATA_SETTINGS)
    assert_same_rows(
        allocate_copies(docs_df.repartition(7), cyclic_weights(docs_df, (5, 2, 1))),
        allocated,
    )


def test_sample_has_fixed_size_and_favours_longer_documents(spark):
    docs_df = create_corpus_df(
        spark,
        [(i, "w " * (278 if i % 2 else 256), "only") for i in range(20_000)],
        SOURCED,
    )
    weights_df = create_local_df(spark, [("only", 1.0)], WEIGHTS)

    samples = (
        allocate_copies(docs_df, weights_df, share=0.7, seed=seed).where("copies = 1")
        for seed in (1, 2)
    )
    first_ids, second_ids = (
        {row.doc_id for row in sample_df.select("doc_id").collect()}
        for sample_df in samples
    )

    assert (
        len(first_ids)
        == len(second_ids)
        == round(0.7 * 20_000 * 267 / ((278**2 + 256**2) / (278 + 256)))
    )
    assert len(first_ids & second_ids) == pytest.approx(0.7 * len(first_ids), rel=0.03)
    assert np.mean(
        [doc_id % 2 for doc_id in (*first_ids, *second_ids)]
    ) == pytest.approx(278 / (278 + 256), abs=0.006)


def test_mix_upsamples_rows_and_drops_sources_with_zero_or_missing_weight(spark):
    rows = [
        (1, "a b", "twice"),
        (2, "c", "twice"),
        (3, "d e", "unlisted"),
        (4, "f", "zero"),
        (5, None, "twice"),
    ]
    docs_df = create_corpus_df(spark, rows, SOURCED)
    weights_df = create_local_df(spark, [("twice", 2.0), ("zero", 0.0)], WEIGHTS)

    mixed_df = mix_sources(docs_df, weights_df)

    assert mixed_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in collect_dicts(mixed_df)) == [1, 1, 2, 2]


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_corpus_df(spark, [], SOURCED)

    assert mix_sources(docs_df, cyclic_weights(docs_df, (5, 2, 1))).count() == 0


def test_job_meets_source_targets_without_python_udfs(spark, small):
    docs = table(small, "documents")
    result_df = source_mix(spark, small)

    by_source = result_df.toPandas().groupby("source")

    targets = reference_targets(
        docs.text.map(size_of).groupby(docs.source).sum().to_dict()
    )
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=0.03)
    assert not re.search("Python|Arrow|Pandas", explain_plan(result_df))
