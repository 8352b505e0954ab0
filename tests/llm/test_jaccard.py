"""Test the Jaccard similarity join and prefix filtering against brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import jaccard
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from riskframe.llm.jobs import jaccard_classes
from riskframe.llm.jobs_sql import JACCARD_CLASSES
from riskframe.llm.shingles import SimilarityConfig
from riskframe.runtime import create_local_df
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    ASCII_LOWER,
    assert_columns_preserved,
    apply_random_edits,
    create_corpus_df,
    reference_connected_components,
    edge_case_rows,
    random_text,
    collect_dicts,
)


def reference_clusters(rows, shingle_size=5, threshold_percent=75):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    sets_with_ids = [
        (doc_id, tokens) for doc_id, tokens in shingle_sets if doc_id is not None
    ]
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in itertools.combinations(sets_with_ids, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap, total_size in pairs
        if overlap and 100 * overlap >= threshold_percent * (total_size - overlap)
    ]
    roots = reference_connected_components(dict(sets_with_ids), edges)
    return Counter(
        (doc_id, len(tokens), roots.get(doc_id)) for doc_id, tokens in shingle_sets
    )


def near_duplicate_corpus():
    """Build rows with exact and near duplicates, chained overlaps, a shared passage and pairs around the threshold."""
    base = random_text("base", 150)
    chain_words = random_text("scroll", 600).split()
    passage = random_text("passage", 80)
    boundary_text = random_text("e", 44)
    texts = [base] * 30 + [
        base.upper().replace("É", "é").replace(" ", "\n "),
        "Two words",
        "two\twords",
        "two",
    ]
    texts += [apply_random_edits(base, seed, seed % 8) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 11)]
    texts += [f"{passage} {random_text(seed, 8 + seed)}" for seed in range(30)]
    texts += [
        boundary_text,
        " ".join(boundary_text.split()[:34]),
        " ".join(boundary_text.split()[11:]),
    ]
    random.Random(3).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("class_limits", [(), (3,), (2, 4), (1, 1, 1)])
def test_similar_sets_share_signature_that_passes_size_filter(class_limits):
    rng = np.random.default_rng(5)
    similarity = SimilarityConfig(class_limits=class_limits)
    for _ in range(400):
        n_shared = int(rng.integers(1, 200))
        n_left_only = int(rng.integers(n_shared // 3 + 1))
        tokens = rng.integers(2**64, size=n_shared + n_shared // 3, dtype=np.uint64)
        frequencies = np.sort(rng.integers(2, 7, len(tokens)))[::-1]
        set_indices = np.arange(n_shared + n_left_only), np.delete(
            np.arange(len(tokens)), np.arange(n_shared, n_shared + n_left_only)
        )

        x, y = (
            dict(
                zip(
                    *similarity.signatures(
                        len(indices), tokens[indices], frequencies[indices]
                    )
                )
            )
            for indices in set_indices
        )

        assert any(
            x[signature] >= len(set_indices[1]) and y[signature] >= len(set_indices[0])
            for signature in x.keys() & y
        )


def test_signatures_use_single_rare_tokens_and_combine_frequent_tokens():
    tokens = np.random.default_rng(1).integers(2**63, size=200, dtype=np.uint64)

    rare, frequent = (
        SimilarityConfig().signatures(200, tokens, np.full(200, count))[0]
        for count in (2, 1000)
    )

    assert set(rare) == set(np.sort(tokens)[:51])
    assert len(frequent) > 51 and not set(frequent) & set(tokens)


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(), {}),
        (
            SimilarityConfig(3, 60, (4, 20)),
            {"block_bytes": 20_000, "tile_tokens": 2000},
        ),
    ],
)
def test_clusters_match_brute_force_reference(spark, similarity, sizes):
    rows = near_duplicate_corpus()

    clusters_df = cluster_by_jaccard(create_corpus_df(spark, rows), similarity, **sizes)

    assert Counter(map(tuple, clusters_df.collect())) == reference_clusters(
        rows, similarity.words, similarity.percent
    )


def test_large_groups_avoid_quadratic_comparisons(spark, monkeypatch):
    near_duplicates = [
        apply_random_edits(random_text("base", 200), seed, 2) for seed in range(600)
    ]
    shared_passage_texts = [
        f"{random_text('passage', 80)} {random_text(seed, 20)}" for seed in range(600)
    ]
    pair_counts, original_verify = [], jaccard._verify

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", spy_verify)

    clusters = cluster_by_jaccard(
        create_corpus_df(spark, enumerate(near_duplicates + shared_passage_texts))
    ).collect()

    assert all(
        row.component_id == (0 if row.doc_id < 600 else row.doc_id) for row in clusters
    )
    assert sum(pair_counts) < 3000


def test_candidate_star_pairs_exclude_pairs_within_large_component(spark):
    stars_df = spark.range(2002).selectExpr(
        "7L as signature",
        "id as star",
        "if(id < 2000, 0, id) as root",
        "100L as size",
        "120L as reach",
    )

    candidates_df = jaccard._find_candidate_star_pairs(stars_df).select(
        "a.star", "b.star"
    )

    expected_pairs = {
        pair
        for star in range(2002)
        for other in (2000, 2001)
        for pair in ((star, other), (other, star))
    }
    assert candidates_df.count() == len(expected_pairs)
    assert set(map(tuple, candidates_df.collect())) == expected_pairs


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = random_text("kept", 100)
    docs_df = create_corpus_df(
        spark,
        [(5, text), (3, apply_random_edits(text, 1, 1)), (8, text), *edge_case_rows()],
    )

    deduplicated = collect_dicts(drop_near_duplicates(docs_df))

    assert_columns_preserved(deduplicated)
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        {(3, apply_random_edits(text, 1, 1)), *edge_case_rows()}
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(create_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize("in_one_block", [True, False])
def test_connected_components_handles_chains_hubs_and_loops(
    spark, configure, in_one_block
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": in_one_block})
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (-1, 400),
        (400, -1),
    ]

    components_df = connected_components(
        create_local_df(spark, [*edges, (None, 7)], "a bigint, b bigint")
    )

    roots = reference_connected_components(itertools.chain(*edges), edges)
    assert sorted(map(tuple, components_df.collect())) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_job_matches_reference_sql(spark, tiny):
    assert_same_rows(jaccard_classes(spark, tiny), run_sql(tiny, JACCARD_CLASSES))
