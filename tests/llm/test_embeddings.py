"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from riskframe.llm import embeddings
from riskframe.llm.embeddings import cluster_embeddings
from riskframe.llm.jobs import embedding_duplicates
from riskframe.llm.quantisation import Quantiser, fit_itq_rotation, normalise_rows
from tests.helpers import table
from tests.llm.corpora import create_corpus_df, reference_connected_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def find_clusters_and_edges(spark, vectors, **options):
    clusters_df = cluster_embeddings(
        create_corpus_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        **options
    )
    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return clusters_df.toPandas().sort_values("vec_id", ignore_index=True), adjacency


def test_itq_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * np.linspace(0.2, 2, 16)

    itq_rotation = fit_itq_rotation(vectors, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    codes = Quantiser.fit(vectors + 0.5, len(vectors), 0.9, 0.98, seed=1).codes(
        vectors + 0.5
    )

    np.testing.assert_allclose(itq_rotation @ itq_rotation.T, np.eye(16), atol=1e-9)
    itq_error, random_error = (
        np.square(np.abs(vectors @ rotation) - 1).mean()
        for rotation in (itq_rotation, random_rotation)
    )
    assert itq_error < random_error
    assert (
        np.abs(
            np.unpackbits(codes.view(np.uint8), axis=1)[:, :128].mean(axis=0) - 0.5
        ).max()
        < 0.06
    )


@pytest.mark.parametrize(
    ("width", "population", "shift"),
    [(2, 500, 0), (64, 10**8, 0), (64, 10**5, 1), (200, 10**4, 0)],
)
def test_hash_tables_reach_target_recall_across_dimensions_and_corpus_sizes(
    width, population, shift
):
    rng = np.random.default_rng(width)
    sample, held_out = (
        normalise_rows(rng.normal(size=(1000, width)) + shift) for _ in range(2)
    )

    quantiser = Quantiser.fit(sample, population, 0.9, 0.98, seed=1)

    codes = quantiser.codes(held_out)
    neighbour_codes = quantiser.codes(rotate_vectors(held_out, 0.9, rng))
    within_radius = (
        np.bitwise_count(codes ^ neighbour_codes).sum(axis=1) <= quantiser.radius
    )
    assert (
        (quantiser.keys(codes) == quantiser.keys(neighbour_codes)).any(axis=1)
        & within_radius
    ).mean() > 0.94


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalise_rows(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        (
            base_vectors,
            rotate_vectors(base_vectors[:700], 0.9001, rng),
            5 * rotate_vectors(base_vectors[700:], 0.8999, rng),
        )
    )

    clusters, adjacency = find_clusters_and_edges(spark, vectors, sample_size=500)

    assert (clusters.n_links <= adjacency.sum(axis=1)).all()
    assert clusters.n_links.sum() >= 0.95 * adjacency.sum() == 0.95 * 1400
    assert (
        clusters.component_id
        == clusters.vec_id - 1500 * (clusters.n_links > 0) * (clusters.vec_id >= 1500)
    ).all()
    assert (clusters.kept == (clusters.vec_id == clusters.component_id)).all()


def test_counts_edges_in_large_clusters_without_comparing_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    tight, loose, duplicates = (
        np.tile(row, (600, 1)) for row in normalise_rows(rng.normal(size=(3, 32)))
    )
    groups = (
        rotate_vectors(tight, 0.998, rng),
        rotate_vectors(tight[:20], 0.96, rng),
        rotate_vectors(loose[:150], 0.965, rng),
    )
    vectors = np.vstack((*groups, duplicates, rng.normal(size=(200, 32))))
    ball_sizes, original_balls = [], embeddings._balls

    def spy_balls(*args):
        balls_df = original_balls(*args)
        ball_sizes.extend(balls_df.groupBy("ball").count().toPandas()["count"])
        return balls_df

    monkeypatch.setattr(embeddings, "_balls", spy_balls)

    clusters, adjacency = find_clusters_and_edges(spark, vectors, tile_vectors=60)

    assert max(ball_sizes) >= 590
    assert (clusters.n_links <= adjacency.sum(axis=1)).all() and (
        clusters.n_links >= 0.95 * adjacency.sum(axis=1)
    ).all()
    assert clusters.component_id.to_dict() == reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    connected_rows = [
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4e-200]),
        (22, [3e-200, 4e-200]),
    ]
    rows = [
        *enumerate(singletons),
        *connected_rows,
        (30, [3.0, 4.0, 0.0]),
        (31, [6.0, 8.0, 0.0]),
        (None, [3.0, 4.0]),
    ]

    actual = cluster_embeddings(
        create_corpus_df(spark, rows, EMBEDDING_SCHEMA)
    ).collect()

    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(len(singletons)), None)]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in connected_rows] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_embeddings(create_corpus_df(spark, [], EMBEDDING_SCHEMA)).count() == 0
    )


def test_job_returns_edge_count_for_every_vector(spark, tiny):
    vectors = normalise_rows(
        np.stack(table(tiny, "embeddings").sort_values("vec_id").embedding).astype(
            float
        )
    )

    actual = embedding_duplicates(spark, tiny).toPandas().sort_values("vec_id")

    assert list(actual.columns) == ["vec_id", "n_links", "component_id", "kept"]
    assert list(actual.n_links) == list((vectors @ vectors.T >= 0.9).sum(axis=1) - 1)
