"""Cluster documents into connected components with an exact Jaccard similarity self-join on word shingles.

Documents that share a prefix signature (see ``shingles``) are candidates, and are verified against their shingle
sets. Two passes avoid quadratic cost on large groups of near duplicates:

1. Documents are compared only with the most central document for each signature, forming star clusters.
2. Stars that share a signature and are not yet connected are compared exhaustively, in tiles of bounded size.

A pair is therefore skipped only if prefix filtering rules it out, or if it is already connected.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import offsets_to_row_indices, unpack_binary_array
from riskframe.llm.components import connected_components, find_local_roots
from riskframe.llm.frames import (
    BLOCK_BYTES,
    AliasedFrame,
    map_groups,
    materialise,
    join_summary,
)
from riskframe.llm.shingles import SimilarityConfig, compute_signatures
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Token budget for each side of a tile. A fixed overhead per set also bounds the row count.
TILE_TOKENS, SET_OVERHEAD = 1 << 17, 128
COLUMNS_AT_ONCE = 4096


def _compute_intersection_sizes(
    tokens: np.ndarray, row_indices: np.ndarray, is_host: np.ndarray
) -> np.ndarray:
    """Return the host-by-guest matrix of intersection sizes, computed by multiplying binary incidence matrices."""
    vocab = np.unique(tokens[is_host[row_indices]])
    col_indices = np.minimum(np.searchsorted(vocab, tokens), len(vocab) - 1)
    in_vocab = vocab[col_indices] == tokens
    overlaps = np.zeros((is_host.sum(), (~is_host).sum()), np.int64)
    for start in range(0, len(vocab), COLUMNS_AT_ONCE):
        in_chunk = (
            in_vocab & (col_indices >= start) & (col_indices < start + COLUMNS_AT_ONCE)
        )
        matrix = np.zeros(
            (len(is_host), min(COLUMNS_AT_ONCE, len(vocab) - start)), np.float32
        )
        matrix[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlaps += (matrix[is_host] @ matrix[~is_host].T).astype(np.int64)
    return overlaps


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> list:
    """Compare the two sides of a tile and map each matched set to the most central set in its local component."""
    tile = tile.sort_by([("centrality", "descending"), ("doc_id", "ascending")])
    is_host, sizes, ids = (
        tile[name].to_numpy() for name in ("is_host", "size", "doc_id")
    )
    if is_host.all() or not is_host.any():
        return [[], [], []]
    tokens, offsets = unpack_binary_array(tile["tokens"], np.uint64)
    max_sizes = similarity.reach(
        sizes[is_host, None],
        _compute_intersection_sizes(tokens, offsets_to_row_indices(offsets), is_host),
    )
    left_idx, right_idx = np.nonzero(max_sizes >= sizes[~is_host])
    roots = find_local_roots(
        len(tile),
        np.flatnonzero(is_host)[left_idx],
        np.flatnonzero(~is_host)[right_idx],
    )
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return [
        ids[non_roots],
        ids[roots[non_roots]],
        tile["centrality"].take(roots[non_roots]),
    ]


def _verify(
    pairs: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile: int,
) -> DataFrame:
    """Compare the ``members`` of each (``host``, ``guest``) star pair and return a spanning forest of the matches."""
    weights = materialise(
        members.groupBy("star").agg(
            (F.sum(F.col("size") + SET_OVERHEAD) / tile).alias("tiles")
        )
    )
    weighted_pairs = pairs.join(weights.withColumnRenamed("star", "guest"), "guest")
    grids = materialise(
        weighted_pairs.groupBy("host")
        .agg(F.ceil(F.sum("tiles")).alias("guest_parts"))
        .join(weights.selectExpr("star as host", "ceil(tiles) as host_parts"), "host")
    )
    candidate_stars = pairs.join(grids, "host").selectExpr(
        *grids.columns, "guest as star"
    )
    grid_docs = (
        grids.selectExpr("*", "host as star")
        .union(candidate_stars)
        .join(members.select("star", "doc_id"), "star")
    )
    tiles = (
        grid_docs.join(sets.select("doc_id", "size", "centrality", "tokens"), "doc_id")
        .withColumn("is_host", F.expr("star = host"))
        .withColumn(
            "across",
            F.expr("explode(sequence(0, if(is_host, guest_parts, host_parts) - 1))"),
        )
        .selectExpr(
            "host",
            "if(is_host, pmod(xxhash64(doc_id), host_parts), across) as host_part",
            "if(is_host, across, pmod(xxhash64(doc_id), guest_parts)) as guest_part",
            *("is_host", "doc_id", "size", "centrality", "tokens"),
        )
    )
    tile_keys = ["host", "host_part", "guest_part"]
    ddl = "doc_id bigint, centre bigint, centrality double"
    return materialise(
        map_groups(tiles, tile_keys, partial(_verify_tile, similarity), ddl)
    )


def _pair_with_centres(sets: DataFrame) -> DataFrame:
    """Pair each set with the most central set for each of its signatures, if their size bounds allow a match."""
    # Hash-based jitter breaks ties consistently across signatures.
    rank_expr = "centrality + pmod(xxhash64(doc_id), 1000000) * 1e-13 as rank"
    postings = sets.selectExpr("doc_id", "size", rank_expr, "inline(signatures)")
    centre_aggs = (
        F.max_by(name, "rank").alias(f"centre_{name}")
        for name in ("doc_id", "size", "reach")
    )
    centres = (
        postings.groupBy("signature")
        .agg(F.count("*").alias("holders"), *centre_aggs)
        .filter("holders > 1")
    )
    candidates = join_summary(postings, centres, "signature").filter(
        "reach >= centre_size and centre_reach >= size"
    )
    return (
        candidates.selectExpr("centre_doc_id as host", "doc_id as guest")
        .filter("host != guest")
        .distinct()
    )


def _find_candidate_star_pairs(stars: DataFrame) -> DataFrame:
    """Self-join stars on signature as ``a`` and ``b``, excluding pairs within the signature's largest component.

    The largest component is the one with the most stars for that signature. Membership in it is part of the join
    key, so pairs within one large group are never generated.
    """
    # The smaller set of a matching pair has reach >= size. Texts that only share a long passage fail this check
    # and are never joined.
    can_probe = "reach >= size"
    stats = stars.groupBy("signature", "root").agg(
        F.expr("count(*) as stars"), F.expr(f"any({can_probe}) as seeks")
    )
    largest = stats.groupBy("signature").agg(
        F.expr("max(struct(stars, root)).root as largest"),
        F.expr("count(*) > 1 and any(seeks) as open"),
    )
    unresolved = join_summary(stars, largest.filter("open"), "signature")
    flagged = materialise(
        unresolved.selectExpr(*stars.columns, "root = largest as in_largest")
    )
    probe_keys = F.expr("explode(if(in_largest, array(false), array(false, true)))")
    probes = flagged.filter(can_probe).withColumn("in_largest", probe_keys)
    return probes.alias("a").join(flagged.alias("b"), ["signature", "in_largest"])


def _find_cross_component_pairs(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return pairs of stars from different components whose members could match on a shared signature."""
    postings = sets.join(members.select("doc_id", "star", "root").distinct(), "doc_id")
    postings = postings.selectExpr("star", "root", "size", "inline(signatures)")
    bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    star_pairs = _find_candidate_star_pairs(
        materialise(postings.groupBy("signature", "star", "root").agg(*bounds))
    )
    candidates = star_pairs.filter(
        "a.root != b.root and a.reach >= b.size and b.reach >= a.size"
    )
    return candidates.selectExpr(
        "least(a.star, b.star) as host", "greatest(a.star, b.star) as guest"
    ).distinct()


def _find_components(
    signatures: DataFrame, similarity: SimilarityConfig, tile: int
) -> DataFrame:
    sets = signatures.filter("centrality > 0 and doc_id is not null")
    singletons = sets.selectExpr("doc_id", "size", "doc_id as star")
    edges = _verify(
        materialise(_pair_with_centres(sets)), singletons, sets, similarity, tile
    )
    components = connected_components(
        signatures.select("doc_id", "copy_of").union(edges.select("doc_id", "centre"))
    )

    stars = edges.groupBy("doc_id").agg(
        F.max_by("centre", "centrality").alias("centre")
    )
    members = materialise(
        singletons.join(stars, "doc_id", "left")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "size",
            "coalesce(centre, doc_id) as star",
            "coalesce(root, doc_id) as root",
        )
    )
    pairs = materialise(_find_cross_component_pairs(sets, members))
    if pairs.count() == 0:
        return components
    cross_edges = _verify(pairs, members, sets, similarity, tile).select(
        "doc_id", "centre"
    )
    return (
        connected_components(components.union(cross_edges))
        if cross_edges.count()
        else components
    )


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size yields one shingle;
    a null text, or one with no words, has no shingles and matches nothing. Rows that share an id are treated as one
    node with the edges of all their texts. A row with a null id matches nothing and has a null component.

    Shingles are compared by 64-bit hashes. ``block_bytes`` and ``tile_tokens`` only affect per-task memory use.
    """
    signatures = compute_signatures(docs, similarity, block_bytes)
    components = _find_components(
        signatures, similarity, tile_tokens
    ).withColumnRenamed("node", "doc_id")
    clustered = signatures.join(components, "doc_id", "left")
    return clustered.selectExpr(
        "doc_id", "size as n_shingles", "coalesce(root, doc_id) as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest-id row of each :func:`cluster_by_jaccard` cluster unchanged, deduplicating repeated rows."""
    aliased = AliasedFrame(docs)
    id_col = aliased["doc_id"]
    text_col = aliased["text"]
    duplicate_ids = materialise(
        cluster_by_jaccard(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    canonical_docs = aliased.rows.join(
        duplicate_ids, F.col(id_col) == F.col("doc_id"), "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(id_col)
    )
    return aliased.restore(
        canonical_docs.withColumn("repeat", row_number).filter("repeat = 1"), []
    )
