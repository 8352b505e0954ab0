"""Near-duplicate detection for embeddings, using multi-index hashing of their binary codes.

Only the codes are replicated to every hash table (see ``quantisation``). Full vectors are shuffled only to buckets
where they have a candidate match, which is verified by exact cosine similarity. Each pair is counted in the first
table where it collides, and tasks emit link counts and a spanning forest instead of individual pairs.

Identical vectors are indexed once. Oversized buckets are split into tiles. Vectors within half the threshold angle of
such a bucket's leader form a ball: all pairs in it match, so they are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import pack_binary_array, to_list_array, unpack_binary_array
from riskframe.llm.components import connected_components, find_local_roots
from riskframe.llm.frames import (
    arrow_schema,
    broadcast,
    map_groups,
    materialise,
    cast_to_schema,
    join_summary,
)
from riskframe.llm.quantisation import Quantiser, normalise_rows
from riskframe.operators.joins import lookup
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLE_VECTORS, TILE_VECTORS = 10_000, 1024
BUCKET = ["width", "table_no", "key"]
TILE = [*BUCKET, "low_part", "high_part"]
CODES = "point bigint, width int, code binary, keys array<bigint>"
SEATS = (
    "width int, table_no int, key bigint, low_part bigint, high_part bigint, "
    "part bigint, point bigint, ball bigint, code binary"
)
USABLE = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) and exists(embedding, x -> x != 0)"


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def _fit_quantiser(
    points: DataFrame, cosine: float, recall: float, sample_size: int, seed: int
) -> Quantiser:
    """Fit a quantiser on a hash-based sample of the distinct vectors with the most common dimension."""
    mode = points.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if mode is None:
        return Quantiser.fit(np.ones((1, 1)), 1, cosine, recall, seed)
    is_sampled = (
        F.pmod("digest_low", F.lit(max(mode["count"] // (2 * sample_size + 100), 1)))
        == 0
    )
    sample = (
        points.filter(is_sampled & (F.col("width") == mode.width))
        .orderBy("digest_high")
        .limit(sample_size)
    )
    return Quantiser.fit(
        _to_matrix(sample.select("embedding").toArrow()[0]),
        mode["count"],
        cosine,
        recall,
        seed,
    )


def _encode_vectors(points: DataFrame, shipped: Callable[[], Quantiser]) -> DataFrame:
    schema = arrow_schema(CODES)

    def encode_batches(batches):
        quantiser = shipped()
        for batch in batches:
            for width in batch["width"].unique():
                rows = batch.filter(pc.equal(batch["width"], width))
                codes = quantiser.codes(_to_matrix(rows["embedding"]))
                offsets = np.arange(len(rows) + 1)
                keys = to_list_array(
                    quantiser.keys(codes).ravel(), offsets * quantiser.tables
                )
                columns = [
                    rows["point"],
                    rows["width"],
                    pack_binary_array(codes, offsets * codes.shape[1]),
                    keys,
                ]
                yield pa.record_batch(cast_to_schema(columns, schema), schema)

    return materialise(
        points.select("point", "width", "embedding").mapInArrow(encode_batches, CODES)
    )


def _build_postings(codes: DataFrame) -> DataFrame:
    return codes.select("*", F.posexplode("keys").alias("table_no", "key")).drop("keys")


def _balls(
    points: DataFrame, codes: DataFrame, crowded: DataFrame, cosine: float
) -> DataFrame:
    """Return each ``point`` within half the threshold angle of one of its bucket leaders, with that leader as ``ball``."""

    def select_with_norm(name: str) -> DataFrame:
        with_norm = points.withColumn(
            "norm", F.expr("aggregate(embedding, 0d, (norm, x) -> hypot(norm, x))")
        )
        return with_norm.selectExpr(
            f"point as {name}", f"embedding as {name}_vector", f"norm as {name}_norm"
        )

    leaders = materialise(
        select_with_norm("leader").join(crowded, "leader", "left_semi")
    )
    point_leaders = (
        lookup(_build_postings(codes), crowded, BUCKET, "inner")
        .select("point", "leader")
        .distinct()
    )
    pairs = lookup(
        point_leaders.join(select_with_norm("point"), "point"),
        leaders,
        ["leader"],
        "inner",
    )
    products = "zip_with(point_vector, leader_vector, (x, y) -> x / point_norm * (y / leader_norm))"
    matches = pairs.filter(
        F.expr(f"aggregate({products}, 0d, (sum, x) -> sum + x)")
        > math.sqrt((1 + cosine) / 2) + 1e-9
    )
    return materialise(
        matches.groupBy("point").agg(
            F.min_by("leader", F.xxhash64("leader")).alias("ball")
        )
    )


def _assign_tiles(codes: DataFrame, crowded: DataFrame, tile: int) -> DataFrame:
    """Assign codes to tiles in each bucket. The last parts hold the leader's ball and are not paired with each other."""
    postings = _build_postings(codes)
    in_core = "ball <=> leader"
    part_counts = (
        F.expr(f"ceil(count_if(not {in_core}) / {tile}) as rest_parts"),
        F.expr(f"ceil(count_if({in_core}) / {tile}) as core_parts"),
    )
    grids = materialise(
        lookup(postings, crowded, BUCKET, "inner")
        .groupBy(*BUCKET, "leader")
        .agg(*part_counts)
    )
    salt = "xxhash64(point, table_no)"
    return (
        lookup(postings, grids, BUCKET)
        .fillna({"rest_parts": 1, "core_parts": 0})
        .selectExpr(
            "*",
            f"if({in_core}, rest_parts + pmod({salt}, core_parts), pmod({salt}, rest_parts)) as part",
            f"if({in_core}, rest_parts, rest_parts + core_parts) as meets",
        )
        .filter("meets > 0")
        .selectExpr("*", "explode(sequence(0, meets - 1)) as other")
        .selectExpr(
            "*", "least(part, other) as low_part", "greatest(part, other) as high_part"
        )
        .select(*TILE, "part", "point", "ball", "code")
    )


def _find_candidate_pairs(
    quantiser: Quantiser, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs within the Hamming radius that share neither a ball nor a key in an earlier table."""
    table_no, low_part, high_part = (
        tile[name][0].as_py() for name in ("table_no", "low_part", "high_part")
    )
    codes = unpack_binary_array(tile["code"], np.uint64)[0].reshape(len(tile), -1)
    parts = tile["part"].to_numpy()
    left = np.flatnonzero(parts == low_part)
    right = np.flatnonzero(parts == high_part)
    distances = np.zeros((len(left), len(right)), np.uint16)
    for word in codes.T:
        distances += np.bitwise_count(word[left, None] ^ word[right])
    within_radius = distances <= quantiser.radius
    left_idx, right_idx = np.nonzero(
        np.triu(within_radius, 1) if low_part == high_part else within_radius
    )
    left, right = left[left_idx], right[right_idx]
    for group_ids in (
        (tile["ball"].to_numpy(), *quantiser.keys(codes).T[:table_no])
        if len(left)
        else ()
    ):
        is_cross_group = group_ids[left] != group_ids[right]
        left = left[is_cross_group]
        right = right[is_cross_group]
    return left, right


def _retrieve_candidates(shipped: Callable[[], Quantiser], tile: pa.Table) -> list:
    return tile.take(np.union1d(*_find_candidate_pairs(shipped(), tile))).columns


def _rerank_candidates(
    shipped: Callable[[], Quantiser], cosine: float, tile: pa.Table
) -> list:
    left, right = _find_candidate_pairs(shipped(), tile)
    vectors = normalise_rows(_to_matrix(tile["embedding"]))
    copies = tile["copies"].to_numpy()
    is_match = (vectors @ vectors.T)[left, right] >= cosine
    left, right = left[is_match], right[is_match]
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = tile["vec_id"].take(find_local_roots(len(tile), left, right))
    return [tile["point"], link_counts.astype(np.int64), tile["vec_id"], roots]


def _find_similarity_edges(
    points: DataFrame, quantiser: Quantiser, cosine: float, tile: int
) -> DataFrame:
    """Return ``vec_id`` to ``root`` edges, each with a partial count of the point's ``links`` to other points' vectors."""
    get_quantiser = broadcast(points.sparkSession, quantiser)
    codes = _encode_vectors(points, get_quantiser)
    leader = F.min_by("point", F.xxhash64("point")).alias("leader")
    bucket_sizes = (
        _build_postings(codes).groupBy(BUCKET).agg(F.count("*").alias("n"), leader)
    )
    hot_buckets = materialise(bucket_sizes.filter(F.col("n") > tile).drop("n"))
    balls = _balls(points, codes, hot_buckets, cosine)
    codes = codes.join(balls, "point", "left").withColumn(
        "ball", F.coalesce("ball", -1 - F.col("point"))
    )

    candidates = map_groups(
        _assign_tiles(codes, hot_buckets, tile),
        TILE,
        partial(_retrieve_candidates, get_quantiser),
        SEATS,
    )
    with_vectors = candidates.join(
        points.select("point", "vec_id", "copies", "embedding"), "point"
    )
    ddl = "point bigint, links bigint, vec_id bigint, root bigint"
    verified = map_groups(
        with_vectors, TILE, partial(_rerank_candidates, get_quantiser, cosine), ddl
    ).filter("links > 0")

    members = balls.join(points.select("point", "vec_id", "copies"), "point")
    totals = members.groupBy("ball").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("root")
    )
    inferred = join_summary(members, totals, "ball").selectExpr(
        "point", "total - copies as links", "vec_id", "root"
    )
    return materialise(verified.union(inferred))


def cluster_embeddings(
    vectors: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.98,
    sample_size: int = SAMPLE_VECTORS,
    tile_vectors: int = TILE_VECTORS,
    seed: int = 42,
) -> DataFrame:
    """Cluster rows by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Pairs with a similarity below ``cosine``, in double precision, are never linked. ``recall`` is the fraction of
    pairs found at the threshold; it is higher for more similar pairs. The quantiser is fitted on at most
    ``sample_size`` vectors, but all vectors are indexed. ``component_id`` is the smallest id in the connected
    component, and the row with that id is marked ``kept``.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or has a null id.
    Vectors of different dimensions are never linked. Duplicate rows each count towards ``n_links``; rows that share
    an id are treated as one node.
    """
    if not (0 < cosine <= 1 and 0 < recall <= 1):
        raise ValueError("The cosine and the recall must lie above 0, and be at most 1")
    is_valid = F.expr(f"vec_id is not null and {USABLE}")
    digest = {
        "digest_high": F.xxhash64("embedding"),
        "digest_low": F.xxhash64(F.size("embedding"), "embedding"),
    }
    rows = vectors.selectExpr("bigint(vec_id) as vec_id", "embedding").withColumns(
        {**digest, "usable": is_valid}
    )
    aggs = (
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct = rows.filter("usable").groupBy(*digest).agg(*aggs)
    points = materialise(
        distinct.withColumns(
            {"width": F.size("embedding"), "point": F.monotonically_increasing_id()}
        )
    )

    edges = _find_similarity_edges(
        points,
        _fit_quantiser(points, cosine, recall, sample_size, seed),
        cosine,
        tile_vectors,
    )
    degrees = points.join(
        edges.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    degrees = degrees.selectExpr(
        *digest, "vec_id as copy_of", "copies - 1 + coalesce(links, 0) as n_links"
    )
    indexed = materialise(
        rows.filter("usable")
        .join(degrees, list(digest))
        .select("vec_id", "copy_of", "n_links")
    )
    components = connected_components(
        indexed.select("vec_id", "copy_of").union(edges.select("vec_id", "root"))
    )
    return (
        indexed.select("vec_id", "n_links")
        .union(rows.filter("usable is not true").selectExpr("vec_id", "0L"))
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "n_links",
            "coalesce(root, vec_id) as component_id",
            "root is null as kept",
        )
    )
