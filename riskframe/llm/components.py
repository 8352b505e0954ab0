"""Connected components of an edge list, using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum with map-side aggregation, followed by a join that Spark can split, so no task needs
all of a node's neighbours. Each block of edges is contracted to stars before materialisation to save iterations.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import materialise, join_summary
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

EDGE_SCHEMA = "node bigint, root bigint"
# One million edges per block at Spark's default Arrow batch size.
BATCHES_PER_BLOCK = 100


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, its component's smallest node, given edges as two integer columns."""
    ordered = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) as node", "least(a, b) as root")
    )
    edges = materialise(ordered.distinct().mapInArrow(_contract_blocks, EDGE_SCHEMA))
    while not _is_star_forest(edges):
        edges = materialise(
            _small_stars(materialise(_large_stars(edges))).mapInArrow(
                _contract_blocks, EDGE_SCHEMA
            )
        )
    return edges


def _contract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable within its block.

    A retried task may use different block boundaries, but connectivity is preserved.
    """
    for block in map(
        pa.Table.from_batches, itertools.batched(batches, BATCHES_PER_BLOCK)
    ):
        nodes, endpoints = np.unique(
            np.concatenate([block["node"], block["root"]], dtype=np.int64),
            return_inverse=True,
        )
        roots = nodes[find_local_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) and count(*) > 1 as open"))
        .filter("open")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key_col, "least")


def _large_stars(edges: DataFrame) -> DataFrame:
    joined = join_summary(edges, _min_neighbours(edges, "root"), "root", "left")
    return joined.selectExpr("node", "coalesce(least, root) as root")


def _small_stars(edges: DataFrame) -> DataFrame:
    joined = join_summary(edges, _min_neighbours(edges, "node"), "node")
    return joined.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    ).distinct()


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable index for each node within a task, reducing a block of edges to a forest."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
