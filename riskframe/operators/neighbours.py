"""Compute the default rate among each applicant's exact k nearest labelled neighbours.

1. Partition the feature space into cells of several thousand labelled points.
2. Cogroup each cell's applicants with the labelled points in a bounding box slightly larger than the cell. A result
   is final if the applicant's search radius (the distance to the k-th neighbour) stays within that box.
3. Repeat the search for the remaining applicants with a box that covers their full radius, so no neighbour is missed.

Only points are shuffled, never pairs. A cell with too many applicants, or a box with too many points, is split
across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskframe.functions.columns import APPLICANT_ID, IS_TRAIN, TARGET
from riskframe.functions.literals import double_sql
from riskframe.operators.cells import SpatialPartitioner
from riskframe.operators.imputation import impute_numeric, fit_medians
from riskframe.operators.joins import lookup
from riskframe.operators.nearest import (
    NEIGHBOUR_COLUMN_TYPES,
    DISTANCE_TOLERANCE,
    find_nearest_neighbours,
)
from riskframe.operators.ordered import top_n_per_group
from riskframe.runtime import materialize, shuffle_partitions

COORDINATES = ("ext_source_1", "ext_source_2", "ext_source_3", "days_birth")
DEFAULT_NEIGHBOURS = 300

CELL_ROWS = 32_000
CELLS_PER_TASK = 256
# With fewer cells than tasks, a cell's query points are split across tasks, down to this many per task.
MIN_QUERIES_PER_TASK = 3_000


def _distribute_groups(df: DataFrame) -> GroupedData:
    """Assign groups to partitions round-robin. The work is CPU-heavy, so partitions must not be coalesced by size."""
    num_partitions = shuffle_partitions(df.sparkSession)
    # Both sides of the cogroup share a lineage; re-aliasing the columns avoids ambiguous references.
    assigned = df.toDF(*df.columns).selectExpr(
        "*", f"int((home + copy + part) % {num_partitions}) as task"
    )
    return assigned.repartitionById(num_partitions, "task").groupBy(
        "task", "home", "copy", "part"
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """k-NN search over labelled ``points`` partitioned into ``cells``, with per-task size limits."""

    points: DataFrame
    cells: SpatialPartitioner
    k: int
    seekers_per_task: int
    cells_per_task: int

    def within(
        self, queries: DataFrame, reach: str = "0", margin: str = "0"
    ) -> DataFrame:
        """Search one bounding box per cell, covering each query's ``reach`` and padded by the aggregate ``margin``.

        Adds ``n``, ``bad`` and ``square`` for the nearest points in the box, and its corners ``low`` and ``high``.
        """
        axes, k = self.cells.axes, self.k
        boxes = materialize(self._boxes(queries, reach, margin))
        box_bytes = self.cells.count * (96 + 16 * len(axes))
        overlapping_cells = materialize(self.cells.touched_by(boxes))
        in_box = " and ".join(
            f"{axis} between low[{i}] and high[{i}]" for i, axis in enumerate(axes)
        )
        candidates = (
            lookup(self.points, overlapping_cells, ["cell"], "inner")
            .filter(in_box)
            .selectExpr(
                "home",
                "explode(sequence(0, copies - 1)) as copy",
                "pmod(hash(cell), parts) as part",
                f"{APPLICANT_ID} as neighbour",
                TARGET,
                *axes,
            )
        )
        salted_queries = lookup(
            queries, boxes.drop("low", "high"), ["home"], "inner", box_bytes
        ).selectExpr(
            "*",
            f"pmod(hash({APPLICANT_ID}), copies) as copy",
            "explode(sequence(0, parts - 1)) as part",
        )

        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in [
                *salted_queries.dtypes,
                ("task", "int"),
                *NEIGHBOUR_COLUMN_TYPES.items(),
            ]
        )
        cogrouped = _distribute_groups(salted_queries).cogroup(
            _distribute_groups(candidates)
        )
        partial_results = cogrouped.applyInArrow(
            lambda left, right: find_nearest_neighbours(left, right, axes, k), schema
        )
        nearest = (
            top_n_per_group(
                partial_results, [IS_TRAIN, APPLICANT_ID], ["square", "neighbour"], k
            )
            .groupBy(queries.columns)
            .agg(
                F.expr("sum(n) as n"),
                F.expr("sum(bad) as bad"),
                F.expr("max(if(n > 0, square, null)) as square"),
            )
        )
        return lookup(
            nearest, boxes.select("home", "low", "high"), ["home"], "inner", box_bytes
        )

    def across_cells(self, queries: DataFrame, points_per_cell: float) -> DataFrame:
        """Search with an estimated margin, then retry the queries whose search radius extends beyond their box."""
        axes = self.cells.axes
        # In a cell of uniform density, the k-th neighbour lies well within this many interquartile ranges.
        iqr_multiplier = 2 * (self.k / points_per_cell) ** (1 / len(axes))
        iqr_sum = " + ".join(
            f"percentile_approx({x}, 0.75, 50) - percentile_approx({x}, 0.25, 50)"
            for x in axes
        )
        initial_results = self.within(
            queries, margin=f"({iqr_sum}) * {double_sql(iqr_multiplier / len(axes))}"
        )
        radius_expr = f"if(n = {self.k}, sqrt(square) * (1 + {DISTANCE_TOLERANCE}), double('inf')) as reach"
        first_pass = materialize(initial_results.selectExpr("*", radius_expr))

        is_final = " and ".join(
            f"low[{i}] <= {x} - reach and {x} + reach <= high[{i}]"
            for i, x in enumerate(axes)
        )
        second_pass = self.within(
            first_pass.filter(f"not ({is_final})").select(*queries.columns, "reach"),
            reach="reach",
        )
        return second_pass.unionByName(first_pass.filter(is_final))

    def _boxes(self, queries: DataFrame, reach: str, margin: str) -> DataFrame:
        """Compute each ``home`` cell's bounding box and salt counts: ``copies`` for queries, ``parts`` for points."""
        boxes = queries.groupBy("home").agg(
            F.expr(
                f"array({', '.join(f'min({axis} - {reach}) - {margin}' for axis in self.cells.axes)}) as low"
            ),
            F.expr(
                f"array({', '.join(f'max({axis} + {reach}) + {margin}' for axis in self.cells.axes)}) as high"
            ),
            F.expr(f"int(ceil(count(*) / {self.seekers_per_task})) as copies"),
        )
        if self.cells.count <= self.cells_per_task:
            return boxes.selectExpr("*", "1 as parts")
        cells_by_box = self.cells.touched_by(boxes).groupBy(boxes.columns)
        return cells_by_box.agg(
            F.expr(f"int(ceil(count(*) / {self.cells_per_task})) as parts")
        )


def _standardise_points(
    applicants: DataFrame, coordinates: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Impute with training medians and scale by training standard deviations. Return the points and axis names."""
    selected = applicants.select(IS_TRAIN, APPLICANT_ID, TARGET, *coordinates)
    imputed = impute_numeric(
        selected, fit_medians(selected.filter(IS_TRAIN), coordinates)
    )
    stddevs = (
        imputed.filter(IS_TRAIN)
        .selectExpr(*(f"stddev_pop({name})" for name in coordinates))
        .first()
    )
    scaled = [
        f"{name} / {double_sql(stddev)}"
        for name, stddev in zip(coordinates, stddevs)
        if stddev
    ] or ["0d"]
    axes = [f"x{i}" for i in range(len(scaled))]
    return (
        imputed.selectExpr(IS_TRAIN, APPLICANT_ID, TARGET, *scaled).toDF(
            IS_TRAIN, APPLICANT_ID, TARGET, *axes
        ),
        axes,
    )


def neighbour_rates(
    applicants: DataFrame,
    coordinates: Sequence[str] = COORDINATES,
    k: int = DEFAULT_NEIGHBOURS,
    cell_rows: int = CELL_ROWS,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Summarise each row's ``k`` nearest training rows, excluding itself and breaking ties by lowest id.

    Returns their count ``n_neighbours``, their mean target ``nn_target_mean_<k>`` and the ``radius``.
    ``cell_rows`` and ``cells_per_task`` control partitioning only and do not affect the result.
    """
    points, axes = _standardise_points(applicants, coordinates)
    # Among duplicate points only the lowest k + 1 ids can be selected, so drop the rest to limit skew.
    labelled = materialize(
        top_n_per_group(points.filter(IS_TRAIN), axes, [APPLICANT_ID], k + 1).select(
            APPLICANT_ID, TARGET, *axes
        )
    )
    num_labelled = labelled.count()
    cells = SpatialPartitioner.covering(
        labelled, axes, math.ceil(num_labelled / cell_rows)
    )
    queries_per_task = max(
        num_labelled // shuffle_partitions(applicants.sparkSession),
        MIN_QUERIES_PER_TASK,
    )
    search = _NeighbourSearch(
        cells.locate(labelled),
        cells,
        k,
        min(2 * cell_rows, queries_per_task),
        cells_per_task,
    )
    queries = materialize(
        cells.locate(points.drop(TARGET)).withColumnRenamed("cell", "home")
    )
    neighbour_stats = (
        search.within(queries)
        if cells.count == 1
        else search.across_cells(queries, num_labelled / cells.count)
    )
    return neighbour_stats.selectExpr(
        IS_TRAIN,
        APPLICANT_ID,
        "int(n) as n_neighbours",
        f"try_divide(bad, n) as nn_target_mean_{k}",
        "sqrt(square) as radius",
    )
