"""Spatial partitioning of points into compact, balanced cells, and cell lookup by bounding box."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.literals import double_array_sql
from riskframe.operators.joins import lookup
from riskframe.runtime import materialize

MAX_SLABS = 4
SKETCH_ACCURACY = 200
BYTES_PER_SPLIT_CELL = 96
# Maximum relative offset added to a coordinate when splitting, so that a split can separate tied values.
JITTER = 1e-9


class _SplitLevel(NamedTuple):
    """One tree level: for each of ``cells`` cells, the ``axis`` and split points (``cuts``) of its ``slabs``."""

    cuts: DataFrame
    cells: int
    slabs: int

    def attach(self, df: DataFrame) -> DataFrame:
        return lookup(
            df, self.cuts, ["cell"], table_bytes=self.cells * BYTES_PER_SPLIT_CELL
        )

    def slab_of(self, position: str) -> str:
        return " + ".join(
            f"if(cuts[{k}] <= {position}, 1, 0)" for k in range(self.slabs - 1)
        )


@dataclass(frozen=True)
class SpatialPartitioner:
    """A k-d tree style partitioning of the space spanned by the ``axes`` columns.

    Each level splits every cell at its own quantiles along its widest axis. Dense regions, such as the hyperplanes
    created by median imputation, therefore get small cells. Identical points always share a cell.
    """

    axes: Sequence[str]
    levels: tuple[_SplitLevel, ...] = ()

    @classmethod
    def covering(
        cls, points: DataFrame, axes: Sequence[str], min_cells: int
    ) -> SpatialPartitioner:
        """Build a partitioner with at least ``min_cells`` cells, each holding a similar number of ``points``."""
        partitioner = cls(axes)
        while partitioner.count < min_cells:
            n_slabs = min(MAX_SLABS, math.ceil(min_cells / partitioner.count))
            splits = materialize(
                _compute_widest_axis_splits(partitioner.locate(points), axes, n_slabs)
            )
            partitioner = cls(
                axes,
                (*partitioner.levels, _SplitLevel(splits, partitioner.count, n_slabs)),
            )
        return partitioner

    @property
    def count(self) -> int:
        return math.prod(level.slabs for level in self.levels)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the id of the cell containing each point."""
        position = _add_jitter_sql(
            f"array({', '.join(self.axes)})[axis]", _jitter_fraction_sql(self.axes)
        )
        located = points.selectExpr("*", "0L as cell")
        for level in self.levels:
            joined = level.attach(located).selectExpr("*", f"{position} as _position")
            located = joined.selectExpr(
                *points.columns,
                f"cell * {level.slabs} + {level.slab_of('_position')} as cell",
            )
        return located

    def touched_by(self, boxes: DataFrame) -> DataFrame:
        """Explode each bounding box, with corners ``low`` and ``high``, into one row per overlapping ``cell``."""
        overlaps = boxes.selectExpr("*", "0L as cell")
        for level in self.levels:
            first = level.slab_of("low[axis]")
            last = level.slab_of(_add_jitter_sql("high[axis]", "1"))
            exploded = level.attach(overlaps).selectExpr(
                "*", f"explode(sequence({first}, {last})) as _slab"
            )
            overlaps = exploded.selectExpr(
                *boxes.columns, f"cell * {level.slabs} + _slab as cell"
            )
        return overlaps


def _jitter_fraction_sql(axes: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(axes)}), 65536) / 65536"


def _add_jitter_sql(position: str, fraction: str) -> str:
    return f"({position} + {JITTER} * (1 + abs({position})) * {fraction})"


def _compute_widest_axis_splits(
    located: DataFrame, axes: Sequence[str], n_slabs: int
) -> DataFrame:
    percentiles = double_array_sql(
        [0.1, *(k / n_slabs for k in range(1, n_slabs)), 0.9]
    )
    positions = (_add_jitter_sql(axis, "_share") for axis in axes)
    sketches = ", ".join(
        f"percentile_approx({position}, {percentiles}, {SKETCH_ACCURACY})"
        for position in positions
    )
    return (
        located.selectExpr("*", f"{_jitter_fraction_sql(axes)} as _share")
        .groupBy("cell")
        .agg(F.expr(f"array({sketches}) as marks"))
        .selectExpr(
            "*", f"transform(marks, mark -> mark[{n_slabs}] - mark[0]) as widths"
        )
        .selectExpr("*", "int(array_position(widths, array_max(widths)) - 1) as axis")
        .selectExpr("cell", "axis", f"slice(marks[axis], 2, {n_slabs - 1}) as cuts")
    )
