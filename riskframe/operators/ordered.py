"""Running totals, row indexes and top-N rows within groups of any size.

A window partitioned by model or feature would sort a whole group in one task. Instead, each group is first
range-partitioned into slices. Windows run within each slice and are then adjusted by offsets from the other slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.joins import fits_broadcast
from riskframe.runtime import SLICE_ROWS, materialize

SLICE = "_slice"
# Beyond this many cut points the slices grow instead. Any string is a valid cut point, so long ones are truncated.
# Together these limits bound the size of the broadcast cut points.
MAX_CUTS, MAX_CUT_CHARACTERS = 200_000, 64
# Below this many slices, sorting the table directly is faster than slicing it.
MIN_SLICES = 100


class SlicedFrame(NamedTuple):
    """A DataFrame with a ``SLICE`` column, and the highest slice index across all groups."""

    rows: DataFrame
    last_slice: int


def slice_groups(df: DataFrame, group_cols: Sequence[str], value: str) -> SlicedFrame:
    """Assign zero-based slice indexes by ascending ``value``, which should have few duplicates within a group.

    One row in ``spark.riskframe.sliceRows`` is sampled by hash as a cut point, so slices adapt to skewed data
    and are deterministic across task retries. A small table keeps one slice per group.
    """
    spark = df.sparkSession
    sliced_df = materialize(df).selectExpr("*", f"0 as {SLICE}")
    row_count = sliced_df.count()
    slice_rows = SLICE_ROWS.of(spark)
    if row_count < MIN_SLICES * slice_rows:
        return SlicedFrame(sliced_df, 0)

    stride = max(slice_rows, row_count // (2 * MAX_CUTS))
    group_hash = f"xxhash64({', '.join(group_cols) or 0})"
    sample_hash = f"xxhash64({', '.join([*group_cols, value])})"
    cut_expr = (
        f"left({value}, {MAX_CUT_CHARACTERS})"
        if dict(df.dtypes)[value] == "string"
        else value
    )
    sampled = (
        sliced_df.filter(f"{sample_hash} % {stride} = 0")
        .orderBy(F.expr(sample_hash))
        .limit(MAX_CUTS)
    )
    cut_points = sampled.groupBy(F.expr(f"{group_hash} as _group")).agg(
        F.expr(f"sort_array(collect_list({cut_expr})) as _cuts")
    )
    cut_points = materialize(cut_points)
    sliced_df = sliced_df.join(
        F.broadcast(cut_points), F.expr(f"_group = {group_hash}"), "left"
    )
    last_slice = cut_points.selectExpr("coalesce(max(size(_cuts)), 0)").first()[0]
    return SlicedFrame(
        assign_slices(sliced_df, value, last_slice).drop("_group", "_cuts"), last_slice
    )


def assign_slices(df: DataFrame, value: str, max_cuts: int) -> DataFrame:
    """Set ``SLICE`` to the number of cut points at or below ``value``, by binary search of the sorted ``_cuts``."""
    df = df.withColumn(SLICE, F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        increment = f"if(get(_cuts, {SLICE} + {2**bit - 1}) <= {value}, {2**bit}, 0)"
        df = df.withColumn(SLICE, F.expr(f"{SLICE} + {increment}"))
    return df


def _over_clause_sql(
    group_cols: Sequence[str], order_cols: Sequence[str], frame_end: str | None = None
) -> str:
    partition = f"partition by {', '.join(group_cols)}" if group_cols else ""
    frame = f"rows between unbounded preceding and {frame_end}" if frame_end else ""
    return f"over ({partition} order by {', '.join(order_cols)} {frame})"


def _window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` with plain window functions, for groups that fit in one task."""
    return df.selectExpr(
        "*",
        *(
            f"sum({c}) {_over_clause_sql(group_cols, order_cols, 'current row')} as {c}_through"
            for c in count_cols
        ),
        *(
            f"sum({c}) {_over_clause_sql(group_cols, order_cols, 'unbounded following')} as {c}_total"
            for c in count_cols
        ),
        f"lead({order_cols[0]}) {_over_clause_sql(group_cols, order_cols)} as next_value",
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Add ``NAME_through`` (the inclusive cumulative sum) and ``NAME_total`` for each count column.

    Rows are sorted ascending by ``order_cols``, which must be non-null and unique within a group. ``next_value``
    is the first order column of the next row in the group.

    Only rows matching ``where`` are returned. This predicate on the counts and totals must also hold for the
    aggregate of any contiguous range containing a matching row. Slices that fail it are never shuffled or sorted.
    """
    value_col = order_cols[0]
    slice_keys = [*group_cols, SLICE]
    sliced_df, last_slice = slice_groups(df, group_cols, value_col)
    if not last_slice:
        return _window_totals(
            sliced_df.drop(SLICE), group_cols, order_cols, count_cols
        ).filter(where)

    # Only groups that were split need offsets, so there are at most two offset rows per cut point.
    slice_totals = sliced_df.groupBy(slice_keys).agg(
        F.expr(f"min({value_col}) as {value_col}"),
        *(F.expr(f"sum({c}) as {c}") for c in count_cols),
    )
    offsets = (
        _window_totals(slice_totals, group_cols, [value_col], count_cols)
        .filter(f"{SLICE} > 0 or next_value is not null")
        .selectExpr(
            *(f"{name} as _of_{name}" for name in slice_keys),
            *(f"{c}_through - {c} as _before_{c}" for c in count_cols),
            *(f"{c}_total as _all_{c}" for c in count_cols),
            "next_value as _next",
            f"{where} as _needed",
        )
    )
    join_condition = F.expr(
        " and ".join(f"{name} <=> _of_{name}" for name in slice_keys)
    )
    offsets = materialize(offsets)
    offsets = offsets.hint("broadcast" if fits_broadcast(offsets) else "merge")

    def join_offsets(left_df: DataFrame) -> DataFrame:
        return left_df.join(offsets, join_condition, "left")

    if where != "true":
        sliced_df = (
            join_offsets(sliced_df)
            .filter("_needed is not false")
            .select(sliced_df.columns)
        )
    totals = join_offsets(
        _window_totals(sliced_df, slice_keys, order_cols, count_cols)
    ).selectExpr(
        *df.columns,
        *(f"{c}_through + coalesce(_before_{c}, 0) as {c}_through" for c in count_cols),
        *(f"coalesce(_all_{c}, {c}_total) as {c}_total" for c in count_cols),
        "coalesce(next_value, _next) as next_value",
    )
    return totals.filter(where)


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index per group, ascending by ``order_cols``, which must be unique within the group."""
    counted = running_totals(
        df.selectExpr("*", "1 as _row"), group_cols, order_cols, ["_row"]
    )
    return counted.selectExpr(*df.columns, f"_row_through - 1 as {name}")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    name: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so even a heavily skewed group
    shuffles only ``n`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(name, rank).filter(f"{name} <= {n}")
