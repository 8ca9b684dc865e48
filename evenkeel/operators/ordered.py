"""Skew-resistant window computations over groups of any size.

A window function sorts each group in a single task, which does not scale to hot groups. Their rows are first
range-partitioned into even slices by group and sort key, so a large group spans many slices. Windows run within
each slice, and groups that cross a slice boundary are corrected from a table of at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from evenkeel.operators.joins import equi_join, find_hot_keys
from evenkeel.operators.sizing import is_broadcastable
from evenkeel.storage.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class _SlicedWindow:
    """Window columns and the corrections they need when a group spans multiple slices.

    Attributes:
        per_slice: for each column, a partial aggregate of a group's rows in one slice.
        from_other_slices: a window function over those partial aggregates.
        combined: computes a column's final value from its slice-local value and any carry-over from other slices.
    """

    columns: Callable[[WindowSpec], dict[str, Column]]
    per_slice: Mapping[str, Column]
    from_other_slices: Callable[[str, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    running: Mapping[str, Column | int],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group sums: cumulative through the current row for ``running``, and group totals for ``overall``.

    Null keys form their own group, the summed values must not be null, and ties are ordered arbitrarily.
    Ungrouped running sums of integer constants are derived from the row position, which saves a shuffle.
    """
    if (
        not group_by
        and not overall
        and all(isinstance(step, int) for step in running.values())
    ):
        return _global_running_counts(df, order_by, running)
    overall = overall or {}
    values = {name: lit(value) for name, value in {**running, **overall}.items()}

    def sum_over_window(name: str, value: Column, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if name in overall else Window.currentRow
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    spec = _SlicedWindow(
        columns=lambda window: {
            name: sum_over_window(name, value, window) for name, value in values.items()
        },
        per_slice={name: F.sum(value) for name, value in values.items()},
        from_other_slices=lambda name, window: sum_over_window(name, col(name), window)
        - col(name),
        combined=lambda local_sum, carry_over: local_sum + coalesce(carry_over, lit(0)),
    )
    return _apply(df, group_by, order_by, spec)


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 1-based ``row_no`` within its group, and the group size as ``group_rows``."""
    return running_totals(
        df, group_by, order_by, {"row_no": lit(1)}, {"group_rows": lit(1)}
    )


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``, or null for the first row of a group."""
    values = struct(*columns)
    spec = _SlicedWindow(
        columns=lambda window: {"previous": lag(values).over(window)},
        per_slice={"previous": max_by(values, "_position")},
        from_other_slices=lambda name, window: lag(name).over(window),
        combined=coalesce,
    )
    return _apply(df, group_by, order_by, spec)


def exact_medians(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return the exact ``lower_median`` and ``upper_median`` of each group. They are equal for an odd count."""
    counts = df.filter(col(column).isNotNull()).groupBy(*group_by, column).count()
    cumulative = running_totals(
        counts, group_by, [column], {"reached": col("count")}, {"all": col("count")}
    )
    doubled_rank = col("reached") * 2
    return cumulative.groupBy(*group_by).agg(
        F.min(when(doubled_rank >= col("all"), col(column))).alias("lower_median"),
        F.min(when(doubled_rank > col("all"), col(column))).alias("upper_median"),
    )


def top_k(df: DataFrame, group_by: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``row_no``.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group and task before the shuffle,
    so a regular window is safe. Above that threshold, rows are numbered per slice.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "row_no",
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked = running_totals(df, group_by, order_by, {"row_no": lit(1)})
    return ranked.filter(col("row_no") <= k).withColumn(
        "row_no", col("row_no").cast("int")
    )


def _apply(
    df: DataFrame, group_by: Sequence[str], order_by: Order, spec: _SlicedWindow
) -> DataFrame:
    """Add the window columns, using a sliced window for hot groups and a regular window for the rest."""
    if not group_by:
        return _apply_sliced_window(
            df.withColumn("_everything", lit(0)), ["_everything"], order_by, spec
        ).drop("_everything")
    columns = spec.columns(Window.partitionBy(*group_by).orderBy(*order_by))
    df = df if is_broadcastable(df) else materialize(df)
    if not (hot_keys := find_hot_keys(df, group_by)):
        return df.withColumns(columns)
    marked = hot_keys.mark(df, xxhash64(*group_by))
    regular = marked.filter("_salts = 1").withColumns(columns)
    return regular.unionByName(
        _apply_sliced_window(marked.filter("_salts > 1"), group_by, order_by, spec)
    ).drop("_salts")


def _apply_sliced_window(
    df: DataFrame, group_by: Sequence[str], order_by: Order, spec: _SlicedWindow
) -> DataFrame:
    per_slice = spec.per_slice
    from_other_slices = spec.from_other_slices
    sliced = _slice(df, [*group_by, *order_by])
    slice_key = [*group_by, "_slice"]

    # A group that crosses a boundary contains the first row of a slice, so both broadcasts are bounded by the
    # number of partitions: one row per slice for the first, at most two for the second.
    boundary_keys = sliced.filter("_position = 0").select(*group_by)
    boundary_groups = equi_join(
        sliced, broadcast(boundary_keys), group_by, "left_semi", null_safe=True
    )
    partial_aggs = boundary_groups.groupBy(*slice_key).agg(
        *(value.alias(name) for name, value in per_slice.items())
    )
    cross_slice_window = Window.partitionBy(*group_by).orderBy("_slice")
    carry_over = struct(
        *(from_other_slices(name, cross_slice_window).alias(name) for name in per_slice)
    )
    corrections = broadcast(
        partial_aggs.select(*slice_key, carry_over.alias("_carried"))
    )

    local_results = sliced.withColumns(
        spec.columns(Window.partitionBy(*slice_key).orderBy("_position"))
    )
    joined = equi_join(local_results, corrections, slice_key, "left", null_safe=True)
    corrected_cols = {
        name: spec.combined(col(name), col("_carried")[name]).cast(
            dict(local_results.dtypes)[name]
        )
        for name in per_slice
    }
    return joined.withColumns(corrected_cols).drop("_slice", "_position", "_carried")


def _global_running_counts(
    df: DataFrame, order_by: Order, steps: Mapping[str, int]
) -> DataFrame:
    sliced = _slice(df, order_by)
    # The unpartitioned window and the broadcast only handle one row per slice.
    preceding_count = F.sum("count").over(Window.orderBy("_slice")) - col("count")
    offsets = broadcast(
        sliced.groupBy("_slice")
        .count()
        .select("_slice", preceding_count.alias("_earlier"))
    )
    row_no = col("_earlier") + col("_position") + 1
    counted = equi_join(sliced, offsets, ["_slice"]).withColumns(
        {name: row_no * step for name, step in steps.items()}
    )
    return counted.drop("_slice", "_position", "_earlier")


def _slice(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort the rows. The result is materialized, as recomputing it could move the boundaries."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    return materialize(
        partitioned.withColumns({"_slice": spark_partition_id(), "_position": position})
    )
