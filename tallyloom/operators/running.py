"""Skew-resistant ordered window functions.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in one task. :func:`with_running_measures` splits
hot keys into slices of consecutive rows. Each slice is windowed independently, and one row of partial state per
slice is used to combine the results. If there are no hot keys, it falls back to a plain window.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.functions.numbers import as_column, binary_search_count
from tallyloom.workspace import get_default_partition_count

# Session config key for the minimum average number of rows per slice.
MIN_SLICE_ROWS = "spark.tallyloom.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 4_096
_SLICES_PER_TASK = 16
_HOT_KEY_MIN_SLICES = 4


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed in slices.

    ``state`` aggregates a frame of rows and ``carry`` aggregates a frame of slice states. ``result`` merges the
    carried state (null if there is none) with the slice-local state to produce the final value.
    """

    state: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, Column], Column]


def total(value: Column | str) -> WindowMeasure:
    """Build a measure that sums ``value``, returning 0 for an empty frame."""
    return WindowMeasure(
        state=lambda window: F.sum(value).over(window),
        carry=lambda state, window: F.sum(state).over(window),
        result=lambda carried, local: F.coalesce(carried, F.lit(0))
        + F.coalesce(local, F.lit(0)),
    )


def nearest_non_null(value: Column | str) -> WindowMeasure:
    """Build a measure for the non-null value closest to the current row; on a struct, this is ``lag`` or ``lead``."""
    return WindowMeasure(
        state=lambda window: F.last(value, ignorenulls=True).over(window),
        carry=lambda state, window: F.last(state, ignorenulls=True).over(window),
        result=lambda carried, local: F.coalesce(local, carried),
    )


def min_non_null(value: Column | str) -> WindowMeasure:
    """Build a measure for the minimum non-null value."""
    return WindowMeasure(
        state=lambda window: F.min(value).over(window),
        carry=lambda state, window: F.min(state).over(window),
        result=F.least,
    )


def stock(change: Column | str) -> WindowMeasure:
    """Build a measure for a running sum floored at 0, where any withdrawal beyond the balance is discarded.

    This equals the plain sum minus its minimum prefix sum, and both can be carried across slices.
    """
    change = as_column(change)

    def aggregate_state(net: Column, min_prefix: Column, window: WindowSpec) -> Column:
        preceding_sum = (
            F.sum(net).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - net
        )
        return F.struct(
            F.sum(net).over(window).alias("net"),
            F.min(preceding_sum + min_prefix).over(window).alias("low"),
        )

    def merge_states(carried: Column, local: Column) -> Column:
        offset = F.coalesce(carried.net, F.lit(0))
        return (
            offset
            + F.coalesce(local.net, F.lit(0))
            - F.least(F.lit(0), carried.low, offset + local.low)
        )

    return WindowMeasure(
        state=lambda window: aggregate_state(change, change, window),
        carry=lambda state, window: aggregate_state(state.net, state.low, window),
        result=merge_states,
    )


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, WindowMeasure] | None = None,
    after: Mapping[str, WindowMeasure] | None = None,
    overall: Mapping[str, WindowMeasure] | None = None,
    row_count: int | None = None,
    min_slice_rows: int | None = None,
) -> DataFrame:
    """Add per-key measures over the preceding rows (``before``), following rows (``after``) or all rows (``overall``).

    ``order_by`` must be unique within a key. ``df`` is scanned eagerly to detect hot keys, so materialize it
    first if it is expensive to compute. Passing a known ``row_count`` saves one scan. With only a few keys,
    a low ``min_slice_rows`` distributes even a small table across all tasks.
    """
    measures_by_scope = {
        "before": before or {},
        "after": after or {},
        "overall": overall or {},
    }
    measures = [
        (name, measure, scope)
        for scope, by_name in measures_by_scope.items()
        for name, measure in by_name.items()
    ]
    splits = _sample_split_points(
        df,
        keys,
        order_by,
        df.count() if row_count is None else row_count,
        min_slice_rows,
    )
    partition_by = [*keys, "_slice"] if splits else keys
    windows = {
        scope: _build_window_spec(scope, partition_by, order_by)
        for scope, by_name in measures_by_scope.items()
        if by_name
    }
    states_df = (splits.number_slices(df) if splits else df).withColumns(
        {name: measure.state(windows[scope]) for name, measure, scope in measures}
    )

    if splits:
        full_frame = Window.unboundedPreceding, Window.unboundedFollowing
        slice_states_df = splits.number_slices(df.filter(splits.in_hot_key)).select(
            *partition_by,
            F.row_number()
            .over(Window.partitionBy(*partition_by).orderBy(*order_by))
            .alias("_position"),
            *(
                measure.state(windows[scope].rowsBetween(*full_frame)).alias(name)
                for name, measure, scope in measures
            ),
        )
        carried = slice_states_df.filter(F.col("_position") == 1).select(
            F.struct(*partition_by).alias("_slice_id"),
            *(
                measure.carry(
                    F.col(name), _build_window_spec(scope, keys, ["_slice"])
                ).alias(f"_{name}")
                for name, measure, scope in measures
            ),
        )
        # Safe to broadcast: one row per slice, and the number of split points is bounded by the task count.
        states_df = states_df.join(
            F.broadcast(carried), F.struct(*partition_by) == F.col("_slice_id"), "left"
        )
    else:
        # No state to carry, so use a null of each state's data type.
        states_df = states_df.withColumns(
            {f"_{name}": F.when(F.lit(False), F.col(name)) for name, _, _ in measures}
        )

    result_cols = []
    for name, measure, scope in measures:
        carried, local = F.col(f"_{name}"), F.col(name)
        if scope == "overall":
            # The carried state of an overall measure already includes the current slice.
            local = F.when(carried.isNull(), local)
        result_cols.append(measure.result(carried, local).alias(name))
    return states_df.select(*df.columns, *result_cols)


def _build_window_spec(
    scope: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    direction = F.desc if scope == "after" else F.asc
    end = Window.unboundedFollowing if scope == "overall" else -1
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, end)
    )


@dataclass(frozen=True)
class _SplitPoints:
    """Slice boundaries for hot keys: ``places`` holds ``count`` sorted split points, ``place`` is a row's sort key."""

    places: Column
    count: int
    place: Column
    in_hot_key: Column

    def number_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of split points at or before the row for hot keys, otherwise null."""
        slice_index = binary_search_count(
            self.count, lambda index: F.get(self.places, index) <= F.col("_place")
        )
        keyed_df = df.withColumn("_place", self.place)
        return keyed_df.withColumn("_slice", F.when(self.in_hot_key, slice_index)).drop(
            "_place"
        )


def _sample_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
    min_slice_rows: int | None,
) -> _SplitPoints | None:
    """Sample split points by row hash, in proportion to each key's size. Return None if there are no hot keys.

    The sample only affects load balancing: any split points give the same result.
    """
    spark = df.sparkSession
    target_slices = get_default_partition_count(spark) * _SLICES_PER_TASK
    min_slice_rows = min_slice_rows or int(
        spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    rows_per_slice = max(min_slice_rows, row_count // target_slices)
    if row_count < rows_per_slice * _HOT_KEY_MIN_SLICES:
        return None

    key_hash = F.xxhash64(*keys)
    sort_key = F.struct(key_hash.alias("_key"), *order_by)
    sample_df = df.filter(
        F.xxhash64(*keys, *order_by) >= 2**63 - 2**64 // rows_per_slice
    ).select(sort_key.alias("place"))
    samples = (
        sample_df.select(F.to_json("place").alias("cut"), "place._key")
        .orderBy(F.xxhash64("cut"))
        .take(2 * target_slices)
    )
    hot_keys = {
        key
        for key, count in Counter(key for _, key in samples).items()
        if count >= _HOT_KEY_MIN_SLICES
    }
    if not hot_keys:
        return None
    splits = [split for split, key in samples if key in hot_keys]
    split_array = F.from_json(
        F.lit(f"[{','.join(splits)}]"), ArrayType(sample_df.schema["place"].dataType)
    )
    return _SplitPoints(
        F.sort_array(split_array), len(splits), sort_key, key_hash.isin(hot_keys)
    )
