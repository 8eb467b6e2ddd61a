"""Window functions for groups that are too large for one task.

A standard window sorts all rows of a key in a single task. Here, skewed keys are range-partitioned
into slices by their sort order, using boundaries from a small sample. An ordinary window runs over
each slice. A one-row summary per slice then supplies the cross-slice values, such as the sum or
last row of the preceding slices. The sample affects only load balancing; the result is exact for
any boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadbay.functions.money import null_to_zero
from loadbay.functions.ranges import bucket_index
from loadbay.operators.joins import join_null_safe
from loadbay.session import shuffle_partitions

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

_FULL_PRECISION_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be computed per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum through the current row, treating null as 0."""
    return SlicedWindowFunction(
        lambda window: F.sum(null_to_zero(value)).over(
            _cumulative_window(window, Window.currentRow)
        ),
        lambda _: F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(_cumulative_window(window, -1)),
        lambda local_sum, preceding_sum: local_sum + null_to_zero(preceding_sum),
    )


def row_number() -> SlicedWindowFunction:
    """Number the rows in each group, starting at 1."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over the row's entire group."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        lambda _: F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Get the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, Window.currentRow)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda last_value, window: F.last(last_value, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        F.coalesce,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Get the value from the previous row, or null for the first row of a group."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Get the value from the next row, or null for the last row of a group."""
    return _offset_function(value, F.lead, F.min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Created by ``build_ordered_groups``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column

    def scan(self, **functions: SlicedWindowFunction) -> "OrderedGroups":
        """Add a column per window function. Chained scans can use them without another shuffle."""
        slice_keys = [*self.keys, "_slice"]
        local_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        sort_key = F.struct(*self.order)
        summary_cols = []
        cross_slice_cols = []
        local_cols = {}
        combined_cols = {}
        for name, function in functions.items():
            summary_cols.append(function.summarise_slice(sort_key).alias(name))
            cross_slice_cols.append(
                function.across_slices(F.col(name), cross_slice_window).alias(name)
            )
            local_cols[name] = function.within_slice(local_window)
            combined_cols[name] = function.combine(F.col(name), F.col("_others")[name])
        cross_slice_df = (
            self.sliced.filter(self.is_cut)
            .groupBy(*slice_keys)
            .agg(*summary_cols)
            .select(*slice_keys, F.struct(*cross_slice_cols).alias("_others"))
        )
        # Safe to broadcast: at most two rows per boundary, and the partition count limits those.
        broadcast_df = F.broadcast(cross_slice_df)
        joined_df = join_null_safe(
            self.sliced.withColumns(local_cols), broadcast_df, slice_keys, "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(combined_cols).drop("_others")
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added by ``scan``."""
        return self.sliced.drop("_slice")


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for scans sorted ascending by ``order_by``, which must be unique within a key.

    Range boundaries are sampled eagerly. If ``df`` is expensive to compute, set ``like`` to a
    stored table with a similar distribution of the same columns, such as the upstream raw feed.
    """
    columns = [*keys, *order_by]
    sort_keys_df = (df if like is None else like).select(*columns)
    boundaries, boundary_count, skewed_key_hashes = _compute_range_boundaries(
        sort_keys_df, keys, order_by
    )
    is_skewed = F.xxhash64(*keys).isin(skewed_key_hashes)
    slice_id = F.when(
        is_skewed, bucket_index(F.struct(*columns), boundaries, boundary_count)
    )
    return OrderedGroups(df.withColumn("_slice", slice_id), keys, order_by, is_skewed)


def _compute_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, int, list[int]]:
    """Return a sorted array literal of boundaries, its length and the hashes of the keys it splits.

    Boundaries are taken at regular intervals from the sorted sample, skipping infrequent keys.
    """
    slice_count = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    fraction = min(1.0, slice_count * SAMPLES_PER_SLICE / max(df.count(), 1))

    def hash_key(row: Column) -> Column:
        return F.xxhash64(*[row[key] for key in keys])

    def is_boundary(row: Column, index: Column) -> Column:
        earlier_row = F.get("sample", index - SAMPLES_PER_SLICE // 2)
        return ((index + 1) % SAMPLES_PER_SLICE == 0) & (
            hash_key(row) == hash_key(earlier_row)
        )

    boundaries_json, count, key_hashes = (
        df.sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias("sample"))
        .select(F.filter("sample", is_boundary).alias("cuts"))
        .select(
            F.to_json("cuts", _FULL_PRECISION_FORMATS),
            F.size("cuts"),
            F.array_distinct(F.transform("cuts", hash_key)),
        )
        .first()
    )
    return (
        F.from_json(
            F.lit(boundaries_json), ArrayType(df.schema), _FULL_PRECISION_FORMATS
        ),
        count,
        key_hashes,
    )


def _offset_function(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda boundary_value, window: offset_fn(boundary_value).over(window),
        lambda local_value, adjacent_value: F.coalesce(local_value, adjacent_value)[
            "value"
        ],
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
