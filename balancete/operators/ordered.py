"""Skew-resistant ranks, running totals and medians for groups that may be too large for one task.

A window sends a whole group to one task, and a single shop, item or city can hold a third of all rows.
This module range-partitions each large group into slices using sampled boundaries. Windows run per slice
and are then combined with the aggregates of the preceding slices. The results are exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete import storage
from balancete.functions.columns import ColumnLike, as_column, lot

# Use at most 2^14 - 1 boundaries regardless of input size. This bounds both broadcasts below.
MAX_BOUNDARY_BITS = 14
# Slices vary in size and are hash-partitioned, so many are needed to balance the partitions.
BOUNDARIES_PER_PARTITION = 32
# Number of rows in a group that a single task can comfortably sort.
GROUP_ROWS = 2_000_000

Measures = Mapping[str, ColumnLike]


def downsample(rows: DataFrame, sample_size: int) -> DataFrame:
    """Return roughly `sample_size` rows with the smallest `_lot` values, regardless of partitioning.

    `_lot` must be uniformly distributed between 0 and 1. Counting on it lets Spark reuse the shuffles of `rows`.
    """
    row_count = rows.agg(F.count_if(F.col("_lot") >= 0)).scalar()
    return rows.filter(F.col("_lot") * row_count < sample_size)


def _assign_range_slices(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Add `_slice`, the ordered slice index within a group, and `_is_cut`, false for single-slice groups.

    The boundaries are the rows with the smallest hashes. This sample is uniform, proportional to group
    size and deterministic across task retries. Groups estimated at under half a partition are not split.
    If no group is split, Spark detects the empty boundaries and skips the cross-slice aggregation.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(
        (BOUNDARIES_PER_PARTITION * num_partitions - 1).bit_length(), MAX_BOUNDARY_BITS
    )
    # The row hash spreads ties across slices. It also makes every use of `rows` require the same
    # columns, so they reuse one shuffle.
    sort_key = F.struct(*order_by, F.xxhash64(*rows.columns))
    keyed = rows.withColumns({"_group": F.struct(*group_keys), "_place": sort_key})
    # Oversample by 2x so that sampling variance does not leave too few rows to pick the boundaries from.
    boundaries = (
        downsample(
            keyed.select("_group", "_place", lot("_place").alias("_lot")), 2 * 2**bits
        )
        .orderBy("_lot", "_group", "_place")
        .limit(2**bits - 1)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
        .filter(F.size("_cuts") >= max(2**bits // (2 * num_partitions), 2))
    )
    sliced = keyed.join(F.broadcast(boundaries), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    # Binary search over the boundaries. Exploding a one-element array leaves the rows unchanged, but stops
    # the optimizer from inlining each step into the next, which would triple the expression size each time.
    for step in (2**bit for bit in reversed(range(bits))):
        search_expr = (
            f"if(get(_cuts, _slice + {step - 1}) <= _place, _slice + {step}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.explode(F.array(F.expr(search_expr))))
    return sliced.select(*rows.columns, "_slice", F.isnotnull("_cuts").alias("_is_cut"))


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    running: Measures,
    overall: Measures,
    prior_max: Measures,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame, running_frame, full_frame = (
        window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (-1, Window.currentRow, Window.unboundedFollowing)
    )
    return {
        **{
            name: F.sum(F.zeroifnull(value)).over(running_frame)
            for name, value in running.items()
        },
        **{
            name: F.sum(F.zeroifnull(value)).over(full_frame)
            for name, value in overall.items()
        },
        **{
            name: F.max(value).over(preceding_frame)
            for name, value in prior_max.items()
        },
    }


def scan_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    *,
    position: str | None = None,
    running: Measures | None = None,
    overall: Measures | None = None,
    highest_before: Measures | None = None,
    groups_fit: bool = False,
) -> DataFrame:
    """Add the requested window columns, computed per group in ascending `order_by` order.

    position        1-based row number within the group
    running         cumulative sums including the current row, 0 if there are no values
    overall         sums over the whole group, 0 if there are no values
    highest_before  maxima over the preceding rows, null if there are none

    Negate a numeric column to sort descending. `rows` is read four times, so it must be deterministic
    and should ideally be an aggregate or a materialized table. Slicing is skipped if the whole input
    fits in one task, or if the caller sets `groups_fit` to indicate that each group does.
    """
    running = {**({position: F.lit(1)} if position else {}), **(running or {})}
    overall, prior_max = dict(overall or {}), dict(highest_before or {})
    if groups_fit or storage.fits_in_tasks(rows, 1):
        return rows.withColumns(
            _build_window_columns(group_keys, order_by, running, overall, prior_max)
        )

    sliced = _assign_range_slices(rows, group_keys, order_by)
    slice_keys = [*group_keys, "_slice"]
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_slice_aggs = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *(F.sum(name).over(group_window).alias(name) for name in overall),
        *(F.max(name).over(preceding_window).alias(name) for name in prior_max),
    )
    slice_offsets = (
        sliced.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(
            *(F.sum(value).alias(name) for name, value in (running | overall).items()),
            *(F.max(value).alias(name) for name, value in prior_max.items()),
        )
        .select(F.struct(*slice_keys).alias("_key"), cross_slice_aggs.alias("_carry"))
    )
    merged_columns = {
        **{name: F.col(name) + F.zeroifnull(f"_carry.{name}") for name in running},
        **{name: F.coalesce(f"_carry.{name}", name) for name in overall},
        **{name: F.greatest(f"_carry.{name}", name) for name in prior_max},
    }
    return (
        sliced.withColumns(
            _build_window_columns(slice_keys, order_by, running, overall, prior_max)
        )
        .withColumn("_key", F.struct(*slice_keys))
        .join(F.broadcast(slice_offsets), "_key", "left")
        .select(
            *rows.columns,
            *(value.alias(name) for name, value in merged_columns.items()),
        )
    )


def with_row_number(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnLike], **kwargs
) -> DataFrame:
    """Add the row number within each group as the int column `seq`, passing `kwargs` to `scan_groups`."""
    ranked = scan_groups(rows, group_keys, order_by, position="seq", **kwargs)
    return ranked.withColumn("seq", F.col("seq").cast("int"))


def exact_medians(
    rows: DataFrame, group_keys: Sequence[str], value: ColumnLike
) -> DataFrame:
    """Return the count (`size`) and `median` of each group's non-null values, averaging the middle two if even.

    The result is materialized so that a join back to `rows` is planned with accurate size statistics.
    """
    counts = (
        rows.filter(as_column(value).isNotNull())
        .groupBy(*group_keys, as_column(value).alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    cumulative = scan_groups(
        counts,
        group_keys,
        ["value"],
        running={"through": "copies"},
        overall={"size": "copies"},
    )
    running_count = F.col("through")
    size = F.col("size")
    middle_values = cumulative.filter(
        (running_count * 2 >= size) & ((running_count - F.col("copies")) * 2 <= size)
    )
    median = (F.min("value") + F.max("value")) / 2
    return storage.materialize(
        middle_values.groupBy(*group_keys, "size").agg(median.alias("median"))
    )
