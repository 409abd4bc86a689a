"""Row numbers, running totals and order statistics without a single-partition bottleneck."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import not_null_predicate, quoted
from taktwerk.runtime.scratch import materialize

_BUCKET_BITS = 10
_SORTABLE_ROWS = 50_000


def spread(
    df: DataFrame, partition_by: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Repartition into ``n_tasks`` ahead of a window, aggregation or join on ``partition_by``.

    If ``n_tasks`` is None, partitioning is left to Spark. It sizes partitions by compressed bytes,
    so highly compressible data can put millions of rows in one task.
    """
    return df.repartition(n_tasks, *partition_by) if n_tasks and partition_by else df


def deduplicate_rows(
    df: DataFrame, partition_by: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Drop duplicate rows, repartitioning into ``n_tasks`` with :func:`spread`.

    Rows are first deduplicated per source partition, so a heavily repeated row does not cause skew.
    """
    if n_tasks:
        tagged_df = df.withColumn("_origin", F.spark_partition_id())
        df = (
            spread(tagged_df, [*partition_by, "_origin"], n_tasks)
            .distinct()
            .drop("_origin")
        )
    return spread(df, partition_by, n_tasks).distinct()


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], n_ranges: int | None = None
) -> DataFrame:
    """Sort ascending, nulls last, adding partition ID ``_range`` and a ``_place`` counter within it.

    Spark samples the range boundaries, so partitions are balanced even for skewed values; ties are
    split by source partition. The result is materialized because re-evaluation could choose
    different boundaries. Without ``n_ranges``, Spark also chooses the number of partitions.
    """
    sort_columns = [F.asc_nulls_last(quoted(name)) for name in order_by]
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    sort_columns = [*sort_columns, "_origin"]
    if n_ranges:
        sorted_df = tagged_df.repartitionByRange(
            n_ranges, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    else:
        sorted_df = tagged_df.orderBy(*sort_columns)
    numbered_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    return materialize(numbered_df.drop("_origin"))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number, ordered ascending with nulls last."""
    sorted_df = range_partition_and_sort(df, order_by)
    range_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, rows_before = {}, 0
    for range_id, first_row_id, n_rows in range_stats:
        offsets[range_id] = rows_before + 1 - first_row_id
        rows_before += n_rows
    offset_array = array_literal(
        (offsets.get(n) for n in range(max(offsets, default=0) + 1)), "bigint"
    )
    row_number = F.col("_place") + F.get(offset_array, F.col("_range"))
    return sorted_df.withColumn(name, row_number).drop("_range", "_place")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order_by: Sequence[str],
    weight: str | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add each group's cumulative weight through the current row (``so_far``) and its ``total``.

    Each row has weight 1 unless a ``weight`` column is given. ``slice_expr`` splits groups into
    slices that are summed in parallel, and must be non-decreasing along ``order_by``. Neither it
    nor the keys may be null. See :func:`spread` for ``n_tasks``.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    slice_keys = [*keys, "_slice"]
    # Filter nulls here for both plan branches so they can reuse any shuffle that produced ``df``.
    sliced_df = spread(
        df.withColumn("_slice", slice_expr).filter(not_null_predicate(slice_keys)),
        slice_keys,
        n_tasks,
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    group_window = cross_slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced_df.groupBy(slice_keys)
        .agg(F.sum(row_weight).alias("_weight"))
        .select(
            *slice_keys,
            (F.sum("_weight").over(cross_slice_window) - F.col("_weight")).alias(
                "_before"
            ),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.withColumn("_within", F.sum(row_weight).over(running_window))
        .join(slice_offsets.hint("merge"), slice_keys)
        .selectExpr(*map(quoted, df.columns), "_before + _within AS so_far", "total")
    )


def with_preceding_max(
    sorted_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add the per-group max over preceding rows to :func:`range_partition_and_sort` output."""
    return _with_running_extreme(
        sorted_df, keys, order_by, value, name, F.max, F.asc, n_tasks
    )


def with_following_min(
    sorted_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add the per-group min over following rows to :func:`range_partition_and_sort` output."""
    return _with_running_extreme(
        sorted_df, keys, order_by, value, name, F.min, F.desc, n_tasks
    )


def nth_smallest(
    df: DataFrame, order_by: Sequence[str], n: int | Callable[[int], int]
) -> Row | None:
    """Return the ``order_by`` values of the n-th smallest row (1-based), or None if out of range.

    ``n`` may be a function of the row count, which avoids a separate count.

    The first column must be a non-null integer with few duplicates. Each pass builds a histogram
    of about a thousand buckets over the remaining range and narrows to the bucket containing the
    n-th row, so no input rows are shuffled and a trillion rows take three or four passes.
    """
    df = df.select(*map(quoted, order_by))
    key = F.col(quoted(order_by[0])).cast("bigint")
    low, high, n_rows = df.agg(F.min(key), F.max(key), F.count("*")).first()
    n = n(n_rows) if callable(n) else n
    if not 1 <= n <= n_rows:
        return None
    while n_rows > _SORTABLE_ROWS and low < high:
        shift = max(0, (high - low).bit_length() - _BUCKET_BITS)
        buckets = (
            df.filter(key.between(low, high)).groupBy(F.shiftright(key, shift)).count()
        )
        for bucket, n_rows in sorted(buckets.collect()):
            if n <= n_rows:
                low = bucket << shift
                high = ((bucket + 1) << shift) - 1
                break
            n -= n_rows
    return (
        df.filter(key.between(low, high))
        .orderBy(*map(quoted, order_by))
        .offset(n - 1)
        .first()
    )


def _with_running_extreme(
    sorted_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    agg_fn: Callable[[Column], Column],
    sort_direction: Callable[[str], Column],
    n_tasks: int | None,
) -> DataFrame:
    """Add a running min or max, seeding each range with one row aggregating the preceding ranges."""

    def aggregate_preceding(partition_by: Sequence[str], *sort_columns: Column):
        window = Window.partitionBy(*partition_by).orderBy(*sort_columns)
        return agg_fn(F.col("_value")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    range_keys = [*keys, "_range"]
    data_rows = sorted_df.withColumns({"_value": value, "_is_own": F.lit(True)})
    seed_rows = (
        data_rows.groupBy(range_keys)
        .agg(agg_fn(F.col("_value")).alias("_value"))
        .withColumns(
            {
                "_value": aggregate_preceding(keys, sort_direction("_range")),
                "_is_own": F.lit(False),
            }
        )
    )
    return (
        spread(
            data_rows.unionByName(seed_rows, allowMissingColumns=True),
            range_keys,
            n_tasks,
        )
        .withColumn(
            name,
            aggregate_preceding(
                range_keys, F.asc("_is_own"), *map(sort_direction, order_by)
            ),
        )
        .filter("_is_own")
        .drop("_value", "_is_own")
    )
