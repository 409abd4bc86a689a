"""Ordering of a machine's samples and events, and their partitioning into slices.

A window partitioned only by machine would send a high-volume machine to a single task. Ordered
computations therefore run in parallel on short slices of the timeline. Only a few rows per slice
are combined per machine to carry signal levels and counts across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from taktwerk.functions.names import not_null_predicate
from taktwerk.functions.times import plant_time_literal, time_bucket
from taktwerk.operators.ranking import (
    deduplicate_rows,
    range_partition_and_sort,
    spread,
)

_SHORT_DELIVERIES_PER_SLICE = 32


class SlicingStrategy(Enum):
    """Strategies for slicing a timeline, from cheapest to most robust against skew.

    Attributes:
        WHOLE: One slice per machine. Use only when every machine is known to have few samples.
        FIXED: Each slice is a fixed time bucket or a fixed range within one delivery. This splits
            up high-volume machines.
        BALANCED: Slices are the range partitions of a distributed sort. They stay evenly sized
            even with a stuck clock, a heavily duplicated sample, or millions of tiny deliveries.
    """

    WHOLE = auto()
    FIXED = auto()
    BALANCED = auto()


@dataclass(frozen=True)
class Timeline:
    """Ordering and partitioning settings for samples. The timestamp column is always ``ts``.

    Attributes:
        keys: Non-null columns that identify a machine. Empty for a single machine.
        delivery: Non-null columns that order a machine's deliveries. Samples and events are sorted
            by delivery first, regardless of their timestamps. Empty to sort by time only.
        position: Columns that order the samples within a delivery. The first is ``ts`` or an
            integer column.
        has_copies: Whether multiple rows can have the same values in all of these columns. Such
            rows are duplicates of one sample and are counted once.
        slicing: The slicing strategy. :meth:`fitted_to` chooses it from the data.
        slice_seconds: Duration of a fixed, time-based slice. :meth:`fitted_to` reduces it if a
            slice would exceed ``task_rows``.
        slice_rows: Size of a fixed slice based on an integer position. Also the maximum size of a
            timeline that is left unsliced.
        max_window_rows: Maximum number of rows per fixed slice, and of fixed slices per machine.
        task_rows: Approximate number of samples per task when sorting samples or their events.
        n_tasks: Number of tasks, or None to let Spark choose. Set by :meth:`fitted_to`.
        bundle: If greater than 1, a fixed slice spans this many consecutive values of the last
            delivery column (an integer) instead of part of one delivery. :meth:`fitted_to` sets it
            when deliveries are so small that carrying state between them would dominate the cost.

    The last seven attributes affect only how work is distributed, never the result.
    """

    keys: tuple[str, ...] = ("machine_id",)
    delivery: tuple[str, ...] = ()
    position: tuple[str, ...] = ("ts", "sample_id")
    has_copies: bool = True
    slicing: SlicingStrategy = SlicingStrategy.FIXED
    slice_seconds: int = 900
    slice_rows: int = 65_536
    max_window_rows: int = 1_000_000
    task_rows: int = 500_000
    n_tasks: int | None = None
    bundle: int = 1

    @property
    def order(self) -> tuple[str, ...]:
        """The sort order of one machine's samples."""
        return (*self.delivery, *self.position)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that identify a sample, plus its timestamp."""
        return _deduplicate_names(*self.keys, *self.order, "ts")

    @property
    def motion(self) -> tuple[str, ...]:
        """The columns that identify one motion of one machine."""
        return (*self.keys, "name")

    @property
    def slice_order(self) -> tuple[str, ...]:
        """The sort order of one machine's slices."""
        prefix_cols = self.delivery[:-1] if self.bundle > 1 else self.delivery
        return (
            (*prefix_cols, "slice")
            if self.slicing is SlicingStrategy.FIXED
            else ("slice",)
        )

    @property
    def slice_columns(self) -> tuple[str, ...]:
        """The columns that identify a slice, led by a non-constant one for faster sorting."""
        varying_cols = [name for name in self.slice_order if name != "run_no"]
        return _deduplicate_names(*varying_cols, *self.keys, *self.slice_order)

    def run_by_run(self) -> "Timeline":
        """Return a copy that sorts by ``run_no`` first, then by the existing order."""
        return replace(self, delivery=("run_no", *self.delivery))

    def fitted_to(self, samples: DataFrame) -> "Timeline":
        """Return a copy with enough tasks and the cheapest slicing that keeps every window small.

        Eagerly counts the samples per slice in one pass. If a machine's sample rate is so high
        that a slice exceeds ``task_rows``, further passes try shorter slices while that helps.
        """
        fitted, peak_rows = self._measured(samples)
        seconds = self.slice_seconds
        while (
            fitted.slicing is not SlicingStrategy.WHOLE
            and peak_rows > self.task_rows
            and seconds > 1
        ):
            # Target half of task_rows to leave headroom for bursts of samples.
            seconds = max(1, seconds * self.task_rows // (2 * peak_rows))
            candidate, candidate_peak_rows = replace(
                self, slice_seconds=seconds
            )._measured(samples)
            if candidate_peak_rows >= peak_rows:
                break
            peak_rows = candidate_peak_rows
            if candidate.slicing is SlicingStrategy.FIXED:
                fitted = candidate
        return fitted

    def tasks_for(self, spark: SparkSession, n_rows: int) -> int | None:
        """Return the task count for ``n_rows`` rows, or None if one task per core is enough."""
        cores = spark.sparkContext.defaultParallelism
        tasks_per_core = ceil(n_rows / (cores * self.task_rows))
        return cores * tasks_per_core if tasks_per_core > 1 else None

    def spread(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Repartition into ``n_tasks`` for per-group processing. Groups must not span machines."""
        columns = (
            self.keys
            if self.slicing is SlicingStrategy.WHOLE
            else _deduplicate_names(*group_cols)
        )
        return spread(df, columns, self.n_tasks)

    def fixed_slice(self, column: str) -> Column:
        """Return the fixed slice ID, a non-decreasing function of ``ts`` or an integer column."""
        if column != "ts":
            return F.expr(f"{column} div {self.slice_rows}")
        # Sliced queries reuse one shuffle in two branches. With a nullable slice column, the
        # optimizer would add a filter to only one branch, which would prevent exchange reuse.
        return F.coalesce(
            time_bucket(F.col("ts"), self.slice_seconds),
            plant_time_literal("1970-01-01"),
        )

    def slice_samples(self, samples: DataFrame) -> DataFrame:
        """Drop samples without a timestamp and add ``slice``. Duplicates always share a slice."""
        samples = samples.filter(self._is_placed())
        if self.slicing is SlicingStrategy.BALANCED and self.has_copies:
            # run_no may be constant. Spark drops constant grouping keys, forcing another shuffle.
            dedup_keys = [name for name in self.columns if name != "run_no"]
            samples = deduplicate_rows(samples, dedup_keys, self.n_tasks)
        return self._sliced(samples, self.keys, self.position)

    def slice_events(self, events: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add ``slice`` to the events. ``order_by`` sorts within a delivery, timestamp first."""
        return self._sliced(
            events.filter(self._is_placed("name")), self.motion, order_by
        )

    def in_slice(
        self, order_by: Sequence[str], separately_for: Sequence[str] = ()
    ) -> WindowSpec:
        """Return a window partitioned by slice and ordered by delivery, then ``order_by``."""
        partition_cols = _deduplicate_names(*self.slice_columns, *separately_for)
        delivery_cols = [name for name in self.delivery if name not in partition_cols]
        return Window.partitionBy(*partition_cols).orderBy(*delivery_cols, *order_by)

    def earlier_slices(self, separately_for: Sequence[str]) -> WindowSpec:
        """Return a window over a machine's preceding slices. Expects one row per slice."""
        window = Window.partitionBy(*self.keys, *separately_for).orderBy(
            *self.slice_order
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _measured(self, samples: DataFrame) -> tuple["Timeline", int]:
        """Return the best timeline for this slice duration and the largest time bucket's size."""
        bucketed = samples.filter(self._is_placed()).withColumn(
            "slice", self.fixed_slice("ts")
        )
        slice_counts = bucketed.groupBy("slice", *self.keys, *self.delivery).count()
        bundle_size, bundle_rows = 1, F.col("count")
        if self.delivery and isinstance(
            slice_counts.schema[self.delivery[-1]].dataType, IntegralType
        ):
            bundle_size = _SHORT_DELIVERIES_PER_SLICE
            bundle_window = Window.partitionBy(
                *self.keys, *self.delivery[:-1], self._bundled(bundle_size)
            )
            bundle_rows = F.sum("count").over(bundle_window)
        machine_stats = (
            slice_counts.withColumn("n_bundle", bundle_rows)
            .groupBy(*self.keys)
            .agg(
                F.expr("sum(count) AS n_rows"),
                F.expr("max(count) AS n_fullest"),
                F.expr("count(*) AS n_slices"),
                F.expr("max(n_bundle) AS n_bundle"),
            )
        )
        stats = machine_stats.select(
            *map(F.max, ["n_rows", "n_fullest", "n_slices", "n_bundle"]),
            *map(F.sum, ["n_rows", "n_slices"]),
        ).first()
        max_machine_rows, peak_rows, max_slices, max_bundle_rows, n_rows, n_slices = (
            n or 0 for n in stats
        )
        timeline = replace(
            self, n_tasks=self.tasks_for(samples.sparkSession, n_rows), bundle=1
        )
        if max_machine_rows <= self.slice_rows:
            return replace(timeline, slicing=SlicingStrategy.WHOLE), peak_rows
        if max(peak_rows, max_slices) > self.max_window_rows:
            return replace(timeline, slicing=SlicingStrategy.BALANCED), peak_rows
        has_small_slices = n_rows * bundle_size <= n_slices * self.slice_rows
        bundles_fit = max_bundle_rows <= min(self.task_rows, self.max_window_rows)
        bundle_size = bundle_size if has_small_slices and bundles_fit else 1
        return (
            replace(timeline, slicing=SlicingStrategy.FIXED, bundle=bundle_size),
            peak_rows,
        )

    def _is_placed(self, *extra_cols: str) -> str:
        return not_null_predicate((*self.keys, *self.delivery, "ts", *extra_cols))

    def _bundled(self, n_deliveries: int) -> Column:
        return F.expr(f"coalesce({self.delivery[-1]} div {n_deliveries}, 0)")

    def _sliced(
        self, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        if self.slicing is SlicingStrategy.WHOLE:
            return df.withColumn("slice", F.lit(0))
        if self.slicing is SlicingStrategy.BALANCED:
            partitioned = range_partition_and_sort(
                df, (*group_cols, *self.delivery, *order_by), self.n_tasks
            )
            return partitioned.drop("_place").withColumnRenamed("_range", "slice")
        if self.bundle > 1:
            return df.withColumn("slice", self._bundled(self.bundle))
        return df.withColumn("slice", self.fixed_slice(order_by[0]))


def _deduplicate_names(*names: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(names))


BY_TIME = Timeline()
BY_DELIVERY = Timeline(delivery=("arrived_at",), position=("sample_id",))
BY_FILE = Timeline(delivery=("file_no",), position=("line_no",), has_copies=False)
