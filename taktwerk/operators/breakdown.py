"""Break machine cycles down into motions and idle time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.operators.ranking import (
    range_partition_and_sort,
    spread,
    with_preceding_max,
    with_following_min,
)
from taktwerk.runtime.scratch import materialize


def break_down_cycles(
    boundaries: DataFrame,
    motions: DataFrame,
    keys: Sequence[str] = ("machine_id",),
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one row per cycle between a machine's consecutive distinct boundary times ``ts``.

    ``motions`` are event pairs with start and end times. Each is assigned to the cycle in which it
    starts, and dropped if it runs past that cycle's end. Each row reports ``n_motions``, the
    longest motion (ties broken by smallest name), and ``idle_ms``, the time with no active motion.

    The data is range-partitioned and sorted to avoid skew from a busy machine or a long cycle.
    ``n_tasks`` is the partition count, ideally the same as that of the fitted timeline; Spark
    chooses it by default.
    """
    boundary_times = boundaries.select(*keys, F.col("ts").alias("x_time")).distinct()
    events = boundary_times.withColumn("is_motion", F.lit(False)).unionByName(
        motions.withColumn("is_motion", F.lit(True)), allowMissingColumns=True
    )
    order_by = ["x_time", "is_motion"]
    boundary = F.expr("if(is_motion, NULL, x_time)")
    events = range_partition_and_sort(materialize(events), [*keys, *order_by], n_tasks)
    events = with_preceding_max(
        events, keys, order_by, boundary, "last_boundary", n_tasks
    )
    events = with_following_min(events, keys, order_by, boundary, "cycle_end", n_tasks)
    events = events.withColumn("cycle_start", F.coalesce(boundary, "last_boundary"))
    is_within_cycle = (
        "cycle_start IS NOT NULL AND coalesce(y_time, x_time) <= cycle_end"
    )
    events = materialize(events.filter(is_within_cycle))

    # Count only the time a motion runs past all earlier ones, so overlaps are not double-counted.
    busy_us = "greatest((y_time - greatest(x_time, busy_until)) div INTERVAL 1 MICROSECOND, 0)"
    longest_motion = (
        "min(if(is_motion, struct(-duration_ms AS negated_ms, name), NULL))"
    )
    cycle_us = "(cycle_end - cycle_start) div INTERVAL 1 MICROSECOND"
    events = with_preceding_max(
        events, keys, order_by, F.col("y_time"), "busy_until", n_tasks
    )
    cycle_keys = [*keys, "cycle_start", "cycle_end"]
    return (
        spread(events, cycle_keys, n_tasks)
        .groupBy(cycle_keys)
        .agg(
            F.expr(f"{cycle_us} div 1000 AS cycle_ms"),
            F.expr("count_if(is_motion) AS n_motions"),
            F.expr(f"{longest_motion}.name AS longest_name"),
            F.expr(f"-{longest_motion}.negated_ms AS longest_ms"),
            F.expr(f"({cycle_us} - sum({busy_us})) div 1000 AS idle_ms"),
        )
    )
