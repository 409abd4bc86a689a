"""Health metrics for detecting unwired, stuck and chattering signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import quoted
from taktwerk.operators.edges import deduplicate_samples
from taktwerk.operators.timeline import BY_TIME, Timeline


def compute_signal_statistics(
    samples: DataFrame,
    signals: Sequence[str],
    timeline: Timeline = BY_TIME,
    debounce: int = 3,
) -> DataFrame:
    """Compute level counts, rising edge counts and the longest pulse per machine and signal.

    An edge is short if the signal is not 1 for ``debounce`` consecutive samples, so debouncing
    would remove it. ``longest_high`` is measured in samples. Duplicate samples count once.

    Pulse length is derived from ``mark``, which encodes the last sample that was not 1: twice its
    row number, plus 1 if its level was 0 (the pulse began with a true rising edge). Marks increase
    monotonically, so a running maximum forward-fills them, first within slices and then across them.
    """
    preceding_slices = timeline.earlier_slices(separately_for=["signal_no"])
    # A slice starts with ``head`` high samples, which continue a pulse of ``carried`` samples.
    slice_stats = (
        _compute_slice_stats(samples, signals, timeline, debounce)
        .withColumn(
            "n_before", F.coalesce(F.sum("n_samples").over(preceding_slices), F.lit(0))
        )
        .withColumn(
            "mark", F.expr("max(2 * n_before + last_mark)").over(preceding_slices)
        )
        .selectExpr(
            "*",
            "n_before - coalesce(mark, 1) div 2 AS carried",
            "coalesce(mark, 1) % 2 = 1 AS from_low",
        )
    )
    edge_count = "n_rises + int(from_low AND carried = 0 AND head > 0)"
    debounced_count = f"n_lasting + int(from_low AND {debounce} BETWEEN carried + 1 AND carried + head)"
    count_cols = ("n_samples", "n_null", "n_high", "n_other")
    signal = F.get(array_literal(signals), F.col("signal_no")).alias("signal")
    return slice_stats.groupBy(*timeline.keys, signal).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in count_cols],
        F.expr(f"sum({edge_count}) AS n_rises"),
        F.expr(f"sum({edge_count}) - sum({debounced_count}) AS n_short_rises"),
        F.expr("max(greatest(longest, carried + head)) AS longest_high"),
    )


def _compute_slice_stats(
    samples: DataFrame, signals: Sequence[str], timeline: Timeline, debounce: int
) -> DataFrame:
    """Aggregate per slice and signal, covering the pulses whose mark is within the slice."""
    slice_cols = timeline.slice_columns
    slice_window = timeline.in_slice(timeline.position)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    levels = F.expr(f"array({', '.join(map(quoted, signals))}) AS levels")
    marks = {
        f"mark_{i}": F.expr(
            f"max(if(levels[{i}] = 1, NULL, 2 * place + if(levels[{i}] != 0, 0, 1)))"
        ).over(running_window)
        for i in range(len(signals))
    }
    sliced = timeline.slice_samples(samples.select(*timeline.columns, levels))
    return (
        deduplicate_samples(sliced, slice_window)
        .withColumn("place", F.row_number().over(slice_window).cast("long"))
        .withColumns(marks)
        .selectExpr(
            *slice_cols, "place", "levels", f"array({', '.join(marks)}) AS marks"
        )
        .selectExpr("*", "posexplode(marks) AS (signal_no, mark)")
        .selectExpr("*", "levels[signal_no] AS level", "place - mark div 2 AS pulse")
        .groupBy(*slice_cols, "signal_no")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("count_if(level IS NULL) AS n_null"),
            F.expr("count_if(level = 1) AS n_high"),
            F.expr("count_if(level NOT IN (0, 1)) AS n_other"),
            F.expr("count_if(pulse = 1 AND mark % 2 = 1) AS n_rises"),
            F.expr(f"count_if(pulse = {debounce} AND mark % 2 = 1) AS n_lasting"),
            F.expr("count_if(mark IS NULL) AS head"),
            F.expr("max(pulse) AS longest"),
            F.expr("max(mark) AS last_mark"),
        )
    )
