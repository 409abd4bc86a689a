"""Cycle time queries over ``signal_log`` for the motions defined in ``pair_map``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.jobs.backfill import CHANGES, backfill_cycles
from taktwerk.jobs.signal_loads import append_cycles
from taktwerk.operators.breakdown import break_down_cycles
from taktwerk.operators.cycles import (
    CycleRules,
    compare_policies,
    extract_cycle_events,
    compute_cycle_times,
    with_duration,
)
from taktwerk.operators.pair_map import START, PairMap
from taktwerk.operators.pairing import (
    FIFO,
    LIFO,
    compute_event_balance,
    get_latest_open_starts,
    open_starts,
    pair_events,
    sequence_events,
)
from taktwerk.operators.timeline import BY_TIME, Timeline
from taktwerk.operators.transforms import format_times
from taktwerk.operators.trim import (
    SERIES_KEYS,
    cycles_to_series,
    compute_daily_summary,
    trim_daily,
)
from taktwerk.plans.loads import split_loads_by_time
from taktwerk.plans.signals import read_pair_map
from taktwerk.runtime.scratch import materialize, new_scratch_path
from taktwerk.sources.series_files import (
    TRIMMED_LAYOUT,
    TRIMMED_PREFIX,
    write_open_starts,
    write_series,
)
from taktwerk.sources.state import StateStore
from taktwerk.sources.tables import read_table


def cycle_times_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle times with FIFO pairing, matching each end to the oldest open start."""
    return compute_cycle_times(
        *_read_log_and_pair_map(spark, data_dir), CycleRules(FIFO)
    )


def cycle_times_lifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle times with LIFO pairing, so a missed end does not shift all later pairs."""
    return compute_cycle_times(
        *_read_log_and_pair_map(spark, data_dir), CycleRules(LIFO)
    )


def cycle_times_debounced_bounded(
    spark: SparkSession,
    data_dir: str,
    debounce: int = 3,
    min_ms: int = 100,
    max_ms: int = 5000,
) -> DataFrame:
    """Compute cycles from debounced signals, filtered by duration. A bound of 0 is disabled."""
    return compute_cycle_times(
        *_read_log_and_pair_map(spark, data_dir),
        CycleRules(FIFO, debounce, min_ms, max_ms),
    )


def cycle_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each motion's start and end events with sequence numbers."""
    return sequence_events(*_load_events(spark, data_dir))


def machine_cycle_breakdown(
    spark: SparkSession, data_dir: str, cycle_name: str = "full cycle"
) -> DataFrame:
    """Compute the longest motion and the idle time between consecutive full-cycle starts."""
    events, timeline = _load_events(spark, data_dir)
    events = materialize(events)
    is_cycle = F.col("name") == cycle_name
    motions = with_duration(pair_events(events.filter(~is_cycle), LIFO, timeline))
    boundaries = events.filter(is_cycle & (F.col("io") == START))
    return break_down_cycles(boundaries, motions, n_tasks=timeline.n_tasks)


def open_starts_fifo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the starts left unmatched by FIFO pairing and write one CSV output per machine."""
    return _export_open_starts(spark, data_dir, FIFO, output_dir)


def open_starts_lifo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return and export the starts left unmatched by LIFO pairing: those whose end was missed."""
    return _export_open_starts(spark, data_dir, LIFO, output_dir)


def latest_open_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each motion's latest open start under LIFO pairing, with a count of older ones."""
    return get_latest_open_starts(_load_open_starts(spark, data_dir, LIFO))


def pairing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each motion's start and end counts to detect miswiring and open-start backlogs."""
    return compute_event_balance(*_load_events(spark, data_dir))


def pairing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of FIFO and LIFO pairing for each motion."""
    return compare_policies(*_load_events(spark, data_dir))


def clean_cycles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return outlier-trimmed duration series from the raw log and write one output per series."""
    trimmed = trim_daily(
        materialize(cycles_to_series(cycle_times_fifo(spark, data_dir)))
    )
    output_dir = output_dir or new_scratch_path(spark, "clean-cycles")
    write_series(trimmed, output_dir, TRIMMED_LAYOUT, prefix=TRIMMED_PREFIX)
    return trimmed


def daily_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cycle counts and duration statistics per motion, using LIFO pairing."""
    series = materialize(cycles_to_series(cycle_times_lifo(spark, data_dir)))
    return compute_daily_summary(
        series, n_tasks=BY_TIME.tasks_for(spark, series.count())
    ).selectExpr(
        *SERIES_KEYS,
        "day",
        "n_rows AS n_cycles",
        "smallest AS min_ms",
        "median AS median_ms",
        "mean AS mean_ms",
        "largest AS max_ms",
    )


def resume_cycles_weekly(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2025-03-08", "2025-03-15", "2025-03-22"),
    state_dir: str | None = None,
) -> DataFrame:
    """Extract cycles in weekly incremental loads, each with the ``run_no`` that completed it."""
    log, pair_map = _read_log_and_pair_map(spark, data_dir)
    store = StateStore(spark, state_dir or new_scratch_path(spark, "weekly-cycles"))
    pairs_dir = store.path("pairs")
    for load_id, samples in split_loads_by_time(log, "ts", cuts).items():
        append_cycles(store, load_id, samples, pair_map, pairs_dir)
    return spark.read.parquet(pairs_dir)


def late_delivery_backfill(
    spark: SparkSession,
    data_dir: str,
    cut: str = "2025-03-15",
    state_dir: str | None = None,
) -> DataFrame:
    """Return the inserts and retractions from backfilling data that arrived at or after ``cut``."""
    log, pair_map = _read_log_and_pair_map(spark, data_dir)
    store = StateStore(spark, state_dir or new_scratch_path(spark, "backfill"))
    (initial_id, initial_load), (late_id, late_load) = split_loads_by_time(
        log, "arrived_at", [cut]
    ).items()
    backfill_cycles(store, initial_id, initial_load, initial_load, pair_map)
    backfill_cycles(store, late_id, late_load, log, pair_map)
    return store.read(CHANGES)


def _read_log_and_pair_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PairMap]:
    return read_table(spark, data_dir, "signal_log"), read_pair_map(spark, data_dir)


def _load_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Timeline]:
    log, pair_map = _read_log_and_pair_map(spark, data_dir)
    timeline = BY_TIME.fitted_to(log)
    return extract_cycle_events(log, pair_map, timeline), timeline


def _load_open_starts(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    events, timeline = _load_events(spark, data_dir)
    return open_starts(events, policy, timeline)


def _export_open_starts(
    spark: SparkSession, data_dir: str, policy: str, output_dir: str | None
) -> DataFrame:
    starts = materialize(_load_open_starts(spark, data_dir, policy))
    write_open_starts(starts, output_dir or new_scratch_path(spark, "open-starts"))
    start_events = starts.selectExpr(
        "machine_id", "name", "x_time AS time", f"'{START}' AS io"
    )
    return format_times(start_events, ["time"])
