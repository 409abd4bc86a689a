"""Queries on the signal levels in ``signal_log``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.jobs.signal_loads import SNAPSHOT, upsert_snapshot
from taktwerk.operators import edges
from taktwerk.operators.health import compute_signal_statistics
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.timeline import BY_TIME
from taktwerk.plans.loads import split_loads_by_time
from taktwerk.runtime.scratch import new_scratch_path
from taktwerk.sources.state import StateStore
from taktwerk.sources.tables import SIGNAL_COLUMNS, read_table


def read_pair_map(spark: SparkSession, data_dir: str) -> PairMap:
    """Read the plant's mapping of timed motions to signal pairs."""
    return PairMap.from_frame(read_table(spark, data_dir, "pair_map"))


def rising_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rising edge of each signal, without debouncing."""
    return debounced_edges(spark, data_dir, debounce=1)


def debounced_edges(spark: SparkSession, data_dir: str, debounce: int = 3) -> DataFrame:
    """Return rising edges where the signal stays high for ``debounce`` samples, to drop chatter."""
    log_df = read_table(spark, data_dir, "signal_log")
    edges_df = edges.detect_rising_edges(
        log_df, SIGNAL_COLUMNS, BY_TIME.fitted_to(log_df), debounce
    )
    return edges_df.select("sample_id", "signal", "machine_id", "ts")


def signal_health(spark: SparkSession, data_dir: str, debounce: int = 3) -> DataFrame:
    """Compute counts per machine and signal to identify unwired, stuck or chattering signals."""
    log_df = read_table(spark, data_dir, "signal_log")
    stats_df = compute_signal_statistics(
        log_df, SIGNAL_COLUMNS, BY_TIME.fitted_to(log_df), debounce
    )
    is_mapped = (
        F.col("signal").isin(read_pair_map(spark, data_dir).signals).alias("mapped")
    )
    keys = ["machine_id", "signal"]
    return stats_df.select(*keys, is_mapped, *stats_df.drop(*keys).columns)


def signal_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2025-03-15",),
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert loads split on ``arrived_at`` and return each machine's latest signal levels."""
    store = StateStore(spark, state_dir or new_scratch_path(spark, "snapshot"))
    log_df = read_table(spark, data_dir, "signal_log")
    for load_id, load_df in split_loads_by_time(log_df, "arrived_at", cuts).items():
        upsert_snapshot(store, load_id, load_df, SIGNAL_COLUMNS)
    return store.read(SNAPSHOT).select("machine_id", "sample_id", "ts", *SIGNAL_COLUMNS)
