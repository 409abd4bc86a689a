"""Queries on the cycle times stored in ``duration_series``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from taktwerk.jobs.duration_trim import KEPT_ROWS, refresh_trim
from taktwerk.operators.early_warning import WarningRules, compute_early_warnings
from taktwerk.operators.transforms import format_times
from taktwerk.operators.trim import (
    QuantileBand,
    cycles_to_series,
    compute_daily_bands,
    compute_daily_drift,
    find_daily_outliers,
    estimate_bands,
)
from taktwerk.plans.loads import split_loads_by_time
from taktwerk.runtime.scratch import new_scratch_path
from taktwerk.sources.series_files import DURATIONS_LAYOUT, read_series, write_series
from taktwerk.sources.state import StateStore
from taktwerk.sources.tables import read_table


def daily_duration_bands(
    spark: SparkSession, data_dir: str, band: QuantileBand = QuantileBand()
) -> DataFrame:
    """Compute the quantile band, median, and trimmed count and mean per series and day."""
    bands_df = compute_daily_bands(_read_series(spark, data_dir), band).drop(
        "kept_sum", "kept_variance"
    )
    return _with_ms_suffix(bands_df, "lower", "median", "upper", "kept_mean")


def duration_outliers(
    spark: SparkSession, data_dir: str, band: QuantileBand = QuantileBand()
) -> DataFrame:
    """Return the cycles removed by daily quantile trimming, with the reason, for review."""
    outliers_df = find_daily_outliers(_read_series(spark, data_dir), band)
    return outliers_df.withColumnsRenamed({"time": "x_time", "value": "duration_ms"})


def daily_duration_drift(
    spark: SparkSession, data_dir: str, band: QuantileBand = QuantileBand()
) -> DataFrame:
    """Compare each day's trimmed mean with the preceding week's to detect slowing motions."""
    return _with_ms_suffix(
        compute_daily_drift(_read_series(spark, data_dir), band), "mean", "baseline"
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, band: QuantileBand = QuantileBand()
) -> DataFrame:
    """Estimate each series' long-term quantile band and median without sorting its history."""
    return _with_ms_suffix(
        estimate_bands(_read_series(spark, data_dir), band), "lower", "median", "upper"
    )


def cycle_early_warning_model(
    spark: SparkSession, data_dir: str, rules: WarningRules = WarningRules()
) -> DataFrame:
    """Compute each motion's baseline cycle time and current trend, and flag impending failures."""
    return compute_early_warnings(_read_series(spark, data_dir), rules)


def duration_file_store(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2025-02-15",),
    output_dir: str | None = None,
) -> DataFrame:
    """Append each load of durations to a directory of series files and return all stored rows."""
    output_dir = output_dir or new_scratch_path(spark, "durations")
    durations_df = read_table(spark, data_dir, "duration_series")
    for load_df in split_loads_by_time(durations_df, "appended_at", cuts).values():
        write_series(load_df, output_dir, DURATIONS_LAYOUT, append=True)
    stored_df = cycles_to_series(
        read_series(spark, output_dir), ["machine_id", "series", "name"]
    )
    return format_times(stored_df, ["time"])


def trim_refresh_late_rows(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2025-02-11", "2025-02-21"),
    state_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh and return the trimmed series, splitting loads on ``appended_at``."""
    store = StateStore(spark, state_dir or new_scratch_path(spark, "trim-refresh"))
    durations_df = read_table(spark, data_dir, "duration_series")
    for load_id, load_df in split_loads_by_time(
        durations_df, "appended_at", cuts
    ).items():
        refresh_trim(store, load_id, cycles_to_series(load_df))
    return store.read(KEPT_ROWS).drop("day")


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles_to_series(read_table(spark, data_dir, "duration_series"))


def _with_ms_suffix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_ms" for name in columns})
