"""Outlier trimming of duration series by daily quantiles, and related reports.

A *series* table has non-null key columns, a ``time`` and a numeric ``value``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.operators.lookup import lookup
from taktwerk.operators.quantiles import exact_quantiles, value_counts

SERIES_KEYS = ("machine_id", "name")

# For values from the same day, comparing with an interpolated quantile is equivalent to comparing
# with the nearest observed value at or outside it. Using the observed value avoids rounding errors.
_INSIDE_BAND_SQL = "value > lower_floor AND value < upper_ceil"


@dataclass(frozen=True)
class QuantileBand:
    """The lower and upper quantiles used as outlier thresholds."""

    lower: float = 0.01
    upper: float = 0.99

    def __post_init__(self) -> None:
        if not 0 <= self.lower <= self.upper <= 1:
            raise ValueError("the quantiles must satisfy 0 <= lower <= upper <= 1")

    def quantiles(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute each group's ``lower``, ``median`` and ``upper`` quantiles from value counts."""
        probabilities = {"lower": self.lower, "median": 0.5, "upper": self.upper}
        return exact_quantiles(counts, keys, probabilities)


def cycles_to_series(cycles: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Convert cycles to series, with the start as ``time`` and the duration as ``value``."""
    return cycles.selectExpr(*keys, "x_time AS time", "duration_ms AS value")


def with_day(series: DataFrame) -> DataFrame:
    """Drop rows with a missing time or value, and add the calendar date as ``day``."""
    valid_rows = series.filter(
        "time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)"
    )
    return valid_rows.selectExpr("*", "date(time) AS day")


def trim_daily(
    series: DataFrame,
    band: QuantileBand = QuantileBand(),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Keep the rows whose value is strictly inside the band of their series and calendar day.

    Each day's minimum and maximum values are always dropped. The input is scanned twice.
    """
    valid_rows = with_day(series)
    with_bounds = lookup(
        valid_rows,
        _compute_daily_bounds(valid_rows, band, keys),
        [*keys, "day"],
        "inner",
    )
    return with_bounds.filter(_INSIDE_BAND_SQL).select(series.columns)


def find_daily_outliers(
    series: DataFrame,
    band: QuantileBand = QuantileBand(),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the rows that :func:`trim_daily` drops, with a ``reason``: missing, low or high."""
    bounds = _compute_daily_bounds(with_day(series), band, keys)
    reason_sql = """
        CASE WHEN time IS NULL OR value IS NULL OR isnan(value) THEN 'missing'
             WHEN value <= lower_floor THEN 'low'
             WHEN value >= upper_ceil THEN 'high' END AS reason"""
    with_bounds = lookup(
        series.selectExpr("*", "date(time) AS day"), bounds, [*keys, "day"]
    )
    return with_bounds.selectExpr(*series.columns, reason_sql).filter(
        "reason IS NOT NULL"
    )


def compute_daily_bands(
    series: DataFrame,
    band: QuantileBand = QuantileBand(),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute the band, median and trimmed count, sum, mean and variance per series and day."""
    daily_keys = [*keys, "day"]
    valid_rows = with_day(series)
    stat_cols = ["n_rows", "lower", "median", "upper"]
    bands = band.quantiles(value_counts(valid_rows, daily_keys), daily_keys)
    with_bounds = lookup(
        valid_rows,
        bands.select(*daily_keys, *stat_cols, "lower_floor", "upper_ceil"),
        daily_keys,
        "inner",
    )
    return (
        with_bounds.selectExpr(
            "*", f"if({_INSIDE_BAND_SQL}, double(value), NULL) AS kept"
        )
        .groupBy(daily_keys)
        .agg(
            *[F.expr(f"max({name}) AS {name}") for name in stat_cols],
            F.expr("count(kept) AS n_kept"),
            F.expr("sum(kept) AS kept_sum"),
            F.expr("avg(kept) AS kept_mean"),
            F.expr("var_pop(kept) AS kept_variance"),
        )
    )


def compute_daily_drift(
    series: DataFrame,
    band: QuantileBand = QuantileBand(),
    keys: Sequence[str] = SERIES_KEYS,
    baseline_days: int = 7,
) -> DataFrame:
    """Compare each day's trimmed mean with that of the previous ``baseline_days`` calendar days."""
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = F.sum("kept_sum").over(trailing_window) / F.sum("n_kept").over(
        trailing_window
    )
    return (
        compute_daily_bands(series, band, keys)
        .filter("n_kept > 0")
        .withColumn("baseline", baseline)
        .selectExpr(*keys, "day", "n_kept", "kept_mean AS mean", "baseline")
        .selectExpr("*", "try_divide(mean, baseline) AS ratio")
    )


def compute_daily_summary(
    series: DataFrame, keys: Sequence[str] = SERIES_KEYS, n_tasks: int | None = None
) -> DataFrame:
    """Compute the untrimmed count, min, median, mean and max per series and day.

    ``n_tasks`` sets the parallelism for counting and sorting; None lets Spark choose.
    """
    daily_keys = [*keys, "day"]
    counts = value_counts(with_day(series), daily_keys, n_tasks)
    stats = exact_quantiles(counts, daily_keys, {"median": 0.5}, n_tasks)
    return stats.select(*daily_keys, "n_rows", "smallest", "median", "mean", "largest")


def compute_overall_bands(
    series: DataFrame,
    band: QuantileBand = QuantileBand(),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute the exact band ``(lower, upper)`` of each series across all days."""
    counts = value_counts(with_day(series), keys)
    return band.quantiles(counts, keys).select(*keys, "lower", "upper")


def estimate_bands(
    series: DataFrame,
    band: QuantileBand = QuantileBand(),
    keys: Sequence[str] = SERIES_KEYS,
    relative_error: float = 0.0002,
) -> DataFrame:
    """Estimate each series' band and median across all days in one pass, using mergeable sketches.

    The rank error of an estimate is at most ``relative_error`` times the length of the series.
    """
    probabilities = [float(band.lower), 0.5, float(band.upper)]
    approx_quantiles = F.percentile_approx(
        F.col("value").cast("double"), probabilities, round(1 / relative_error)
    )
    return (
        with_day(series)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), approx_quantiles.alias("q"))
        .selectExpr(*keys, "n_rows", "q[0] AS lower", "q[1] AS median", "q[2] AS upper")
    )


def filter_outside_bands(
    series: DataFrame, bands: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return batch or streaming rows strictly outside their series' band, labelled by ``side``."""
    return (
        lookup(with_day(series), bands, keys, "inner")
        .filter("value < lower OR value > upper")
        .selectExpr(
            *series.columns,
            "lower",
            "upper",
            "if(value < lower, 'low', 'high') AS side",
        )
    )


def _compute_daily_bounds(
    df: DataFrame, band: QuantileBand, keys: Sequence[str]
) -> DataFrame:
    daily_keys = [*keys, "day"]
    return band.quantiles(value_counts(df, daily_keys), daily_keys).select(
        *daily_keys, "lower_floor", "upper_ceil"
    )
