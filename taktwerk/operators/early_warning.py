"""Detect wear from upward drift in a motion's trimmed cycle times."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.operators.trim import SERIES_KEYS, QuantileBand, compute_daily_bands
from taktwerk.runtime.scratch import materialize

_MIN_ROWS_FOR_MEDIAN = 3


@dataclass(frozen=True)
class WarningRules:
    """Thresholds for slowdown warnings.

    Attributes:
        learning_days: Days with data needed to establish a series' best sustained level.
        recent_days: Trailing calendar days, after the learning period, compared with the baseline.
        min_z: Minimum number of standard errors by which the recent mean must exceed the baseline.
        min_slowdown: Minimum relative slowdown, so long series are not flagged for tiny changes.
        limit_slowdown: Relative slowdown at which the motion is considered to be failing.
        horizon_days: Warn if the limit is projected to be reached within this many days.
        episode_days: Minimum number of past days above the limit to report an episode.
    """

    learning_days: int = 7
    recent_days: int = 7
    min_z: float = 4.0
    min_slowdown: float = 0.03
    limit_slowdown: float = 0.25
    horizon_days: int = 30
    episode_days: int = 3


def compute_early_warnings(
    series: DataFrame,
    rules: WarningRules = WarningRules(),
    band: QuantileBand = QuantileBand(),
    keys: Sequence[str] = SERIES_KEYS,
    as_of_date: date | None = None,
) -> DataFrame:
    """Return one row per series with its baseline, trend and status, using its full history.

    Each day is represented by its median, even if trimming removes all its rows, and weighted by
    its cycle count. The baseline (``normal_ms``) is the mean of all earlier days no slower than the
    series' best sustained level, so gradual wear does not shift it. A weighted linear regression
    after the last baseline day gives ``current_ms``, ``slope_ms_per_day`` and ``days_to_limit``.

    The first matching status applies: ``learning`` without recent days; ``silent`` without a cycle
    in the days before ``as_of_date``, by default the day on which most series end; for a significant
    slowdown ``alarm`` at the limit, ``warning`` if the trend reaches it within the horizon, or else
    ``watch``; ``recovered`` after an episode above the limit; otherwise ``normal``.
    """
    daily_stats = materialize(compute_daily_bands(series, band, keys))
    if as_of_date is None:
        last_days = daily_stats.groupBy(*keys).agg(F.max("day").alias("day"))
        as_of_date = last_days.agg(F.mode("day", deterministic=True)).first()[0]

    summary = (
        _classify_days(daily_stats, rules, keys)
        .groupBy(*keys)
        .agg(
            F.expr("max(day) AS last_day"),
            F.expr("count(*) AS n_days"),
            F.expr("count_if(is_failing) AS n_failing_days"),
            F.expr("sum(n_rows) FILTER (WHERE is_normal) AS n_normal"),
            F.expr("sum(n_rows) FILTER (WHERE is_recent) AS n_recent"),
            F.expr(f"{_weighted_mean_sql('level', 'is_normal')} AS normal_ms"),
            F.expr(
                "coalesce(sqrt(median(kept_variance) FILTER (WHERE is_normal)), 0) AS normal_sd_ms"
            ),
            F.expr(f"{_weighted_mean_sql('level', 'is_recent')} AS recent_ms"),
            F.expr(f"{_weighted_mean_sql('t', 'in_trend')} AS t"),
            F.expr(f"{_weighted_mean_sql('level', 'in_trend')} AS v"),
            F.expr(f"{_weighted_mean_sql('t * t', 'in_trend')} AS tt"),
            F.expr(f"{_weighted_mean_sql('t * level', 'in_trend')} AS tv"),
        )
    )

    # The standard error of a median is sqrt(pi / 2) times that of a mean.
    standard_error = "normal_sd_ms * sqrt(pi() / 2 * (1 / n_normal + 1 / n_recent))"
    headroom = f"{_upper_threshold_sql('normal_ms', rules.limit_slowdown)} - greatest(current_ms, recent_ms)"
    days_to_limit = f"""
        CASE WHEN NOT is_slower THEN NULL
             WHEN {headroom} <= 0 THEN 0
             WHEN slope_ms_per_day > 0 THEN ({headroom}) / slope_ms_per_day END"""
    status = f"""
        CASE WHEN recent_ms IS NULL THEN 'learning'
             WHEN days_silent >= {rules.recent_days} THEN 'silent'
             WHEN days_to_limit = 0 THEN 'alarm'
             WHEN days_to_limit <= {rules.horizon_days} THEN 'warning'
             WHEN is_slower THEN 'watch'
             WHEN n_failing_days >= {rules.episode_days} THEN 'recovered'
             ELSE 'normal' END"""
    derived_cols = {
        "slope_ms_per_day": "try_divide(tv - t * v, tt - t * t)",
        "current_ms": "v - t * coalesce(slope_ms_per_day, 0)",
        "slowdown": "try_divide(recent_ms - normal_ms, abs(normal_ms))",
        "z_score": f"try_divide(recent_ms - normal_ms, {standard_error})",
        "is_slower": f"""recent_ms - normal_ms > greatest(
            {rules.min_z} * {standard_error}, {rules.min_slowdown} * abs(normal_ms))""",
        "days_to_limit": days_to_limit,
        "status": status,
    }
    summary = summary.withColumn(
        "days_silent", F.datediff(F.lit(as_of_date).cast("date"), "last_day")
    )
    for name, expr in derived_cols.items():
        summary = summary.withColumn(name, F.expr(expr))
    metric_cols = (
        "last_day",
        "n_days",
        "n_failing_days",
        "normal_ms",
        "normal_sd_ms",
        "recent_ms",
    )
    return summary.select(*keys, *metric_cols, *derived_cols).drop("is_slower")


def _classify_days(
    daily_stats: DataFrame, rules: WarningRules, keys: Sequence[str]
) -> DataFrame:
    """Add each day's ``level``, offset ``t`` from the last day (<= 0) and classification flags."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_window = day_window.rowsBetween(1 - rules.learning_days, 0)
    has_min_rows = f"n_rows >= {_MIN_ROWS_FOR_MEDIAN}"
    # The median of one or two cycles may reflect a stoppage, so clamp it around the series median.
    clamped = f"least(greatest(median, {_upper_threshold_sql('usual', -1)}), {_upper_threshold_sql('usual', 1)})"
    is_window_end = f"NOT is_recent AND (day_no >= {rules.learning_days} OR t = 0)"
    noise = "2 * sqrt(pi() / 2 * coalesce(kept_variance, 0) / n_rows)"
    tolerance = f"least({noise}, {rules.min_slowdown} * abs(best))"
    derived_cols = {
        "day_no": F.row_number().over(day_window),
        "t": F.datediff("day", F.max("day").over(full_window)).cast("double"),
        "usual": F.percentile("median", 0.5).over(full_window),
        "level": F.expr(f"if({has_min_rows}, median, {clamped})"),
        "is_recent": F.expr(
            f"day_no > {rules.learning_days} AND t > -{rules.recent_days}"
        ),
        "sustained": F.expr("sum(n_rows * level)").over(rolling_window)
        / F.sum("n_rows").over(rolling_window),
        "best": F.expr(f"min(if({is_window_end}, sustained, NULL))").over(full_window),
        "is_normal": F.expr(
            f"NOT is_recent AND level <= {_upper_threshold_sql('best', rules.min_slowdown / 2)} + {tolerance}"
        ),
        "is_failing": F.expr(
            f"{has_min_rows} AND level > {_upper_threshold_sql('best', rules.limit_slowdown)}"
        ),
        "in_trend": F.col("t")
        > F.expr("max(if(is_normal, t, NULL))").over(full_window),
    }
    for name, expr in derived_cols.items():
        daily_stats = daily_stats.withColumn(name, expr)
    return daily_stats


def _upper_threshold_sql(level: str, fraction: float) -> str:
    return f"({level} + {fraction} * abs({level}))"


def _weighted_mean_sql(value: str, condition: str) -> str:
    return f"sum(n_rows * {value}) FILTER (WHERE {condition}) / sum(n_rows) FILTER (WHERE {condition})"
