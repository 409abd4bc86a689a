"""DuckDB SQL equivalents of the queries in :mod:`taktwerk.plans.durations`.

Quantiles are computed as integers scaled by 100 so that comparisons against them are exact.
"""


def _scaled_quantile_sql(percentile: int) -> str:
    lower = f"v[{percentile} * (len(v) - 1) // 100 + 1]"
    upper = f"v[({percentile} * (len(v) - 1) + 99) // 100 + 1]"
    return f"100 * {lower} + {percentile} * (len(v) - 1) % 100 * ({upper} - {lower})"


QUANTILES = f"""
    {_scaled_quantile_sql(1)} AS lower_100,
    {_scaled_quantile_sql(50)} AS median_100,
    {_scaled_quantile_sql(99)} AS upper_100"""


def daily_band_ctes(cycles_table: str) -> str:
    """Build CTEs ending in ``banded``: complete rows with their daily band and a ``kept`` flag."""
    return f"""
dated AS (
    SELECT *, x_time::DATE AS day FROM {cycles_table}
    WHERE x_time IS NOT NULL AND duration_ms IS NOT NULL
),
bands AS (
    SELECT machine_id, name, day, {QUANTILES}
    FROM (SELECT machine_id, name, day, list_sort(list(duration_ms)) AS v FROM dated GROUP BY ALL)
),
banded AS (
    SELECT *, 100 * duration_ms > lower_100 AND 100 * duration_ms < upper_100 AS kept
    FROM dated JOIN bands USING (machine_id, name, day)
)"""


_DAILY_BAND_CTES = daily_band_ctes("duration_series")

DAILY_BANDS = f"""
WITH {_DAILY_BAND_CTES}
SELECT machine_id, name, day, count(*) AS n_rows,
    min(lower_100) / 100 AS lower_ms,
    min(median_100) / 100 AS median_ms,
    min(upper_100) / 100 AS upper_ms,
    count(*) FILTER (WHERE kept) AS n_kept,
    avg(duration_ms) FILTER (WHERE kept) AS kept_mean_ms
FROM banded
GROUP BY ALL
"""

OUTLIERS = f"""
WITH {_DAILY_BAND_CTES}
SELECT machine_id, name, x_time, duration_ms,
    CASE WHEN 100 * duration_ms <= lower_100 THEN 'low' ELSE 'high' END AS reason
FROM banded WHERE NOT kept
UNION ALL
SELECT machine_id, name, x_time, duration_ms, 'missing'
FROM duration_series WHERE x_time IS NULL OR duration_ms IS NULL
"""

DAILY_DRIFT = f"""
WITH {_DAILY_BAND_CTES},
days AS (
    SELECT machine_id, name, day, count(*) AS n_kept, avg(duration_ms) AS mean_ms
    FROM banded WHERE kept GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT avg(duration_ms) FROM banded j
        WHERE kept AND j.machine_id = d.machine_id AND j.name = d.name
            AND j.day BETWEEN d.day - 7 AND d.day - 1
    ) AS baseline_ms
    FROM days d
)
SELECT *, mean_ms / nullif(baseline_ms, 0) AS ratio FROM compared
"""

REFRESHED_TRIM = f"""
WITH {_DAILY_BAND_CTES}
SELECT machine_id, name, x_time AS time, duration_ms AS value,
    max(1 + (appended_at >= '2025-02-11')::INT + (appended_at >= '2025-02-21')::INT)
        OVER (PARTITION BY machine_id, name, day) AS load_no
FROM banded
QUALIFY kept
"""

STORED_DURATIONS = r"""
SELECT machine_id,
    coalesce(nullif(regexp_replace(
        regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        '[\\/:*?"<>|]', '_', 'g'), ''), 'noname') AS series,
    name,
    coalesce(strftime(x_time, '%Y-%m-%d %H:%M:%S.%g'), '') AS time,
    duration_ms AS value
FROM duration_series
"""
