"""DuckDB SQL equivalents of the queries in :mod:`taktwerk.plans.signals`."""

from taktwerk.sources.tables import SIGNAL_COLUMNS

LEVELS_CTE = f"""
levels AS (
    SELECT *, coalesce(raw_level, 0) AS level
    FROM (SELECT DISTINCT * FROM signal_log WHERE ts IS NOT NULL)
    UNPIVOT INCLUDE NULLS (raw_level FOR signal IN ({", ".join(SIGNAL_COLUMNS)}))
),
marked AS (
    SELECT *,
        level = 1 AND lag(level, 1, 0) OVER w = 0 AS rises,
        lead(level, 1, 0) OVER w = 1 AND lead(level, 2, 0) OVER w = 1 AS lasts,
        count(*) FILTER (WHERE level <> 1) OVER w AS pulse_no
    FROM levels
    WINDOW w AS (PARTITION BY machine_id, signal ORDER BY ts, sample_id)
)"""

RISING_EDGES = f"WITH {LEVELS_CTE} SELECT sample_id, signal, machine_id, ts FROM marked WHERE rises"

DEBOUNCED_EDGES = f"{RISING_EDGES} AND lasts"

SIGNAL_HEALTH = f"""
WITH {LEVELS_CTE},
pulses AS (
    SELECT *, count(*) FILTER (WHERE level = 1)
        OVER (PARTITION BY machine_id, signal, pulse_no) AS pulse_length
    FROM marked
)
SELECT machine_id, signal,
    signal IN (SELECT x FROM pair_map UNION SELECT y FROM pair_map) AS mapped,
    count(*) AS n_samples,
    count(*) FILTER (WHERE raw_level IS NULL) AS n_null,
    count(*) FILTER (WHERE level = 1) AS n_high,
    count(*) FILTER (WHERE level NOT IN (0, 1)) AS n_other,
    count(*) FILTER (WHERE rises) AS n_rises,
    count(*) FILTER (WHERE rises AND NOT lasts) AS n_short_rises,
    max(pulse_length) AS longest_high
FROM pulses
GROUP BY machine_id, signal
"""

SIGNAL_SNAPSHOT = f"""
SELECT machine_id, sample_id, ts,
    {", ".join(f"coalesce({signal}, 0)::TINYINT AS {signal}" for signal in SIGNAL_COLUMNS)}
FROM signal_log
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ts DESC, sample_id DESC) = 1
"""
