"""DuckDB reference SQL for :mod:`taktwerk.plans.cycles`, using one unsliced window per motion."""

from taktwerk.plans.durations_sql import daily_band_ctes
from taktwerk.plans.signals_sql import LEVELS_CTE

_DURATION = "(epoch_us(y.ts) - epoch_us(x.ts)) // 1000 AS duration_ms"


def _matched_starts_ctes(rising_edge_predicate: str = "rises") -> str:
    """Build the CTEs up to ``fifo`` and ``lifo``, which each have one row per start event."""
    return f"""{LEVELS_CTE},
roles AS (
    SELECT name, x AS signal, 'X' AS io FROM pair_map UNION ALL SELECT name, y, 'Y' FROM pair_map
),
sequenced AS MATERIALIZED (
    SELECT machine_id, name,
        row_number() OVER (PARTITION BY machine_id, name ORDER BY ts, io) AS seq, ts, io
    FROM marked JOIN roles USING (signal)
    WHERE {rising_edge_predicate}
),
balanced AS (
    SELECT *, sum(if(io = 'X', 1, -1)) OVER (PARTITION BY machine_id, name ORDER BY seq) AS balance
    FROM sequenced
),
counted AS (
    SELECT *, balance - least(0, min(balance) OVER (
        PARTITION BY machine_id, name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS n_open
    FROM balanced
),
served AS (
    SELECT *, n_open + (io = 'Y')::INT AS depth,
        row_number() OVER (PARTITION BY machine_id, name, io ORDER BY seq) AS nth,
        row_number() OVER (PARTITION BY machine_id, name, io, n_open ORDER BY seq) AS nth_at_depth
    FROM counted WHERE n_open >= 0
),
starts AS (SELECT * FROM served WHERE io = 'X'),
ends AS (SELECT * FROM served WHERE io = 'Y'),
fifo AS (
    SELECT machine_id, name, x.ts AS x_time, y.ts AS y_time, {_DURATION}, y.seq
    FROM starts x LEFT JOIN ends y USING (machine_id, name, nth)
),
lifo AS (
    SELECT machine_id, name, x.ts AS x_time, y.ts AS y_time, {_DURATION}, y.seq
    FROM starts x LEFT JOIN ends y USING (machine_id, name, depth, nth_at_depth)
)"""


MATCHED_STARTS = _matched_starts_ctes()

FIFO_CYCLES = (
    f"WITH {MATCHED_STARTS} SELECT * EXCLUDE (seq) FROM fifo WHERE y_time IS NOT NULL"
)

LIFO_CYCLES = (
    f"WITH {MATCHED_STARTS} SELECT * EXCLUDE (seq) FROM lifo WHERE y_time IS NOT NULL"
)

DEBOUNCED_CYCLES = f"""
WITH {_matched_starts_ctes("rises AND lasts")}
SELECT * EXCLUDE (seq) FROM fifo WHERE y_time IS NOT NULL
"""

DEBOUNCED_BOUNDED_CYCLES = f"""
WITH {_matched_starts_ctes("rises AND lasts")}
SELECT * EXCLUDE (seq) FROM fifo WHERE duration_ms BETWEEN 100 AND 5000
"""

EVENT_SEQUENCE = f"WITH {MATCHED_STARTS} SELECT * FROM sequenced"

_OPEN_START_COLUMNS = (
    "machine_id, name, strftime(x_time, '%Y-%m-%d %H:%M:%S.%g') AS time, 'X' AS io"
)

FIFO_OPEN_STARTS = (
    f"WITH {MATCHED_STARTS} SELECT {_OPEN_START_COLUMNS} FROM fifo WHERE y_time IS NULL"
)

LIFO_OPEN_STARTS = (
    f"WITH {MATCHED_STARTS} SELECT {_OPEN_START_COLUMNS} FROM lifo WHERE y_time IS NULL"
)

LATEST_OPEN_STARTS = f"""
WITH {MATCHED_STARTS}
SELECT machine_id, name, max(x_time) AS x_time, count(*) - 1 AS n_older
FROM lifo WHERE y_time IS NULL GROUP BY ALL
"""

PAIRING_BALANCE = f"""
WITH {MATCHED_STARTS}
SELECT machine_id, name,
    count(*) FILTER (WHERE io = 'X') AS n_starts,
    count(*) FILTER (WHERE io = 'Y') AS n_ends,
    count(*) FILTER (WHERE io = 'Y' AND n_open >= 0) AS n_pairs,
    count(*) FILTER (WHERE n_open < 0) AS n_orphan_ends,
    greatest(0, arg_max(n_open, seq))::BIGINT AS n_open,
    greatest(0, max(n_open))::BIGINT AS max_open
FROM counted GROUP BY machine_id, name
"""

POLICY_COMPARISON = f"""
WITH {MATCHED_STARTS}
SELECT machine_id, name, count(*) AS n_pairs,
    count(*) FILTER (WHERE fifo.x_time <> lifo.x_time) AS n_differing,
    avg(fifo.duration_ms) AS fifo_mean_ms, avg(lifo.duration_ms) AS lifo_mean_ms,
    max(fifo.duration_ms) AS fifo_max_ms, max(lifo.duration_ms) AS lifo_max_ms
FROM fifo JOIN lifo USING (machine_id, name, seq)
GROUP BY machine_id, name
"""

CLEAN_CYCLES = f"""
WITH {MATCHED_STARTS}, {daily_band_ctes("fifo")}
SELECT machine_id, name, x_time AS time, duration_ms AS value FROM banded WHERE kept
"""

DAILY_CYCLE_SUMMARY = f"""
WITH {MATCHED_STARTS}
SELECT machine_id, name, x_time::DATE AS day, count(*) AS n_cycles, min(duration_ms) AS min_ms,
    median(duration_ms) AS median_ms, avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM lifo WHERE y_time IS NOT NULL GROUP BY ALL
"""

WEEKLY_CYCLES = f"""
SELECT *, 1 + (y_time >= '2025-03-08')::INT + (y_time >= '2025-03-15')::INT
    + (y_time >= '2025-03-22')::INT AS run_no
FROM ({FIFO_CYCLES})
"""

_EARLY_LOG = "(SELECT * FROM signal_log WHERE arrived_at < '2025-03-15')"

BACKFILL_CHANGES = f"""
SELECT machine_id, name, x_time, y_time, duration_ms,
    count(*) FILTER (WHERE NOT is_after) AS n_before, count(*) FILTER (WHERE is_after) AS n_after
FROM (
    SELECT *, false AS is_after FROM ({FIFO_CYCLES.replace("signal_log", _EARLY_LOG)})
    UNION ALL
    SELECT *, true FROM ({FIFO_CYCLES})
)
GROUP BY ALL
HAVING n_before <> n_after
"""

CYCLE_BREAKDOWN = f"""
WITH {MATCHED_STARTS},
cycles AS (
    SELECT machine_id, ts AS cycle_start,
        lead(ts) OVER (PARTITION BY machine_id ORDER BY ts) AS cycle_end
    FROM (SELECT DISTINCT machine_id, ts FROM sequenced WHERE name = 'full cycle' AND io = 'X')
    QUALIFY cycle_end IS NOT NULL
),
motions AS (
    SELECT c.*, epoch_us(cycle_end) - epoch_us(cycle_start) AS cycle_us, name, duration_ms,
        epoch_us(y_time) - epoch_us(greatest(x_time, max(y_time) OVER (
            PARTITION BY c.machine_id, cycle_start ORDER BY x_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ))) AS added_us
    FROM cycles c LEFT JOIN (SELECT * FROM lifo WHERE name != 'full cycle') m
        ON m.machine_id = c.machine_id
        AND cycle_start <= x_time AND x_time < cycle_end AND y_time <= cycle_end
)
SELECT machine_id, cycle_start, cycle_end, cycle_us // 1000 AS cycle_ms, count(name) AS n_motions,
    first(name ORDER BY duration_ms DESC, name) AS longest_name, max(duration_ms) AS longest_ms,
    ((cycle_us - sum(greatest(added_us, 0))) // 1000)::BIGINT AS idle_ms
FROM motions GROUP BY machine_id, cycle_start, cycle_end, cycle_us
"""
