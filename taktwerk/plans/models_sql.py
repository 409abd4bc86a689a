"""DuckDB SQL equivalents of the queries in :mod:`taktwerk.plans.models`.

Every model is refitted from scratch.
"""

from taktwerk.plans.measurements_sql import CELLS_CTE, column_types_sql

_READINGS = ("m03", "m05", "m06", "m08", "m09", "m13", "m16", "m25", "m30")

UNITS_CTE = f"""
units AS (
    SELECT row_no, line_id, measured_at, coalesce(measured_at < '2025-03-22', false) AS is_old,
        {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _READINGS)}
    FROM measurements
)"""

_LOAD_AND_DOSE_CTES = f"""{UNITS_CTE},
xy AS (
    SELECT row_no, line_id, measured_at, is_old, m05 AS x, m13 AS y
    FROM units WHERE m05 IS NOT NULL AND m13 IS NOT NULL
)"""


def _two_target_model_ctes(train_filter: str) -> str:
    return f"""{UNITS_CTE},
trained AS (
    SELECT target, m05 AS x1, m06 AS x2, y
    FROM (SELECT * FROM units WHERE {train_filter} AND m05 + m06 + m13 + m16 IS NOT NULL)
    UNPIVOT (y FOR target IN (m13, m16))
),
joint AS (SELECT target, x1, x2, y, count(*) AS n_xy FROM trained GROUP BY ALL),
inputs AS (SELECT target, x1, x2, count(*) AS n_x FROM trained GROUP BY ALL),
totals AS (SELECT target, count(*) AS n, count(DISTINCT y) AS k FROM trained GROUP BY ALL),
marginals AS (
    SELECT target, y, count(*) AS n_y, k, (count(*) + 1) / (n + k) AS p
    FROM trained JOIN totals USING (target) GROUP BY target, y, n, k
)"""


def _scored_dose_ctes(train_filter: str) -> str:
    return f"""{UNITS_CTE},
trained AS (SELECT * FROM units WHERE {train_filter} AND m05 + m06 + m13 IS NOT NULL),
by_input AS (
    SELECT m05, m06, first(m13 ORDER BY c DESC, m13) AS pred, max(c) AS c, sum(c) AS n
    FROM (SELECT m05, m06, m13, count(*) AS c FROM trained GROUP BY ALL) GROUP BY m05, m06
),
overall AS (
    SELECT first(m13 ORDER BY c DESC, m13) AS pred, max(c) AS c, sum(c) AS n, count(*) AS k
    FROM (SELECT m13, count(*) AS c FROM trained GROUP BY ALL)
),
scored AS (
    SELECT row_no, is_old, m13, coalesce(i.pred, o.pred) AS pred, i.n IS NOT NULL AS seen,
        (coalesce(i.c, o.c) + 1) / (coalesce(i.n, o.n) + k) AS p
    FROM units LEFT JOIN by_input i USING (m05, m06), overall o
)"""


FITTED_MODEL = f"""
WITH {_two_target_model_ctes("true")}
SELECT target, x1, x2, y, n_xy, n_x, k, (n_xy + 1) / (n_x + k) AS p
FROM joint JOIN inputs USING (target, x1, x2) JOIN totals USING (target)
"""

MARGINALS = f"WITH {_two_target_model_ctes('true')} SELECT * FROM marginals"

DISTRIBUTIONS = f"""
WITH {_two_target_model_ctes("is_old")},
points AS (SELECT DISTINCT m05 AS x1, m06 AS x2 FROM units WHERE NOT is_old)
SELECT x1, x2, target, y, n_x IS NOT NULL AS seen,
    if(n_x IS NULL, p, (coalesce(n_xy, 0) + 1) / (n_x + k)) AS p
FROM (SELECT * FROM points, marginals)
LEFT JOIN inputs USING (target, x1, x2)
LEFT JOIN joint USING (target, x1, x2, y)
"""

CLASS_SCORES = f"""
WITH {_scored_dose_ctes("is_old")} SELECT row_no, pred, p, seen FROM scored WHERE NOT is_old
"""

IMPUTED_READINGS = f"""
WITH {_scored_dose_ctes("true")}
SELECT row_no, coalesce(m13, pred) AS value,
    CASE WHEN m13 IS NOT NULL THEN 'measured' WHEN seen THEN 'conditional' ELSE 'marginal' END
        AS origin
FROM scored
"""

MERGED_MODEL = f"""
WITH {_LOAD_AND_DOSE_CTES},
joint AS (
    SELECT x, y, count(*) AS n_xy, count(*) FILTER (WHERE NOT is_old) AS n_added,
        (sum(count(*)) OVER (PARTITION BY x))::BIGINT AS n_x,
        (SELECT count(DISTINCT y) FROM xy) AS k
    FROM xy GROUP BY x, y
)
SELECT *, (n_xy + 1) / (n_x + k) AS p FROM joint
"""

MODELS_BY_LINE = f"""
WITH {_LOAD_AND_DOSE_CTES}
SELECT line_id, x, sum(c)::BIGINT AS n_x, k, first(y ORDER BY c DESC, y) AS pred,
    (max(c) + 1) / (sum(c) + k) AS p
FROM (SELECT line_id, x, y, count(*) AS c FROM xy GROUP BY ALL)
JOIN (SELECT line_id, count(DISTINCT y) AS k FROM xy GROUP BY ALL) USING (line_id)
GROUP BY line_id, x, k
"""

UNLIKELY_READINGS = f"""
WITH {_LOAD_AND_DOSE_CTES},
scored AS (
    SELECT *, (count(*) OVER (PARTITION BY x, y) + 1)
        / (count(*) OVER (PARTITION BY x) + (SELECT count(DISTINCT y) FROM xy)) AS p
    FROM xy
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY p, row_no))::INT AS rank,
    row_no, x, y, p
FROM scored
QUALIFY rank <= 20
"""

DAILY_BACKTEST = f"""
WITH {_LOAD_AND_DOSE_CTES},
dated AS (SELECT measured_at::DATE AS day, x, y FROM xy WHERE measured_at IS NOT NULL),
trained AS (
    SELECT d.day, t.x, t.y FROM (SELECT DISTINCT day FROM dated) d JOIN dated t ON t.day < d.day
),
by_input AS (
    SELECT day, x, first(y ORDER BY c DESC, y) AS pred
    FROM (SELECT day, x, y, count(*) AS c FROM trained GROUP BY ALL) GROUP BY day, x
),
overall AS (
    SELECT day, first(y ORDER BY c DESC, y) AS fallback, sum(c)::BIGINT AS n_train
    FROM (SELECT day, y, count(*) AS c FROM trained GROUP BY ALL) GROUP BY day
)
SELECT day, n_train, count(*) AS n_test, count(*) FILTER (WHERE pred IS NULL) AS n_unseen,
    count(*) FILTER (WHERE coalesce(pred, fallback) = y) AS n_correct,
    avg(abs(coalesce(pred, fallback) - y)) AS mean_abs_error
FROM dated JOIN overall USING (day) LEFT JOIN by_input USING (day, x)
GROUP BY day, n_train
"""

SMOOTHING_LOSSES = f"""
WITH {_LOAD_AND_DOSE_CTES},
trained AS (
    SELECT l.line_id, t.x, t.y
    FROM (SELECT DISTINCT line_id FROM xy) l JOIN xy t ON t.line_id <> l.line_id
),
counted AS (
    SELECT * FROM xy
    LEFT JOIN (SELECT *, count(*) AS n_xy FROM trained GROUP BY ALL) USING (line_id, x, y)
    LEFT JOIN (SELECT line_id, x, count(*) AS n_x FROM trained GROUP BY ALL) USING (line_id, x)
    LEFT JOIN (SELECT line_id, y, count(*) AS n_y FROM trained GROUP BY ALL) USING (line_id, y)
    LEFT JOIN (
        SELECT line_id, count(*) AS n, count(DISTINCT y) AS k FROM trained GROUP BY ALL
    ) USING (line_id)
),
losses AS (
    SELECT alpha, count(n_y) AS n_scored, count(row_no) - count(n_y) AS n_skipped,
        avg(-ln(if(n_x IS NULL, (n_y + alpha) / (n + alpha * k),
            (coalesce(n_xy, 0) + alpha) / (n_x + alpha * k)))) FILTER (WHERE n_y > 0) AS log_loss
    FROM (SELECT unnest([0.01, 0.1, 1, 10])::DOUBLE AS alpha) LEFT JOIN counted ON true
    GROUP BY alpha
)
SELECT *, log_loss IS NOT NULL AND row_number() OVER (ORDER BY log_loss, alpha) = 1 AS best
FROM losses
"""

PAIR_SCREENING = f"""
WITH {CELLS_CTE},
numbers AS (
    SELECT row_no, coalesce(measured_at < '2025-03-22', false) AS is_old, column_name, value
    FROM cells JOIN ({column_types_sql()}) USING (column_name)
    WHERE type = 'low_cardinality' AND value IS NOT NULL
),
pairs AS MATERIALIZED (
    SELECT a.column_name AS x_column, b.column_name AS y_column, a.is_old,
        a.value AS x, b.value AS y
    FROM numbers a JOIN numbers b ON a.row_no = b.row_no AND a.column_name <> b.column_name
),
by_input AS (
    SELECT x_column, y_column, x, first(y ORDER BY c DESC, y) AS pred
    FROM (SELECT *, count(*) AS c FROM pairs WHERE is_old GROUP BY ALL)
    GROUP BY x_column, y_column, x
),
overall AS (
    SELECT x_column, y_column, first(y ORDER BY c DESC, y) AS baseline, sum(c)::BIGINT AS n_train
    FROM (SELECT x_column, y_column, y, count(*) AS c FROM pairs WHERE is_old GROUP BY ALL)
    GROUP BY x_column, y_column
)
SELECT x_column, y_column, n_train, count(*) AS n_test,
    count(*) FILTER (WHERE y = coalesce(pred, baseline)) AS n_correct,
    count(*) FILTER (WHERE y = baseline) AS n_baseline
FROM pairs JOIN overall USING (x_column, y_column) LEFT JOIN by_input USING (x_column, y_column, x)
WHERE NOT is_old
GROUP BY x_column, y_column, n_train
"""

BINNED_DISTRIBUTION = f"""
WITH {UNITS_CTE},
complete AS (SELECT m08 AS x, m25 AS y FROM units WHERE m08 IS NOT NULL AND m25 IS NOT NULL),
cuts AS MATERIALIZED (
    SELECT [xs[(i * n + 19) // 20] FOR i IN range(1, 20)] AS x_cuts,
        [ys[(i * n + 19) // 20] FOR i IN range(1, 20)] AS y_cuts
    FROM (SELECT list_sort(list(x)) AS xs, list_sort(list(y)) AS ys, count(*) AS n FROM complete)
),
binned AS MATERIALIZED (
    SELECT x, y, len([c FOR c IN x_cuts IF c < x])::INT AS x_bin,
        len([c FOR c IN y_cuts IF c < y])::INT AS y_bin
    FROM complete, cuts
),
x_bins AS (SELECT x_bin, max(x) AS x_max, count(*) AS n_x FROM binned GROUP BY x_bin),
y_bins AS (SELECT y_bin, max(y) AS y_max, count(*) OVER () AS k FROM binned GROUP BY y_bin)
SELECT x_bin, y_bin, x_max, y_max, coalesce(c, 0) AS n_xy, (coalesce(c, 0) + 1) / (n_x + k) AS p
FROM (SELECT * FROM x_bins, y_bins)
LEFT JOIN (SELECT x_bin, y_bin, count(*) AS c FROM binned GROUP BY ALL) USING (x_bin, y_bin)
"""
