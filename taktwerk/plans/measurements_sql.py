"""DuckDB SQL equivalents of the queries in :mod:`taktwerk.plans.measurements`."""

from taktwerk.sources.tables import READING_COLUMNS

_TEXT_CELLS = " UNION ALL ".join(
    f"SELECT row_no, line_id, measured_at, '{name}' AS column_name, "
    f"trim({name}::VARCHAR, ' ') AS text, typeof({name}) = 'VARCHAR' AS is_text FROM measurements"
    for name in READING_COLUMNS
)

CELLS_CTE = rf"""
cells AS MATERIALIZED (
    SELECT row_no, line_id, measured_at, column_name,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN text::DOUBLE END AS value,
        coalesce(is_text AND value IS NULL AND text NOT IN ('', 'NA'), false) AS is_stray
    FROM ({_TEXT_CELLS})
)"""

HEADER_TOKENS = """
SELECT column_name, fullname, t[5] AS machine,
    if(len(t) = 7, '測定値', t[6]) AS item, if(len(t) = 7, t[6], t[7]) AS category, number
FROM (
    SELECT *, string_split(regexp_replace(
        replace(replace(replace(fullname, ' - ', '_'), '||', '_'), '|', '_'), '_$', ''), '_') AS t
    FROM measurement_headers
) LEFT JOIN process_steps ON process_steps.machine = t[5]
"""


def _profile_sql(cells_table: str = "cells", group: str = "column_name") -> str:
    return f"""
SELECT {group},
    count(*) FILTER (WHERE value IS NULL AND NOT is_stray) AS n_missing,
    count(value) AS n_numbers,
    bool_or(is_stray) AS has_string,
    count(DISTINCT value) AS n_distinct,
    min(value) AS min_value,
    max(value) AS max_value,
    coalesce(bool_or(abs(value - round(value)) > 1e-8), false) AS is_real,
    count(*) FILTER (WHERE value > before) AS n_rises,
    count(*) FILTER (WHERE value < before) AS n_falls
FROM (
    SELECT *, lag(value) OVER (PARTITION BY {group}, value IS NULL ORDER BY row_no) AS before
    FROM {cells_table}
)
GROUP BY {group}"""


def column_types_sql(cells_table: str = "cells", group: str = "column_name") -> str:
    """Build SQL that infers the column type for each group in ``cells_table``."""
    return f"""
SELECT {group}, fullname, n_distinct,
    CASE WHEN has_string THEN 'categorical'
         WHEN contains(fullname, 'OK/NG情報') THEN 'binary'
         WHEN n_distinct = 1 THEN 'constant'
         WHEN n_distinct < 100 THEN 'low_cardinality'
         WHEN n_distinct > 2000 AND least(n_rises, n_falls) = 0 THEN 'high_id'
         WHEN n_distinct > 2000 THEN 'high_numeric'
         WHEN is_real THEN 'real'
         ELSE 'integer' END AS type
FROM ({_profile_sql(cells_table, group)}) JOIN measurement_headers USING (column_name)"""


HEAD_CELLS = """(
    SELECT * FROM cells
    WHERE row_no IN (SELECT row_no FROM measurements ORDER BY row_no LIMIT 100000)
)"""

COLUMN_STATS = (
    f"WITH {CELLS_CTE} SELECT * EXCLUDE (n_rises, n_falls) FROM ({_profile_sql()})"
)

COLUMN_MONOTONICITY = f"""
WITH {CELLS_CTE}
SELECT column_name, n_rises, n_falls,
    CASE WHEN n_falls = 0 THEN 'non-decreasing'
         WHEN n_rises = 0 THEN 'non-increasing'
         ELSE 'not-monotone' END AS trend
FROM ({_profile_sql()})
"""

FULL_AND_HEAD_TYPES = f"""
WITH {CELLS_CTE}
SELECT column_name, a.fullname, a.type AS full_type, h.type AS head_type,
    a.type <> h.type AS differs
FROM ({column_types_sql()}) a JOIN ({column_types_sql(HEAD_CELLS)}) h USING (column_name)
"""

CATALOGS_BY_LINE = f"""
WITH {CELLS_CTE}
SELECT line_id, column_name, number, machine, item, category, fullname, type, n_distinct
FROM ({column_types_sql(group="line_id, column_name")})
JOIN ({HEADER_TOKENS}) USING (column_name, fullname)
WHERE type NOT IN ('categorical', 'constant', 'binary', 'high_id')
"""

SUPPORTED_PAIRS = f"""
WITH {CELLS_CTE},
usable AS MATERIALIZED (
    SELECT column_name, number, type
    FROM ({column_types_sql()}) JOIN ({HEADER_TOKENS}) USING (column_name)
    WHERE type NOT IN ('categorical', 'constant')
)
SELECT x.column_name AS x_column, y.column_name AS y_column,
    x.number AS x_number, y.number AS y_number, x.type || '_' || y.type AS type_pair,
    x.type = 'low_cardinality' AND y.type = 'low_cardinality' AS supported
FROM usable x JOIN usable y ON x.column_name <> y.column_name
"""

DAILY_READINGS = f"""
WITH {CELLS_CTE}
SELECT line_id, measured_at::DATE AS day, column_name, number, machine,
    count(*) AS n_units, count(value) AS n_numbers,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM cells JOIN ({HEADER_TOKENS}) USING (column_name)
WHERE number IS NOT NULL AND measured_at IS NOT NULL
GROUP BY ALL
"""

EXACT_CARDINALITY = f"""
WITH {CELLS_CTE}
SELECT line_id, column_name, count(value) AS n_numbers, count(DISTINCT value) AS n_distinct
FROM cells GROUP BY ALL
"""
