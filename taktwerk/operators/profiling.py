"""Column profiling for wide measurement tables. Each profile takes a single scan.

See :mod:`taktwerk.functions.readings` for what counts as missing, numeric or non-numeric text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import quoted, require_columns
from taktwerk.functions.readings import is_text_present, is_numeric, parse_number

INTEGER_TOLERANCE = 1e-8
NOT_MONOTONE = "not-monotone"

# Adjacent values are compared within blocks of 2^13 positions, then within spans of 2^20 blocks,
# and finally across spans, so window partitions stay small even for a trillion rows.
_BLOCK_BITS = 13
_SPAN_BITS = 20

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def unpivot_readings(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row ``(*id_columns, column_name, value_num, value_text)`` per non-missing cell."""
    return (
        _unpivot_cells(df, columns, id_columns)
        .filter("is_filled")
        .select(
            *id_columns,
            _column_name(columns),
            F.expr("value AS value_num"),
            F.expr("if(value IS NULL, text, NULL) AS value_text"),
        )
    )


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Profile missing values, text, exact cardinality, range and fractions per key and column.

    Equal values are pre-aggregated and then shuffled by value, so a low-cardinality column
    shuffles few rows and a high-cardinality column is distributed across all tasks.
    """
    # Input NaNs are already null here, so NaN can serve as the sentinel for non-numeric text.
    encoded_value = F.expr(
        "if(is_filled, coalesce(value, double('NaN')), NULL) AS value"
    )
    counts = (
        _unpivot_cells(df, columns, keys)
        .groupBy(*keys, "column_no", encoded_value)
        .count()
    )
    if not keys:
        column_indices = df.sparkSession.range(0, len(columns), numPartitions=1)
        counts = counts.union(
            column_indices.selectExpr("int(id)", "double(NULL)", "0L")
        )
    is_fraction = f"nanvl(abs(number - rint(number)), 0) > {INTEGER_TOLERANCE}"
    stats = (
        counts.selectExpr("*", "nanvl(value, NULL) AS number")
        .groupBy(*keys, "column_no")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS n_missing"),
            F.expr("sum(if(number IS NULL, 0, count)) AS n_numbers"),
            F.expr("count_if(isnan(value)) > 0 AS has_string"),
            F.expr("count(number) AS n_distinct"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr(f"count_if({is_fraction}) > 0 AS is_real"),
        )
    )
    return _with_column_names(stats, columns)


def summarize_numeric_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the row count and the numeric count, min, mean and max per key and column."""
    summary = (
        _unpivot_cells(df, columns, keys)
        .groupBy(*keys, "column_no")
        .agg(
            F.expr("count(*) AS n_units"),
            F.expr("count(value) AS n_numbers"),
            F.expr("min(value) AS min_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    return _with_column_names(summary, columns)


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count numeric values and estimate their cardinality with HyperLogLog, per key and column."""
    aggregates_sql = ", ".join(
        f"struct(count(value_{i}) AS n_numbers, hll_sketch_estimate(hll_sketch_agg("
        f"if(value_{i} IS NULL, NULL, xxhash64(value_{i})), {_SKETCH_BITS})) AS approx_distinct)"
        for i in range(len(columns))
    )
    estimates = (
        df.selectExpr(*keys, *_numeric_value_exprs(df, columns))
        .groupBy(*keys)
        .agg(F.expr(f"array({aggregates_sql}) AS figures"))
        .selectExpr(*keys, "posexplode(figures) AS (column_no, figure)")
        .select(*keys, "column_no", "figure.*")
    )
    return _with_column_names(estimates, columns)


def compute_monotonicity(
    df: DataFrame, columns: Sequence[str], order_by: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count increases and decreases per key and column, ordered by a unique integer column.

    ``trend`` is the first that applies of ``non-decreasing``, ``non-increasing`` and
    ``not-monotone``. Non-numeric cells are skipped.
    """
    preceding_window = (
        Window.partitionBy("block", *keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    indices = range(len(columns))
    previous_values = {
        f"before_{i}": F.expr(f"last(value_{i}, true)").over(preceding_window)
        for i in indices
    }
    values_sql = ", ".join(f"value_{i}" for i in indices)
    position = f"bigint({quoted(order_by)})"
    blocks = (
        df.selectExpr(
            *keys,
            f"{position} AS position",
            f"shiftright({position}, {_BLOCK_BITS}) AS block",
            *_numeric_value_exprs(df, columns),
        )
        .withColumns(previous_values)
        .selectExpr("*", f"array({', '.join(previous_values)}) AS befores")
        .selectExpr(
            *keys,
            "position",
            "block",
            "befores",
            f"posexplode(array({values_sql})) AS (column_no, value)",
        )
        .groupBy(*keys, "column_no", "block")
        .agg(
            F.expr("count_if(value > befores[column_no]) AS n_rises"),
            F.expr("count_if(value < befores[column_no]) AS n_falls"),
            F.expr("min_by(value, if(value IS NULL, NULL, position)) AS opening"),
            F.expr("max_by(value, if(value IS NULL, NULL, position)) AS closing"),
        )
    )
    if not keys:
        column_indices = df.sparkSession.range(0, len(columns), numPartitions=1)
        blocks = blocks.union(
            column_indices.selectExpr("int(id)", "0L", "0L", "0L", "NULL", "NULL")
        )
    blocks_with_span = blocks.withColumn("span", F.shiftright("block", _SPAN_BITS))
    spans = _merge_segments(blocks_with_span, [*keys, "column_no", "span"], "block")
    trend = f"""
        CASE WHEN n_falls = 0 THEN 'non-decreasing'
             WHEN n_rises = 0 THEN 'non-increasing'
             ELSE '{NOT_MONOTONE}' END AS trend"""
    totals = _merge_segments(spans, [*keys, "column_no"], "span")
    return _with_column_names(
        totals.selectExpr(*keys, "column_no", "n_rises", "n_falls", trend), columns
    )


def _merge_segments(
    segments: DataFrame, group_keys: list[str], order_by: str
) -> DataFrame:
    """Merge each group's consecutive segments, counting increases and decreases at boundaries."""
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = f"if(opening IS NULL, NULL, {order_by})"
    return (
        segments.withColumn(
            "before", F.last("closing", ignorenulls=True).over(preceding_window)
        )
        .groupBy(group_keys)
        .agg(
            F.expr("sum(n_rises) + count_if(opening > before) AS n_rises"),
            F.expr("sum(n_falls) + count_if(opening < before) AS n_falls"),
            F.expr(f"min_by(opening, {position}) AS opening"),
            F.expr(f"max_by(closing, {position}) AS closing"),
        )
    )


def _get_column_types(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    require_columns(df, columns, "the measurement table")
    dtypes = dict(df.dtypes)
    return [(name, dtypes[name]) for name in columns]


def _numeric_value_exprs(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        f"{parse_number(*name_and_type)} AS value_{i}"
        for i, name_and_type in enumerate(_get_column_types(df, columns))
    ]


def _unpivot_cells(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row per cell with ``column_no``, numeric ``value``, ``text`` and ``is_filled``.

    Text is parsed after unpivoting. With one parse expression per column, the generated code for
    a wide table would be too large for the JVM to compile.
    """
    column_types = _get_column_types(df, columns)
    numeric_exprs = [
        parse_number(name, dtype) if is_numeric(dtype) else "NULL"
        for name, dtype in column_types
    ]
    text_exprs = [
        "NULL" if is_numeric(dtype) else f"string({quoted(name)})"
        for name, dtype in column_types
    ]
    return (
        df.selectExpr(
            *keys,
            f"cast(array({', '.join(numeric_exprs)}) AS array<double>) AS numbers",
            f"cast(array({', '.join(text_exprs)}) AS array<string>) AS texts",
        )
        .selectExpr(*keys, "texts", "posexplode_outer(numbers) AS (column_no, number)")
        .selectExpr(*keys, "column_no", "number", "texts[column_no] AS text")
        .selectExpr(
            *keys,
            "column_no",
            "text",
            f"coalesce(number, {parse_number('text', 'string')}) AS value",
            f"number IS NOT NULL OR {is_text_present('text')} AS is_filled",
        )
    )


def _column_name(columns: Sequence[str]) -> Column:
    return F.get(array_literal(columns), F.col("column_no")).alias("column_name")


def _with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace column indices, which are cheaper to group by, with column names."""
    return df.select(
        *[_column_name(columns) if c == "column_no" else c for c in df.columns]
    )
