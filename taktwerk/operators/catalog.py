"""The feature catalog: the source and value type of each measurement column.

``headers`` has one row ``(column_name, fullname)`` per column to profile, and ``process_steps``
one row ``(machine, number)`` per station.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.headers import VERDICT_MARKER, parse_header
from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import require_columns
from taktwerk.operators.profiling import (
    NOT_MONOTONE,
    compute_column_stats,
    compute_monotonicity,
)
from taktwerk.runtime.scratch import materialize

CATEGORICAL = "categorical"
BINARY = "binary"
CONSTANT = "constant"
LOW_CARDINALITY = "low_cardinality"
HIGH_ID = "high_id"
HIGH_NUMERIC = "high_numeric"
REAL = "real"
INTEGER = "integer"

UNINFORMATIVE_TYPES = (CATEGORICAL, CONSTANT)
NON_PREDICTIVE_TYPES = (CATEGORICAL, CONSTANT, BINARY, HIGH_ID)

CATALOG_COLUMNS = (
    "column_name",
    "number",
    "machine",
    "item",
    "category",
    "fullname",
    "type",
)


@dataclass(frozen=True)
class CardinalityThresholds:
    """A column has low cardinality below ``low`` distinct numbers and high above ``high``."""

    low: int = 100
    high: int = 2000
    verdict_mark: str = VERDICT_MARKER


def collect_column_names(df: DataFrame) -> list[str]:
    """Collect the sorted distinct ``column_name`` values, bounded by a table's column count."""
    return sorted(row[0] for row in df.select("column_name").distinct().collect())


def add_header_metadata(headers: DataFrame, process_steps: DataFrame) -> DataFrame:
    """Add ``machine``, ``item``, ``category`` and the process ``number``, null if unknown."""
    require_columns(process_steps, ("machine", "number"), "the process table")
    parsed = headers.withColumns(parse_header(F.col("fullname")))
    step_numbers = process_steps.selectExpr("machine", "int(number) AS number")
    return parsed.join(step_numbers, "machine", "left").select(
        *parsed.columns, "number"
    )


def classify_columns(
    df: DataFrame,
    headers: DataFrame,
    order_by: str | None,
    keys: Sequence[str] = (),
    thresholds: CardinalityThresholds = CardinalityThresholds(),
) -> DataFrame:
    """Return ``fullname``, ``n_distinct`` and the first matching ``type`` per key and column.

    ``categorical`` contains non-numeric text, ``binary`` has the verdict marker in its header,
    ``constant`` has one distinct number and ``low_cardinality`` few or none. A high-cardinality
    column is ``high_id`` if it is monotonic along ``order_by``, otherwise ``high_numeric``. The
    rest are ``real`` or ``integer``.

    Only high-cardinality columns are sorted for the monotonicity check, which is skipped if
    ``order_by`` is None.
    """
    n_distinct = F.col("n_distinct")
    value_type = (
        F.when(F.col("has_string"), CATEGORICAL)
        .when(F.col("fullname").contains(thresholds.verdict_mark), BINARY)
        .when(n_distinct == 1, CONSTANT)
        .when(n_distinct < thresholds.low, LOW_CARDINALITY)
        .when(n_distinct > thresholds.high, HIGH_NUMERIC)
        .when(F.col("is_real"), REAL)
        .otherwise(INTEGER)
    )
    classified = materialize(
        compute_column_stats(df, collect_column_names(headers), keys)
        .join(headers, "column_name")
        .select(
            *keys, "column_name", "fullname", "n_distinct", value_type.alias("type")
        )
    )
    is_high_cardinality = F.col("type") == HIGH_NUMERIC
    candidates = (
        collect_column_names(classified.filter(is_high_cardinality)) if order_by else []
    )
    if not candidates:
        return classified
    is_id = is_high_cardinality & (F.col("trend") != NOT_MONOTONE)
    return (
        classified.join(
            compute_monotonicity(df, candidates, order_by, keys),
            [*keys, "column_name"],
            "left",
        )
        .withColumn("type", F.when(is_id, HIGH_ID).otherwise(F.col("type")))
        .select(classified.columns)
    )


def build_feature_catalog(
    df: DataFrame,
    headers: DataFrame,
    process_steps: DataFrame,
    order_by: str,
    keys: Sequence[str] = (),
    exclude: Sequence[str] = UNINFORMATIVE_TYPES,
    thresholds: CardinalityThresholds = CardinalityThresholds(),
) -> DataFrame:
    """Return the source, type and cardinality per key and column, omitting excluded types."""
    classified = classify_columns(df, headers, order_by, keys, thresholds)
    included = classified.filter(~F.col("type").isin(list(exclude)))
    return add_header_metadata(included, process_steps).select(
        *keys, *CATALOG_COLUMNS, "n_distinct"
    )


def classify_column_pairs(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return process numbers, types and a ``supported`` flag for each ``(x_column, y_column)``.

    The conditional-frequency model supports a pair only if both columns have low cardinality. A
    column that is not in the catalog has type ``unlisted``.
    """
    for side in ("x", "y"):
        metadata = catalog.selectExpr(
            f"column_name AS {side}_column",
            f"number AS {side}_number",
            f"type AS {side}_type",
        )
        candidates = candidates.join(metadata, f"{side}_column", "left")
    return candidates.fillna("unlisted", ["x_type", "y_type"]).selectExpr(
        "x_column",
        "y_column",
        "x_number",
        "y_number",
        "concat(x_type, '_', y_type) AS type_pair",
        f"x_type = '{LOW_CARDINALITY}' AND y_type = '{LOW_CARDINALITY}' AS supported",
    )


def generate_column_pairs(catalog: DataFrame) -> DataFrame:
    """Return all ordered pairs of distinct catalog columns. The size depends only on the schema."""
    y_column = F.explode(array_literal(collect_column_names(catalog))).alias("y_column")
    return catalog.select(F.col("column_name").alias("x_column"), y_column).filter(
        "x_column != y_column"
    )
