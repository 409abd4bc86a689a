"""Queries that profile the columns of ``measurements``."""

from pyspark.sql import DataFrame, SparkSession

from taktwerk.jobs.feature_catalog import DEFAULT_ROW_LIMIT, write_catalog
from taktwerk.operators import profiling
from taktwerk.operators.catalog import (
    NON_PREDICTIVE_TYPES,
    classify_columns,
    collect_column_names,
    generate_column_pairs,
    add_header_metadata,
    build_feature_catalog,
    classify_column_pairs,
)
from taktwerk.operators.sampling import head_sample
from taktwerk.runtime.scratch import materialize, new_scratch_path
from taktwerk.runtime.session import run_concurrently
from taktwerk.sources.tables import READING_COLUMNS, read_table


def measurement_header_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each header into machine, item and category, and add the machine's process number."""
    return add_header_metadata(*_read_headers_and_steps(spark, data_dir))


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's cardinality, range, and missing, non-numeric and fractional values."""
    return profiling.compute_column_stats(
        _read_measurements(spark, data_dir), READING_COLUMNS
    )


def column_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each column is monotonic, to distinguish counters from readings."""
    return profiling.compute_monotonicity(
        _read_measurements(spark, data_dir), READING_COLUMNS, "row_no"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate numeric cardinality per line and column as a cheap first pass on a large export."""
    return profiling.estimate_cardinality(
        _read_measurements(spark, data_dir), READING_COLUMNS, ["line_id"]
    )


def column_types_full_and_head(
    spark: SparkSession, data_dir: str, row_limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Infer column types from all rows and from the catalog's head sample, and flag mismatches."""
    df = _read_measurements(spark, data_dir)
    headers_df = read_table(spark, data_dir, "measurement_headers")
    full_types_df, head_types_df = run_concurrently(
        spark,
        lambda: classify_columns(df, headers_df, "row_no"),
        lambda: classify_columns(
            head_sample(df, "row_no", row_limit), headers_df, "row_no"
        ),
    )
    return (
        full_types_df.selectExpr("column_name", "fullname", "type AS full_type")
        .join(
            head_types_df.selectExpr("column_name", "type AS head_type"), "column_name"
        )
        .selectExpr("*", "full_type != head_type AS differs")
    )


def feature_catalog_by_line(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV catalog per line of the columns usable for prediction, and return the rows."""
    catalog_df = build_feature_catalog(
        _read_measurements(spark, data_dir),
        *_read_headers_and_steps(spark, data_dir),
        order_by="row_no",
        keys=["line_id"],
        exclude=NON_PREDICTIVE_TYPES,
    )
    return write_catalog(
        catalog_df, output_dir or new_scratch_path(spark, "catalogs"), ["line_id"]
    )


def supported_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ordered pairs of catalog columns and flag those the model supports."""
    df = _read_measurements(spark, data_dir)
    catalog_df = materialize(
        build_feature_catalog(df, *_read_headers_and_steps(spark, data_dir), "row_no")
    )
    return classify_column_pairs(catalog_df, generate_column_pairs(catalog_df))


def process_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize process step readings per line and day to reveal drift and offline stations."""
    mapped_headers_df = measurement_header_tokens(spark, data_dir).filter(
        "number IS NOT NULL"
    )
    df = _read_measurements(spark, data_dir).selectExpr("*", "date(measured_at) AS day")
    keys = ["line_id", "day"]
    stats_df = profiling.summarize_numeric_values(
        df.filter("day IS NOT NULL"), collect_column_names(mapped_headers_df), keys
    )
    return stats_df.join(mapped_headers_df, "column_name").select(
        *keys,
        "column_name",
        "number",
        "machine",
        *stats_df.drop(*keys, "column_name").columns,
    )


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def _read_headers_and_steps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    headers_df = read_table(spark, data_dir, "measurement_headers")
    return headers_df, read_table(spark, data_dir, "process_steps")
