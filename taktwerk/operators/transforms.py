"""Row-wise transforms and keyed merges shared by the jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.names import not_null_predicate, quoted, require_columns
from taktwerk.functions.readings import without_nan
from taktwerk.functions.times import format_time, format_zoned_time


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns. ``columns`` maps each output name to a column of ``df``."""
    require_columns(df, list(columns.values()), "the table")
    return df.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for new, old in columns.items()]
    )


def extract(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Filter to the rows where every column in ``filters`` exactly equals its given value."""
    for name, value in filters.items():
        df = df.filter(F.col(quoted(name)) == F.lit(value))
    return df


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in ``columns`` so that Spark treats it as missing."""
    require_columns(df, columns, "the table")
    return df.selectExpr(
        *[
            (
                f"{without_nan(name, dtype)} AS {quoted(name)}"
                if name in columns
                else quoted(name)
            )
            for name, dtype in df.dtypes
        ]
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null or NaN."""
    return nan_to_null(df, columns).filter(not_null_predicate(columns))


def format_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format plant-local timestamps with millisecond precision. Nulls become empty strings."""
    return df.withColumns(
        {
            name: F.coalesce(format_time(F.col(quoted(name))), F.lit(""))
            for name in columns
        }
    )


def format_zoned_times(
    df: DataFrame, columns: Sequence[str], time_zone: str = "UTC"
) -> DataFrame:
    """Format timestamps with millisecond precision, followed by a space and the UTC offset.

    ``timestamp`` columns are formatted in ``time_zone``. ``timestamp_ntz`` columns keep their
    wall-clock time and have no offset. Missing and non-timestamp columns are ignored.
    """
    formatters = {
        "timestamp": lambda ts: format_zoned_time(ts, time_zone),
        "timestamp_ntz": lambda ts: F.concat(format_time(ts), F.lit(" ")),
    }
    time_cols = [
        (name, dtype)
        for name, dtype in df.dtypes
        if name in columns and dtype in formatters
    ]
    return df.withColumns(
        {name: formatters[dtype](F.col(quoted(name))) for name, dtype in time_cols}
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of ``order_by`` values for each key. Nulls sort lowest.

    This is an aggregation, so each task shuffles only one row per key, even for hot keys.
    """
    max_struct = F.max(F.struct(*map(quoted, order_by))).alias("_winner")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "_winner.*")


def upsert(
    existing: DataFrame | None, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing rows that match on ``keys``."""
    if existing is None:
        return updates
    return updates.unionByName(existing.join(updates, list(keys), "left_anti"))
