"""Run every Spark SQL file in a folder and write each result as CSV."""

import logging
import posixpath
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.jobs.exports import AUDIT_TIME_COLUMNS
from taktwerk.operators.masters import with_page_labels
from taktwerk.operators.transforms import format_zoned_times
from taktwerk.runtime.filesystem import FileSystem
from taktwerk.runtime.session import run_concurrently, create_local_dataframe
from taktwerk.sources.csv_files import write_csv
from taktwerk.sources.tables import read_table, list_tables

log = logging.getLogger(__name__)

STANDARD_EXTRACTS_DIR = Path(__file__).with_name("extracts")
SUCCESS, FAILED = "SUCCESS", "FAILED"

_PAGES_DIRECTIVE_PATTERN = re.compile(r"^-- pages: (\d+)(?: (\w+))?\s*$", re.MULTILINE)
_QUERY_ERRORS = (PySparkException, Py4JJavaError, OSError, ValueError)


def register_views(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] | None = None
) -> None:
    """Register tables in ``data_dir`` as temporary views. Defaults to all tables.

    A table that cannot be opened is logged and skipped, so only the queries that read it fail.
    """

    def register_view(name: str) -> None:
        spark.catalog.dropTempView(name)
        try:
            read_table(spark, data_dir, name).createTempView(quoted(name))
        except _QUERY_ERRORS as error:
            log.error(
                "the table %s cannot be opened: %s", name, _summarize_error(error)
            )

    table_names = list_tables(spark, data_dir) if table_names is None else table_names
    run_concurrently(spark, *[partial(register_view, name) for name in table_names])


def export_queries(
    spark: SparkSession,
    sql_dir: str,
    output_dir: str,
    time_columns: Sequence[str] = AUDIT_TIME_COLUMNS,
    zone: str = "UTC",
) -> DataFrame:
    """Run each ``<name>.sql`` in ``sql_dir`` and overwrite ``<output_dir>/<name>`` with its result.

    Subfolders contain disabled queries and are ignored. Timestamps in ``time_columns`` are
    formatted with millisecond precision; time-zone-aware ones include their offset in ``zone``.
    A failed query leaves its previous output intact and does not stop the others.

    The directive ``-- pages: 2000`` (or ``-- pages: 2000 spreadsheet`` for spreadsheet-style
    labels) sorts the result by its columns and adds a ``pages`` column. Unlike
    ``row_number() OVER (ORDER BY ...)`` in the query, it does not move all rows to one partition.

    Returns ``(query_name, status, n_rows, error)``. Raises ``FileNotFoundError`` if the folder is
    missing or contains no SQL files.
    """
    fs = FileSystem(spark, sql_dir)
    paths = [posixpath.join(sql_dir, name) for name in fs.names(sql_dir)]
    paths = [path for path in paths if path.endswith(".sql") and not fs.is_folder(path)]
    if not paths:
        raise FileNotFoundError(f"there are no SQL files in {sql_dir}")

    def export_query(path: str) -> tuple:
        name = posixpath.basename(path).removesuffix(".sql")
        try:
            sql_text = fs.read_bytes(path).decode("utf-8-sig")
            result_df = spark.sql(sql_text)
            if pages_match := _PAGES_DIRECTIVE_PATTERN.search(sql_text):
                result_df = with_page_labels(
                    result_df, int(pages_match[1]), pages_match[2] or "doubled"
                )
            observation = Observation()
            formatted_df = format_zoned_times(result_df, time_columns, zone)
            observed_df = formatted_df.observe(
                observation, F.expr("count(*) AS n_rows")
            )
            write_csv(observed_df, posixpath.join(output_dir, name))
        except _QUERY_ERRORS as error:
            message = _summarize_error(error)
            log.error("%s %s: %s", FAILED, name, message)
            return name, FAILED, None, message
        n_rows = observation.get["n_rows"]
        log.info("%s %s: %d rows", SUCCESS, name, n_rows)
        return name, SUCCESS, n_rows, None

    results = run_concurrently(spark, *[partial(export_query, path) for path in paths])
    schema = "query_name string, status string, n_rows bigint, error string"
    return create_local_dataframe(spark, results, schema)


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or "").strip().partition("\n")[0] or type(error).__name__
