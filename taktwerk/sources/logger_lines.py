"""Parse logger file lines into typed samples and validate each file.

Cells are comma-separated and are neither quoted nor trimmed. Each file has its own header, so
columns are resolved by name, once per block of lines.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.functions.names import quoted
from taktwerk.functions.times import parse_logger_time
from taktwerk.operators.lookup import lookup
from taktwerk.runtime.scratch import save_table
from taktwerk.runtime.session import temporary_settings
from taktwerk.sources.logger_folder import LoggerFolder, read_blocks

TIME_HEADER = "TIME"
IS_ACCEPTED = "status IN ('ok', 'header_only')"

_FILE_COLUMNS = ("rel_path", "machine_id", "file_no", "title", "fault", "missing")


def level_column(signal: str) -> str:
    """Return a unique column name for a signal's level, distinct even for ``x1`` and ``X1``.

    Signal names in a header are arbitrary, so using them directly could collide with other columns.
    """
    return "level_" + re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", signal)


def parse_level_sql(cell: str) -> str:
    """Return SQL that parses a cell as a level. Nearly all are 0 or 1, so these skip the cast."""
    return (
        f"CASE WHEN {cell} = '0' THEN 0Y WHEN {cell} = '1' THEN 1Y "
        rf"WHEN {cell} RLIKE r'\A[+-]?\d+\z' THEN try_cast({cell} AS tinyint) END"
    )


def read_lines(
    manifest_df: DataFrame,
    folder: LoggerFolder,
    signals: Sequence[str],
    required: Sequence[str],
    skip_rejected: bool = False,
) -> DataFrame:
    """Return one row per data line, or a row with a null ``line_no`` for a file that has none.

    Each row has ``ts``, a :func:`level_column` for each of ``signals``, and file metadata:
    ``fault`` is the rejection reason, if any; ``missing`` lists which of ``TIME`` and ``required``
    are not in the header; and ``absent`` lists the level columns that the file does not record.
    Unparseable timestamps and levels are null. With ``skip_rejected``, a rejected file is only
    read up to its header.

    ``line_no`` is relative to the ``block`` until :func:`save_lines` has been applied.
    """
    blocks_df = read_blocks(
        manifest_df, folder, [TIME_HEADER, *required] if skip_rejected else ()
    )
    exploded_lines = F.posexplode_outer(
        F.array_remove(F.split("text", "\n"), "")
    ).alias("offset", "line")
    # Look up each column position once per block and each cell once per line, even if reused.
    indices = range(len(signals) + 1)
    cells_df = (
        _parse_headers(blocks_df, signals, required)
        .selectExpr(
            "*", *(f"nullif(places[{index}], 0) AS place_{index}" for index in indices)
        )
        .select("*", exploded_lines)
        .selectExpr("*", "split(line, ',') AS cells")
        .selectExpr(
            *_FILE_COLUMNS,
            "absent",
            "start AS block",
            "offset + 1 AS line_no",
            *(
                f"try_element_at(cells, place_{index}) AS cell_{index}"
                for index in indices
            ),
        )
    )
    level_columns = [
        F.expr(f"{parse_level_sql(f'cell_{index}')} AS {level_column(signal)}")
        for index, signal in enumerate(signals, start=1)
    ]
    timestamp = parse_logger_time(F.col("cell_0"), folder.time_formats).alias("ts")
    return cells_df.select(
        *_FILE_COLUMNS, "absent", "block", "line_no", timestamp, *level_columns
    )


def save_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Save the result of :func:`read_lines` and return it with file-relative line numbers.

    Line counts per block are computed from the saved rows, so a large file is read only once.
    """
    # Whole-stage codegen fuses the parsing of many signals into one large method, which is slower.
    with temporary_settings(
        lines_df.sparkSession, {"spark.sql.codegen.wholeStage": "false"}
    ):
        lines_df = save_table(lines_df, folder)
    multi_block_files_df = lines_df.filter("block > 0").select("file_no")
    if multi_block_files_df.count() == 0:
        return lines_df
    line_counts_df = lines_df.groupBy("file_no", "block").agg(
        F.count("line_no").alias("n")
    )
    line_offset = F.sum("n").over(
        Window.partitionBy("file_no").orderBy("block")
    ) - F.col("n")
    offsets_df = line_counts_df.join(multi_block_files_df.distinct(), "file_no").select(
        "file_no", "block", line_offset.cast("int").alias("before")
    )
    joined_df = lookup(lines_df, offsets_df, ["file_no", "block"])
    return joined_df.withColumn(
        "line_no", F.expr("line_no + coalesce(before, 0)")
    ).drop("before")


def filter_accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the lines that come from accepted files and have a valid timestamp."""
    return lines_df.filter("fault IS NULL AND ts IS NOT NULL")


def lines_to_samples(lines_df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Return the accepted lines as ``(rel_path, line_no, machine_id, ts, *signals)``."""
    level_exprs = [f"{level_column(signal)} AS {quoted(signal)}" for signal in signals]
    return filter_accepted_lines(lines_df).selectExpr(
        "rel_path", "line_no", "machine_id", "ts", *level_exprs
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Summarize each file's status, missing columns, total and invalid line counts and time range.

    The status is ``unreadable``, ``no_header`` or ``missing_column`` for a rejected file and
    ``header_only`` or ``ok`` for an accepted one.
    """
    file_stats_df = lines_df.groupBy(*_FILE_COLUMNS).agg(
        F.expr("count(line_no) AS n_lines"),
        F.expr("count(line_no) - count(ts) AS n_bad_times"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
    )
    return file_stats_df.selectExpr(
        "rel_path",
        "machine_id",
        "title",
        "coalesce(fault, if(n_lines = 0, 'header_only', 'ok')) AS status",
        "missing",
        "n_lines",
        "n_bad_times",
        "first_ts",
        "last_ts",
    )


def _parse_headers(
    blocks_df: DataFrame, signals: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Add header validation results and column positions to each block.

    ``places`` holds the 1-based positions of ``TIME`` and the signals, with 0 for an absent column.
    """
    missing_headers = F.array_except(
        array_literal(sorted({TIME_HEADER, *required})), "names"
    )
    rejection_reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("header").isNull(), "no_header")
        .when(F.size(missing_headers) > 0, "missing_column")
    )
    missing_str = F.when(
        F.size(missing_headers) > 0, F.array_join(missing_headers, ",")
    )
    requested_headers = array_literal([TIME_HEADER, *signals])
    positions = F.transform(
        requested_headers, lambda name: F.array_position("names", name).cast("int")
    )
    column_if_absent = F.zip_with(
        array_literal([None, *map(level_column, signals)]),
        "places",
        lambda column, position: F.when(position == 0, column),
    )
    return (
        blocks_df.withColumn("names", F.split("header", ","))
        .withColumns(
            {"fault": rejection_reason, "missing": missing_str, "places": positions}
        )
        .withColumn("absent", F.array_compact(column_if_absent))
    )
