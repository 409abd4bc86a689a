"""Read-only reports on a logger folder."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal
from taktwerk.jobs.file_intake import FileFilters, inspect_folder
from taktwerk.operators.edges import detect_rising_edges
from taktwerk.operators.file_choice import PENDING, order_files
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.timeline import BY_FILE
from taktwerk.runtime.scratch import materialize, temporary_folder
from taktwerk.sources.logger_folder import LoggerFolder, list_files
from taktwerk.sources.logger_lines import (
    filter_accepted_lines,
    audit_files,
    level_column,
    read_lines,
    save_lines,
)


def plan_next_run(
    spark: SparkSession,
    folder: LoggerFolder,
    ledger: DataFrame | None,
    guards: FileFilters = FileFilters(),
    earlier_listing: DataFrame | None = None,
) -> DataFrame:
    """Return each file's status and, for pending files, the processing order per machine."""
    files_df = inspect_folder(spark, folder, ledger, guards, earlier_listing)
    is_pending = F.col("status") == PENDING
    pending_df = order_files(files_df.filter(is_pending))
    return pending_df.unionByName(
        files_df.filter(~is_pending), allowMissingColumns=True
    )


def audit_folder(
    spark: SparkSession, folder: LoggerFolder, pair_map: PairMap
) -> DataFrame:
    """Check that every file has a header, the mapped signals and parseable timestamps."""
    manifest = list_files(spark, folder)
    return audit_files(
        read_lines(manifest, folder, signals=(), required=pair_map.signals)
    )


def read_rising_edges(
    spark: SparkSession, folder: LoggerFolder, signals: Sequence[str]
) -> DataFrame:
    """Return rising edges from all timestamped files, forward-filling signals a file lacks."""
    lines_df = read_lines(
        list_files(spark, folder), folder, signals, (), skip_rejected=True
    )
    timeline = replace(BY_FILE, delivery=("file_no", "rel_path"))
    level_columns = [level_column(signal) for signal in signals]
    column_to_signal = F.map_from_arrays(
        array_literal(level_columns), array_literal(signals)
    )
    with temporary_folder(spark, "lines") as temp_dir:
        samples_df = filter_accepted_lines(save_lines(lines_df, temp_dir))
        edges_df = detect_rising_edges(
            samples_df, level_columns, timeline.fitted_to(samples_df), absent="absent"
        )
        named_edges_df = edges_df.withColumn(
            "signal", column_to_signal[F.col("signal")]
        )
        return materialize(
            named_edges_df.select("rel_path", "line_no", "signal", "machine_id", "ts")
        )
