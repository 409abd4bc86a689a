"""Read and write cycle-time CSV files, partitioned by machine and sanitized motion name.

The layout is ``machine_id=<id>/series=<sanitized name>/part-*.csv``. Names that collide after
sanitization share a partition, so every row also stores its original name. Directory names that
exceed the file system's length limit are truncated, and the full series name is restored on read.
"""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktwerk.functions.names import require_columns, sanitize_filename
from taktwerk.functions.times import format_time
from taktwerk.operators.pair_map import START
from taktwerk.runtime.filesystem import FileSystem
from taktwerk.sources.csv_files import (
    csv_reader,
    string_schema,
    unescape_cell,
    write_csv,
)

PLANT_ENCODING = "cp932"
SINGLE_MACHINE_ID = 0
TRIMMED_PREFIX = "pre"

# One layout per file type: column name -> (CSV header, data type).
Layout = Mapping[str, tuple[str, str]]
DURATIONS_LAYOUT: Layout = {
    "x_time": ("X_TIME", "timestamp_ntz"),
    "duration_ms": ("DURATION_MS", "bigint"),
}
PAIRS_LAYOUT: Layout = {
    "x_time": ("X_TIME", "timestamp_ntz"),
    "y_time": ("Y_TIME", "timestamp_ntz"),
    "duration_ms": ("DURATION_MS", "bigint"),
    "run_no": ("RUN_NO", "int"),
}
TRIMMED_LAYOUT: Layout = {
    "time": ("time", "timestamp_ntz"),
    "value": ("value", "bigint"),
}

_NAME_HEADER = "NAME"

# Directory names are limited to 255 bytes. Spark escapes these characters to three bytes each.
_MAX_SERIES_BYTES = 255 - len("series=")
_PARTITION_ESCAPE_PATTERN = r"[\p{Cntrl}#%'=\[\]^{]"
_SAFE_NAME_LENGTH = 50


def write_series(
    rows: DataFrame,
    folder: str,
    layout: Layout,
    encoding: str = PLANT_ENCODING,
    prefix: str = "",
    append: bool = False,
) -> None:
    """Write ``machine_id``, ``name`` and the layout's columns, truncating timestamps to ms."""
    columns = [
        (format_time(F.col(name)) if dtype == "timestamp_ntz" else F.col(name)).alias(
            header
        )
        for name, (header, dtype) in layout.items()
    ]
    series = F.concat(F.lit(prefix), sanitize_filename(F.col("name")))
    # Rebalance so that a small series gets one file and a large one is split across tasks.
    sorted_df = (
        rows.select("machine_id", "name", *layout)
        .hint("rebalance", "machine_id", "name")
        .withColumn("series", series)
        .withColumn("series", _truncate_series_name(F.col("series")))
        .sortWithinPartitions("machine_id", "series", next(iter(layout)))
    )
    output_df = sorted_df.select(
        "machine_id", "series", *columns, F.col("name").alias(_NAME_HEADER)
    )
    partition_by = ["machine_id", "series"]
    write_csv(
        output_df,
        folder,
        encoding,
        partition_by,
        append,
        single_line=True,
        grouped=True,
    )


def read_series(
    spark: SparkSession,
    folder: str,
    layout: Layout = DURATIONS_LAYOUT,
    encoding: str = PLANT_ENCODING,
    prefix: str = "",
) -> DataFrame:
    """Recursively read a directory's ``*.csv`` files as ``(machine_id, series, name, *layout)``.

    All files must have the same header. Unpartitioned files are assigned to machine 0 and use the
    file name as the series name. Values that cannot be cast to their type become null. ``prefix``
    must match the one used on write; it is only needed to restore truncated directory names.
    """
    if not FileSystem(spark, folder).is_folder(folder):
        raise FileNotFoundError(f"no such folder: {folder}")
    required_headers = [header for header, _ in layout.values()]

    def read(schema: StructType | str, **options: str) -> DataFrame:
        options |= {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
        return csv_reader(spark, encoding).options(**options).csv(str(folder), schema)

    # Read the header manually: Spark's header inference would list every file again, one by one.
    first_line = read("line string", header="false", sep="\1", quote="").first()
    header = next(csv.reader([first_line.line])) if first_line else required_headers
    raw_df = read(string_schema(header), enforceSchema="false")
    require_columns(raw_df, required_headers, f"the series in {folder}")

    path = F.col("_metadata.file_path")
    file_stem = _percent_decode(F.regexp_extract(path, r"([^/]*)\.csv\z", 1))
    # The directory name is percent-encoded twice: as a partition value, then in the file URI.
    series = F.coalesce(
        _percent_decode(_percent_decode(_extract_partition_value(path, "series"))),
        file_stem,
    )
    name = (
        unescape_cell(F.col(_NAME_HEADER)) if _NAME_HEADER in raw_df.columns else series
    )
    parsed_df = raw_df.select(
        machine_id_from_path().alias("machine_id"),
        series.alias("series"),
        F.coalesce(name, F.lit("")).alias("name"),
        *[
            parse_cell(F.col(source), dtype).alias(column)
            for column, (source, dtype) in layout.items()
        ],
    )
    full_name = F.concat(F.lit(prefix), sanitize_filename(F.col("name")))
    is_truncated = F.col("series").contains("~") & (
        F.col("series") == _truncate_series_name(full_name)
    )
    return parsed_df.withColumn(
        "series", F.when(is_truncated, full_name).otherwise(F.col("series"))
    )


def write_open_starts(
    starts: DataFrame, folder: str, encoding: str = PLANT_ENCODING
) -> None:
    """Replace the folder by one CSV output ``Name, TIME, IO`` per machine, by name and time."""
    output_df = starts.orderBy("machine_id", "name", "x_time").select(
        "machine_id",
        F.col("name").alias("Name"),
        format_time(F.col("x_time")).alias("TIME"),
        F.lit(START).alias("IO"),
    )
    write_csv(output_df, folder, encoding, partition_by=["machine_id"])


def machine_id_from_path() -> Column:
    """Extract the id from ``machine_id=<id>`` in each row's source file path, defaulting to 0."""
    machine_id = _extract_partition_value(
        F.col("_metadata.file_path"), "machine_id"
    ).try_cast("bigint")
    return F.coalesce(machine_id, F.lit(SINGLE_MACHINE_ID))


def parse_cell(cell: Column, dtype: str) -> Column:
    """Cast a cell to ``dtype``, returning null on failure. Dates may be slash-separated."""
    if dtype == "timestamp_ntz":
        cell = F.replace(cell, F.lit("/"), F.lit("-"))
    return cell.try_cast(dtype)


def _truncate_series_name(series: Column) -> Column:
    """Truncate a name too long for a directory, appending its hash to keep it unique."""
    n_bytes = F.octet_length(series) + 2 * F.regexp_count(
        series, F.lit(_PARTITION_ESCAPE_PATTERN)
    )
    too_long = (F.length(series) > _SAFE_NAME_LENGTH) & (n_bytes > _MAX_SERIES_BYTES)
    truncated = F.concat(series.substr(1, _SAFE_NAME_LENGTH), F.lit("~"), F.md5(series))
    return F.when(too_long, truncated).otherwise(series)


def _extract_partition_value(path: Column, key: str) -> Column:
    after_key = F.substring_index(path, f"/{key}=", -1)
    return F.when(after_key != path, F.substring_index(after_key, "/", 1))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
