"""Reader for the wide measurement export, a CSV whose headers are long compound names."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.readings import parse_number
from taktwerk.operators.lookup import lookup
from taktwerk.operators.ranking import range_partition_and_sort, with_running_total
from taktwerk.runtime.scratch import materialize_as_parquet
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import CsvFiles, string_schema

ROW_NUMBER = "row_no"


@dataclass(frozen=True)
class MeasurementExport:
    """An export's string values under short column names, with each column's original header."""

    rows: DataFrame
    fullnames: dict[str, str]
    is_parsed: bool = False

    def parsed(self) -> "MeasurementExport":
        """Return the export materialized as Parquet, so repeated reads do not reparse the CSV."""
        if self.is_parsed:
            return self
        return replace(
            self, rows=materialize_as_parquet(self.rows, "export"), is_parsed=True
        )

    @property
    def headers(self) -> DataFrame:
        """The header mapping as a ``(column_name, fullname)`` DataFrame."""
        schema = "column_name string, fullname string"
        return create_local_dataframe(
            self.rows.sparkSession, list(self.fullnames.items()), schema
        )

    def numbers(self, **headers: str) -> DataFrame:
        """Select ``row_no`` and the columns given as ``alias=header``, parsed as numbers."""
        numeric_exprs = [
            f"{parse_number(self._column_headed(fullname), 'string')} AS {alias}"
            for alias, fullname in headers.items()
        ]
        return self.rows.selectExpr(ROW_NUMBER, *numeric_exprs)

    def _column_headed(self, fullname: str) -> str:
        for name, header in self.fullnames.items():
            if header == fullname:
                return name
        raise ValueError(f"the export has no column {fullname!r}")


def read_measurement_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    column_names: Sequence[str] | None = None,
    multi_line: bool = True,
) -> MeasurementExport:
    """Read an export from a file, or from a directory of files with the same header.

    Headers may contain dots, commas and pipes, and may be duplicated, so they are stored verbatim
    in a separate mapping. The columns are renamed to ``column_names``, by default ``m01``, ``m02``
    and so on. A ``row_no`` column gives each row's position; without it, rows are numbered in file
    order.

    Quoted fields may span lines, so each file is read by a single task. If no field does, disable
    ``multi_line`` to let Spark split large files across tasks.
    """
    files = CsvFiles(spark, path, encoding, multi_line)
    first_record = files.read(header=False).first()
    if first_record is None:
        raise ValueError(f"{path} has no header")
    header = [cell or "" for cell in first_record]
    value_headers = [fullname for fullname in header if fullname != ROW_NUMBER]
    digits = max(2, len(str(len(value_headers))))
    names = list(
        column_names or (f"m{i:0{digits}}" for i in range(1, len(value_headers) + 1))
    )
    if len(names) != len(value_headers):
        raise ValueError(
            f"{path} has {len(value_headers)} measurement columns, not {len(names)}"
        )

    name_iter = iter(names)
    aliases = [
        ROW_NUMBER if fullname == ROW_NUMBER else next(name_iter) for fullname in header
    ]
    # Spark can validate every file's header against the first, but only if its names are unique.
    can_validate = max(Counter(map(str.lower, header)).values()) == 1 and all(header)
    schema = string_schema(header if can_validate else aliases)
    read = partial(files.read, schema, enforceSchema=not can_validate)

    if ROW_NUMBER in header:
        df = (
            read()
            .toDF(*aliases)
            .withColumn(ROW_NUMBER, F.col(ROW_NUMBER).cast("bigint"))
        )
    else:
        df = _number_rows_in_file_order(read, aliases)
    fullnames = dict(zip(names, value_headers))
    return MeasurementExport(
        df.select(ROW_NUMBER, *names), fullnames, ROW_NUMBER not in header
    )


def _number_rows_in_file_order(
    read: Callable[..., DataFrame], names: Sequence[str]
) -> DataFrame:
    """Materialize the rows and number them from per-block row counts, without sorting them."""
    block_keys = ["_file", "_start"]
    metadata_columns = [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
    ]
    raw_df = read(metadata_columns).toDF(*names, *block_keys)
    df = materialize_as_parquet(
        raw_df.withColumn("_line", F.monotonically_increasing_id()), "export"
    )
    counts = df.groupBy(block_keys).agg(
        F.min("_line").alias("first_line"), F.count("*").alias("n")
    )
    totals = with_running_total(
        range_partition_and_sort(counts, block_keys),
        [],
        F.col("_range"),
        block_keys,
        "n",
    )
    offsets = totals.selectExpr(*block_keys, "so_far - n + 1 - first_line AS _shift")
    return lookup(df, offsets, block_keys).withColumn(
        ROW_NUMBER, F.col("_line") + F.col("_shift")
    )
