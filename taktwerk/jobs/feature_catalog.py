"""Jobs that profile the wide measurement export into a catalog and load it in long format."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.names import require_columns
from taktwerk.operators.catalog import (
    CATALOG_COLUMNS,
    UNINFORMATIVE_TYPES,
    build_feature_catalog,
)
from taktwerk.operators.profiling import unpivot_readings
from taktwerk.operators.sampling import head_sample
from taktwerk.runtime.scratch import materialize, save_table
from taktwerk.sources.csv_files import read_csv, write_csv
from taktwerk.sources.measurement_csv import ROW_NUMBER, MeasurementExport

log = logging.getLogger(__name__)

# The Windows extension of Shift-JIS, which preserves characters such as circled digits.
CATALOG_ENCODING = "cp932"
DEFAULT_ROW_LIMIT = 100_000


def build_catalog(
    export: MeasurementExport,
    process_steps: DataFrame,
    output_dir: str,
    row_limit: int | None = DEFAULT_ROW_LIMIT,
    exclude: Sequence[str] = UNINFORMATIVE_TYPES,
) -> DataFrame:
    """Build an export's feature catalog, overwrite ``output_dir`` with it and return it.

    Column types are inferred from the first ``row_limit`` rows, or from all rows if it is None.
    """
    full_df = export.parsed().rows
    sample_df = head_sample(full_df, ROW_NUMBER, row_limit)
    if sample_df is not full_df:
        log.warning("columns are typed on the first %d rows only", row_limit)
    catalog = build_feature_catalog(
        sample_df, export.headers, process_steps, ROW_NUMBER, exclude=exclude
    )
    return write_catalog(catalog.select(*CATALOG_COLUMNS), output_dir)


def write_catalog(
    catalog: DataFrame, output_dir: str, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``output_dir`` with one Shift-JIS CSV per partition and return the rows written."""
    catalog = materialize(catalog)
    # Each partition has only one row per export column, so it fits in a single file.
    partitioned_df = (
        catalog.repartition(*partition_keys) if partition_keys else catalog.coalesce(1)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_keys, "column_name")
    write_csv(sorted_df, output_dir, CATALOG_ENCODING, partition_by=partition_keys)
    return catalog


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog written by :func:`build_catalog`."""
    catalog = read_csv(spark, folder, CATALOG_ENCODING)
    require_columns(catalog, CATALOG_COLUMNS, f"the catalog in {folder}")
    return catalog.withColumn("number", catalog["number"].cast("int"))


def load_readings(export: MeasurementExport, output_dir: str) -> DataFrame:
    """Overwrite and return the Parquet table in ``output_dir``, one row per non-missing value."""
    readings = unpivot_readings(export.rows, list(export.fullnames), [ROW_NUMBER])
    # The headers table has one row per export column, so it is small enough to broadcast.
    joined_df = readings.join(F.broadcast(export.headers), "column_name")
    columns = (ROW_NUMBER, "column_name", "fullname", "value_num", "value_text")
    return save_table(joined_df.select(*columns), output_dir)
