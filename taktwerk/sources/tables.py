"""Readers for the plant's Parquet tables."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from taktwerk.runtime.filesystem import FileSystem

SIGNAL_COLUMNS = tuple(f"s{number:02}" for number in range(1, 17))
READING_COLUMNS = tuple(f"m{number:02}" for number in range(1, 31))

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 512 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(_table_path(data_dir, name))


def read_table_parallelized(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for expensive per-row processing.

    Spark cannot split a row group, so a single file no larger than one would be processed by one
    task. Such a file is repartitioned across the cores. Other tables are read without a shuffle.
    """
    path = _table_path(data_dir, name)
    df = spark.read.parquet(path)
    fs = FileSystem(spark, path)
    if fs.is_folder(path) or (size := fs.size(path)) > _ROW_GROUP_BYTES:
        return df
    n_partitions = min(spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES)
    return df.repartition(n_partitions) if n_partitions > 1 else df


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of all Parquet tables in a directory."""
    entries = FileSystem(spark, data_dir).names(data_dir)
    return [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]


def _table_path(data_dir: str, name: str) -> str:
    return posixpath.join(str(data_dir), f"{name}.parquet")
