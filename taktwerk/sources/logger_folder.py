"""List and read the files in the folder tree that machine loggers write to.

Both steps run on the executors. The listing is a DataFrame (the *manifest*) that callers narrow
with joins and filters, and only the remaining files are opened. Large files are split into blocks
that are read in parallel. Each file is identified by ``rel_path``, its path relative to the root.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyarrow.fs import FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taktwerk.functions.names import require_columns
from taktwerk.functions.times import to_utc_ntz
from taktwerk.operators.ranking import range_partition_and_sort
from taktwerk.runtime.task_files import resolve_filesystem
from taktwerk.sources.file_tasks import fetch_blocks
from taktwerk.sources.file_tree import list_files_recursive
from taktwerk.sources.series_files import PLANT_ENCODING, SINGLE_MACHINE_ID

_BLOCK_SCHEMA = (
    "rel_path string, machine_id bigint, file_no bigint, start bigint, readable boolean, "
    "title string, header string, text string"
)
_INVENTORY_TYPES = {"machine_id": "bigint", "modified_at": "timestamp_ntz"}
_BYTES_PER_TASK = 128 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024


@dataclass(frozen=True)
class LoggerFolder:
    """Location and format of logger files. By default, all files belong to a single machine.

    Attributes:
        root: A path mounted on all executors, or a URI that Arrow can open (hdfs, s3, gs, abfs).
        machine_folder: For a root with multiple machines, a regular expression that matches the
            start of the relative path and captures the machine id in its only group, such as
            ``mc(\\d+)/``. Files that do not match are assigned to machine 0.
        pattern: A case-sensitive glob for file names, supporting ``*``, ``?`` and ``[...]``.
        encoding: The files' character encoding, which must be ASCII-compatible.
        header_row: The number of non-empty lines before the header.
        time_formats: Additional Spark datetime patterns for sample timestamps that match neither
            ``yyyy-MM-dd HH:mm:ss.SSS`` nor ``yyyy/MM/dd HH:mm:ss.SSS``.
        time_zone: The plant's time zone, to which modification times are converted.
        block_bytes: The size in bytes of the blocks that files are split into for reading.
        inventory: A Parquet table keyed by ``rel_path`` that overrides ``machine_id``,
            ``modified_at`` or both. Use it when copying to an object store has reset the
            modification times.
    """

    root: str
    machine_folder: str = ""
    pattern: str = "*.csv"
    encoding: str = PLANT_ENCODING
    header_row: int = 2
    time_formats: Sequence[str] = ()
    time_zone: str = "UTC"
    block_bytes: int = 4 * 1024 * 1024
    inventory: str | None = None

    def checked_root(self) -> str:
        """Resolve the root for use on executors. Raises ``FileNotFoundError`` if it is missing."""
        filesystem, path = resolve_filesystem(str(self.root))
        if filesystem.get_file_info(path).type != FileType.Directory:
            raise FileNotFoundError(f"no such logger folder: {self.root}")
        return path if isinstance(filesystem, LocalFileSystem) else self.root


def list_files(spark: SparkSession, folder: LoggerFolder) -> DataFrame:
    """List the current logger files as ``(rel_path, machine_id, modified_at, size_bytes)``."""
    machine_id = F.lit(SINGLE_MACHINE_ID).cast("bigint")
    if folder.machine_folder:
        extracted_id = F.regexp_extract(
            "rel_path", rf"\A(?:{folder.machine_folder})", 1
        )
        machine_id = F.coalesce(extracted_id.try_cast("bigint"), machine_id)
    modified_utc = to_utc_ntz(F.timestamp_micros("modified_us"))
    manifest_df = list_files_recursive(
        spark, folder.checked_root(), folder.pattern
    ).select(
        "rel_path",
        machine_id.alias("machine_id"),
        F.convert_timezone(F.lit("UTC"), F.lit(folder.time_zone), modified_utc).alias(
            "modified_at"
        ),
        "size_bytes",
    )
    if folder.inventory is None:
        return manifest_df
    return _apply_inventory_overrides(manifest_df, spark.read.parquet(folder.inventory))


def read_blocks(
    manifest_df: DataFrame, folder: LoggerFolder, needed_headers: Collection[str] = ()
) -> DataFrame:
    """Read each file in the manifest once, up to its listed size, as blocks of whole lines.

    Each file produces at least one row, containing its ``title`` and ``header`` lines, the block's
    ``start`` byte offset, and the ``text`` of the data lines that start in the block. The text is
    not read if the header is missing any of ``needed_headers``. Within each machine, ``file_no``
    increases by modification time and then path, but is not consecutive.
    """
    manifest_df = range_partition_and_sort(
        manifest_df, ["machine_id", "modified_at", "rel_path"]
    )
    spark = manifest_df.sparkSession
    block_bytes = folder.block_bytes
    total_cost_bytes = (
        manifest_df.agg(F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0]
        or 0
    )
    # Tasks take similar time, so a multiple of the core count avoids idle cores in the last wave.
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * max(
        1, ceil(total_cost_bytes / (n_cores * _BYTES_PER_TASK))
    )
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    fetch = partial(
        fetch_blocks,
        root=folder.checked_root(),
        encoding=folder.encoding,
        header_row=folder.header_row,
        needed_headers=needed_headers,
        schema=to_arrow_schema(schema),
    )
    return (
        manifest_df.selectExpr(
            "rel_path", "machine_id", "_place AS file_no", "size_bytes"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(size_bytes - 1, 0), {block_bytes})) AS start",
        )
        .selectExpr("*", f"start + {block_bytes} AS end")
        .repartition(n_partitions, "rel_path", "start")
        .mapInArrow(fetch, schema)
    )


def _apply_inventory_overrides(
    manifest_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    require_columns(inventory_df, ["rel_path"], "the inventory")
    dtypes = {
        name: dtype
        for name, dtype in _INVENTORY_TYPES.items()
        if name in inventory_df.columns
    }
    override = F.max(
        F.struct(
            *(F.col(name).cast(dtype).alias(name) for name, dtype in dtypes.items())
        )
    )
    overrides_df = inventory_df.groupBy("rel_path").agg(override.alias("stated"))
    joined_df = manifest_df.join(overrides_df.hint("merge"), "rel_path", "left")
    return joined_df.withColumns(
        {c: F.coalesce(f"stated.{c}", c) for c in dtypes}
    ).drop("stated")
