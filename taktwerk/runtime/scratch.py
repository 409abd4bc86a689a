"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is left on an executor's own disk, so losing an executor never loses a result.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from taktwerk.runtime.filesystem import FileSystem, replacing

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if posixpath.dirname(current_dir or "") != FileSystem(
            spark, configured_dir
        ).qualified(configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="taktwerk-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return posixpath.join(get_checkpoint_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a checkpoint subfolder that is deleted on exit."""
    parent = get_checkpoint_folder(spark)
    return FileSystem(spark, parent).own_folder(parent, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that later reads can prune columns."""
    folder = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def save_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet table in ``folder`` with ``df`` and read it back."""
    with replacing(df.sparkSession, folder) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
