"""Deciding which logger files a run takes, as joins and filters on the folder's manifest."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.times import extract_date_from_path, plant_time_literal
from taktwerk.operators.ranking import range_partition_and_sort, with_running_total

PROCESSED = "processed"
NOT_RECENT = "not_recent"
UNSETTLED = "unsettled"
PENDING = "pending"


def classify_files(
    manifest: DataFrame,
    ledger: DataFrame | None = None,
    earlier_listing: DataFrame | None = None,
    recent_days: int = 0,
    now: datetime | None = None,
) -> DataFrame:
    """Add ``path_date`` and the first ``status`` that fits each file.

    * ``processed``: its path is in the ledger. A file that changes afterwards is not read again.
    * ``not_recent``: ``recent_days`` is set, and its path holds no date, or one whose midnight is
      more than that many days before ``now``.
    * ``unsettled``: ``earlier_listing`` is given and lacks it or shows another size, so the file
      is still being written.
    * ``pending``: the next run takes it.
    """
    files = manifest.withColumn("path_date", extract_date_from_path(F.col("rel_path")))
    is_new = is_recent = is_settled = F.lit(True)
    if ledger is not None:
        files = _flag_matches(files, ledger, ["rel_path"], "in_ledger")
        is_new = F.col("in_ledger").isNull()
    if recent_days:
        if now is None:
            raise ValueError("recent_days needs the time `now`")
        oldest = plant_time_literal(now - timedelta(days=recent_days))
        is_recent = F.coalesce(
            F.col("path_date").cast("timestamp_ntz") >= oldest, F.lit(False)
        )
    if earlier_listing is not None:
        files = _flag_matches(
            files, earlier_listing, ["rel_path", "size_bytes"], "same_size"
        )
        is_settled = F.col("same_size").isNotNull()
    status = (
        F.when(~is_new, PROCESSED)
        .when(~is_recent, NOT_RECENT)
        .when(~is_settled, UNSETTLED)
        .otherwise(PENDING)
    )
    return files.select(*manifest.columns, "path_date", status.alias("status"))


def order_files(manifest: DataFrame) -> DataFrame:
    """Number each machine's files from 1, as ``file_seq``, by modification time and then path."""
    arrival = ["modified_at", "rel_path"]
    ranged = range_partition_and_sort(manifest, ["machine_id", *arrival])
    counted = with_running_total(ranged, ["machine_id"], F.col("_range"), arrival)
    return counted.select(*manifest.columns, F.col("so_far").alias("file_seq"))


def _flag_matches(
    files: DataFrame, others: DataFrame, on: list[str], flag: str
) -> DataFrame:
    # Both sides grow with the folder, and the planner cannot know the size of a listing.
    flagged = others.select(on).distinct().withColumn(flag, F.lit(True))
    return files.join(flagged.hint("merge"), on, "left")
