"""Streaming ingestion from the logger directory.

On every trigger, the executors list the directory and the ledger identifies the new files. A stream
therefore ingests exactly the files that a batch run would, regardless of name or age, and the two
can alternate on the same state directory. Without the filter for in-progress writes, files must be
published atomically by a rename.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from taktwerk.jobs.cycle_extraction import CycleJob, run_cycle_job
from taktwerk.jobs.file_intake import FileFilters, ingest_files
from taktwerk.operators.pair_map import PairMap
from taktwerk.sources.logger_folder import LoggerFolder
from taktwerk.streaming.batches import start_polling_stream


def stream_samples(
    spark: SparkSession,
    folder: LoggerFolder,
    pair_map: PairMap,
    state_dir: str,
    samples_dir: str,
    signals: Sequence[str] | None = None,
    filters: FileFilters = FileFilters(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new file's samples to a Parquet table, using the mapped signals by default."""
    folder.checked_root()
    ingest_args = (folder, pair_map, state_dir, samples_dir, signals, filters)
    return start_polling_stream(
        spark, partial(ingest_files, spark, *ingest_args), interval
    )


def stream_cycle_job(
    spark: SparkSession, job: CycleJob, pair_map: PairMap, interval: str | None = None
) -> StreamingQuery:
    """Run the cycle extraction job on each batch of new files.

    With ``carry="as_opened"`` the result does not depend on batch boundaries.
    """
    job.source.checked_root()
    return start_polling_stream(
        spark, partial(run_cycle_job, spark, job, pair_map), interval
    )
