"""Logger file ingestion: file selection, parsing, validation and the processed-file ledger."""

import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from time import sleep
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.operators.file_choice import PENDING, classify_files
from taktwerk.operators.pair_map import PairMap
from taktwerk.runtime.scratch import materialize, temporary_folder
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import write_csv
from taktwerk.sources.logger_folder import LoggerFolder, list_files
from taktwerk.sources.logger_lines import (
    IS_ACCEPTED,
    audit_files,
    read_lines,
    lines_to_samples,
    save_lines,
)
from taktwerk.sources.state import StateStore, Update

log = logging.getLogger(__name__)

LEDGER, FILE_REPORTS = "ledger", "file_reports"
REJECTED_FILES = "rejected_files"

_REJECTION = ("rel_path", "machine_id", "status", "missing")


@dataclass(frozen=True)
class FileFilters:
    """Filters that restrict which files a run ingests. All are disabled by default.

    Attributes:
        recent_days: Only ingest files whose path contains a date at most this many days old.
        now: Reference time for ``recent_days``, in plant local time. Defaults to the current time.
        write_guard: Only ingest files whose size is unchanged between two listings.
        write_guard_wait_ms: Delay between the two listings.
    """

    recent_days: int = 0
    now: datetime | None = None
    write_guard: bool = False
    write_guard_wait_ms: int = 300


@dataclass(frozen=True)
class IngestionResult:
    """The parsed ``lines`` of a run's files, and a ``report`` with one row per file."""

    lines: DataFrame
    report: DataFrame
    n_accepted: int
    n_rejected: int
    rejections_digest: str

    def record(self, update: Update, run_no: int) -> None:
        """Append the accepted files to the ledger and their report rows to ``file_reports``."""
        accepted_df = self.report.filter(IS_ACCEPTED).withColumn(
            "run_no", F.lit(run_no)
        )
        update.append(LEDGER, accepted_df.select("rel_path", "machine_id", "run_no"))
        update.append(FILE_REPORTS, accepted_df)

    def report_rejections(self, store: StateStore) -> None:
        """Write this run's rejected files to the ``rejected_files`` CSV next to the state.

        No commit is required, so rejections are reported even if the run accepts no files. The
        write is skipped if the list is unchanged.
        """
        folder = store.path(REJECTED_FILES)
        marker_path = posixpath.join(folder, f"_DIGEST-{self.rejections_digest}")
        if (self.n_rejected or store.files.exists(folder)) and not store.files.exists(
            marker_path
        ):
            rejected_df = self.report.filter(f"NOT {IS_ACCEPTED}").select(*_REJECTION)
            write_csv(rejected_df.hint("rebalance"), folder)
            store.files.write_bytes(marker_path, b"")
        if self.n_rejected:
            log.warning(
                "rejected %d file(s), which are listed in %s", self.n_rejected, folder
            )


def read_ledger(store: StateStore) -> DataFrame:
    """Return the files ingested so far as ``(rel_path, machine_id, run_no)``."""
    empty_df = create_local_dataframe(
        store.spark, [], "rel_path string, machine_id bigint, run_no int"
    )
    return store.including(LEDGER, empty_df)


def inspect_folder(
    spark: SparkSession,
    folder: LoggerFolder,
    ledger: DataFrame | None,
    guards: FileFilters = FileFilters(),
    earlier_listing: DataFrame | None = None,
) -> DataFrame:
    """List the folder and assign each file a status based on the ledger and filters.

    The write guard compares sizes against ``earlier_listing`` (``rel_path, size_bytes``) if given.
    Otherwise it lists the folder twice, waiting once for all files.
    """
    if not guards.write_guard:
        earlier_listing = None
    elif earlier_listing is None:
        earlier_listing = list_files(spark, folder)
        sleep(guards.write_guard_wait_ms / 1000)
    now = guards.now or datetime.now(ZoneInfo(folder.time_zone)).replace(tzinfo=None)
    manifest = list_files(spark, folder)
    return classify_files(manifest, ledger, earlier_listing, guards.recent_days, now)


def list_pending_files(
    store: StateStore,
    folder: LoggerFolder,
    guards: FileFilters = FileFilters(),
    earlier_listing: DataFrame | None = None,
) -> DataFrame:
    """Return a manifest of the files that pass the filters and are not yet in the ledger."""
    status_df = inspect_folder(
        store.spark, folder, store.read(LEDGER), guards, earlier_listing
    )
    return status_df.filter(F.col("status") == PENDING)


@contextmanager
def take_files(
    manifest: DataFrame,
    folder: LoggerFolder,
    signals: Sequence[str],
    required: Sequence[str],
) -> Iterator[IngestionResult]:
    """Parse the manifest's files into a temporary table and yield it with a validation report.

    Each file is read once, so the samples, report and ledger stay consistent even if it changes
    during the run. Only the header of a rejected file is read, so the report counts no lines for it.
    """
    parsed_df = read_lines(manifest, folder, signals, required, skip_rejected=True)
    with temporary_folder(manifest.sparkSession, "lines") as temp_dir:
        lines_df = save_lines(parsed_df, temp_dir)
        report_df = materialize(audit_files(lines_df))
        n_accepted, n_rejected, n_dropped, digest = report_df.selectExpr(
            f"count_if({IS_ACCEPTED})",
            f"count_if(NOT {IS_ACCEPTED})",
            "coalesce(sum(n_bad_times), 0)",
            f"hex(bit_xor(if({IS_ACCEPTED}, 0, xxhash64({', '.join(_REJECTION)}))))",
        ).first()
        log.info(
            "%s: %d file(s) accepted, %d rejected", folder.root, n_accepted, n_rejected
        )
        if n_dropped:
            log.warning("dropped %d line(s) without a readable time", n_dropped)
        yield IngestionResult(
            lines_df, report_df, n_accepted, n_rejected, digest or "0"
        )


def ingest_files(
    spark: SparkSession,
    folder: LoggerFolder,
    pair_map: PairMap,
    state_dir: str,
    samples_dir: str | None = None,
    signals: Sequence[str] | None = None,
    guards: FileFilters = FileFilters(),
    earlier_listing: DataFrame | None = None,
) -> DataFrame:
    """Ingest each new logger file once and append its samples to a Parquet table.

    A file that is missing ``TIME`` or a signal from the pair map is rejected and retried on the
    next run. ``signals`` lists the columns to load and defaults to the mapped signals. Without
    ``samples_dir``, files are only validated and recorded in the ledger.

    Returns the validation report for the files processed in this run.
    """
    store = StateStore(spark, state_dir)
    signals = (signals or pair_map.signals) if samples_dir else ()
    manifest = list_pending_files(store, folder, guards, earlier_listing)
    with take_files(manifest, folder, signals, pair_map.signals) as result:
        result.report_rejections(store)
        if result.n_accepted or not store.version:
            update = store.begin()
            result.record(update, store.next_run_no)
            if samples_dir:
                update.add_output(
                    samples_dir, lines_to_samples(result.lines, signals).write.parquet
                )
            update.commit()
    return result.report
