"""Incremental job that extracts cycle times from incoming logger files.

Each run ingests new files, resumes from the signal levels and open starts saved by the previous
run, and appends completed pairs to CSV output partitioned by machine and motion. Pairs, state and
ledger are committed together, so a run interrupted at any point can be safely retried.
"""

import logging
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktwerk.jobs.file_intake import (
    FileFilters,
    IngestionResult,
    list_pending_files,
    read_ledger,
    take_files,
)
from taktwerk.jobs.signal_loads import load_cycle_state, save_cycle_state
from taktwerk.operators.cycles import BY_START_TIME, CycleRules, reconcile_cycles
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.resume import resume_cycles
from taktwerk.operators.timeline import BY_FILE
from taktwerk.runtime.filesystem import FileSystem
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.logger_folder import LoggerFolder
from taktwerk.sources.logger_lines import filter_accepted_lines, level_column
from taktwerk.sources.series_files import (
    PAIRS_LAYOUT,
    read_series,
    write_open_starts,
    write_series,
)
from taktwerk.sources.state import StateStore, Update

log = logging.getLogger(__name__)

FILES_READ = "files read"
PAIRS_WRITTEN = "pairs written"
COMMITTED = "committed"


@dataclass(frozen=True)
class CycleJob:
    """Configuration for the cycle extraction job.

    Attributes:
        source: The logger directory. Its encoding is also used for the outputs.
        output_dir: Directory that pairs are appended to, as ``machine_id=<id>/series=<name>/*.csv``.
        state_dir: Directory for levels, open starts and the ledger, on the same file system.
            Its ``rejected_files`` CSV lists every file rejected by the latest run.
        rules: Pairing policy, debouncing, duration bounds and state carried over between runs.
        guards: Filters that skip files that are too old or still being written.
        hold_missing_signals: If a file is missing a mapped signal, forward-fill that signal's
            level instead of rejecting the file.
        open_starts_dir: If set, each run also overwrites a CSV of open starts in this directory.
    """

    source: LoggerFolder
    output_dir: str
    state_dir: str
    rules: CycleRules = CycleRules(carry=BY_START_TIME)
    guards: FileFilters = FileFilters()
    hold_missing_signals: bool = False
    open_starts_dir: str | None = None

    @classmethod
    def from_settings(cls, settings: Mapping) -> "CycleJob":
        """Build the job from a nested mapping, such as parsed TOML. Unknown keys are rejected."""
        try:
            sections = {
                "source": LoggerFolder(**settings.get("source", {})),
                "rules": replace(cls.rules, **settings.get("rules", {})),
                "guards": FileFilters(**settings.get("guards", {})),
            }
            return cls(**{**settings, **sections})
        except TypeError as error:
            raise ValueError(f"bad settings: {error}") from error

    def take(
        self, manifest: DataFrame, pair_map: PairMap
    ) -> AbstractContextManager[IngestionResult]:
        """Ingest the manifest's files, reading the signal columns referenced by the pair map."""
        required_signals = () if self.hold_missing_signals else pair_map.signals
        return take_files(manifest, self.source, pair_map.signals, required_signals)

    def extract(
        self,
        ingestion: IngestionResult,
        pair_map: PairMap,
        store: StateStore,
        update: Update,
    ) -> None:
        """Stage the pairs, new state and ledger entries for the ingested files in ``update``."""
        run_no = store.next_run_no
        pairs, state = resume_cycles(
            filter_accepted_lines(ingestion.lines),
            pair_map.with_signals_renamed(level_column),
            load_cycle_state(store),
            run_no,
            self.rules,
            BY_FILE,
            absent="absent" if self.hold_missing_signals else None,
        )
        write_pairs = partial(
            write_series, pairs, layout=PAIRS_LAYOUT, encoding=self.source.encoding
        )
        update.add_output(self.output_dir, write_pairs)
        save_cycle_state(store, update, state)
        ingestion.record(update, run_no)


@dataclass(frozen=True)
class RunResult:
    """Run summary. ``run_no`` is None for a no-op run; ``report`` has one row per file checked."""

    run_no: int | None
    n_accepted: int
    n_rejected: int
    report: DataFrame


def run_cycle_job(
    spark: SparkSession,
    job: CycleJob,
    pair_map: PairMap,
    earlier_listing: DataFrame | None = None,
    on_progress: Callable[[str], None] = log.info,
) -> RunResult:
    """Run the job once. After the first run, nothing is committed unless new files are accepted.

    Args:
        earlier_listing: A recent snapshot of file sizes, which avoids an extra listing when
            checking for files that are still being written.
        on_progress: Callback invoked after each step. It may raise to abort the run.

    Raises:
        FileNotFoundError: The logger directory does not exist.
        CorruptStateError: The saved state is incomplete or unreadable.
    """
    store = StateStore(spark, job.state_dir)
    manifest = list_pending_files(store, job.source, job.guards, earlier_listing)
    run_no = None
    with job.take(manifest, pair_map) as ingestion:
        ingestion.report_rejections(store)
        on_progress(FILES_READ)
        if ingestion.n_accepted or not store.version:
            run_no, update = store.next_run_no, store.begin()
            job.extract(ingestion, pair_map, store, update)
            update.write()
            on_progress(PAIRS_WRITTEN)
            update.commit()
            on_progress(COMMITTED)
    if job.open_starts_dir:
        open_starts = load_cycle_state(store).open_starts
        write_open_starts(open_starts, job.open_starts_dir, job.source.encoding)
    return RunResult(
        run_no, ingestion.n_accepted, ingestion.n_rejected, ingestion.report
    )


def read_stored_pairs(spark: SparkSession, job: CycleJob) -> DataFrame:
    """Read all stored pairs as ``(machine_id, name, x_time, y_time, duration_ms, run_no)``."""
    if not FileSystem(spark, job.output_dir).exists(job.output_dir):
        fields_ddl = ", ".join(
            f"{name} {data_type}" for name, (_, data_type) in PAIRS_LAYOUT.items()
        )
        return create_local_dataframe(
            spark, [], f"machine_id bigint, name string, {fields_ddl}"
        )
    return read_series(spark, job.output_dir, PAIRS_LAYOUT, job.source.encoding).drop(
        "series"
    )


def reconcile(spark: SparkSession, job: CycleJob) -> DataFrame:
    """Summarize stored pairs, total duration, open starts and ingested files for each motion."""
    store = StateStore(spark, job.state_dir)
    if not store.version:
        raise FileNotFoundError(f"no run is recorded in {job.state_dir}")
    motion_totals = reconcile_cycles(
        read_stored_pairs(spark, job), load_cycle_state(store).open_starts
    )
    file_counts = (
        read_ledger(store)
        .groupBy("machine_id")
        .count()
        .withColumnRenamed("count", "n_files")
    )
    return motion_totals.join(file_counts, "machine_id")
