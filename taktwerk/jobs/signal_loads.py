"""Incremental loads of samples into the signal and cycle tables.

Loads are idempotent: each has an ID, and reapplying a committed ID is a no-op, so a scheduler can
safely retry them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.operators.cycles import CycleRules
from taktwerk.operators.edges import last_samples, normalize_signals
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.resume import CycleState, NextState, resume_cycles
from taktwerk.operators.timeline import BY_TIME, Timeline
from taktwerk.operators.transforms import upsert
from taktwerk.sources.state import StateStore, Update

SNAPSHOT = "snapshot"
LAST_SAMPLES = "last_samples"
OPEN_STARTS = "open_starts"
START_LOG = "start_log"
REMATCHED = "rematched"
WAITING_ENDS = "waiting_ends"


def load_cycle_state(store: StateStore) -> CycleState:
    """Load the signal levels, open starts and pending ends saved by previous runs."""
    logged = store.read(START_LOG)
    open_starts_df = (
        None
        if logged is None
        else _drop_superseded_starts(store, logged).drop("saved_in")
    )
    return CycleState(
        store.read(LAST_SAMPLES), open_starts_df, store.read(WAITING_ENDS)
    )


def save_cycle_state(store: StateStore, update: Update, state: NextState) -> None:
    """Save a run's state, writing only the open starts that the run added or matched.

    These starts are appended to a log. A separate table with one row per motion records the
    earliest run whose log entries are still valid for that motion.
    """
    run_no = F.lit(store.next_run_no)
    update.replace(LAST_SAMPLES, state.last_samples)
    added_starts_df = state.added_starts.withColumn("saved_in", run_no)
    update.append(
        START_LOG, added_starts_df, still_needed=partial(_drop_superseded_starts, store)
    )
    if state.rematched is not None:
        rematched_df = state.rematched.withColumn("rematched_in", run_no)
        update.replace(
            REMATCHED,
            upsert(store.read(REMATCHED), rematched_df, state.rematched.columns),
        )
    if state.waiting_ends is not None:
        update.replace(WAITING_ENDS, state.waiting_ends)


def initialize_cycle_state(update: Update, state: CycleState) -> None:
    """Initialize an empty store with the given signal levels and open starts."""
    update.replace(LAST_SAMPLES, state.last_samples)
    update.replace(START_LOG, state.open_starts.withColumn("saved_in", F.lit(1)))


def upsert_snapshot(
    store: StateStore,
    load_id: str,
    samples_df: DataFrame,
    signals: Sequence[str],
    timeline: Timeline = BY_TIME,
) -> None:
    """Upsert each machine's latest sample into ``snapshot``. Older samples never replace newer."""
    if store.has_load(load_id):
        return
    levels_df = normalize_signals(
        samples_df.select(*timeline.columns, *signals), signals
    )
    update = store.begin()
    update.replace(
        SNAPSHOT, last_samples(store.including(SNAPSHOT, levels_df), timeline)
    )
    update.commit(load_id)


def add_cycles(
    store: StateStore,
    update: Update,
    samples_df: DataFrame,
    pair_map: PairMap,
    output_dir: str,
    rules: CycleRules = CycleRules(),
    timeline: Timeline = BY_TIME,
) -> None:
    """Stage the pairs completed by the new samples, and the resulting state, in ``update``."""
    state = load_cycle_state(store)
    pairs_df, state = resume_cycles(
        samples_df, pair_map, state, store.next_run_no, rules, timeline
    )
    update.add_output(output_dir, pairs_df.write.parquet)
    save_cycle_state(store, update, state)


def append_cycles(
    store: StateStore,
    load_id: str,
    samples_df: DataFrame,
    pair_map: PairMap,
    output_dir: str,
    rules: CycleRules = CycleRules(),
    timeline: Timeline = BY_TIME,
) -> None:
    """Append the cycles from the next batch of samples to the Parquet table in ``output_dir``."""
    if store.has_load(load_id):
        return
    update = store.begin()
    add_cycles(store, update, samples_df, pair_map, output_dir, rules, timeline)
    update.commit(load_id)


def _drop_superseded_starts(store: StateStore, logged: DataFrame) -> DataFrame:
    """Drop logged starts whose motion was rematched after they were saved."""
    rematched_df = store.read(REMATCHED)
    if rematched_df is None:
        return logged
    joined_df = logged.join(
        rematched_df, rematched_df.drop("rematched_in").columns, "left"
    )
    return joined_df.filter("saved_in >= coalesce(rematched_in, 0)").select(
        logged.columns
    )
