"""Extract edges, cycles and open starts from a live stream of samples.

Batches are processed in arrival order. State never expires and output is never retracted: a
machine's signal levels and open starts are retained however long it is inactive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taktwerk.functions.names import quoted
from taktwerk.jobs.signal_loads import (
    LAST_SAMPLES,
    add_cycles,
    load_cycle_state,
    save_cycle_state,
)
from taktwerk.operators.cycles import CycleRules, get_mapped_signals
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.pairing import FIFO
from taktwerk.operators.resume import resume_cycles, resume_edges
from taktwerk.operators.timeline import BY_TIME, Timeline
from taktwerk.operators.transforms import upsert
from taktwerk.runtime.scratch import materialize
from taktwerk.sources.state import StateStore, Update
from taktwerk.streaming.batches import start_update_stream

OPEN_STARTS_TABLE = "waiting"


def stream_edges(
    samples: DataFrame,
    signals: Sequence[str],
    store: StateStore,
    output_dir: str,
    debounce: int = 1,
    timeline: Timeline = BY_TIME,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each rising edge to a Parquet table as soon as ``debounce`` samples confirm it."""

    def apply_batch(batch: DataFrame, update: Update) -> None:
        previous_tail = store.read(LAST_SAMPLES)
        run_no = store.next_run_no
        batch_timeline = timeline.fitted_to(batch)
        edges, tail = resume_edges(
            batch, signals, previous_tail, run_no, debounce, batch_timeline
        )
        update.add_output(output_dir, edges.drop("run_no").write.parquet)
        update.replace(LAST_SAMPLES, tail)

    input_df = _select_sample_columns(samples, signals, timeline)
    return start_update_stream(
        input_df, store, apply_batch, interval, cache_batches=True
    )


def stream_cycles(
    samples: DataFrame,
    pair_map: PairMap,
    store: StateStore,
    output_dir: str,
    rules: CycleRules = CycleRules(),
    timeline: Timeline = BY_TIME,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each cycle to a Parquet table when its end event arrives.

    With FIFO pairing by time, the result equals a single pass over all samples regardless of batch
    boundaries, with or without debouncing. Otherwise, a batch boundary must not split a delivery
    or, on a timeline without deliveries, a machine's samples that share a timestamp.
    """

    def apply_batch(batch: DataFrame, update: Update) -> None:
        add_cycles(store, update, batch, pair_map, output_dir, rules, timeline)

    input_df = _select_sample_columns(
        samples, get_mapped_signals(samples, pair_map, timeline), timeline
    )
    return start_update_stream(
        input_df, store, apply_batch, interval, cache_batches=True
    )


def stream_open_starts(
    samples: DataFrame,
    pair_map: PairMap,
    store: StateStore,
    policy: str = FIFO,
    timeline: Timeline = BY_TIME,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``waiting`` table: ``n_open, oldest_open, newest_open`` per observed motion."""
    motion_keys = list(timeline.motion)

    def apply_batch(batch: DataFrame, update: Update) -> None:
        state = load_cycle_state(store)
        run_no = store.next_run_no
        _, state = resume_cycles(
            batch, pair_map, state, run_no, CycleRules(policy), timeline
        )
        affected_motions = materialize(state.events.select(motion_keys).distinct())
        stats = (
            state.open_starts.join(affected_motions, motion_keys, "semi")
            .unionByName(affected_motions, allowMissingColumns=True)
            .groupBy(motion_keys)
            .agg(
                F.expr("count(x_time) AS n_open"),
                F.expr("min(x_time) AS oldest_open"),
                F.expr("max(x_time) AS newest_open"),
            )
        )
        update.replace(
            OPEN_STARTS_TABLE,
            upsert(store.read(OPEN_STARTS_TABLE), materialize(stats), motion_keys),
        )
        save_cycle_state(store, update, state)

    input_df = _select_sample_columns(
        samples, get_mapped_signals(samples, pair_map, timeline), timeline
    )
    return start_update_stream(
        input_df, store, apply_batch, interval, cache_batches=True
    )


def _select_sample_columns(
    samples: DataFrame, signals: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Select the columns to cache while a batch is counted and scanned and its tail is saved."""
    return samples.select(*timeline.columns, *map(quoted, signals))
