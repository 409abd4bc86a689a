"""Incremental edge and cycle detection: new samples and saved state yield results and new state.

New samples are ordered after all previous ones regardless of timestamp, and results are never
retracted. Runs over consecutive segments of a timeline are therefore equivalent to a single pass,
with one edge case: a start that only arrives or is confirmed in the next run, with the same
timestamp as an end in this run. With FIFO pairing by time, such an end is kept pending for that
start if it is otherwise unmatched. Under other rules the start is ordered after the end.

``run_no`` starts at 1 and must increase with each run. For ``absent`` and ``eager`` see
:func:`taktwerk.operators.edges.detect_rising_edges`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.operators.cycles import (
    AS_OPENED,
    LATEST_ONLY,
    CycleRules,
    filter_durations,
    get_mapped_signals,
    with_duration,
)
from taktwerk.operators.edges import last_samples, detect_rising_edges
from taktwerk.operators.lookup import LookupTable, lookup
from taktwerk.operators.pair_map import END, START, PairMap, edges_to_events
from taktwerk.operators.pairing import FIFO, get_latest_open_starts, match_starts
from taktwerk.operators.timeline import BY_TIME, Timeline
from taktwerk.runtime.scratch import materialize

# Castable to string, numeric, date and timestamp, so it can fill a delivery column of any type.
_PLACEHOLDER_DELIVERY = "1970"


@dataclass(frozen=True)
class CycleState:
    """State carried between incremental runs. All tables are None before the first run.

    ``waiting_ends`` holds unmatched ends for which a start with the same timestamp may still arrive.
    """

    last_samples: DataFrame | None = None
    open_starts: DataFrame | None = None
    waiting_ends: DataFrame | None = None


@dataclass(frozen=True, kw_only=True)
class NextState(CycleState):
    """State after a run, including the run's ``events`` and its changes to the open starts.

    Saved starts for the motions in ``rematched`` are superseded; ``added_starts`` are the new rows.
    """

    events: DataFrame
    rematched: DataFrame | None
    added_starts: DataFrame


def resume_edges(
    samples: DataFrame,
    signals: Sequence[str],
    saved_samples: DataFrame | None,
    run_no: int,
    debounce: int = 1,
    timeline: Timeline = BY_TIME,
    absent: str | None = None,
    eager: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the rising edges confirmed by new samples, and ``saved_samples`` for the next run.

    A machine's last ``debounce`` samples capture its signal levels and unconfirmed rising edges.
    """
    run_timeline = timeline.run_by_run()
    extra_columns = [absent] if absent else []
    columns = [*run_timeline.columns, *extra_columns, *map(quoted, signals)]
    run_samples = samples.withColumn("run_no", F.lit(run_no)).select(columns)
    if saved_samples is not None:
        if debounce > 1 and timeline.has_copies:
            # A duplicate of a saved sample must not count towards confirming a rising edge.
            run_samples = _exclude_saved_samples(run_samples, saved_samples, timeline)
        run_samples = run_samples.unionByName(
            saved_samples, allowMissingColumns=True
        ).select(columns)
    is_new = F.col("run_no") == run_no
    edges = detect_rising_edges(
        run_samples,
        signals,
        run_timeline,
        debounce,
        is_new=is_new,
        absent=absent,
        eager=eager,
    )
    return edges, last_samples(
        run_samples, run_timeline, debounce, separately_for=extra_columns
    )


def resume_cycles(
    samples: DataFrame,
    pair_map: PairMap,
    state: CycleState,
    run_no: int,
    rules: CycleRules = CycleRules(),
    timeline: Timeline = BY_TIME,
    absent: str | None = None,
) -> tuple[DataFrame, NextState]:
    """Return newly completed pairs, with their duration and ``run_no``, and the next state.

    Saved starts are only rematched if their motion has a new end, so a miswired motion that
    accumulates open starts does not slow down every run.
    """
    saved_events, timeline_input = None, samples
    if state.open_starts is not None:
        saved_events = _open_starts_to_events(
            state.open_starts, samples, rules, timeline
        )
        timeline_input = samples.unionByName(saved_events, allowMissingColumns=True)
    fitted_timeline = timeline.fitted_to(timeline_input)
    motion_keys = list(timeline.motion)
    signals = get_mapped_signals(samples, pair_map, timeline)
    run_timeline = fitted_timeline.run_by_run()
    # Plan branches cannot reuse a shuffle of cached data, so each would rescan and reshuffle it.
    eager = samples.is_cached
    edges, tail_samples = resume_edges(
        samples,
        signals,
        state.last_samples,
        run_no,
        rules.debounce,
        fitted_timeline,
        absent,
        eager,
    )
    events = edges_to_events(edges, pair_map).select(
        *motion_keys, *run_timeline.delivery, "ts", "io"
    )
    keep_waiting_ends = rules.policy == FIFO and not timeline.delivery
    if keep_waiting_ends:
        tail_samples = materialize(tail_samples)
    if keep_waiting_ends and state.waiting_ends is not None:
        replayed_ends = state.waiting_ends.withColumns(
            {"run_no": F.lit(run_no), "io": F.lit(END)}
        )
        events = events.unionByName(replayed_ends)
    # After a checkpoint ``run_no`` is no longer a literal, so partitioning by it is preserved.
    if keep_waiting_ends or saved_events is not None or fitted_timeline.n_tasks:
        events = materialize(events)

    ends = events.filter(F.col("io") == END)
    events_to_match = events
    rematched = None
    if saved_events is not None:
        trigger_events = events if rules.carry == LATEST_ONLY else ends
        rematched = materialize(trigger_events.select(motion_keys).distinct())
        events_to_match = events.unionByName(
            saved_events.join(rematched, motion_keys, "semi").select(events.columns)
        )

    start_columns = [
        *motion_keys,
        *(run_timeline.delivery if rules.carry == AS_OPENED else ()),
        "x_time",
    ]
    matches = match_starts(
        events_to_match, rules.policy, run_timeline, keep=[*start_columns, "y_time"]
    )
    matched = matches.filter("y_time IS NOT NULL").select(
        *motion_keys, "x_time", "y_time"
    )
    open_starts = added_starts = matches.filter("y_time IS NULL").select(*start_columns)
    if rules.carry == LATEST_ONLY:
        open_starts = added_starts = get_latest_open_starts(
            added_starts, timeline
        ).drop("n_older")
    if rematched is not None:
        unchanged_starts = state.open_starts.join(rematched, motion_keys, "anti")
        open_starts = added_starts.unionByName(
            unchanged_starts, allowMissingColumns=True
        )

    pairs = filter_durations(with_duration(matched), rules.min_ms, rules.max_ms)
    waiting_ends = (
        _find_waiting_ends(ends, matched, tail_samples, timeline)
        if keep_waiting_ends
        else None
    )
    next_state = NextState(
        tail_samples,
        open_starts,
        waiting_ends,
        events=events,
        rematched=rematched,
        added_starts=added_starts,
    )
    return pairs.withColumn("run_no", F.lit(run_no)), next_state


def _exclude_saved_samples(
    samples: DataFrame, saved_samples: DataFrame, timeline: Timeline
) -> DataFrame:
    """Drop samples that duplicate a saved sample."""
    # A plain join sorts all new samples unless the planner estimates the saved side to be small.
    join_keys = list(timeline.columns)
    saved_samples = saved_samples.select(join_keys)
    common_types = samples.select(join_keys).unionByName(saved_samples).dtypes
    key_casts = {name: F.col(name).cast(dtype) for name, dtype in common_types}
    return lookup(
        samples.withColumns(key_casts),
        saved_samples.withColumns(key_casts),
        join_keys,
        "anti",
    )


def _open_starts_to_events(
    starts: DataFrame, samples: DataFrame, rules: CycleRules, timeline: Timeline
) -> DataFrame:
    """Convert saved open starts to events, with their matching order set by ``rules.carry``."""
    if rules.carry == LATEST_ONLY:
        starts = get_latest_open_starts(starts, timeline)

    # Events in a delivery are ordered by time, so starts without one share a placeholder in run 0.
    def resolve_delivery_column(name: str, default: Column) -> Column:
        use_saved_value = rules.carry == AS_OPENED and name in starts.columns
        return F.coalesce(name, default) if use_saved_value else default

    dtypes = dict(samples.dtypes)
    defaults = {
        name: F.lit(_PLACEHOLDER_DELIVERY).cast(dtypes[name])
        for name in timeline.delivery
    }
    delivery_columns = {
        name: resolve_delivery_column(name, value)
        for name, value in {"run_no": F.lit(0), **defaults}.items()
    }
    return starts.withColumns(
        {**delivery_columns, "io": F.lit(START)}
    ).withColumnRenamed("x_time", "ts")


def _find_waiting_ends(
    ends: DataFrame, matched: DataFrame, tail_samples: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return unmatched ends that share a timestamp with one of their machine's last samples."""
    # The planner cannot tell that ``tail_samples`` is small, so a plain join would sort all ends.
    join_keys = [*timeline.keys, "ts"]
    tail_lookup = LookupTable(tail_samples.select(join_keys).distinct(), join_keys)
    key_casts = {
        name: F.col(name).cast(dtype) for name, dtype in tail_lookup.rows.dtypes
    }

    def filter_to_tail(df: DataFrame) -> DataFrame:
        return tail_lookup.join_to(df.withColumns(key_casts), "inner").select(
            *timeline.motion, "ts"
        )

    return filter_to_tail(ends).exceptAll(
        filter_to_tail(matched.withColumnRenamed("y_time", "ts"))
    )
