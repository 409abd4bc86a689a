"""One-to-one matching of start and end events, without a queue or a loop.

Each start counts as +1 and each end as -1. A motion's running *balance* determines the matches:

* An end that takes the balance to a new minimum below zero has no open start. It is an orphan.
* Oldest first (``fifo``): the n-th non-orphan end closes the n-th start.
* Newest first (``lifo``): an end that takes the balance from h to h - 1 closes the last start
  that took it from h - 1 to h, as in bracket matching.

Running sums and minima are computed per slice and combined with an offset from preceding slices,
so a window partition holds at most one slice of a motion's events, or a row or two per slice.

Events have the timeline's key and delivery columns, plus ``name``, ``ts`` and ``io``. They are
ordered by delivery, then by timestamp, with starts before ends on ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.operators.pair_map import END, START
from taktwerk.operators.timeline import BY_TIME, SlicingStrategy, Timeline
from taktwerk.runtime.scratch import materialize

FIFO, LIFO = "fifo", "lifo"
POLICIES = (FIFO, LIFO)

# Number of orphan ends in a slice, computed from the slice summary.
_ORPHAN_COUNT_SQL = "greatest(0, -low - open_before)"


def match_starts(
    events: DataFrame,
    policy: str = FIFO,
    timeline: Timeline = BY_TIME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per start with its motion, delivery, ``x_time`` and matching end.

    ``y_time`` is null for a start that is still open. If ``keep`` is given, matching runs eagerly
    and only those columns are returned, read from checkpoints.
    """
    balance_df = _with_running_balance(events, timeline)
    if keep and policy == LIFO and timeline.slicing is not SlicingStrategy.WHOLE:
        return _match_lifo_checkpointed(balance_df, timeline, keep)
    matches = _match_by_policy(balance_df, policy, timeline).drop("y_place")
    return materialize(matches.select(*keep)) if keep else matches


def match_starts_by_policy(
    events: DataFrame, timeline: Timeline = BY_TIME
) -> dict[str, DataFrame]:
    """Return :func:`match_starts` results per policy, with ``y_place`` to distinguish tied ends."""
    balance_df = _with_running_balance(events, timeline)
    return {
        policy: _match_by_policy(balance_df, policy, timeline) for policy in POLICIES
    }


def pair_events(
    events: DataFrame, policy: str = FIFO, timeline: Timeline = BY_TIME
) -> DataFrame:
    """Return one row ``(*keys, name, x_time, y_time)`` per end that matches an open start."""
    matched = match_starts(events, policy, timeline).filter("y_time IS NOT NULL")
    return matched.select(*timeline.motion, "x_time", "y_time")


def open_starts(
    events: DataFrame, policy: str = FIFO, timeline: Timeline = BY_TIME
) -> DataFrame:
    """Return one row ``(*keys, name, *delivery, x_time)`` per start with no matching end."""
    candidates = _match_by_policy(
        _with_running_balance(events, timeline), policy, timeline, open_only=True
    )
    return candidates.filter("y_time IS NULL").drop("y_time", "y_place")


def get_latest_open_starts(
    starts: DataFrame, timeline: Timeline = BY_TIME
) -> DataFrame:
    """Return each motion's latest open start, with the count of its others as ``n_older``."""
    return starts.groupBy(*timeline.motion).agg(
        F.expr("max(x_time) AS x_time"), F.expr("count(*) - 1 AS n_older")
    )


def sequence_events(events: DataFrame, timeline: Timeline = BY_TIME) -> DataFrame:
    """Assign each motion's events a 1-based sequence number, ``seq``, in matching order."""
    balance_df = _with_running_balance(events, timeline)
    return _with_slice_initial_state(balance_df, balance_df, timeline).selectExpr(
        *timeline.motion,
        "starts_before + ends_before + place AS seq",
        "ts",
        f"if(is_end, '{END}', '{START}') AS io",
    )


def compute_event_balance(events: DataFrame, timeline: Timeline = BY_TIME) -> DataFrame:
    """Reconcile each motion's start and end counts. The result is the same for both policies."""
    # ``climb`` is the peak number of open starts in a slice, assuming it begins with none.
    peak_exprs = [
        "max(balance) AS high",
        "max(balance - least(earlier_low, balance, 0)) AS climb",
    ]
    totals = (
        _summarize_slices(
            _with_running_balance(events, timeline), timeline, *peak_exprs
        )
        .groupBy(*timeline.motion)
        .agg(
            F.expr("sum(starts) AS n_starts"),
            F.expr("sum(ends) AS n_ends"),
            F.expr(f"sum({_ORPHAN_COUNT_SQL}) AS n_orphan_ends"),
            F.expr("max(greatest(open_before + high, climb)) AS max_open"),
        )
    )
    return totals.selectExpr(
        *timeline.motion,
        "n_starts",
        "n_ends",
        "n_ends - n_orphan_ends AS n_pairs",
        "n_orphan_ends",
        "n_starts - n_ends + n_orphan_ends AS n_open",
        "max_open",
    )


def _match_by_policy(
    balance_df: DataFrame, policy: str, timeline: Timeline, open_only: bool = False
) -> DataFrame:
    """Match starts to ends under ``policy``. ``open_only`` allows dropping closed starts early."""
    if policy not in POLICIES:
        raise ValueError(
            f"the pairing policy must be one of {POLICIES}, not {policy!r}"
        )
    if policy == FIFO:
        matches = _match_fifo(balance_df, timeline)
    else:
        matches = _match_lifo(balance_df, timeline, open_only)
    return matches.select(
        *timeline.motion, *timeline.delivery, "x_time", "y_time", "y_place"
    )


def _slice_columns(timeline: Timeline) -> list[str]:
    return [*timeline.slice_columns, "name"]


def _with_running_balance(events: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the row number (``place``), running ``balance`` and its preceding minimum per slice."""
    order_by = ("ts", "is_end")
    slice_window = timeline.in_slice(order_by, separately_for=["name"])
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    is_end = f"io = '{END}' AS is_end"
    projected = events.selectExpr(*timeline.motion, *timeline.delivery, "ts", is_end)
    running_columns = {
        "place": F.row_number().over(slice_window),
        "balance": F.expr("sum(if(is_end, -1, 1))").over(running_window),
    }
    return (
        timeline.spread(
            timeline.slice_events(projected, order_by), _slice_columns(timeline)
        )
        .withColumns(running_columns)
        .withColumn("earlier_low", F.min("balance").over(preceding_window))
    )


def _end_position_sql(timeline: Timeline) -> str:
    """Return a SQL tiebreaker for ends with equal timestamps. Only balanced slices split ties."""
    is_balanced = timeline.slicing is SlicingStrategy.BALANCED
    return "shiftleft(bigint(slice), 32) + place" if is_balanced else "place"


def _summarize_slices(
    balance_df: DataFrame, timeline: Timeline, *extra_aggs: str
) -> DataFrame:
    """Return one row per slice and motion with its event counts and initial state.

    ``low`` is the minimum slice-local balance. ``extra_aggs`` are additional SQL aggregates.
    """
    preceding_window = timeline.earlier_slices(separately_for=["name"])
    zero = F.lit(0)
    min_balance_before = F.expr("min(starts_before - ends_before + low)").over(
        preceding_window
    )
    orphans_before = -F.least(zero, min_balance_before)
    return (
        balance_df.groupBy(*_slice_columns(timeline))
        .agg(
            F.expr("count_if(NOT is_end) AS starts"),
            F.expr("count_if(is_end) AS ends"),
            F.expr("min(balance) AS low"),
            *map(F.expr, extra_aggs),
        )
        .withColumns(
            {
                "starts_before": F.coalesce(
                    F.sum("starts").over(preceding_window), zero
                ),
                "ends_before": F.coalesce(F.sum("ends").over(preceding_window), zero),
            }
        )
        .withColumn(
            "open_before", F.expr("starts_before - ends_before") + orphans_before
        )
    )


def _with_slice_initial_state(
    df: DataFrame, balance_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add each slice's initial state to ``df``, which holds some or all rows of ``balance_df``."""
    if timeline.slicing is SlicingStrategy.WHOLE:
        return df.selectExpr(
            "*", "0L AS starts_before", "0L AS ends_before", "0L AS open_before"
        )
    return df.join(_summarize_slices(balance_df, timeline), _slice_columns(timeline))


def _match_fifo(balance_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Match the n-th start to the n-th non-orphan end by grouping on their index, ``ticket``."""
    cumulative_starts = "starts_before + (place + balance) div 2"
    open_after_end = "balance - least(earlier_low, -open_before)"
    pair_index = f"{cumulative_starts} - if(is_end, {open_after_end}, 0) AS ticket"
    non_orphans = _with_slice_initial_state(balance_df, balance_df, timeline).filter(
        f"NOT is_end OR {open_after_end} >= 0"
    )
    pair_keys = [*timeline.motion, "ticket"]
    return (
        timeline.spread(non_orphans.selectExpr("*", pair_index), pair_keys)
        .groupBy(pair_keys)
        .agg(
            F.expr("max(if(is_end, NULL, ts)) AS x_time"),
            F.expr("max(if(is_end, ts, NULL)) AS y_time"),
            F.expr(f"max(if(is_end, {_end_position_sql(timeline)}, NULL)) AS y_place"),
            *[
                F.expr(f"max(if(is_end, NULL, {name})) AS {name}")
                for name in timeline.delivery
            ],
        )
    )


def _match_lifo(
    balance_df: DataFrame, timeline: Timeline, open_only: bool
) -> DataFrame:
    """Match events in LIFO order within each slice, then match the remainder across slices.

    Starts and ends alternate at each nesting depth, so a start matches the next event at its
    depth, and a slice has at most one unmatched end and one unmatched start per depth.
    """
    slice_matches = _match_within_slices(balance_df, timeline, open_only)
    if timeline.slicing is SlicingStrategy.WHOLE:
        return slice_matches.filter("NOT is_end").withColumnRenamed("ts", "x_time")
    return _match_across_slices(slice_matches, balance_df, timeline)


def _match_lifo_checkpointed(
    balance_df: DataFrame, timeline: Timeline, keep: Sequence[str]
) -> DataFrame:
    """Like :func:`_match_lifo`, but checkpoint each step and pass on only unmatched events.

    Pairs within a slice net to zero, so the unmatched events alone determine the slice offsets.
    """
    slice_matches = materialize(
        _match_within_slices(balance_df, timeline).drop("earlier_low", "x_place")
    )
    is_matched = F.expr("NOT is_end AND y_time IS NOT NULL")
    matched = slice_matches.filter(is_matched).withColumnRenamed("ts", "x_time")
    unmatched = slice_matches.filter(~is_matched)
    cross_slice_matches = _match_across_slices(
        timeline.spread(unmatched, _slice_columns(timeline)), unmatched, timeline
    )
    return matched.select(*keep).unionByName(
        materialize(cross_slice_matches.select(*keep))
    )


def _end_event_columns(timeline: Timeline) -> dict[str, Column]:
    """Return the columns that a start takes from its matching end."""
    return {"y_time": F.col("ts"), "y_place": F.expr(_end_position_sql(timeline))}


def _match_within_slices(
    balance_df: DataFrame, timeline: Timeline, open_only: bool = False
) -> DataFrame:
    """Return starts with their matching end from the same slice, if any, plus unmatched ends."""
    depth_window = Window.partitionBy(*_slice_columns(timeline), "depth").orderBy(
        "place"
    )
    end_columns = {
        name: F.lead(value).over(depth_window)
        for name, value in _end_event_columns(timeline).items()
    }
    return (
        balance_df.withColumn("depth", F.expr("if(is_end, balance + 1, balance)"))
        .withColumns({**end_columns, "x_place": F.lag("place").over(depth_window)})
        .filter(
            f"if(is_end, x_place IS NULL, {'y_time IS NULL' if open_only else 'true'})"
        )
    )


def _match_across_slices(
    slice_matches: DataFrame, balance_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the starts in ``slice_matches``, matching open ones to ends in later slices."""
    slice_keys = _slice_columns(timeline)
    end_columns = _end_event_columns(timeline)
    # Already matched starts pass through the window, partitioned by their own slice. This is
    # cheaper than recomputing the within-slice matches for a branch that bypasses the window.
    matched_slice_hash = F.expr(
        f"if(is_end OR y_time IS NULL, NULL, xxhash64({', '.join(slice_keys)}))"
    )
    global_depth = F.expr("depth + starts_before - ends_before")
    partition_columns = {"closed_in": matched_slice_hash, "true_depth": global_depth}
    events_with_state = _with_slice_initial_state(
        slice_matches, balance_df, timeline
    ).withColumns(partition_columns)
    cross_slice_window = Window.partitionBy(
        *partition_columns, *timeline.motion
    ).orderBy(*timeline.slice_order, "place")
    filled_end_columns = {
        name: F.coalesce(name, F.lead(value).over(cross_slice_window))
        for name, value in end_columns.items()
    }
    return (
        timeline.spread(events_with_state, [*partition_columns, *timeline.motion])
        .withColumns(filled_end_columns)
        .filter("NOT is_end")
        .withColumnRenamed("ts", "x_time")
    )
