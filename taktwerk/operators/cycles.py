"""Compute cycle times from signal samples and build cycle reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.readings import is_numeric
from taktwerk.functions.times import millis_between
from taktwerk.operators.edges import detect_rising_edges
from taktwerk.operators.pair_map import PairMap, edges_to_events
from taktwerk.operators.pairing import (
    FIFO,
    POLICIES,
    match_starts_by_policy,
    pair_events,
)
from taktwerk.operators.timeline import BY_TIME, Timeline

AS_OPENED = "as_opened"
BY_START_TIME = "by_time"
LATEST_ONLY = "latest"
CARRY_MODES = (AS_OPENED, BY_START_TIME, LATEST_ONLY)


@dataclass(frozen=True)
class CycleRules:
    """Configuration for pairing rising edges into cycles.

    Attributes:
        policy: ``fifo`` pairs an end with the oldest open start, ``lifo`` with the newest.
        debounce: Number of consecutive high samples required for a rising edge to count.
        min_ms: Minimum duration; 0 disables it. A filtered-out pair still consumes its start.
        max_ms: Maximum duration; 0 disables it.
        carry: Which open starts carry over from the previous run: all in the order they were
            opened (``as_opened``), all in time order (``by_time``) or each motion's ``latest``.
    """

    policy: str = FIFO
    debounce: int = 1
    min_ms: int = 0
    max_ms: int = 0
    carry: str = AS_OPENED

    def __post_init__(self) -> None:
        if self.policy not in POLICIES:
            raise ValueError(f"policy must be one of {POLICIES}, not {self.policy!r}")
        if self.carry not in CARRY_MODES:
            raise ValueError(f"carry must be one of {CARRY_MODES}, not {self.carry!r}")
        if self.debounce < 1:
            raise ValueError("debounce must be at least 1")
        if self.min_ms and self.max_ms and self.min_ms > self.max_ms:
            raise ValueError("min_ms must not exceed max_ms")


def get_mapped_signals(
    samples: DataFrame, pair_map: PairMap, timeline: Timeline
) -> list[str]:
    """Return the mapped signals that exactly match a level column. Others produce no edges."""
    level_cols = {name for name, dtype in samples.dtypes if is_numeric(dtype)} - set(
        timeline.columns
    )
    return [signal for signal in pair_map.signals if signal in level_cols]


def extract_cycle_events(
    samples: DataFrame,
    pair_map: PairMap,
    timeline: Timeline = BY_TIME,
    debounce: int = 1,
) -> DataFrame:
    """Extract the start and end events of all motions."""
    signals = get_mapped_signals(samples, pair_map, timeline)
    return edges_to_events(
        detect_rising_edges(samples, signals, timeline, debounce), pair_map
    )


def with_duration(pairs: DataFrame) -> DataFrame:
    """Add ``duration_ms``, the whole milliseconds from ``x_time`` to ``y_time``."""
    return pairs.withColumn(
        "duration_ms", millis_between(F.col("x_time"), F.col("y_time"))
    )


def filter_durations(pairs: DataFrame, min_ms: int = 0, max_ms: int = 0) -> DataFrame:
    """Keep the pairs whose duration is within the inclusive bounds. A bound of 0 is ignored."""
    if min_ms:
        pairs = pairs.filter(F.col("duration_ms") >= min_ms)
    if max_ms:
        pairs = pairs.filter(F.col("duration_ms") <= max_ms)
    return pairs


def compute_cycle_times(
    samples: DataFrame,
    pair_map: PairMap,
    rules: CycleRules = CycleRules(),
    timeline: Timeline = BY_TIME,
) -> DataFrame:
    """Compute each motion's cycle times as ``(*keys, name, x_time, y_time, duration_ms)``."""
    timeline = timeline.fitted_to(samples)
    events = extract_cycle_events(samples, pair_map, timeline, rules.debounce)
    pairs = with_duration(pair_events(events, rules.policy, timeline))
    return filter_durations(pairs, rules.min_ms, rules.max_ms)


def compare_policies(events: DataFrame, timeline: Timeline = BY_TIME) -> DataFrame:
    """Compare FIFO and LIFO pairing of time-ordered events for each motion."""
    if timeline.delivery:
        raise ValueError(
            "policies can only be compared on a timeline without deliveries"
        )
    join_keys = [*timeline.motion, "y_time", "y_place"]
    fifo, lifo = (
        with_duration(matches).selectExpr(
            *join_keys, f"x_time AS {policy}_start", f"duration_ms AS {policy}_ms"
        )
        for policy, matches in match_starts_by_policy(events, timeline).items()
    )
    return (
        timeline.spread(fifo, join_keys)
        .join(timeline.spread(lifo, join_keys), join_keys)
        .groupBy(*timeline.motion)
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("count_if(fifo_start != lifo_start) AS n_differing"),
            F.expr("avg(fifo_ms) AS fifo_mean_ms"),
            F.expr("avg(lifo_ms) AS lifo_mean_ms"),
            F.expr("max(fifo_ms) AS fifo_max_ms"),
            F.expr("max(lifo_ms) AS lifo_max_ms"),
        )
    )


def reconcile_cycles(
    pairs: DataFrame, open_starts: DataFrame, timeline: Timeline = BY_TIME
) -> DataFrame:
    """Summarize paired and open starts per motion: ``n_pairs, total_ms, n_open, newest_open``."""
    durations = pairs.select(*timeline.motion, "duration_ms")
    open_start_times = open_starts.select(*timeline.motion, "x_time")
    return (
        durations.unionByName(open_start_times, allowMissingColumns=True)
        .groupBy(*timeline.motion)
        .agg(
            F.expr("count(duration_ms) AS n_pairs"),
            F.expr("coalesce(sum(duration_ms), 0) AS total_ms"),
            F.expr("count(x_time) AS n_open"),
            F.expr("max(x_time) AS newest_open"),
        )
    )
