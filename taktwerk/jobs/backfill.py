"""Backfill the cycle table to account for late-arriving samples.

A late sample can change any later pair for its machine, but no pair that ended before it. Each
load therefore recomputes every affected machine from a cutoff: the midnight before that machine's
earliest new sample. State at the cutoff is restored from the store instead of rescanning old
samples. Signal levels come from each machine's last sample per day, and open starts from the
stored starts that were still unmatched at the cutoff.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.times import plant_time_literal
from taktwerk.jobs.signal_loads import OPEN_STARTS
from taktwerk.operators.cycles import BY_START_TIME, CycleRules, with_duration
from taktwerk.operators.edges import last_samples
from taktwerk.operators.lookup import LookupTable
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.pairing import FIFO
from taktwerk.operators.ranking import spread
from taktwerk.operators.resume import CycleState, resume_cycles
from taktwerk.operators.timeline import BY_TIME
from taktwerk.runtime.scratch import materialize
from taktwerk.sources.state import StateStore, Update, collect_distinct_days

CYCLES = "cycles"
CHANGES = "changes"
DAY_ENDS = "day_ends"

_START_KEYS = [*BY_TIME.motion, "x_time"]
_PAIR_KEYS = [*_START_KEYS, "y_time"]


def backfill_cycles(
    store: StateStore,
    load_id: str,
    new_samples: DataFrame,
    all_samples: DataFrame,
    pair_map: PairMap,
    policy: str = FIFO,
) -> None:
    """Update the ``cycles`` table to match ``all_samples``, which includes ``new_samples``.

    Only days from the earliest new sample onward are read. Day partitions that lose a pair are
    rewritten; new pairs for other days are appended. The ``changes`` table lists each pair whose
    row count changed in this load, with ``n_before`` and ``n_after``. It is empty after the initial
    load, which has nothing to correct. Idempotent per ``load_id``.
    """
    if store.has_load(load_id):
        return
    rules = CycleRules(policy, carry=BY_START_TIME)
    dated_samples = new_samples.filter("ts IS NOT NULL").selectExpr(
        "*", "date(ts) AS day"
    )
    update = store.begin()
    update.replace(
        DAY_ENDS,
        last_samples(store.including(DAY_ENDS, dated_samples), separately_for=["day"]),
    )
    if store.version:
        _recompute(store, update, dated_samples, all_samples, pair_map, rules)
    else:
        pairs, state = resume_cycles(all_samples, pair_map, CycleState(), 1, rules)
        update.replace_days(CYCLES, _with_end_day(pairs), [])
        update.replace(OPEN_STARTS, state.open_starts)
        update.replace(CHANGES, _diff_pairs(pairs, pairs).limit(0))
    update.commit(load_id)


def _recompute(
    store: StateStore,
    update: Update,
    new_samples: DataFrame,
    all_samples: DataFrame,
    pair_map: PairMap,
    rules: CycleRules,
) -> None:
    cutoff_expr = F.expr("cast(min(day) AS timestamp_ntz) AS since")
    cutoffs = LookupTable(
        new_samples.groupBy("machine_id").agg(cutoff_expr), ["machine_id"]
    )
    min_cutoff = cutoffs.rows.agg(F.min("since")).first()[0]
    if min_cutoff is None:
        update.replace(CHANGES, store.read(CHANGES).limit(0))
        return

    days = [day for day in store.days(CYCLES) if day >= min_cutoff.date()]
    stored_pairs = cutoffs.join_to(store.read(CYCLES, days))
    open_starts = cutoffs.join_to(store.read(OPEN_STARTS))
    affected_pairs = stored_pairs.filter("y_time >= since")
    restored_starts = (
        affected_pairs.select(*_START_KEYS, "since")
        .unionByName(open_starts)
        .filter("x_time < since")
    )
    levels = last_samples(cutoffs.join_to(store.read(DAY_ENDS)).filter("ts < since"))
    cutoff_state = CycleState(
        levels.withColumn("run_no", F.lit(0)), restored_starts.select(_START_KEYS)
    )

    recent_samples = all_samples.filter(F.col("ts") >= plant_time_literal(min_cutoff))
    samples = cutoffs.join_to(recent_samples).filter("ts >= since")
    pairs, state = resume_cycles(samples, pair_map, cutoff_state, 1, rules)

    n_partitions = BY_TIME.tasks_for(
        store.spark, affected_pairs.count() + pairs.count()
    )
    changes = materialize(_diff_pairs(affected_pairs, pairs, n_partitions))
    rewrite_days = collect_distinct_days(
        _with_end_day(changes.filter("n_after < n_before"))
    )
    unaffected_pairs = cutoffs.join_to(store.read(CYCLES, rewrite_days)).filter(
        "since IS NULL OR y_time < since"
    )
    rewrite_df = (
        _with_end_day(unaffected_pairs)
        .union(_with_end_day(pairs))
        .filter(F.col("day").isin(rewrite_days))
    )
    append_df = _with_end_day(_get_inserted_pairs(changes)).filter(
        ~F.col("day").isin(rewrite_days)
    )
    update.replace_days(CYCLES, rewrite_df.union(append_df), rewrite_days)
    unaffected_starts = open_starts.filter("since IS NULL").select(_START_KEYS)
    update.replace(OPEN_STARTS, unaffected_starts.unionByName(state.open_starts))
    update.replace(CHANGES, changes)


def _get_inserted_pairs(changes: DataFrame) -> DataFrame:
    """Return one row for each inserted occurrence of a pair."""
    inserted_df = changes.filter("n_after > n_before")
    return inserted_df.selectExpr(
        *_PAIR_KEYS, "explode(sequence(n_before + 1, n_after)) AS copy"
    )


def _with_end_day(pairs: DataFrame) -> DataFrame:
    return with_duration(pairs.select(_PAIR_KEYS)).selectExpr(
        "*", "date(y_time) AS day"
    )


def _diff_pairs(
    before: DataFrame, after: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    combined_df = before.selectExpr(*_PAIR_KEYS, "false AS is_after").union(
        after.selectExpr(*_PAIR_KEYS, "true")
    )
    changed_counts = (
        spread(combined_df, _PAIR_KEYS, n_partitions)
        .groupBy(_PAIR_KEYS)
        .agg(
            F.expr("count_if(NOT is_after) AS n_before"),
            F.expr("count_if(is_after) AS n_after"),
        )
        .filter("n_before != n_after")
    )
    return with_duration(changed_counts).select(
        *_PAIR_KEYS, "duration_ms", "n_before", "n_after"
    )
