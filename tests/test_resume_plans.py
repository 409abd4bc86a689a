"""Check that a run's small state tables are built without sorting or rescanning its events."""

from taktwerk.operators.cycles import LATEST_ONLY, CycleRules
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.resume import CycleState, resume_cycles
from taktwerk.runtime.session import temporary_settings
from tests.builders import at, make_samples_df
from tests.compare import assert_same_rows, physical_plan

PRESS_PAIR_MAP = PairMap((("press", "a", "b"),))


def create_signal_log_df(spark, *levels, first=0):
    samples = [
        {
            "machine_id": 1,
            "sample_id": n,
            "arrived_at": at(n),
            "ts": at(n),
            "a": a,
            "b": b,
            "c": 0,
        }
        for n, (a, b) in enumerate(levels, first)
    ]
    return make_samples_df(spark, samples)


def test_waiting_ends_plan_has_no_sort(spark):
    samples_df = create_signal_log_df(spark, (0, 1), (1, 0), (0, 1), (0, 0), (0, 1))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _, state = resume_cycles(
            samples_df, PRESS_PAIR_MAP, CycleState(), 1, CycleRules("fifo")
        )
        assert "Sort" not in physical_plan(state.waiting_ends)
        assert_same_rows(state.waiting_ends, [(1, "press", at(4))])


def test_rematched_motions_are_not_recomputed(spark):
    rules = CycleRules("lifo", carry=LATEST_ONLY)
    _, state = resume_cycles(
        create_signal_log_df(spark, (1, 0)), PRESS_PAIR_MAP, CycleState(), 1, rules
    )
    pairs_df, state = resume_cycles(
        create_signal_log_df(spark, (0, 1), first=1), PRESS_PAIR_MAP, state, 2, rules
    )
    assert "Aggregate" not in physical_plan(state.rematched)
    assert_same_rows(state.rematched, [(1, "press")])
    assert_same_rows(pairs_df, [(1, "press", at(0), at(1), 1000, 2)])
