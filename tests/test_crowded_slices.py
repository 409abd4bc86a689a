"""Test that data skew from a machine's high sample rate or stuck clock does not overload a task."""

from dataclasses import replace

import pytest

from taktwerk.operators.resume import CycleState, resume_cycles
from taktwerk.operators.timeline import BY_TIME, SlicingStrategy
from tests import brute_force
from tests.builders import PAIR_MAP, make_random_samples, make_samples_df
from tests.compare import assert_same_rows, physical_plan

SMALL_TASK_TIMELINE = replace(BY_TIME, slice_rows=10, task_rows=20, max_window_rows=100)


def get_max_slice_size(sliced_df, timeline):
    return max(
        row["count"]
        for row in sliced_df.groupBy(*timeline.slice_columns).count().collect()
    )


@pytest.mark.parametrize("max_window_rows", [200, 10_000])
def test_high_sample_rate_produces_shorter_slices(spark, max_window_rows):
    samples_df = make_samples_df(spark, make_random_samples(seed=1))
    timeline = replace(
        SMALL_TASK_TIMELINE, task_rows=100, max_window_rows=max_window_rows
    ).fitted_to(samples_df)
    assert timeline.slicing is SlicingStrategy.FIXED
    assert get_max_slice_size(timeline.slice_samples(samples_df), timeline) <= 100


def test_stuck_clock_produces_one_balanced_slice_per_task(spark, monkeypatch):
    samples_df = make_samples_df(spark, make_random_samples(seed=2, span_seconds=0.5))
    timeline = replace(
        SMALL_TASK_TIMELINE.fitted_to(samples_df), n_tasks=13
    ).run_by_run()
    assert timeline.slicing is SlicingStrategy.BALANCED
    plans = []
    original_checkpoint = type(samples_df).checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(samples_df), "checkpoint", checkpoint_spy)
    sliced_df = timeline.slice_samples(samples_df.selectExpr("*", "1 AS run_no"))
    shuffles = [
        step for plan in plans for step in plan.splitlines() if "Exchange" in step
    ]
    assert shuffles and all(", 13)" in step for step in shuffles)
    assert sliced_df.count() == samples_df.filter("ts IS NOT NULL").distinct().count()
    assert get_max_slice_size(sliced_df, timeline) < 2 * sliced_df.count() / 13


@pytest.mark.parametrize("span_seconds", [0.5, 300])
def test_cycles_from_skewed_samples_match_brute_force(spark, span_seconds):
    samples = make_random_samples(seed=3, n=250, span_seconds=span_seconds)
    timeline = replace(SMALL_TASK_TIMELINE, max_window_rows=60)
    samples_df = make_samples_df(spark, samples)
    pairs_df, _ = resume_cycles(
        samples_df, PAIR_MAP, CycleState(), 1, timeline=timeline
    )
    assert_same_rows(
        pairs_df.drop("run_no"), brute_force.compute_cycles(samples, PAIR_MAP)[0]
    )
