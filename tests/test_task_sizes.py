"""Tests that task count scales with input size without affecting task size or results."""

from collections import Counter
from dataclasses import replace

import pytest

from taktwerk.jobs.backfill import CHANGES, backfill_cycles
from taktwerk.operators.breakdown import break_down_cycles
from taktwerk.operators.cycles import (
    CycleRules,
    compare_policies,
    extract_cycle_events,
    compute_cycle_times,
)
from taktwerk.operators.edges import last_samples, detect_rising_edges
from taktwerk.operators.timeline import BY_DELIVERY, BY_TIME, SlicingStrategy
from taktwerk.operators.trim import compute_daily_summary
from taktwerk.runtime.scratch import materialize
from taktwerk.sources.state import StateStore
from tests import brute_force
from tests.builders import PAIR_MAP, SIGNALS, make_random_samples, make_samples_df
from tests.compare import assert_same_rows, physical_plan, table_to_rows


def test_task_count_scales_with_sample_count(spark):
    timeline = replace(BY_TIME, task_rows=2)
    for n in (300, 3000):
        samples = make_random_samples(seed=1, n=n)
        n_timestamped = sum(sample["ts"] is not None for sample in samples)
        n_tasks = timeline.fitted_to(make_samples_df(spark, samples)).n_tasks
        assert 0 <= n_tasks - n_timestamped / 2 < spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("slicing", SlicingStrategy)
def test_rising_edge_detection_uses_configured_task_count(spark, slicing):
    samples = make_random_samples(seed=2)
    timeline = replace(BY_TIME, slicing=slicing, slice_seconds=20, n_tasks=13)
    edges_df = detect_rising_edges(
        make_samples_df(spark, samples), SIGNALS, timeline, debounce=3
    )
    assert edges_df.rdd.getNumPartitions() >= 13
    expected = brute_force.find_rising_edges(samples, SIGNALS, timeline.order, 3)
    assert_same_rows(
        edges_df.select("sample_id", "signal"),
        [(s["sample_id"], signal) for s, signal in expected],
    )


@pytest.mark.parametrize("policy", ["fifo", "lifo"])
@pytest.mark.parametrize("slicing", [SlicingStrategy.WHOLE, SlicingStrategy.FIXED])
def test_cycle_pairing_uses_configured_task_count(spark, monkeypatch, slicing, policy):
    samples_df = make_samples_df(spark, make_random_samples(seed=3))
    expected = table_to_rows(
        compute_cycle_times(samples_df, PAIR_MAP, CycleRules(policy))
    )
    fitted_timeline = replace(BY_TIME, slicing=slicing, slice_seconds=20, n_tasks=13)
    monkeypatch.setattr(type(fitted_timeline), "fitted_to", lambda *_: fitted_timeline)
    cycles_df = compute_cycle_times(samples_df, PAIR_MAP, CycleRules(policy))
    assert cycles_df.rdd.getNumPartitions() == 13
    assert_same_rows(cycles_df, expected)


def test_policy_comparison_is_independent_of_task_count(spark):
    events_df = extract_cycle_events(
        make_samples_df(spark, make_random_samples(seed=4)), PAIR_MAP
    )
    timeline = replace(BY_TIME, slice_seconds=20, n_tasks=13)
    assert_same_rows(
        compare_policies(events_df, timeline),
        table_to_rows(compare_policies(events_df)),
    )


@pytest.mark.parametrize("n", [1, 3])
@pytest.mark.parametrize(
    "timeline", [replace(BY_TIME, slice_seconds=2), replace(BY_DELIVERY, slice_rows=5)]
)
def test_last_samples_filters_before_sorting(spark, timeline, n):
    samples = make_random_samples(seed=5)
    last_df = last_samples(make_samples_df(spark, samples), timeline, n).select(
        "sample_id"
    )
    _, join_node, join_subplan = physical_plan(last_df).partition("BroadcastHashJoin")
    assert join_node and "Sort" not in join_subplan.partition("BroadcastExchange")[0]
    timelines = brute_force.build_timelines(samples, timeline.order).values()
    assert_same_rows(
        last_df, [(sample["sample_id"],) for rows in timelines for sample in rows[-n:]]
    )


def test_cycle_breakdown_uses_configured_task_count(spark):
    samples_df = make_samples_df(spark, make_random_samples(seed=6))
    motions_df = materialize(
        compute_cycle_times(samples_df, PAIR_MAP, CycleRules("lifo"))
    )
    boundaries_df = samples_df.filter("sample_id % 20 = 0 AND ts IS NOT NULL")
    cycles_df = break_down_cycles(boundaries_df, motions_df, n_tasks=13)
    assert cycles_df.rdd.getNumPartitions() == 13
    assert_same_rows(
        cycles_df, table_to_rows(break_down_cycles(boundaries_df, motions_df))
    )


def test_backfill_diffs_pairs_using_computed_task_count(spark, tmp_path, monkeypatch):
    samples_df = make_samples_df(spark, make_random_samples(seed=7))
    store = StateStore(spark, tmp_path)
    early_df = samples_df.filter("sample_id < 400")
    late_df = samples_df.filter("sample_id >= 400")
    before, after = (
        Counter(compute_cycle_times(df, PAIR_MAP).collect())
        for df in (early_df, samples_df)
    )
    backfill_cycles(store, "early", early_df, early_df, PAIR_MAP)
    monkeypatch.setattr(type(BY_TIME), "tasks_for", lambda *_: 13)
    backfill_cycles(store, "late", late_df, samples_df, PAIR_MAP)
    assert len(store.read(CHANGES).inputFiles()) == 13
    changed_pairs = [pair for pair in before | after if before[pair] != after[pair]]
    assert_same_rows(
        store.read(CHANGES),
        [(*pair, before[pair], after[pair]) for pair in changed_pairs],
    )


def test_daily_summary_value_shuffles_use_configured_task_count(spark):
    series_df = make_samples_df(spark, make_random_samples(seed=8)).selectExpr(
        "machine_id",
        "string(sample_id % 2) AS name",
        "ts AS time",
        "sample_id % 50 AS value",
    )
    summary_df = compute_daily_summary(series_df, n_tasks=13)
    shuffles = [
        node for node in physical_plan(summary_df).splitlines() if "Exchange" in node
    ]
    value_shuffles = [
        node for node in shuffles if "value#" in node or "_slice#" in node
    ]
    assert value_shuffles and all(", 13)" in node for node in value_shuffles)
    assert_same_rows(summary_df, table_to_rows(compute_daily_summary(series_df)))
