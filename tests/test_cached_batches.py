"""Test that cached batches run each expensive step once and produce the same pairs and state."""

from dataclasses import replace

import pytest

from taktwerk.operators.cycles import CycleRules
from taktwerk.operators.pairing import LIFO
from taktwerk.operators.resume import CycleState, resume_cycles
from taktwerk.operators.timeline import BY_DELIVERY, BY_TIME
from taktwerk.runtime.session import cached
from taktwerk.sources.state import StateStore
from taktwerk.streaming.batches import read_table_stream
from taktwerk.streaming.signals import stream_cycles
from tests import brute_force
from tests.builders import (
    PAIR_MAP,
    SAMPLE_SCHEMA,
    SIGNALS,
    at,
    make_random_samples,
    make_samples_df,
)
from tests.compare import assert_same_rows

SLICED_TIMELINE = replace(BY_TIME, slice_rows=10, slice_seconds=20)


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture the optimized plan of every DataFrame checkpointed during the test."""
    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


def run_batches(spark, batches, rules, timeline):
    """Cache and process each batch as a stream would, returning all pairs and the final state."""
    pairs, state = [], CycleState()
    for run_no, samples in enumerate(batches, 1):
        batch_df = make_samples_df(spark, samples)
        with cached(batch_df):
            pairs_df, state = resume_cycles(
                batch_df, PAIR_MAP, state, run_no, rules, timeline
            )
            pairs += map(tuple, pairs_df.drop("run_no").collect())
    return pairs, state


def test_batch_slices_are_sorted_once(spark, checkpointed):
    run_batches(
        spark, [make_random_samples(seed=1)], CycleRules(debounce=3), SLICED_TIMELINE
    )
    edge_detection_plans = [plan for plan in checkpointed if "lag(low#" in plan]
    assert sum(plan.count("InMemoryRelation") for plan in edge_detection_plans) == 1


@pytest.mark.parametrize(
    ("debounce", "timeline"),
    [(1, SLICED_TIMELINE), (3, replace(SLICED_TIMELINE, task_rows=9))],
)
def test_matches_single_pass_with_null_timestamps_duplicates_and_empty_batch(
    spark, debounce, timeline
):
    samples = make_random_samples(seed=2)
    samples_by_lateness = brute_force.group_by(
        samples, lambda s: bool(s["ts"] and s["ts"] >= at(150))
    )
    batches = [samples_by_lateness[False], [], samples_by_lateness[True]]
    pairs, state = run_batches(spark, batches, CycleRules(debounce=debounce), timeline)
    expected_pairs, expected_open_starts = brute_force.compute_cycles(
        samples, PAIR_MAP, debounce=debounce
    )
    assert_same_rows(pairs, expected_pairs)
    assert_same_rows(state.open_starts.drop("run_no"), expected_open_starts)


def test_lifo_pairing_reads_events_once(spark, checkpointed):
    run_batches(spark, [make_random_samples(seed=3)], CycleRules(LIFO), SLICED_TIMELINE)
    assert sum(plan.count("AS is_end#") for plan in checkpointed) == 1


@pytest.mark.parametrize("sizes", [{}, {"task_rows": 9, "max_window_rows": 5}])
def test_pairs_late_data_across_slices_with_null_timestamps_and_duplicates(
    spark, sizes
):
    samples = make_random_samples(seed=4)
    samples_by_lateness = brute_force.group_by(
        samples, lambda sample: sample["arrived_at"] >= at(304)
    )
    timeline = replace(BY_DELIVERY, slice_rows=10, slice_seconds=20, **sizes)
    batches = [samples_by_lateness[False], [], samples_by_lateness[True]]
    pairs, state = run_batches(spark, batches, CycleRules(LIFO), timeline)
    rising_edges = brute_force.find_rising_edges(samples, SIGNALS, timeline.order)
    events = brute_force.events(rising_edges, PAIR_MAP, timeline.delivery)
    expected_pairs, expected_open_starts = brute_force.match_events(events, LIFO)
    assert_same_rows(pairs, expected_pairs)
    assert_same_rows(
        state.open_starts.select("machine_id", "name", "x_time"), expected_open_starts
    )


def test_restarted_stream_sorts_each_batch_once(spark, tmp_path, checkpointed):
    samples = make_random_samples(seed=5)
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    samples_by_lateness = brute_force.group_by(
        samples, lambda s: bool(s["ts"] and s["ts"] >= at(150))
    )
    for batch in (samples_by_lateness[False], samples_by_lateness[True]):
        make_samples_df(spark, batch).coalesce(2).write.parquet(input_dir, "append")
        stream_df = read_table_stream(spark, input_dir, SAMPLE_SCHEMA)
        store = StateStore(spark, tmp_path / "state")
        stream_cycles(
            stream_df, PAIR_MAP, store, output_dir, timeline=SLICED_TIMELINE
        ).awaitTermination()
    edge_detection_plans = [plan for plan in checkpointed if "lag(low#" in plan]
    assert sum(plan.count("InMemoryRelation") for plan in edge_detection_plans) == 2
    pairs_df = spark.read.parquet(output_dir).drop("run_no")
    assert_same_rows(pairs_df, brute_force.compute_cycles(samples, PAIR_MAP)[0])
