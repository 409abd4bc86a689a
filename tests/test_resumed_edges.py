"""Check that carrying unconfirmed rising edges across runs avoids large single-task sorts."""

from dataclasses import replace

import pytest

from taktwerk.operators.edges import last_samples
from taktwerk.operators.lookup import BROADCAST_LIMIT_SETTING
from taktwerk.operators.resume import resume_edges
from taktwerk.operators.timeline import BY_TIME, SlicingStrategy
from taktwerk.runtime.session import temporary_settings
from tests import brute_force
from tests.builders import SIGNALS, at, make_random_samples, make_samples_df
from tests.compare import assert_same_rows, physical_plan


def create_high_samples_df(spark, *sample_ids):
    samples = [
        {
            "machine_id": 1,
            "sample_id": n,
            "arrived_at": at(n),
            "ts": at(n),
            "a": 1,
            "b": 0,
            "c": 0,
        }
        for n in sample_ids
    ]
    return make_samples_df(spark, samples)


def test_deduplicates_against_state_without_sort_merge_join(spark):
    _, state_df = resume_edges(
        create_high_samples_df(spark, 0, 1), SIGNALS, None, 1, debounce=3
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges_df, _ = resume_edges(
            create_high_samples_df(spark, 1), SIGNALS, state_df, 2, debounce=3
        )
        assert "SortMergeJoin" not in physical_plan(edges_df)
        assert_same_rows(edges_df, [])


def test_deduplicates_above_broadcast_limit_with_narrower_key_type(spark):
    _, state_df = resume_edges(
        create_high_samples_df(spark, 0), SIGNALS, None, 1, debounce=3
    )
    batch_df = create_high_samples_df(spark, 0, 0, 1)
    batch_df = batch_df.withColumn("sample_id", batch_df.sample_id.cast("int"))
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        edges_df, new_state_df = resume_edges(
            batch_df, SIGNALS, state_df, 2, debounce=3
        )
    assert_same_rows(edges_df, [])
    assert_same_rows(new_state_df.select("run_no", "sample_id"), [(1, 0), (2, 1)])


@pytest.mark.parametrize("n", [1, 3])
def test_repartitions_skewed_timestamps_before_ranking(spark, n):
    samples = make_random_samples(seed=1, span_seconds=0.5)
    timeline = replace(BY_TIME, slicing=SlicingStrategy.BALANCED, n_tasks=13)
    latest_df = last_samples(make_samples_df(spark, samples), timeline, n).select(
        "sample_id"
    )
    _, shuffle, upstream_plan = physical_plan(latest_df).partition(
        ", 13), REPARTITION_BY_NUM"
    )
    assert shuffle and "Sort" not in upstream_plan
    timelines = brute_force.build_timelines(samples, timeline.order).values()
    assert_same_rows(
        latest_df,
        [(sample["sample_id"],) for rows in timelines for sample in rows[-n:]],
    )
