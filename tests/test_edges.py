import random
from dataclasses import replace
from itertools import groupby

import pytest

from taktwerk.operators.edges import last_samples, detect_rising_edges
from taktwerk.operators.health import compute_signal_statistics
from taktwerk.operators.timeline import BY_DELIVERY, BY_TIME, SlicingStrategy, Timeline
from taktwerk.runtime.session import create_local_dataframe
from tests import brute_force
from tests.builders import SIGNALS, at, make_random_samples, make_samples_df
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

# Slicing variants: about one sample, a few samples, whole machines, sorted ranges, and the default.
TIMELINES = [
    replace(BY_TIME, slice_seconds=1),
    replace(BY_DELIVERY, slice_rows=50),
    replace(BY_DELIVERY, slicing=SlicingStrategy.WHOLE),
    replace(BY_DELIVERY, slicing=SlicingStrategy.BALANCED),
    BY_TIME,
]


@pytest.mark.parametrize(
    ("levels", "debounce", "expected"),
    [
        ([1, 1, 0, 1, None, 1, 0, 2, 1], 1, [0, 3, 5]),
        ([0, 1, 0, 1, 1, 1, 0, 1, 1], 3, [3]),
    ],
)
def test_detects_rising_edges_for_single_machine(spark, levels, debounce, expected):
    rows = [(at(index * 500), level) for index, level in enumerate(levels)]
    samples_df = create_local_dataframe(spark, rows, "ts timestamp_ntz, `in.1` tinyint")
    edges_df = detect_rising_edges(
        samples_df, ["in.1"], Timeline(keys=(), position=("ts",)), debounce
    )
    assert_same_rows(edges_df, [(at(index * 500), "in.1") for index in expected])


@pytest.mark.parametrize("debounce", [1, 2, 4])
@pytest.mark.parametrize("timeline", TIMELINES)
def test_rising_edges_are_independent_of_slicing(spark, timeline, debounce):
    samples = make_random_samples(seed=debounce)
    edges_df = detect_rising_edges(
        make_samples_df(spark, samples), SIGNALS, timeline, debounce
    )
    expected = brute_force.find_rising_edges(samples, SIGNALS, timeline.order, debounce)
    assert expected
    assert_same_rows(
        edges_df.select("sample_id", "signal"),
        [(s["sample_id"], signal) for s, signal in expected],
    )


def test_supports_more_signals_than_fit_in_one_bitmask(spark):
    rng = random.Random(1)
    signals = [f"io{index}" for index in range(130)]
    samples = [
        {"machine_id": 1, "sample_id": n, "ts": at(n * 200)}
        | {signal: rng.randrange(2) for signal in signals}
        for n in range(20)
    ]
    signal_fields = ", ".join(f"{signal} tinyint" for signal in signals)
    schema = f"machine_id long, sample_id long, ts timestamp_ntz, {signal_fields}"
    samples_df = create_local_dataframe(
        spark, [tuple(sample.values()) for sample in samples], schema
    )
    assert_same_rows(
        detect_rising_edges(samples_df, signals).select("sample_id", "signal"),
        [
            (s["sample_id"], signal)
            for s, signal in brute_force.find_rising_edges(samples, signals)
        ],
    )


def test_empty_samples_or_signals_produce_no_edges(spark):
    assert detect_rising_edges(make_samples_df(spark, []), SIGNALS).isEmpty()
    assert detect_rising_edges(
        make_samples_df(spark, make_random_samples(1, 20)), []
    ).isEmpty()


@pytest.mark.parametrize("n", [1, 3])
def test_last_samples_ignores_duplicates(spark, n):
    samples = make_random_samples(seed=5) * 2
    timelines = brute_force.build_timelines(samples, BY_TIME.order).values()
    assert_same_rows(
        last_samples(make_samples_df(spark, samples), n=n).select("sample_id"),
        [(sample["sample_id"],) for timeline in timelines for sample in timeline[-n:]],
    )


@pytest.mark.parametrize("timeline", TIMELINES)
def test_signal_statistics(spark, timeline):
    samples = make_random_samples(seed=7)
    samples = [{**s, "c": 1} if s["machine_id"] == 2 else s for s in samples]
    expected = []
    for machine, ordered_samples in brute_force.build_timelines(
        samples, timeline.order
    ).items():
        for signal in SIGNALS:
            levels = [sample[signal] for sample in ordered_samples]
            n_edges, n_debounced = (
                len(
                    brute_force.find_rising_edges(
                        ordered_samples, [signal], timeline.order, n
                    )
                )
                for n in (1, 3)
            )
            pulse_lengths = [
                len(list(run)) for level, run in groupby(levels) if level == 1
            ]
            n_non_binary = sum(level not in (None, 0, 1) for level in levels)
            counts = (len(levels), levels.count(None), levels.count(1), n_non_binary)
            expected.append(
                (
                    machine,
                    signal,
                    *counts,
                    n_edges,
                    n_edges - n_debounced,
                    max(pulse_lengths),
                )
            )
    assert_same_rows(
        compute_signal_statistics(make_samples_df(spark, samples), SIGNALS, timeline),
        expected,
    )
