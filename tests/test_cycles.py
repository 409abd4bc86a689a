from dataclasses import replace

import pytest

from taktwerk.jobs.backfill import CHANGES, CYCLES, backfill_cycles
from taktwerk.jobs.signal_loads import (
    OPEN_STARTS,
    SNAPSHOT,
    START_LOG,
    append_cycles,
    load_cycle_state,
    upsert_snapshot,
)
from taktwerk.operators.cycles import (
    AS_OPENED,
    BY_START_TIME,
    LATEST_ONLY,
    CycleRules,
    compute_cycle_times,
)
from taktwerk.operators.lookup import BROADCAST_LIMIT_SETTING
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.pairing import FIFO, LIFO
from taktwerk.operators.resume import CycleState, resume_cycles
from taktwerk.operators.timeline import BY_DELIVERY, BY_TIME, SlicingStrategy
from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from taktwerk.sources.state import StateStore
from tests import brute_force
from tests.builders import (
    PAIR_MAP,
    SIGNALS,
    at,
    read_files_recursively,
    make_random_samples,
    make_samples_df,
)
from tests.compare import assert_same_rows, physical_plan

PRESS_PAIR_MAP = PairMap((("press", "a", "b"),))

# Test data is too small to be sliced per machine unless slice_rows is lowered.
parametrize_slice_rows = pytest.mark.parametrize(
    "slice_rows", [10_000, 1], ids=["whole", "sliced"]
)


def build_pulse_deliveries(*pulses):
    """Build one delivery per (signal, seconds) pair, each with one on/off pulse of that signal."""
    return [
        {
            "machine_id": 1,
            "sample_id": 2 * index + is_off,
            "arrived_at": at(index),
            "ts": at(seconds),
        }
        | {name: int(name == signal and not is_off) for name in SIGNALS}
        for index, (signal, seconds) in enumerate(pulses)
        for is_off in (0, 1)
    ]


@pytest.mark.parametrize(("policy", "debounce"), [(FIFO, 1), (LIFO, 2)])
@parametrize_slice_rows
def test_cycle_times_match_brute_force_on_dirty_data(
    spark, policy, debounce, slice_rows
):
    samples = make_random_samples(seed=11)
    rules = CycleRules(policy, debounce)
    timeline = replace(BY_TIME, slice_seconds=10, slice_rows=slice_rows)
    pairs_df = compute_cycle_times(
        make_samples_df(spark, samples), PAIR_MAP, rules, timeline
    )
    assert_same_rows(
        pairs_df, brute_force.compute_cycles(samples, PAIR_MAP, policy, debounce)[0]
    )


@pytest.mark.parametrize("crowd", ["stuck clock", "copies"])
def test_skewed_slice_is_detected_and_rebalanced(spark, many_partitions, crowd):
    samples = make_random_samples(seed=15, span_seconds=30_000)
    timeline = replace(BY_TIME, slice_rows=50, max_window_rows=200)
    assert (
        BY_TIME.fitted_to(make_samples_df(spark, samples)).slicing
        is SlicingStrategy.WHOLE
    )
    assert (
        timeline.fitted_to(make_samples_df(spark, samples)).slicing
        is SlicingStrategy.FIXED
    )
    if crowd == "copies":
        samples += [next(sample for sample in samples if sample["ts"])] * 1000
    else:
        samples = [{**s, "ts": at(50)} if s["machine_id"] == 1 else s for s in samples]

    samples_df = make_samples_df(spark, samples)
    slice_counts_df = (
        timeline.fitted_to(samples_df)
        .slice_samples(samples_df)
        .groupBy("slice")
        .count()
    )
    assert slice_counts_df.filter("count > 200").isEmpty()
    pairs_df = compute_cycle_times(samples_df, PAIR_MAP, timeline=timeline)
    assert_same_rows(pairs_df, brute_force.compute_cycles(samples, PAIR_MAP)[0])


def test_out_of_bounds_pair_still_consumes_its_start(spark):
    samples_df = make_samples_df(
        spark, build_pulse_deliveries(("a", 0), ("a", 0.09), ("b", 0.1), ("b", 0.11))
    )
    pairs_df = compute_cycle_times(
        samples_df, PRESS_PAIR_MAP, CycleRules(min_ms=20, max_ms=20)
    )
    assert_same_rows(pairs_df, [(1, "press", at(0.09), at(0.11), 20)])


def test_large_pair_map_is_joined_without_broadcast(spark):
    pair_map_df = spark.range(150_000).selectExpr(
        "id AS name", "if(id < 2, 'a', 'z') AS x"
    )
    pair_map_df = pair_map_df.selectExpr("*", "translate(x, 'a', 'b') AS y")
    samples_df = make_samples_df(spark, build_pulse_deliveries(("a", 0), ("b", 1)))
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        pairs_df = compute_cycle_times(samples_df, PairMap.from_frame(pair_map_df))
    assert "Broadcast" not in physical_plan(pairs_df)
    assert_same_rows(pairs_df.select("name", "duration_ms"), [("0", 1000), ("1", 1000)])


def test_pair_map_requires_name_x_and_y(spark):
    with pytest.raises(ValueError, match="lacks the column.* y"):
        PairMap.from_frame(
            create_local_dataframe(spark, [("press", "a")], "name string, x string")
        )
    with pytest.raises(ValueError, match="without name, x or y"):
        PairMap((("press", "a", None),))


@pytest.mark.parametrize(
    "bad",
    [{"policy": "any"}, {"carry": "some"}, {"debounce": 0}, {"min_ms": 9, "max_ms": 1}],
)
def test_rejects_invalid_rules(bad):
    with pytest.raises(ValueError):
        CycleRules(**bad)


@pytest.mark.parametrize(
    ("carry", "expected"),
    [
        (AS_OPENED, [(1, 3), (2, 4)]),
        (BY_START_TIME, [(2, 3), (1, 4)]),
        (LATEST_ONLY, [(2, 3)]),
    ],
)
@parametrize_slice_rows
def test_carry_policy_controls_open_starts_between_runs(
    spark, carry, expected, slice_rows
):
    rules = CycleRules(LIFO, carry=carry)
    timeline = replace(BY_DELIVERY, slice_rows=slice_rows)
    first_batch_df = make_samples_df(spark, build_pulse_deliveries(("a", 2), ("a", 1)))
    second_batch_df = make_samples_df(spark, build_pulse_deliveries(("b", 3), ("b", 4)))
    _, state = resume_cycles(
        first_batch_df, PRESS_PAIR_MAP, CycleState(), 1, rules, timeline
    )
    pairs_df, _ = resume_cycles(
        second_batch_df, PRESS_PAIR_MAP, state, 2, rules, timeline
    )
    assert_same_rows(
        pairs_df.select("x_time", "y_time"), [(at(x), at(y)) for x, y in expected]
    )


@parametrize_slice_rows
def test_incremental_runs_match_full_recompute_when_machine_skips_a_batch(
    spark, tmp_path, slice_rows
):
    timeline = replace(BY_TIME, slice_seconds=30, slice_rows=slice_rows)
    samples = [s for s in make_random_samples(seed=12) if s["ts"]]
    batches = brute_force.group_by(
        samples, lambda s: (s["ts"] >= at(100)) + (s["ts"] >= at(200))
    )
    batches[1] = [sample for sample in batches[1] if sample["machine_id"] != 2]
    for batch_id in (0, 1, 1, 2):
        store = StateStore(spark, tmp_path / "state")
        batch_df = make_samples_df(spark, batches[batch_id])
        append_cycles(
            store,
            str(batch_id),
            batch_df,
            PAIR_MAP,
            str(tmp_path / "pairs"),
            timeline=timeline,
        )

    pairs, open_starts = brute_force.compute_cycles(
        batches[0] + batches[1] + batches[2], PAIR_MAP
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "pairs")).drop("run_no"), pairs)
    assert_same_rows(load_cycle_state(store).open_starts.drop("run_no"), open_starts)


def test_open_starts_are_logged_once_and_retained_until_matched(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("taktwerk.sources.state.MAX_APPENDED_PARTS", 3)
    store = StateStore(spark, tmp_path / "state")
    log_counts = []
    for second, signal in enumerate("aaba"):
        samples_df = make_samples_df(spark, build_pulse_deliveries((signal, second)))
        append_cycles(
            store, str(second), samples_df, PRESS_PAIR_MAP, str(tmp_path / "pairs")
        )
        log_counts.append(store.read(START_LOG).count())
    assert log_counts == [1, 2, 3, 2]
    assert_same_rows(
        load_cycle_state(store).open_starts.select("x_time"), [(at(1),), (at(3),)]
    )


def test_snapshot_upsert_ignores_late_arriving_older_samples(spark, tmp_path):
    samples = make_random_samples(seed=13)
    store = StateStore(spark, tmp_path)
    for load_id, batch in (
        ("one", samples[:300]),
        ("two", samples[300:]),
        ("again", samples[:300]),
    ):
        upsert_snapshot(store, load_id, make_samples_df(spark, batch), SIGNALS)
    latest_samples = [
        timeline[-1]
        for timeline in brute_force.build_timelines(samples, BY_TIME.order).values()
    ]
    assert_same_rows(
        store.read(SNAPSHOT).select("sample_id", *SIGNALS),
        [
            (sample["sample_id"], *(sample[name] or 0 for name in SIGNALS))
            for sample in latest_samples
        ],
    )


@pytest.mark.parametrize("policy", [FIFO, LIFO])
def test_backfill_matches_full_recompute(spark, tmp_path, policy):
    day = 86_400
    samples = make_random_samples(seed=14, span_seconds=6 * day)
    late_cutoffs = {1: at(2 * day), 2: at(4 * day), 3: at(9 * day)}
    batches = brute_force.group_by(
        samples,
        lambda s: bool(
            s["ts"] and s["ts"] > late_cutoffs[s["machine_id"]] and s["a"] == 1
        ),
    )
    initial_df, late_df, history_df = (
        make_samples_df(spark, s) for s in (batches[0], batches[1], samples)
    )
    store = StateStore(spark, tmp_path)
    backfill_cycles(store, "first", initial_df, initial_df, PAIR_MAP, policy)
    backfill_cycles(store, "late", late_df, history_df, PAIR_MAP, policy)

    old_pairs, _ = brute_force.compute_cycles(batches[0], PAIR_MAP, policy)
    new_pairs, open_starts = brute_force.compute_cycles(samples, PAIR_MAP, policy)
    pair_counts = [
        (*pair, old_pairs.count(pair), new_pairs.count(pair))
        for pair in {*old_pairs, *new_pairs}
    ]
    assert_same_rows(store.read(CYCLES).drop("day"), new_pairs)
    assert_same_rows(store.read(OPEN_STARTS), open_starts)
    assert_same_rows(
        store.read(CHANGES), [row for row in pair_counts if row[-2] != row[-1]]
    )

    files_before = read_files_recursively(tmp_path)
    backfill_cycles(store, "late", late_df, history_df, PAIR_MAP, policy)
    assert read_files_recursively(tmp_path) == files_before


def test_backfill_rewrites_only_day_partitions_with_removed_pairs(spark, tmp_path):
    day = 86_400
    pair_map = PairMap((("press", "a", "b"),))

    def build_pulse(machine_id, seconds, signal):
        return [
            {
                "machine_id": machine_id,
                "sample_id": time,
                "arrived_at": at(0),
                "ts": at(time),
            }
            | {name: int(name == signal and time == seconds) for name in "abc"}
            for time in (seconds, seconds + 1)
        ]

    def build_cycle(machine_id, seconds):
        return build_pulse(machine_id, seconds, "a") + build_pulse(
            machine_id, seconds + 10, "b"
        )

    first_batch = [
        sample
        for machine in (1, 2)
        for n in range(4)
        for sample in build_cycle(machine, n * day)
    ]
    # Add a cycle on the first day and an earlier end for the third day's cycle.
    late_batch = build_cycle(1, 100) + build_pulse(1, 2 * day + 5, "b")
    store = StateStore(spark, tmp_path)
    history_df = make_samples_df(spark, first_batch + late_batch)
    backfill_cycles(
        store,
        "first",
        make_samples_df(spark, first_batch),
        make_samples_df(spark, first_batch),
        pair_map,
    )
    files_before = set(store.read(CYCLES).inputFiles())
    backfill_cycles(
        store, "late", make_samples_df(spark, late_batch), history_df, pair_map
    )

    cycles_df = store.read(CYCLES)
    assert_same_rows(
        cycles_df.drop("day"),
        brute_force.compute_cycles(first_batch + late_batch, pair_map, FIFO)[0],
    )
    newly_written_df = spark.read.parquet(*set(cycles_df.inputFiles()) - files_before)
    assert_same_rows(
        newly_written_df.select("machine_id", "y_time"),
        [(1, at(110)), (1, at(2 * day + 5)), (2, at(2 * day + 10))],
    )
