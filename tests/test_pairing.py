import random
from dataclasses import replace
from itertools import product

import pytest

from taktwerk.operators.cycles import compare_policies
from taktwerk.operators.pairing import (
    FIFO,
    LIFO,
    POLICIES,
    compute_event_balance,
    get_latest_open_starts,
    match_starts,
    open_starts,
    pair_events,
    sequence_events,
)
from taktwerk.operators.timeline import BY_DELIVERY, BY_TIME, SlicingStrategy
from taktwerk.runtime.session import create_local_dataframe
from tests import brute_force
from tests.builders import at
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SHORT_SLICE_TIMELINE = replace(BY_TIME, slice_seconds=3)
parametrize_slicing = pytest.mark.parametrize(
    "timeline",
    [replace(SHORT_SLICE_TIMELINE, slicing=strategy) for strategy in SlicingStrategy],
    ids=lambda t: t.slicing.name,
)


def create_events_df(spark, events):
    rows = [
        (machine, name, delivery[0], ts, io)
        for machine, name, delivery, ts, io in events
    ]
    schema = "machine_id long, name string, arrived_at timestamp_ntz, ts timestamp_ntz, io string"
    return create_local_dataframe(spark, rows, schema)


def parse_events(text):
    """Parse events from text like ``X1 Y3`` (a start at second 1 and an end at second 3)."""
    return [(1, text, (at(0),), at(int(token[1:])), token[0]) for token in text.split()]


def generate_all_short_sequences():
    patterns = ("".join(ios) for n in range(1, 10) for ios in product("XY", repeat=n))
    return [
        (1, pattern, (at(0),), at(i), io)
        for pattern in patterns
        for i, io in enumerate(pattern)
    ]


def generate_random_events(n_deliveries=1):
    """Generate long sequences with tied timestamps, some skewed toward starts or ends."""
    rng = random.Random(3)
    return [
        (
            machine,
            ios,
            (at(rng.randrange(n_deliveries)),),
            at(rng.randrange(60)),
            rng.choice(ios),
        )
        for machine in range(2, 12)
        for ios in ("XY", "XXY", "XYY")
        for _ in range(120)
    ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (
            FIFO,
            {
                "X1 X2 Y3 Y4": [(1, 3), (2, 4)],
                "X1 X2 X3 Y4": [(1, 4)],
                "Y1 X1": [(1, 1)],
            },
        ),
        (
            LIFO,
            {
                "X1 X2 Y3 Y4": [(1, 4), (2, 3)],
                "X1 X2 X3 Y4": [(3, 4)],
                "Y1 X2 Y3": [(2, 3)],
            },
        ),
    ],
)
def test_pair_events_returns_expected_pairs(spark, policy, expected):
    events_df = create_events_df(
        spark, [event for text in expected for event in parse_events(text)]
    )
    assert_same_rows(
        pair_events(events_df, policy),
        [(1, text, at(x), at(y)) for text, pairs in expected.items() for x, y in pairs],
    )


@pytest.mark.parametrize("policy", POLICIES)
@pytest.mark.parametrize(
    ("timeline", "deliveries"),
    [
        (SHORT_SLICE_TIMELINE, 1),
        (BY_TIME, 1),
        *(
            (replace(BY_DELIVERY, slice_seconds=20, slicing=strategy), 5)
            for strategy in SlicingStrategy
        ),
    ],
)
def test_match_starts_matches_brute_force(spark, policy, timeline, deliveries):
    events = generate_all_short_sequences() + generate_random_events(deliveries)
    pairs, unmatched_starts = brute_force.match_events(events, policy)
    matches_df = match_starts(create_events_df(spark, events), policy, timeline)
    assert_same_rows(
        matches_df.select("machine_id", "name", "x_time", "y_time"),
        [pair[:4] for pair in pairs] + [(*start, None) for start in unmatched_starts],
    )


@pytest.mark.parametrize("policy", POLICIES)
def test_open_starts_match_brute_force(spark, policy):
    events = generate_all_short_sequences() + generate_random_events()
    starts_df = open_starts(
        create_events_df(spark, events), policy, SHORT_SLICE_TIMELINE
    )
    assert_same_rows(starts_df, brute_force.match_events(events, policy)[1])


def test_latest_open_start_ignores_matched_starts(spark):
    text = "X1 X2 X2 X3 Y4"
    starts_df = open_starts(create_events_df(spark, parse_events(text)), LIFO)
    assert_same_rows(get_latest_open_starts(starts_df), [(1, text, at(2), 2)])


@parametrize_slicing
def test_sequence_events_orders_starts_first_on_ties(spark, timeline):
    events = generate_random_events()
    events_by_motion = brute_force.group_by(sorted(events), lambda event: event[:2])
    assert_same_rows(
        sequence_events(create_events_df(spark, events), timeline),
        [
            (*motion, seq, ts, io)
            for motion, sequence in events_by_motion.items()
            for seq, (*_, ts, io) in enumerate(sequence, start=1)
        ],
    )


@parametrize_slicing
def test_balance_accounts_for_every_event(spark, timeline):
    events = generate_all_short_sequences() + generate_random_events()
    expected = []
    for motion, sequence in brute_force.group_by(
        sorted(events), lambda event: event[:2]
    ).items():
        ios = [event[-1] for event in sequence]
        depths = [0]
        for io in ios:
            depths.append(max(0, depths[-1] + (1 if io == "X" else -1)))
        n_starts = ios.count("X")
        n_ends = ios.count("Y")
        n_pairs = ios.count("X") - depths[-1]
        expected.append(
            (
                *motion,
                n_starts,
                n_ends,
                n_pairs,
                n_ends - n_pairs,
                depths[-1],
                max(depths),
            )
        )
    assert_same_rows(
        compute_event_balance(create_events_df(spark, events), timeline), expected
    )


@parametrize_slicing
def test_compares_policies_per_end_event(spark, timeline):
    events = generate_random_events() + parse_events("X1 X2 Y3 Y3") * 400
    aligned_matches = zip(
        *(brute_force.match_events(events, policy)[0] for policy in (FIFO, LIFO))
    )
    expected = []
    for motion, matches in brute_force.group_by(
        aligned_matches, lambda match: match[0][:2]
    ).items():
        fifo_ms, lifo_ms = ([match[i][-1] for match in matches] for i in (0, 1))
        n_differing = sum(fifo_pair != lifo_pair for fifo_pair, lifo_pair in matches)
        means = (sum(fifo_ms) / len(matches), sum(lifo_ms) / len(matches))
        expected.append(
            (*motion, len(matches), n_differing, *means, max(fifo_ms), max(lifo_ms))
        )
    assert_same_rows(
        compare_policies(create_events_df(spark, events), timeline), expected
    )


def test_rejects_unknown_policy(spark):
    with pytest.raises(ValueError, match="policy"):
        pair_events(create_events_df(spark, []), "random")
