"""Check that small numbered deliveries share a slice without changing the results."""

from dataclasses import replace

import pytest

from taktwerk.operators.cycles import extract_cycle_events
from taktwerk.operators.edges import detect_rising_edges
from taktwerk.operators.pairing import match_starts
from taktwerk.operators.timeline import BY_FILE, SlicingStrategy
from tests.builders import PAIR_MAP, SIGNALS, make_random_samples, make_samples_df
from tests.compare import assert_same_rows, table_to_rows

SLICED = replace(BY_FILE, slice_rows=200)
WHOLE = replace(BY_FILE, slicing=SlicingStrategy.WHOLE)


@pytest.fixture
def lines(spark):
    samples_df = make_samples_df(spark, make_random_samples(seed=1)).distinct()
    return samples_df.selectExpr(
        "*", "sample_id div 4 - 50 AS file_no", "sample_id % 4 AS line_no"
    )


def test_small_files_share_slice_within_task_row_limit(lines):
    timeline = SLICED.fitted_to(lines)
    assert timeline.slicing is SlicingStrategy.FIXED
    assert (
        timeline.slice_samples(lines).select(*timeline.slice_columns).distinct().count()
        <= 15
    )
    assert replace(SLICED, task_rows=20).fitted_to(lines).bundle == 1


@pytest.mark.parametrize(("policy", "debounce"), [("fifo", 2), ("lifo", 1)])
def test_shared_slices_match_unsliced_pairing(lines, policy, debounce):
    sliced_df, unsliced_df = (
        match_starts(
            extract_cycle_events(lines, PAIR_MAP, timeline, debounce), policy, timeline
        )
        for timeline in (SLICED.fitted_to(lines), WHOLE)
    )
    assert_same_rows(sliced_df, table_to_rows(unsliced_df))


def test_forward_fills_absent_signals_within_shared_slice(lines):
    lines = lines.selectExpr("*", "if(file_no % 3 = 0, array('a'), array()) AS absent")
    sliced_df, unsliced_df = (
        detect_rising_edges(lines, SIGNALS, timeline, absent="absent")
        for timeline in (SLICED.fitted_to(lines), WHOLE)
    )
    assert_same_rows(sliced_df, table_to_rows(unsliced_df))
