import random
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import pairwise

from taktwerk.operators.breakdown import break_down_cycles
from taktwerk.operators.prices import check_prices
from taktwerk.runtime.session import create_local_dataframe
from tests.builders import at
from tests.compare import assert_same_rows


def test_cycles_spanning_multiple_ranges_match_brute_force(spark, many_partitions):
    rng = random.Random(1)
    boundary_seconds = {1: [5, 6, 20, 280, 290], 2: [100, 140], 3: [7]}
    motions = [
        (machine, rng.choice("abc"), rng.randrange(300), rng.choice([0, 1, 4]))
        for machine in [1, 1, 1, 2, 3, 4] * 25
    ] * 2
    expected = []
    for machine, seconds in boundary_seconds.items():
        for start, end in pairwise(seconds):
            cycle_motions = [
                m[1:]
                for m in motions
                if m[0] == machine and start <= m[2] < end >= m[2] + m[3]
            ]
            busy_seconds = {
                second
                for _, x, duration in cycle_motions
                for second in range(x, x + duration)
            }
            neg_duration_ms, name = min(
                ((-1000 * duration, name) for name, _, duration in cycle_motions),
                default=(0, None),
            )
            metrics = (
                len(cycle_motions),
                name,
                name and -neg_duration_ms,
                1000 * (end - start - len(busy_seconds)),
            )
            expected.append(
                (machine, at(start), at(end), 1000 * (end - start), *metrics)
            )

    boundaries = [
        (machine, at(second))
        for machine, seconds in boundary_seconds.items()
        for second in seconds
    ]
    pairs = [
        (machine, name, at(x), at(x + duration), 1000 * duration)
        for machine, name, x, duration in motions
    ]
    time_fields = "x_time timestamp_ntz, y_time timestamp_ntz, duration_ms long"
    result_df = break_down_cycles(
        create_local_dataframe(
            spark, boundaries * 2, "machine_id long, ts timestamp_ntz"
        ),
        create_local_dataframe(
            spark, pairs, f"machine_id long, name string, {time_fields}"
        ),
    )
    assert_same_rows(result_df, expected)


def test_uses_latest_active_agreement_with_lowest_price_as_tiebreaker(spark):
    def to_date(day):
        return day and date(2025, 1, day)

    price_periods = [
        (9, 2, None),
        (5, 10, 12),
        (7, 10, 15),
        (8, 10, 11),
        (None, 20, 25),
        (1, None, 30),
    ]
    agreements = [
        ("A", "JPY", price and Decimal(price), to_date(start), to_date(end))
        for price, start, end in price_periods * 2
    ]
    expected_prices = {1: None, 2: 9, 10: 5, 12: 5, 13: 7, 16: 9, 22: 9}
    purchase_lines = [
        ("A", "JPY", Decimal(7), -2, datetime(2025, 1, day, 23, tzinfo=UTC))
        for day in expected_prices
    ]
    common_fields = "item_code string, currency_code string, unit_price decimal(14,2)"
    result_df = check_prices(
        create_local_dataframe(
            spark,
            purchase_lines * 2,
            f"{common_fields}, quantity int, registered_at timestamp",
        ),
        create_local_dataframe(
            spark,
            agreements,
            f"{common_fields}, agreement_start date, agreement_end date",
        ),
    )
    status_by_price = {None: "no_agreement", 5: "above", 7: "equal", 9: "below"}
    assert_same_rows(
        result_df.select("day", "agreed_price", "status", "excess"),
        [
            (to_date(day), price, status_by_price[price], price and 2 * (price - 7))
            for day, price in expected_prices.items()
        ],
    )
