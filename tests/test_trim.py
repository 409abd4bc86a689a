import random
from datetime import timedelta

import pytest

from taktwerk.jobs.duration_trim import ALL_ROWS, KEPT_ROWS, refresh_trim, trim_folder
from taktwerk.jobs.takeover import read_open_starts
from taktwerk.operators.early_warning import compute_early_warnings
from taktwerk.operators.quantiles import exact_quantiles, value_counts
from taktwerk.operators.trim import (
    QuantileBand,
    compute_daily_bands,
    find_daily_outliers,
    compute_overall_bands,
    trim_daily,
)
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.series_files import (
    DURATIONS_LAYOUT,
    TRIMMED_LAYOUT,
    read_series,
    write_open_starts,
    write_series,
)
from taktwerk.sources.state import StateStore
from tests import brute_force
from tests.builders import at, read_files_recursively, write_file
from tests.compare import assert_same_rows

SECONDS_PER_DAY = 86_400


def create_series_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "machine_id long, name string, time timestamp_ntz, value long"
    )


def build_day_rows(name, values, day=0):
    return [
        (1, name, at(day * SECONDS_PER_DAY + offset), value)
        for offset, value in enumerate(values)
    ]


def test_band_bounds_are_exclusive(spark):
    values_by_name = {
        "hundred": range(1, 101),
        "three": [1, 2, 3],
        "one": [5],
        "flat": [7, 7, 7],
    }
    series_df = create_series_df(
        spark,
        [
            row
            for name in values_by_name
            for row in build_day_rows(name, values_by_name[name])
        ],
    )
    assert_same_rows(
        compute_daily_bands(series_df).select(
            "name", "lower", "median", "upper", "n_kept", "kept_mean"
        ),
        [
            ("hundred", 1.99, 50.5, 99.01, 98, 50.5),
            ("three", 1.02, 2.0, 2.98, 1, 2.0),
            ("one", 5.0, 5.0, 5.0, 0, None),
            ("flat", 7.0, 7.0, 7.0, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "band", [QuantileBand(), QuantileBand(0.07, 0.55), QuantileBand(0, 1)]
)
def test_inliers_and_outliers_match_exact_quantiles(spark, band):
    rng = random.Random(5)
    rows = [
        row
        for spread in (3, 1000, 10**7, 2**62)
        for day, n in enumerate((1, 2, 3, 100, 101, 102, 201))
        for row in build_day_rows(
            str(spread), [rng.randint(-spread, spread) for _ in range(n)], day
        )
    ]
    incomplete_rows = [
        (1, "3", None, 4),
        (1, "3", at(0), None),
        (2, "none", None, None),
    ]
    inliers = []
    outliers = [(*row, "missing") for row in incomplete_rows]
    for day_rows in brute_force.group_by(
        rows, lambda row: (row[1], row[2].date())
    ).values():
        values = [row[3] for row in day_rows]
        lower, upper = (
            brute_force.quantile(values, q) for q in (band.lower, band.upper)
        )
        inliers += [row for row in day_rows if lower < row[3] < upper]
        outliers += [(*row, "low") for row in day_rows if row[3] <= lower]
        outliers += [(*row, "high") for row in day_rows if lower < row[3] >= upper]

    series_df = create_series_df(spark, rows + incomplete_rows)
    assert_same_rows(trim_daily(series_df, band), inliers)
    assert_same_rows(find_daily_outliers(series_df, band), outliers)


def test_quantiles_of_dense_fractional_values_are_exact_across_ranges(
    spark, many_partitions
):
    values = [1 + n % 700 / 4096 for n in range(1000)]
    df = create_local_dataframe(
        spark, [(1, value) for value in values], "k int, value double"
    )
    (row,) = exact_quantiles(value_counts(df, ["k"]), ["k"], {"q": 0.37}).collect()
    assert row.q == pytest.approx(float(brute_force.quantile(values, 0.37)), rel=1e-12)


def test_integer_valued_quantiles_have_no_rounding_error(spark):
    bands_df = compute_overall_bands(
        create_series_df(spark, build_day_rows("s", [0, 100])), QuantileBand(0.07, 0.29)
    )
    assert tuple(bands_df.first()) == (1, "s", 7.0, 29.0)


def test_band_rejects_reversed_bounds():
    with pytest.raises(ValueError):
        QuantileBand(0.99, 0.01)


def test_late_rows_recompute_only_affected_series_and_days(spark, tmp_path):
    initial_rows = (
        build_day_rows("a", [1, 2, 3])
        + build_day_rows("b", [1, 2, 3])
        + build_day_rows("c", [1, 2, 3], day=1)
    )
    unaffected_rows = build_day_rows("a", [4, 5, 6], day=2)
    late_rows = (
        build_day_rows("a", [0])
        + build_day_rows("c", [2] * 300, day=1)
        + [(1, "b", at(0), None)]
    )
    store = StateStore(spark, tmp_path)
    refresh_trim(
        store, "first", create_series_df(spark, initial_rows + unaffected_rows)
    )
    unaffected_files = store.read(
        KEPT_ROWS, [at(2 * SECONDS_PER_DAY).date()]
    ).inputFiles()
    initial_files = store.read(ALL_ROWS).inputFiles()
    for _ in range(2):
        refresh_trim(store, "late", create_series_df(spark, late_rows))
    assert_same_rows(
        store.read(KEPT_ROWS).select("name", "value", "load_no"),
        [("a", 1, 2), ("a", 2, 2), ("b", 2, 1), ("a", 5, 1)],
    )
    assert set(unaffected_files) < set(store.read(KEPT_ROWS).inputFiles())
    assert set(initial_files) < set(store.read(ALL_ROWS).inputFiles())


def test_series_files_round_trip_arbitrary_names(spark, tmp_path):
    folder_by_name = {
        "press/hold": "press_hold",
        "press:hold": "press_hold",
        " cure\u3000": "cure",
        "注入①": "注入①",
        "": "noname",
        "007": "007",
        'a,"b" 5%+': "a,_b_ 5%+",
        "two\nlines": "two\nlines",
        "\U0001f527": "\U0001f527",
        "UTF-8''a%20b": "UTF-8''a%20b",
        "a" * 248: "a" * 248,
        "長" * 90: "長" * 90,
    }
    rows = [(-3, name, at(0.0019), -5) for name in folder_by_name] + [
        (4, "007", None, None)
    ]
    cycles_df = create_series_df(spark, rows).toDF(
        "machine_id", "name", "x_time", "duration_ms"
    )
    write_series(cycles_df, tmp_path, DURATIONS_LAYOUT, append=True)
    initial_files = {
        path: data
        for path, data in read_files_recursively(tmp_path).items()
        if "part-" in path
    }
    write_series(cycles_df, tmp_path, DURATIONS_LAYOUT, append=True)

    assert initial_files.items() <= read_files_recursively(tmp_path).items()
    expected = [
        (-3, folder, name, at(0.001), -5) for name, folder in folder_by_name.items()
    ]
    assert_same_rows(
        read_series(spark, tmp_path), [*expected, (4, "007", "007", None, None)] * 2
    )


def test_write_open_starts_sorts_rows_and_removes_stale_partitions(
    spark, many_partitions, tmp_path
):
    schema = "machine_id long, name string, x_time timestamp_ntz"
    write_open_starts(
        create_local_dataframe(spark, [(2, "stale", at(0))], schema), tmp_path
    )
    starts = [
        (1, name, at(second)) for name in ("B", "a", "注") for second in range(10)
    ]
    write_open_starts(create_local_dataframe(spark, starts[::-1], schema), tmp_path)

    assert not (tmp_path / "machine_id=2").exists()
    parts = [
        path.read_text("cp932").splitlines()
        for path in sorted(tmp_path.glob("*/*.csv"))
    ]
    assert [line for part in parts for line in part[1:]] == [
        f"{n},{t}.000,X" for _, n, t in starts
    ]


def test_open_start_names_round_trip_through_cp932(spark, tmp_path):
    names = (
        "prüfen",
        "präfen",
        " 注入① ",
        "",
        "two\r\nlines",
        "¥〜\x80",
        "UTF-8''a%20b",
    )
    starts = [(-2, name, at(1)) for name in names]
    schema = "machine_id long, name string, x_time timestamp_ntz"
    write_open_starts(create_local_dataframe(spark, starts, schema), tmp_path)
    assert_same_rows(read_open_starts(spark, str(tmp_path), "cp932"), starts)


def test_trim_folder_handles_unpartitioned_files(spark, tmp_path):
    lines = [
        f"2024-01-01 08:00:0{n}.000,2024-01-01 08:00:09.000,{n}" for n in (1, 2, 3)
    ]
    write_file(
        tmp_path, "in/ram 下降.csv", "\r\n".join(["X_TIME,Y_TIME,DURATION_MS", *lines])
    )
    write_file(tmp_path, "in/notes.txt", "not a series")
    for _ in range(2):
        trim_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    trimmed_df = read_series(spark, tmp_path / "out", TRIMMED_LAYOUT)
    assert_same_rows(trimmed_df, [(0, "preram 下降", "ram 下降", at(2), 2)])
    with pytest.raises(ValueError, match="overlaps"):
        trim_folder(spark, str(tmp_path / "in"), str(tmp_path))


def test_early_warnings_detect_wear_and_forecast_limit_date(spark):
    rng = random.Random(8)
    mean_fn_by_name = {
        "steady": lambda day: 1000,
        "faster": lambda day: 1000 - 5 * day,
        "shifted": lambda day: 1000 if day < 10 else 1080,
        "wearing": lambda day: 1000 + 10 * max(0, day - 7),
        "failing": lambda day: 1000 + 40 * max(0, day - 7),
        "mended": lambda day: 3000 if 7 <= day < 13 else 1000,
    }
    rows = build_day_rows("new", [1, 2, 3])
    for day in range(21):
        rows += build_day_rows(
            "stuck", [5000] * 50 if day >= 14 else range(1000, 1100, 2), day
        )
        rows += build_day_rows("stopped", range(1000, 1100, 2) if day < 12 else [], day)
        rows += build_day_rows(
            "one stoppage", [600_000] if day == 19 else range(1000, 1100, 2), day
        )
    for name, mean_fn in mean_fn_by_name.items():
        for day in range(21):
            stoppage_durations = [600_000] * rng.randrange(4)
            normal_durations = [round(rng.gauss(mean_fn(day), 30)) for _ in range(150)]
            rows += build_day_rows(name, normal_durations + stoppage_durations, day)

    warnings = {
        row.name: row
        for row in compute_early_warnings(create_series_df(spark, rows)).collect()
    }
    assert {name: row.status for name, row in warnings.items()} == {
        "new": "learning",
        "steady": "normal",
        "faster": "normal",
        "shifted": "watch",
        "wearing": "warning",
        "failing": "alarm",
        "mended": "recovered",
        "stuck": "alarm",
        "stopped": "silent",
        "one stoppage": "normal",
    }
    wear_warning = warnings["wearing"]
    forecast_date = wear_warning.last_day + timedelta(
        days=round(wear_warning.days_to_limit)
    )
    assert abs(forecast_date - at(32 * SECONDS_PER_DAY).date()) <= timedelta(days=2)
