from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from taktwerk.functions.codes import parse_code_levels, doubled_label, spreadsheet_label
from taktwerk.functions.headers import parse_header
from taktwerk.functions.names import sanitize_filename
from taktwerk.functions.readings import is_text_present, parse_number
from taktwerk.functions.times import (
    extract_date_from_path,
    format_time,
    format_zoned_time,
    millis_between,
    parse_logger_time,
)
from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from tests.compare import table_to_rows


def check(spark, value_type, expressions, cases):
    """Assert that the expression(s) map each value of column ``v`` to its result in ``cases``."""
    is_multi_column = isinstance(expressions, list)
    df = create_local_dataframe(spark, [(value,) for value in cases], f"v {value_type}")
    results = [
        row if is_multi_column else row[0]
        for row in table_to_rows(df.select(expressions))
    ]
    assert dict(zip(cases, results)) == cases


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(spark, request):
    with temporary_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield spark


def test_parse_logger_time_requires_complete_valid_timestamp(any_zone):
    cases = {
        "2025-03-09 02:30:00.123": datetime(2025, 3, 9, 2, 30, 0, 123000),
        "2025/03/09 02:30:00.000": datetime(2025, 3, 9, 2, 30),
        "2025/03-09 02:30:00.000": None,
        "2025-03-09 02:30:00.12": None,
        "2025-03-09 02:30:00.1234": None,
        "2025-02-30 00:00:00.000": None,
        "2025-03-09 24:00:00.000": None,
        "2025-03-09 23:59:60.000": None,
        " 2025-03-09 02:30:00.000": None,
        "": None,
    }
    check(any_zone, "string", parse_logger_time(F.col("v")), cases)


def test_format_time_truncates_to_milliseconds(any_zone):
    cases = {
        datetime(2025, 3, 9, 2, 30, 59, 999900): "2025-03-09 02:30:59.999",
        datetime(2025, 3, 9, 2, 30, 0, 100000): "2025-03-09 02:30:00.100",
        datetime(2025, 3, 9): "2025-03-09 00:00:00.000",
        datetime(1969, 12, 31, 23, 59, 59, 999500): "1969-12-31 23:59:59.999",
        None: None,
    }
    check(any_zone, "timestamp_ntz", format_time(F.col("v")), cases)


def test_format_zoned_time_includes_utc_offset(any_zone):
    zones = ["UTC", "Asia/Tokyo", "America/St_Johns"]
    cases = {
        datetime(2025, 1, 31, 8, 5, 59, 999900, UTC): (
            "2025-01-31 08:05:59.999 +0000",
            "2025-01-31 17:05:59.999 +0900",
            "2025-01-31 04:35:59.999 -0330",
        ),
        None: (None, None, None),
    }
    check(
        any_zone,
        "timestamp",
        [format_zoned_time(F.col("v"), zone) for zone in zones],
        cases,
    )


def test_millis_between_truncates_and_ignores_dst(any_zone):
    start = F.lit("2025-03-09 01:59:59").cast("timestamp_ntz")
    cases = {
        datetime(2025, 3, 9, 2, 0, 0, 1999): 1001,
        datetime(2025, 3, 9, 3, 59, 59): 7_200_000,
        datetime(2025, 3, 9, 1, 59, 58, 998500): -1,
    }
    check(any_zone, "timestamp_ntz", millis_between(start, F.col("v")), cases)


def test_extract_date_from_path_uses_only_first_eight_digit_match(spark):
    cases = {
        "mc7/202503/20250304/rec1.csv": date(2025, 3, 4),
        "2025030412.csv": date(2025, 3, 4),
        "99999999/20240109.csv": None,
        "20250230.csv": None,
        "00000101.csv": None,
        "a.csv": None,
    }
    check(spark, "string", extract_date_from_path(F.col("v")), cases)


def test_sanitize_filename(spark):
    cases = {
        " a/b:c ": "a_b_c",
        "\t cure\u3000": "cure",
        " ": "noname",
        '\\*?"<>|': "_______",
    }
    check(spark, "string", sanitize_filename(F.col("v")), cases)


def test_parse_code_levels(spark):
    cases = {
        "123456": ("12", "34", "56"),
        "12345": ("12", "34", "45"),
        "1": ("1", "", "1"),
        "": ("", "", ""),
        None: (None, None, None),
    }
    check(spark, "string", list(parse_code_levels(F.col("v")).values()), cases)


def test_page_labels(spark):
    cases = {
        1: ("A", "A"),
        26: ("Z", "Z"),
        27: ("AA", "AA"),
        28: ("AA", "AB"),
        53: ("BB", "BA"),
        702: ("ZZ", "ZZ"),
        703: ("[[", "AAA"),
        16384: (chr(694) * 2, "XFD"),
    }
    check(spark, "bigint", [doubled_label("v"), spreadsheet_label("v")], cases)


def test_doubled_label_raises_for_out_of_range_page(spark):
    assert (
        spark.range(1).select(doubled_label("1436032 + id")).first()[0] == "\ud7ff" * 2
    )
    with pytest.raises(PySparkException, match="style='spreadsheet'"):
        spark.range(1).select(doubled_label("1436033 + id")).collect()


def test_parse_header(spark):
    cases = {
        "a_b_c_d - press_reading|torque - value": ("press", "reading", "torque"),
        "a_b_c_d - press||torque - value": ("press", "測定値", "torque"),
        "a_b_c_d - press|||torque - value": ("press", "", "torque"),
        "a_b_c_d - press_reading|torque_max - value": ("press", "reading", "torque"),
        "a_b_c_d - press_spare|unused_": ("press", "測定値", "spare"),
        "a_b_c_d - press": ("press", None, None),
        "serial": (None, None, None),
    }
    check(spark, "string", list(parse_header(F.col("v")).values()), cases)


def test_text_cells_are_classified_as_missing_numeric_or_invalid(spark):
    cases = {
        " +7 ": (7.0, True),
        ".5": (0.5, True),
        "5.": (5.0, True),
        "4.0e0": (4.0, True),
        " NA": (None, False),
        "  ": (None, False),
        None: (None, False),
        **{
            text: (None, True)
            for text in ("1d", "0x1A", "NaN", "１", "7\n", "\t7", ".", " ERR ")
        },
    }
    check(
        spark,
        "string",
        [F.expr(parse_number("v", "string")), F.expr(is_text_present("v"))],
        cases,
    )
