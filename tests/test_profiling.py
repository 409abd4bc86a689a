import math

import pytest
from py4j.protocol import Py4JJavaError

from taktwerk.jobs.feature_catalog import build_catalog, load_readings, read_catalog
from taktwerk.operators.catalog import classify_columns
from taktwerk.operators.profiling import (
    compute_column_stats,
    estimate_cardinality,
    compute_monotonicity,
)
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import read_csv
from taktwerk.sources.measurement_csv import read_measurement_csv
from tests.compare import assert_same_rows


def create_text_df(spark, columns, gap=1):
    """Build a DataFrame of null-padded string columns, with ``row_no`` increasing by ``gap``."""
    n_rows = max(map(len, columns.values()))
    padded = [
        [*map(str, values), *[None] * (n_rows - len(values))]
        for values in columns.values()
    ]
    schema = "row_no bigint, " + ", ".join(f"{name} string" for name in columns)
    return create_local_dataframe(
        spark, list(zip(range(0, n_rows * gap, gap), *padded)), schema
    )


def test_classifies_column_types(spark):
    cases = {
        "stray": ([1, 2, "a"], "categorical"),
        "marked_text": (["OK", "NG"], "categorical"),
        "marked": ([0, 1], "binary"),
        "spellings": (["1", "1.0", "", "+1e0"], "constant"),
        "empty": ([], "low_cardinality"),
        "to_99": (range(99), "low_cardinality"),
        "to_100": (range(100), "integer"),
        "to_2000": ([n + 1e-10 for n in range(2000)], "integer"),
        "halves": ([n + 0.5 for n in range(100)], "real"),
        "rising": ([0, *range(2001)], "high_id"),
        "falling": (range(2001, 0, -1), "high_id"),
        "swapped": ([1, 0, *range(2, 2001)], "high_numeric"),
    }
    df = create_text_df(
        spark, {name: values for name, (values, _) in cases.items()}, gap=100
    )
    headers = [
        (name, "OK/NG情報" if "marked" in name else "ok/ng情報") for name in cases
    ]
    types_df = classify_columns(
        df,
        create_local_dataframe(spark, headers, "column_name string, fullname string"),
        "row_no",
    )
    assert_same_rows(
        types_df.select("column_name", "type"), [(n, c[1]) for n, c in cases.items()]
    )


def test_column_stats_handle_special_and_non_numeric_values(spark):
    rows = [
        (0.0, "ERR"),
        (-0.0, " 5 "),
        (math.nan, "NA"),
        (None, "5.0"),
        (math.inf, ".5"),
    ]
    df = create_local_dataframe(spark, rows, "`a.1` double, b string")
    assert_same_rows(
        compute_column_stats(df, ["a.1", "b"]),
        [
            ("a.1", 2, 3, False, 2, 0.0, math.inf, False),
            ("b", 1, 3, True, 2, 0.5, 5.0, True),
        ],
    )
    assert_same_rows(
        estimate_cardinality(df, ["a.1", "b"]), [("a.1", 3, 2), ("b", 3, 2)]
    )


def test_profiles_columns_of_empty_table(spark):
    df = create_text_df(spark, {"a": []})
    assert_same_rows(
        compute_column_stats(df, ["a"]), [("a", 0, 0, False, 0, None, None, False)]
    )
    assert_same_rows(
        compute_monotonicity(df, ["a"], "row_no"), [("a", 0, 0, "non-decreasing")]
    )


@pytest.mark.parametrize("gap", [1, 5000, 2**32])
def test_monotonicity_handles_row_number_gaps(spark, gap):
    columns = {
        "a": [1, "", "x", "NA", 2, 2, 3],
        "b": [3, 3, "", "", "", 1],
        "c": [1, 3, 2, 4, 0],
    }
    assert_same_rows(
        compute_monotonicity(
            create_text_df(spark, columns, gap), list(columns), "row_no"
        ),
        [
            ("a", 2, 0, "non-decreasing"),
            ("b", 0, 1, "non-increasing"),
            ("c", 2, 2, "not-monotone"),
        ],
    )


def test_load_preserves_raw_csv_headers_and_text(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        'No.2 ,"a, b",No.2 \n05,"say ""hi""\n twice ",NA\n,,x\\\n', "utf-8-sig"
    )
    readings_df = load_readings(
        read_measurement_csv(spark, csv_path), str(tmp_path / "readings")
    )
    assert_same_rows(
        readings_df,
        [
            (1, "m01", "No.2 ", 5.0, None),
            (1, "m02", "a, b", None, 'say "hi"\n twice '),
            (2, "m03", "No.2 ", None, "x\\"),
        ],
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("row_no,load,dose\n1,2,3\n")
    (tmp_path / "b.csv").write_text("row_no,dose,load\n2,3,2\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_measurement_csv(spark, tmp_path).rows.collect()


def test_builds_catalog_from_wide_csv(spark, tmp_path):
    periods = range(1, 401)
    records = [
        [f"col {n}" for n in periods],
        *([row % n for n in periods] for row in range(150)),
    ]
    (tmp_path / "wide.csv").write_text(
        "\n".join(",".join(map(str, fields)) for fields in records)
    )
    export = read_measurement_csv(spark, tmp_path / "wide.csv")
    empty_steps_df = create_local_dataframe(spark, [], "machine string, number int")
    assert_same_rows(
        build_catalog(export, empty_steps_df, str(tmp_path / "catalog")).select(
            "column_name", "type"
        ),
        [
            (f"m{n:03}", "low_cardinality" if n < 100 else "integer")
            for n in periods[1:]
        ],
    )


def test_catalog_respects_row_limit_and_is_saved_as_shift_jis(spark, tmp_path):
    load_header = "a_b_c_d - 圧入_実測|荷重① - val"
    late_header = "a_b_c_d - 圧入||late - val"
    records = [
        f"row_no,{load_header},{late_header},serial",
        "9,x,2,0",
        "1,1,1,0",
        "2,2,1,1",
    ]
    (tmp_path / "export.csv").write_text("\n".join(records), "utf-8")
    (tmp_path / "process.csv").write_text("number,machine\n2,圧入\n", "utf-8-sig")
    export = read_measurement_csv(spark, tmp_path / "export.csv")
    output_dir = tmp_path / "catalog"
    build_catalog(
        export, read_csv(spark, tmp_path / "process.csv"), str(output_dir), row_limit=2
    )

    assert_same_rows(
        read_catalog(spark, output_dir),
        [
            ("m01", 2, "圧入", "実測", "荷重①", load_header, "low_cardinality"),
            ("m03", None, None, None, None, "serial", "low_cardinality"),
        ],
    )
    (part_file,) = output_dir.glob("*.csv")
    assert load_header in part_file.read_text("cp932")
