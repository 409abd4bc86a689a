import csv
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from taktwerk.jobs.exports import (
    CURRENT_ITEMS,
    ITEMS_WITHOUT_CODE,
    export_column_list,
    export_master,
    export_site,
    upsert_items,
)
from taktwerk.jobs.sql_export import export_queries
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import read_csv, write_csv
from taktwerk.sources.state import StateStore
from tests.compare import assert_same_rows

EDGE_CASE_STRINGS = [
    "007",
    " a, b ",
    'say "hi"',
    "c:\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "\U0001f527",
]
INSTANT = datetime(2025, 1, 31, 8, 5, 59, 999900, UTC)


def read_exported_records(folder):
    """Return the header and records of an export, parsed as an external consumer would."""
    parts = []
    for path in sorted(folder.glob("*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][0], [record for part in parts for record in part[1:]]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "", None]))
    df = create_local_dataframe(spark, rows, "n int, text string")
    write_csv(df, tmp_path)
    assert_same_rows(read_csv(spark, tmp_path, schema=df.schema), rows)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,x,工程\n1,NA,洗浄\n2,0.5,①\n", "cp932")
    df = read_csv(spark, tmp_path / "t.csv", "cp932", infer_types=True)
    assert df.dtypes == [("n", "int"), ("x", "double"), ("工程", "string")]
    assert_same_rows(df, [(1, None, "洗浄"), (2, 0.5, "①")])


def test_write_csv_overwrites_only_previous_output_and_keeps_backup(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("irreplaceable")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path)
    for n in (5, 2):
        write_csv(spark.range(n), tmp_path / "out")
    assert read_exported_records(tmp_path / "out") == (["id"], [["0"], ["1"]])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert len(read_exported_records(backup_dir)[1]) == 5


def test_export_master_writes_sorted_rows_with_page_labels(spark, tmp_path):
    rows = [("M", text) for text in EDGE_CASE_STRINGS] + [
        (None, "no code"),
        ("A", "x"),
        ("A", "x"),
    ]
    export_master(
        create_local_dataframe(spark, rows, "code string, name string"),
        tmp_path,
        page_size=4,
    )
    sorted_rows = [*sorted(row for row in rows if row[0]), ("", "no code")]
    expected = [[*row, label] for row, label in zip(sorted_rows, "AAAABBBBCCC")]
    assert read_exported_records(tmp_path) == (["code", "name", "pages"], expected)


def test_export_site_writes_one_output_per_view(spark, tmp_path):
    rows = [
        ("ordered", "Dock A", INSTANT),
        ("ordered", "dock a", None),
        ("other", "Dock A", None),
    ]
    columns = ["source_view", "delivery_site", "fixed_at"]
    records_df = create_local_dataframe(
        spark, rows, "a string, b string, c timestamp"
    ).toDF(*columns)
    export_site(records_df, "Dock A", str(tmp_path), ["ordered", "purchased"])
    expected_record = ["ordered", "Dock A", "2025-01-31 08:05:59.999 +0000"]
    assert read_exported_records(tmp_path / "view=ordered") == (
        columns,
        [expected_record],
    )
    assert read_exported_records(tmp_path / "view=purchased") == (columns, [])


def test_export_column_list_preserves_order(spark, tmp_path):
    names = [f"c{n}" for n in range(20, 0, -1)]
    export_column_list(
        spark.range(0).selectExpr(*[f"id AS {name}" for name in names]), tmp_path
    )
    assert read_exported_records(tmp_path) == (
        ["COLUMN_NAME"],
        [[name] for name in names],
    )


def test_query_failure_is_isolated_and_writes_no_output(spark, tmp_path, caplog):
    query_dir = tmp_path / "sql"
    output_dir = tmp_path / "out"
    (query_dir / "tmp").mkdir(parents=True)
    valid_sql = "-- 確認\nSELECT TIMESTAMP '2025-01-31 08:05:59.9999Z' AS fixed_at FROM range(2);\n"
    (query_dir / "good.sql").write_text(valid_sql, "utf-8-sig")
    (query_dir / "absent.sql").write_text("SELECT * FROM no_such_table")
    (query_dir / "late.sql").write_text(
        "SELECT assert_true(id < 3) IS NULL AS ok FROM range(5)"
    )
    (query_dir / "none.sql").write_text(
        "SELECT DISTINCT id FROM range(9) WHERE id < 0 ORDER BY id"
    )
    (query_dir / "tmp/parked.sql").write_text("SELECT 1")
    write_csv(spark.range(1), output_dir / "late")

    results_df = export_queries(
        spark, str(query_dir), str(output_dir), zone="Asia/Tokyo"
    )
    assert_same_rows(
        results_df.selectExpr("query_name", "status", "n_rows", "length(error) > 0"),
        [
            ("good", "SUCCESS", 2, None),
            ("none", "SUCCESS", 0, None),
            ("absent", "FAILED", None, True),
            ("late", "FAILED", None, True),
        ],
    )
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "good",
        "late",
        "none",
    ]
    assert (
        read_exported_records(output_dir / "good")[1]
        == [["2025-01-31 17:05:59.999 +0900"]] * 2
    )
    assert read_exported_records(output_dir / "late") == (["id"], [["0"]])
    assert "FAILED absent" in caplog.text


@pytest.mark.parametrize("folder", [".", "missing"])
def test_empty_or_missing_query_folder_raises(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError):
        export_queries(spark, str(tmp_path / folder), str(tmp_path / "out"))


def test_upsert_items_keeps_latest_row_without_merging_columns(spark, tmp_path):
    schema = (
        "item_code string, updated_at timestamp, unit_price decimal(14,2), "
        "supplier_site_code string, product_name string"
    )
    latest_row = ("A", INSTANT, None, None, "new")
    low_price_row = ("", None, Decimal(1), "S9", "z")
    unchanged_row = ("a", None, None, None, None)
    high_price_row = ("", None, Decimal(2), None, "y")
    loads = {
        "one": [latest_row, low_price_row, unchanged_row],
        "two": [
            ("A", None, Decimal(9), "S1", "old"),
            high_price_row,
            (None, INSTANT, None, None, "lost"),
        ],
    }
    store = StateStore(spark, tmp_path)
    for load_id in ("one", "two", "two"):
        upsert_items(
            store, load_id, create_local_dataframe(spark, loads[load_id], schema)
        )
    assert_same_rows(
        store.read(CURRENT_ITEMS), [latest_row, unchanged_row, high_price_row]
    )
    assert_same_rows(store.read(ITEMS_WITHOUT_CODE).select("product_name"), [("lost",)])
