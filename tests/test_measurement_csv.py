from taktwerk.jobs.feature_catalog import build_catalog, read_catalog
from taktwerk.jobs.prediction import predict_feature
from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from taktwerk.sources.measurement_csv import read_measurement_csv
from tests.compare import assert_same_rows


def test_preserves_embedded_line_breaks_in_lf_and_crlf_files(spark, tmp_path):
    lines = [
        "row_no,first,last",
        '1,"a\r\nb",plain',
        '2,"a\nb","cr\r"',
        "",
        '3,,"a\r\n"',
        "",
    ]
    for name, line_end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        (tmp_path / name).write_bytes(line_end.join(lines).encode())
    expected = [(1, "a\r\nb", "plain"), (2, "a\nb", "cr\r"), (3, None, "a\r\n")]
    assert_same_rows(read_measurement_csv(spark, tmp_path).rows, expected * 2)


def test_single_line_mode_splits_input_and_numbers_rows_in_file_order(spark, tmp_path):
    for name, serials in (("a.csv", range(1, 2001)), ("b.csv", range(2001, 2501))):
        (tmp_path / name).write_text(
            "".join(f"{cell}\n" for cell in ["serial", *serials])
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        export = read_measurement_csv(spark, tmp_path, multi_line=False)
    assert export.parsed() is export and len(export.rows.inputFiles()) > 4
    assert_same_rows(export.rows, [(n, str(n)) for n in range(1, 2501)])


def test_prediction_supports_header_not_encodable_in_catalog_charset(
    spark, tmp_path, caplog
):
    (tmp_path / "export.csv").write_text(
        "row_no,荷重 N/mm²,dose\n1,1,10\n2,2,20\n3,2,20\n"
    )
    export = read_measurement_csv(spark, tmp_path / "export.csv").parsed()
    (tmp_path / "export.csv").unlink()
    steps_df = create_local_dataframe(spark, [], "number int, machine string")
    build_catalog(export, steps_df, str(tmp_path / "catalog"), row_limit=2)
    assert "first 2 rows only" in caplog.text

    catalog = read_catalog(spark, str(tmp_path / "catalog"))
    prediction_df = predict_feature(export, catalog, "荷重 N/mm²", "dose", [2])
    assert_same_rows(prediction_df.select("y", "p"), [(10, 0.25), (20, 0.75)])
