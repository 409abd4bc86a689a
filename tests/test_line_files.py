"""Test that task-written series files match Spark's CSV writer. The edge-case names are synthetic."""

from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from taktwerk.sources import csv_files
from taktwerk.sources.series_files import DURATIONS_LAYOUT, read_series, write_series
from tests.builders import at
from tests.compare import assert_same_rows

SCHEMA = "machine_id bigint, name string, x_time timestamp_ntz, duration_ms bigint"
NAMES = [
    "a/b",
    "a:b",
    "注入①",
    " x　",
    " ",
    "",
    None,
    'a,"b"',
    "a\nb",
    "#%'=[]^{}\x7f\t",
    "😀",
]


def read_partition_files(folder):
    files = folder.rglob("part-*.csv")
    return sorted(
        (file.parent.relative_to(folder), file.read_bytes()) for file in files
    )


def test_series_files_match_spark_writer_without_checksum_files(spark, tmp_path):
    rows = [
        (machine, name, at(n + step / 8), step or None)
        for machine in (-1, 7, None)
        for n, name in enumerate(NAMES)
        for step in range(3)
    ]
    series_df = create_local_dataframe(
        spark, [*rows, (7, "untimed", None, None)], SCHEMA
    )
    write_series(series_df, tmp_path / "replaced", DURATIONS_LAYOUT)
    write_series(series_df, tmp_path / "appended", DURATIONS_LAYOUT, append=True)
    assert (
        read_partition_files(tmp_path / "replaced")
        == read_partition_files(tmp_path / "appended")
        != []
    )
    assert not any((tmp_path / "replaced").rglob(".part-*"))


def test_max_records_per_file_applies_across_arrow_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORDS_PER_FILE", 4)
    rows = [(1, name, at(n), n) for name in "ab" for n in range(10)]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        write_series(
            create_local_dataframe(spark, rows, SCHEMA),
            tmp_path / "out",
            DURATIONS_LAYOUT,
        )
    record_counts = [
        content.count(b"\n") - 1
        for _, content in read_partition_files(tmp_path / "out")
    ]
    assert record_counts == [4, 4, 2] * 2
    assert_same_rows(read_series(spark, tmp_path / "out").drop("series"), rows)


def test_empty_output_can_be_overwritten(spark, tmp_path):
    for rows in ([], [(1, "a", at(0), 5)]):
        write_series(
            create_local_dataframe(spark, rows, SCHEMA),
            tmp_path / "out",
            DURATIONS_LAYOUT,
        )
        assert_same_rows(read_series(spark, tmp_path / "out").drop("series"), rows)
