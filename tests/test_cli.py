import tomllib
from pathlib import Path

import pytest

from taktwerk.cli import main
from taktwerk.jobs.cycle_extraction import CycleJob
from taktwerk.plans import purchasing_sql
from taktwerk.sources.csv_files import read_csv
from taktwerk.sources.logger_folder import LoggerFolder
from taktwerk.sources.series_files import TRIMMED_LAYOUT, read_series
from tests.builders import format_log_line, make_logger_text, write_file
from tests.compare import assert_same_rows, table_to_rows, run_sql

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples/cycle_job.toml"


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_example_config_matches_defaults():
    settings = tomllib.loads(EXAMPLE_CONFIG_PATH.read_text())
    del settings["pair_map"]
    job = CycleJob.from_settings(settings)
    assert job == CycleJob(LoggerFolder(job.source.root), job.output_dir, job.state_dir)


def test_logger_files_to_trimmed_series_end_to_end(spark, run, tmp_path):
    config_path = tmp_path / "job.toml"
    output_dir = tmp_path / "out"
    config_path.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace("/plant", str(tmp_path))
    )
    write_file(tmp_path, "config/pair_map.csv", "name,x,y\npress,a,b\n")
    assert run("extract-cycles", config_path) == 1

    samples = [(0, 1, 0), (1, 0, 1), (10, 1, 0), (12, 0, 1), (20, 1, 0), (23, 0, 1)]
    text = make_logger_text(
        "TIME,a,b", *(format_log_line(*sample) for sample in samples)
    )
    write_file(tmp_path, "loggers/mc4/a.csv", text)
    assert run("extract-cycles", config_path) == 0
    for kind, column, value in (
        ("pending", "status", "processed"),
        ("totals", "total_ms", "6000"),
    ):
        assert run("report", config_path, output_dir, "--kind", kind) == 0
        assert_same_rows(read_csv(spark, output_dir).select(column), [(value,)])
    assert run("trim", tmp_path / "cycles/pairs", output_dir) == 0
    trimmed_df = read_series(spark, output_dir, TRIMMED_LAYOUT)
    assert_same_rows(trimmed_df.drop("time"), [(0, "prepress", "press", 2000)])


def test_measurements_to_predictions_end_to_end(spark, run, tmp_path):
    export_path = tmp_path / "export.csv"
    catalog_dir = tmp_path / "catalog"
    output_dir = tmp_path / "out"
    export_path.write_text(
        "load No.2,dose,remark\n" + "1,10,a\n1,10,b\n1,20,c\n2,20,d\n2,30,e\n" * 2
    )
    (tmp_path / "process.csv").write_text("number,machine\n")
    assert run("catalog", export_path, tmp_path / "process.csv", catalog_dir) == 0

    column_args = ("--x", "load No.2", "--y", "dose")
    assert (
        run("predict", export_path, catalog_dir, output_dir, *column_args, "--at", 1)
        == 0
    )
    distribution_df = read_csv(spark, output_dir, infer_types=True).select("y", "p")
    assert_same_rows(distribution_df, [(10, 5 / 9), (20, 3 / 9), (30, 1 / 9)])
    assert (
        run(
            "predict",
            export_path,
            catalog_dir,
            output_dir,
            "--x",
            "dose",
            "--y",
            "remark",
            "--at",
            1,
        )
        == 1
    )

    assert run("holdout", export_path, output_dir, *column_args) == 0
    assert (
        read_csv(spark, output_dir).columns,
        read_csv(spark, output_dir).count(),
    ) == (["x", "pred"], 1)


def test_export_sql_writes_standard_extracts(spark, run, tmp_path, data_dir):
    assert run("export-sql", tmp_path, "--tables", data_dir) == 0
    for name in ("item_master", "category_master", "supplier_master", "maker_master"):
        expected = run_sql(data_dir, getattr(purchasing_sql, name.upper()))
        schema = spark.createDataFrame(expected).schema
        assert_same_rows(
            read_csv(spark, tmp_path / name, schema=schema), table_to_rows(expected)
        )
    assert len(list(tmp_path.iterdir())) == 5


def test_invalid_table_fails_only_dependent_extracts(spark, run, tmp_path, data_dir):
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    spark.range(1).toDF("maker_code").write.parquet(str(tables_dir / "makers.parquet"))
    # Deliberately write an invalid Parquet file.
    (tables_dir / "supplier_sites.parquet").write_text("garbled")
    for name in ("priced_goods", "goods_categories", "purchase_records"):
        (tables_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    assert run("export-sql", output_dir, "--tables", tables_dir) == 1
    assert {path.name for path in output_dir.iterdir()} == {
        "item_master",
        "category_master",
        "unapproved",
    }


def test_export_sql_formats_specified_time_columns(spark, run, tmp_path):
    timestamp_prefix = "'2025-01-31 08:05:09.123999"
    (tmp_path / "q.sql").write_text(
        f"SELECT TIMESTAMP {timestamp_prefix}Z' AS a, TIMESTAMP_NTZ {timestamp_prefix}' AS b"
    )
    assert (
        run(
            "export-sql",
            tmp_path / "out",
            "--queries",
            tmp_path,
            "--time-columns",
            *"abc",
        )
        == 0
    )
    expected_row = ("2025-01-31 08:05:09.123 +0000", "2025-01-31 08:05:09.123 ")
    assert_same_rows(read_csv(spark, tmp_path / "out/q"), [expected_row])
