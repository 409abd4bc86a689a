import random
from datetime import date, datetime

import pytest

from taktwerk.jobs import file_intake
from taktwerk.jobs.file_intake import (
    REJECTED_FILES,
    FileFilters,
    ingest_files,
    read_ledger,
)
from taktwerk.jobs.folder_reports import audit_folder, read_rising_edges, plan_next_run
from taktwerk.operators.pair_map import PairMap
from taktwerk.runtime.scratch import new_scratch_path
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import read_csv
from taktwerk.sources.logger_folder import LoggerFolder, list_files, read_blocks
from taktwerk.sources.logger_lines import (
    audit_files,
    read_lines,
    lines_to_samples,
    save_lines,
)
from taktwerk.sources.state import StateStore
from tests import brute_force
from tests.builders import (
    MACHINE_FOLDER_PATTERN,
    at,
    read_files_recursively,
    format_log_line,
    make_logger_text,
    write_file,
)
from tests.compare import assert_same_rows, physical_plan

PAIR_MAP = PairMap((("press", "start", "完了①"),))
HEADER = "TIME,start,完了①"


def read_samples_df(spark, folder):
    lines_df = read_lines(
        list_files(spark, folder), folder, PAIR_MAP.signals, PAIR_MAP.signals
    )
    numbered_lines_df = save_lines(lines_df, new_scratch_path(spark, "lines"))
    return lines_to_samples(numbered_lines_df, PAIR_MAP.signals).drop("machine_id")


def test_list_files_is_recursive_and_includes_empty_files(spark, tmp_path):
    nested_path = "mc7/a/b/c/d/e/f/g/h/deep.csv"
    for path in (nested_path, "mc7/_odd [1] 100%.csv", "mc7/x.csv.tmp", "mc7/X.CSV"):
        write_file(tmp_path, path, "abc", modified=1.5)
    write_file(tmp_path, "loose.csv", "")
    (tmp_path / "mc7/folder.csv").mkdir()
    assert_same_rows(
        list_files(spark, LoggerFolder(str(tmp_path), MACHINE_FOLDER_PATTERN)),
        [
            (nested_path, 7, at(1.5), 3),
            ("mc7/_odd [1] 100%.csv", 7, at(1.5), 3),
            ("loose.csv", 0, at(0), 0),
        ],
    )


def test_list_files_uses_configured_time_zone_for_single_machine(spark, tmp_path):
    write_file(tmp_path, "20240101/a.csv", "")
    folder = LoggerFolder(f"file://{tmp_path}", time_zone="Asia/Tokyo")
    assert_same_rows(list_files(spark, folder), [("20240101/a.csv", 0, at(32400), 0)])


def test_glob_pattern_matches_full_file_names_at_any_depth(spark, tmp_path):
    for path in (
        "rec1.csv",
        "a/b/rec2.csv",
        "rec/3.csv",
        "REC4.csv",
        "rec55.csv",
        "xrec6.csv",
    ):
        write_file(tmp_path, path, "")
    manifest_df = list_files(spark, LoggerFolder(str(tmp_path), pattern="rec?.csv"))
    assert_same_rows(manifest_df.select("rel_path"), [("rec1.csv",), ("a/b/rec2.csv",)])


def test_inventory_overrides_machine_id_and_mtime_of_matching_files(spark, tmp_path):
    inventory_path = str(tmp_path / "inventory")
    rows = [("a.csv", 5, at(9)), ("gone.csv", 6, at(9))]
    schema = "rel_path string, machine_id int, modified_at timestamp_ntz"
    create_local_dataframe(spark, rows * 2, schema).write.parquet(inventory_path)
    for path in ("a.csv", "b.csv"):
        write_file(tmp_path, path, "")
    manifest_df = list_files(
        spark, LoggerFolder(str(tmp_path), inventory=inventory_path)
    )
    assert_same_rows(manifest_df, [("a.csv", 5, at(9), 0), ("b.csv", 0, at(0), 0)])


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, LoggerFolder(str(tmp_path / "nowhere")))


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    plain_lines = [
        format_log_line(1, 0, 1),
        "",
        "never,1,1",
        format_log_line(2, "", 200),
        format_log_line(3, "-1"),
    ]
    write_file(tmp_path, "plain.csv", make_logger_text(HEADER, *plain_lines))
    reordered_lines = ["7,1,2024/01/01 08:00:04.000, 1,0"]
    text = make_logger_text(
        "spare,完了①,TIME,start,完了①", *reordered_lines, line_end="\r\n"
    )
    write_file(tmp_path, "shuffled.csv", "\r\n" + text)
    write_file(
        tmp_path, "lacking.csv", make_logger_text("TIME,start", format_log_line(5, 1))
    )
    assert_same_rows(
        read_samples_df(spark, LoggerFolder(str(tmp_path))),
        [
            ("plain.csv", 1, at(1), 0, 1),
            ("plain.csv", 3, at(2), None, None),
            ("plain.csv", 4, at(3), -1, None),
            ("shuffled.csv", 1, at(4), None, 1),
        ],
    )


def test_supports_custom_encoding_header_row_and_time_formats(spark, tmp_path):
    text = f"{HEADER}\n2024/1/1 8:00:01,1,0\n2024/1/32 8:00:01,1,0\n{format_log_line(2, 0, 1)}"
    write_file(tmp_path, "a.log", text.encode("utf-8-sig"))
    dialect = {
        "encoding": "utf-8-sig",
        "header_row": 0,
        "time_formats": ["yyyy/M/d H:mm:ss"],
    }
    assert_same_rows(
        read_samples_df(spark, LoggerFolder(str(tmp_path), pattern="*.log", **dialect)),
        [("a.log", 1, at(1), 1, 0), ("a.log", 3, at(2), 0, 1)],
    )


@pytest.mark.parametrize("block_bytes", [7, 1000])
def test_block_reads_match_whole_file_parse(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    lines = [
        rng.choice(["", "壊れた行", *[format_log_line(n, n % 2, 1)] * 8])
        for n in range(300)
    ]
    content = make_logger_text(HEADER, *lines, line_end="\r\n").encode("cp932")[:-4]
    write_file(tmp_path, "long.csv", content)
    _, expected = brute_force.parse_logger_file(content, PAIR_MAP.signals)
    assert_same_rows(
        read_samples_df(spark, LoggerFolder(str(tmp_path), block_bytes=block_bytes)),
        [
            ("long.csv", s["line_no"], s["ts"], s["start"], s["完了①"])
            for s in expected
            if s["ts"]
        ],
    )


def test_audit_reports_each_file_error(spark, tmp_path):
    title = "記録計①,unit"
    lines = [format_log_line(2, 0, 0), "?,0,0", format_log_line(1, 0, 0)]
    write_file(tmp_path, "ok.csv", make_logger_text(HEADER, *lines))
    write_file(tmp_path, "idle.csv", make_logger_text(HEADER))
    write_file(tmp_path, "untimed.csv", make_logger_text("time,start", *lines))
    write_file(tmp_path, "empty.csv", "")
    # Synthetic bytes that are deliberately invalid CP932.
    write_file(tmp_path, "garbled.csv", b"ab\x81\n")
    assert_same_rows(
        audit_folder(spark, LoggerFolder(str(tmp_path)), PAIR_MAP).drop("machine_id"),
        [
            ("ok.csv", title, "ok", None, 3, 1, at(1), at(2)),
            ("idle.csv", title, "header_only", None, 0, 0, None, None),
            ("untimed.csv", title, "missing_column", "TIME,完了①", 3, 3, None, None),
            ("empty.csv", None, "no_header", None, 0, 0, None, None),
            ("garbled.csv", "ab\ufffd", "no_header", None, 0, 0, None, None),
        ],
    )


def test_reads_use_manifest_snapshot_when_files_change(spark, tmp_path):
    folder = LoggerFolder(str(tmp_path))
    text = make_logger_text(HEADER, format_log_line(1, 0, 0))
    write_file(tmp_path, "gone.csv", text)
    write_file(tmp_path, "grown.csv", text)
    manifest_df = list_files(spark, folder)
    (tmp_path / "gone.csv").unlink()
    write_file(tmp_path, "grown.csv", text + format_log_line(2, 0, 0))
    report_df = audit_files(read_lines(manifest_df, folder, (), ()))
    assert_same_rows(
        report_df.select("rel_path", "status", "n_lines"),
        [("gone.csv", "unreadable", 0), ("grown.csv", "ok", 1)],
    )


def test_plan_next_run_assigns_statuses_and_processing_order(spark, tmp_path):
    expected = {
        "20240109/done.csv": (date(2024, 1, 9), "processed", None),
        "20240108/old.csv": (date(2024, 1, 8), "not_recent", None),
        "99999999/20240109.csv": (None, "not_recent", None),
        "20240109/growing.csv": (date(2024, 1, 9), "unsettled", None),
        "20240109/new.csv": (date(2024, 1, 9), "unsettled", None),
        "20250101.csv": (date(2025, 1, 1), "pending", 1),
        "20240109/B.csv": (date(2024, 1, 9), "pending", 2),
        "20240109/a.csv": (date(2024, 1, 9), "pending", 3),
    }
    for path in expected:
        write_file(tmp_path, path, "12345", modified=0 if "2025" in path else 9000)
    previous_sizes = [
        (1, path, 3 if "growing" in path else 5)
        for path in expected
        if "new" not in path
    ]
    plan_df = plan_next_run(
        spark,
        LoggerFolder(str(tmp_path)),
        create_local_dataframe(
            spark, [(1, "20240109/done.csv")] * 2, "machine_id long, rel_path string"
        ),
        FileFilters(recent_days=2, now=datetime(2024, 1, 10, 12), write_guard=True),
        create_local_dataframe(
            spark, previous_sizes, "machine_id long, rel_path string, size_bytes long"
        ),
    )
    assert_same_rows(
        plan_df.select("rel_path", "path_date", "status", "file_seq"),
        [(path, *outcome) for path, outcome in expected.items()],
    )


def test_signal_level_carries_across_files_missing_its_column(spark, tmp_path):
    write_file(
        tmp_path, "1.csv", make_logger_text("TIME,a,b", format_log_line(1, 1, 1))
    )
    write_file(
        tmp_path,
        "2.csv",
        make_logger_text("TIME,b", *[format_log_line(n, "") for n in (2, 3, 4)]),
    )
    write_file(
        tmp_path, "3.csv", make_logger_text("TIME,a,b", format_log_line(5, 1, 1))
    )
    edges_df = read_rising_edges(spark, LoggerFolder(str(tmp_path)), ["a", "b"])
    assert_same_rows(
        edges_df.select("signal", "ts"), [("a", at(1)), ("b", at(1)), ("b", at(5))]
    )


def test_ingestion_defers_growing_files_and_is_idempotent(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    text = make_logger_text(HEADER, format_log_line(1, 0, 1))
    write_file(inbox, "done.csv", text)
    write_file(inbox, "growing.csv", make_logger_text(HEADER))
    write_file(inbox, "rejected.csv", "")
    monkeypatch.setattr(
        file_intake, "sleep", lambda _: write_file(inbox, "growing.csv", text)
    )

    state_dir = str(tmp_path / "state")
    samples_dir = str(tmp_path / "samples")
    ingest_args = (spark, LoggerFolder(str(inbox)), PAIR_MAP, state_dir, samples_dir)
    ingest_files(*ingest_args, guards=FileFilters(write_guard=True))
    ingest_files(*ingest_args)
    files_before = read_files_recursively(tmp_path)
    report_df = ingest_files(*ingest_args)

    assert read_files_recursively(tmp_path) == files_before
    assert_same_rows(report_df.select("rel_path"), [("rejected.csv",)])
    assert_same_rows(
        read_ledger(StateStore(spark, state_dir)),
        [("done.csv", 0, 1), ("growing.csv", 0, 2)],
    )
    assert spark.read.parquet(samples_dir).count() == 2


def test_reports_all_rejections_when_no_files_are_accepted(spark, tmp_path):
    inbox = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    inbox.mkdir()
    ingest_files(spark, LoggerFolder(str(inbox)), PAIR_MAP, str(state_dir))
    paths = [f"{n}.csv" for n in range(25)]
    for path in paths:
        write_file(inbox, path, make_logger_text("TIME,start", format_log_line(1, 0)))
    report_df = ingest_files(spark, LoggerFolder(str(inbox)), PAIR_MAP, str(state_dir))

    assert (
        report_df.filter("n_lines > 0").isEmpty()
        and StateStore(spark, state_dir).version == 1
    )
    expected = [(path, "0", "missing_column", "完了①") for path in paths]
    assert_same_rows(read_csv(spark, state_dir / REJECTED_FILES), expected)


def test_physical_plan_extracts_each_cell_once(spark, tmp_path):
    write_file(
        tmp_path,
        "a.csv",
        make_logger_text(HEADER, format_log_line(0, 1, "+2"), format_log_line(1, 0)),
    )
    folder = LoggerFolder(str(tmp_path))
    lines_df = read_lines(
        list_files(spark, folder), folder, PAIR_MAP.signals, PAIR_MAP.signals
    )
    assert physical_plan(lines_df).count("element_at(cells") == len(HEADER.split(","))
    assert_same_rows(
        read_samples_df(spark, folder),
        [("a.csv", 1, at(0), 1, 2), ("a.csv", 2, at(1), 0, None)],
    )


def test_read_partition_count_is_multiple_of_core_count(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    files = [(f"{n}.csv", 0, at(n), 128 * 1024 * 1024) for n in range(2 * n_cores - 1)]
    schema = "rel_path string, machine_id bigint, modified_at timestamp_ntz, size_bytes bigint"
    blocks_df = read_blocks(
        create_local_dataframe(spark, files, schema), LoggerFolder(str(tmp_path))
    )
    assert blocks_df.rdd.getNumPartitions() == 2 * n_cores
