from dataclasses import replace

import pytest

from taktwerk.jobs.cycle_extraction import (
    PAIRS_WRITTEN,
    CycleJob,
    reconcile,
    run_cycle_job,
    read_stored_pairs,
)
from taktwerk.jobs.file_intake import FileFilters
from taktwerk.operators.cycles import BY_START_TIME, CycleRules
from taktwerk.operators.pair_map import PairMap
from taktwerk.runtime.filesystem import FileSystem
from taktwerk.sources.logger_folder import LoggerFolder
from tests.builders import (
    MACHINE_FOLDER_PATTERN,
    at,
    read_files_recursively,
    format_log_line,
    make_logger_text,
    write_file,
)
from tests.compare import assert_same_rows

CYCLE_NAME = "圧入①/hold"
PAIR_MAP = PairMap(((CYCLE_NAME, "a", "b"),))
EXPECTED_CYCLES = [
    (1, CYCLE_NAME, at(0.1), at(1.101), 1001, 1),
    (1, CYCLE_NAME, at(1.2), at(3), 1800, 2),
]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def job(tmp_path):
    (tmp_path / "inbox").mkdir()
    folders = (str(tmp_path / name) for name in ("pairs", "state"))
    return CycleJob(
        LoggerFolder(str(tmp_path / "inbox"), MACHINE_FOLDER_PATTERN), *folders
    )


def write_inbox_file(tmp_path, name, modified, *samples, header="TIME,a,b"):
    text = make_logger_text(header, *(format_log_line(*sample) for sample in samples))
    write_file(tmp_path / "inbox", f"mc1/{name}", text, modified)


def write_first_batch(tmp_path):
    write_inbox_file(tmp_path, "z.csv", 10, (0, 0, 0), (0.1, 1, 0))
    write_inbox_file(
        tmp_path, "day/y.csv", 20, (0.2, 1, ""), (1.101, 0, 1), (1.2, 1, 0)
    )
    write_inbox_file(tmp_path, "idle.csv", 30)
    write_inbox_file(tmp_path, "rejected.csv", 40, (2, 1), header="TIME,b")


def write_second_batch(tmp_path):
    """Write a late file with the oldest modification time, whose start signal is initially still high."""
    write_inbox_file(tmp_path, "late.csv", 0, (2, 1, 0), (3, 0, 1), (4, 1, 0))


def test_runs_resume_from_saved_state_and_process_each_file_once(spark, tmp_path, job):
    job = replace(job, open_starts_dir=str(tmp_path / "open"))
    write_first_batch(tmp_path)
    first_run = run_cycle_job(spark, job, PAIR_MAP)
    assert (first_run.run_no, first_run.n_accepted, first_run.n_rejected) == (1, 3, 1)
    (part_file,) = (tmp_path / "pairs/machine_id=1/series=圧入①_hold").glob("*.csv")
    assert part_file.read_text("cp932").splitlines() == [
        "X_TIME,Y_TIME,DURATION_MS,RUN_NO,NAME",
        f"2024-01-01 08:00:00.100,2024-01-01 08:00:01.101,1001,1,{CYCLE_NAME}",
    ]

    write_second_batch(tmp_path)
    run_cycle_job(spark, job, PAIR_MAP)
    assert_same_rows(read_stored_pairs(spark, job), EXPECTED_CYCLES)
    (part_file,) = (tmp_path / "open/machine_id=1").glob("*.csv")
    assert (
        part_file.read_text("cp932")
        == f"Name,TIME,IO\n{CYCLE_NAME},2024-01-01 08:00:04.000,X\n"
    )

    files_before = read_files_recursively(tmp_path)
    assert (
        run_cycle_job(spark, replace(job, open_starts_dir=None), PAIR_MAP).run_no
        is None
    )
    assert read_files_recursively(tmp_path) == files_before


def test_defaults_to_single_machine_and_tracks_files_by_relative_path(
    spark, tmp_path, job
):
    def write_sample_file(path, second, *levels):
        text = make_logger_text("TIME,a,b", format_log_line(second, *levels))
        write_file(tmp_path / "inbox", path, text, modified=second)

    job = replace(job, source=LoggerFolder(job.source.root))
    write_sample_file("20231231/log.csv", 1, 1, 0)
    write_sample_file("20240101/log.csv", 2, 0, 1)
    write_sample_file("press1/20240101.csv", 3, 1, 0)
    run_cycle_job(
        spark, replace(job, guards=FileFilters(recent_days=21, now=at(0))), PAIR_MAP
    )
    write_sample_file("oven1/20240101.csv", 5, 0, 1)
    run_cycle_job(spark, job, PAIR_MAP)
    pairs_df = read_stored_pairs(spark, job).select(
        "machine_id", "duration_ms", "run_no"
    )
    assert_same_rows(pairs_df, [(0, 1000, 1), (0, 2000, 2)])


def test_recovers_from_crashes_before_and_after_commit(
    spark, tmp_path, job, monkeypatch
):
    def crash_after_pairs(step):
        if step == PAIRS_WRITTEN:
            raise SimulatedCrash

    def crash(*_):
        raise SimulatedCrash

    write_first_batch(tmp_path)
    run_cycle_job(spark, job, PAIR_MAP)
    write_second_batch(tmp_path)
    with pytest.raises(SimulatedCrash):
        run_cycle_job(spark, job, PAIR_MAP, on_progress=crash_after_pairs)
    assert_same_rows(reconcile(spark, job), [(1, CYCLE_NAME, 1, 1001, 1, at(1.2), 3)])

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "merge_into", crash)
        run_cycle_job(spark, job, PAIR_MAP)
    run_cycle_job(spark, job, PAIR_MAP)
    assert_same_rows(read_stored_pairs(spark, job), EXPECTED_CYCLES)
    assert_same_rows(reconcile(spark, job), [(1, CYCLE_NAME, 2, 2801, 1, at(4), 4)])


def test_debounce_spans_runs_and_files_missing_the_signal(spark, tmp_path, job):
    job = replace(
        job,
        rules=CycleRules(debounce=2, carry=BY_START_TIME),
        hold_missing_signals=True,
    )
    write_inbox_file(tmp_path, "1.csv", 1, (0, 1, 0), (1, 0, 0), (2, 1, 0))
    write_inbox_file(tmp_path, "2.csv", 2, (3, 0), (4, 0), (5, 0), header="TIME,b")
    run_cycle_job(spark, job, PAIR_MAP)
    assert read_stored_pairs(spark, job).isEmpty()
    write_inbox_file(tmp_path, "3.csv", 3, (6, 1, 1), (7, 1, 1))
    run_cycle_job(spark, job, PAIR_MAP)
    assert_same_rows(
        read_stored_pairs(spark, job), [(1, CYCLE_NAME, at(2), at(6), 4000, 2)]
    )


def test_pair_map_can_change_between_runs(spark, tmp_path, job):
    write_inbox_file(tmp_path, "1.csv", 1, (0, 1, 0, 1), header="TIME,a,b,c")
    run_cycle_job(spark, job, PAIR_MAP)
    write_inbox_file(
        tmp_path, "2.csv", 2, (1, 1, 0, 1), (2, 1, 1, 1), header="TIME,a,b,c"
    )
    run_cycle_job(spark, job, PairMap((("new", "c", "b"),)))
    assert_same_rows(
        reconcile(spark, job),
        [(1, CYCLE_NAME, 0, 0, 1, at(0), 2), (1, "new", 1, 1000, 0, None, 2)],
    )


def test_supports_arbitrary_signal_names(spark, tmp_path, job):
    pair_map = PairMap((("one", "ts", "TS"), ("two", "in.1`", "fault")))
    samples = (0, 1, 0, 1, 0), (1, 0, 1, 0, 0), (2, 0, 0, 0, 1)
    write_inbox_file(tmp_path, "1.csv", 1, *samples, header="TIME,ts,TS,in.1`,fault")
    run_cycle_job(spark, job, pair_map)
    pairs_df = read_stored_pairs(spark, job).select("name", "duration_ms")
    assert_same_rows(pairs_df, [("one", 1000), ("two", 2000)])


def test_empty_folder_produces_empty_output(spark, job):
    assert run_cycle_job(spark, job, PAIR_MAP).n_accepted == 0
    assert reconcile(spark, job).isEmpty()


def test_missing_folder_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        run_cycle_job(
            spark, replace(job, source=LoggerFolder(str(tmp_path / "none"))), PAIR_MAP
        )


def test_from_settings_rejects_unknown_keys():
    settings = {"output_dir": "o", "state_dir": "s", "source": {"root": "r"}}
    assert CycleJob.from_settings(settings) == CycleJob(LoggerFolder("r"), "o", "s")
    with pytest.raises(ValueError, match="debunce"):
        CycleJob.from_settings({**settings, "rules": {"debunce": 3}})
