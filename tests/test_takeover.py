"""Tests for legacy state migration. All state files, valid and malformed, are synthetic."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from taktwerk.jobs.cycle_extraction import CycleJob, run_cycle_job, read_stored_pairs
from taktwerk.jobs.file_intake import read_ledger
from taktwerk.jobs.signal_loads import load_cycle_state
from taktwerk.jobs.takeover import LegacyStateFiles, migrate_legacy_state
from taktwerk.operators.pair_map import PairMap
from taktwerk.sources.logger_folder import LoggerFolder
from taktwerk.sources.state import StateStore
from tests.builders import (
    MACHINE_FOLDER_PATTERN,
    at,
    format_log_line,
    make_logger_text,
    write_file,
)
from tests.compare import assert_same_rows

PAIR_MAP = PairMap(((" 圧入", "a", "b"),))


@pytest.fixture
def job(tmp_path):
    folder = LoggerFolder(str(tmp_path / "inbox"), MACHINE_FOLDER_PATTERN)
    return CycleJob(folder, str(tmp_path / "pairs"), str(tmp_path / "state"))


@pytest.fixture
def saved(tmp_path):
    return LegacyStateFiles(
        *(str(tmp_path / name) for name in ("starts", "levels", "paths"))
    )


def test_cycle_job_resumes_from_migrated_state(spark, tmp_path, job, saved):
    start_line = f" 圧入,{format_log_line(1)},X\r\n"
    write_file(
        tmp_path,
        "starts/machine_id=1/o.csv",
        f"Name,TIME,IO\r\n{start_line * 2} 圧入,never,X\r\n",
    )
    write_file(tmp_path, "starts/machine_id=2/o.csv", f"Name,TIME,IO\r\n{start_line}")
    write_file(tmp_path, "levels/machine_id=1/s.csv", "TIME,spare,a\r\n?,1,1\r\n")
    write_file(tmp_path, "levels/machine_id=2/s.csv", "")
    write_file(
        tmp_path, "paths/machine_id=1/p.json", '{"processed_paths": ["mc1/0.csv"]}'
    )
    write_file(tmp_path, "paths/machine_id=2/p.json", "")
    # The start signal is already high in the legacy state, so it must not produce a rising edge.
    samples = [format_log_line(2, 1, 1), format_log_line(3, 1, 1)]
    for name in ("0.csv", "1.csv"):
        write_file(
            tmp_path, f"inbox/mc1/{name}", make_logger_text("TIME,a,b", *samples)
        )

    job = replace(job, rules=replace(job.rules, debounce=2))
    assert migrate_legacy_state(spark, job, PAIR_MAP, saved)
    assert run_cycle_job(spark, job, PAIR_MAP).n_accepted == 1
    assert not migrate_legacy_state(spark, job, PAIR_MAP, saved)

    store = StateStore(spark, job.state_dir)
    assert_same_rows(
        read_stored_pairs(spark, job), [(1, " 圧入", at(1), at(2), 1000, 2)]
    )
    assert_same_rows(
        load_cycle_state(store).open_starts, [(n, " 圧入", at(1)) for n in (1, 2)]
    )
    assert_same_rows(read_ledger(store), [("mc1/0.csv", 1, 1), ("mc1/1.csv", 1, 2)])


def test_migration_treats_missing_files_as_empty_and_rejects_malformed_json(
    spark, tmp_path, job, saved
):
    write_file(tmp_path, "paths", '{"processed_paths": ["a.csv", ')
    with pytest.raises(Py4JJavaError):
        migrate_legacy_state(spark, job, PAIR_MAP, saved)
    write_file(tmp_path, "paths", '{"processed_paths": ["a.csv", "a.csv"]}')
    assert migrate_legacy_state(spark, job, PAIR_MAP, saved)
    assert_same_rows(read_ledger(StateStore(spark, job.state_dir)), [("a.csv", 0, 1)])
