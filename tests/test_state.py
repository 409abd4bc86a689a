import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from taktwerk.runtime.scratch import save_table, get_checkpoint_folder, temporary_folder
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources import file_tree, state
from taktwerk.sources.state import CorruptStateError, StateStore
from tests.compare import assert_same_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def numbers(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "n int")


def commit_numbers(store, *values, output=None):
    update = store.begin()
    df = numbers(store.spark, *values)
    update.replace("latest", df)
    update.append("all", df)
    if output:
        update.add_output(
            output, df.selectExpr("n", "n AS k").write.partitionBy("k").parquet
        )
    update.commit(f"load {values}")


def test_only_committed_updates_are_visible(spark, tmp_path):
    store = StateStore(spark, tmp_path)
    assert store.read("latest") is None
    commit_numbers(store, 1)
    uncommitted_update = store.begin()
    uncommitted_update.replace("latest", numbers(spark, 99))
    uncommitted_update.write()
    commit_numbers(StateStore(spark, tmp_path), 2)

    store = StateStore(spark, tmp_path)
    assert store.has_load("load (1,)") and store.version == 2
    (superseded_dir,) = store.superseded()
    shutil.rmtree(superseded_dir)
    assert_same_rows(StateStore(spark, tmp_path).read("latest"), [(2,)])
    assert_same_rows(store.read("all"), [(1,), (2,)])


def test_compacts_appended_parts_above_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "MAX_APPENDED_PARTS", 2)
    store = StateStore(spark, tmp_path)
    for value in range(3):
        commit_numbers(store, value)
    assert len(store.superseded()) == 2
    assert_same_rows(store.read("all"), [(0,), (1,), (2,)])


def test_compaction_skips_large_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "MAX_APPENDED_PARTS", 3)
    store = StateStore(spark, tmp_path)
    commit_numbers(store, *range(3, 5000))
    large_part_files = set(store.read("all").inputFiles())
    for value in range(3):
        commit_numbers(store, value)
    for folder in store.superseded():
        shutil.rmtree(folder)
    for path in store.superseded_commits():
        Path(path).unlink()

    result_df = StateStore(spark, tmp_path).read("all")
    assert len(list(tmp_path.glob("versions/*"))) == 2
    assert large_part_files < set(result_df.inputFiles())
    assert_same_rows(result_df, [(value,) for value in range(5000)])


def test_moves_output_files_on_executors_above_limit(spark, tmp_path, monkeypatch):
    store = StateStore(spark, tmp_path / "state")
    output_dir = str(tmp_path / "out put")
    values = range(file_tree.MAX_FILES_MOVED_DIRECTLY + 1)
    commit_numbers(store, 0, output=output_dir)
    monkeypatch.delattr(state.FileSystem, "merge_into")
    commit_numbers(store, *values, output=output_dir)
    assert_same_rows(
        spark.read.parquet(output_dir), [(value, value) for value in (0, *values)]
    )


def test_replace_days_clears_partitions_without_new_rows(spark, tmp_path):
    store = StateStore(spark, tmp_path)
    for rows, days in (
        ([(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], []),
        ([(TUESDAY, 4)], [TUESDAY, WEDNESDAY]),
    ):
        update = store.begin()
        update.replace_days(
            "t", create_local_dataframe(spark, rows, "day date, n int"), days
        )
        update.commit()
    assert store.days("t") == [MONDAY, TUESDAY]
    assert_same_rows(store.read("t"), [(MONDAY, 1), (TUESDAY, 4)])
    assert store.read("t", [WEDNESDAY]).isEmpty()


def test_recovers_interrupted_output_move_on_open(spark, tmp_path, monkeypatch):
    state_dir = tmp_path / "state"
    output_dir = tmp_path / "output"
    commit_numbers(StateStore(spark, state_dir), 1, output=str(output_dir))

    def move_one_file_then_fail(_, source, target):
        part_file = next(state_dir.glob("versions/*/output-0/k=1/part-*"))
        part_file.rename(output_dir / "k=1" / part_file.name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(state.FileSystem, "merge_into", move_one_file_then_fail)
        commit_numbers(StateStore(spark, state_dir), 1, 2, output=str(output_dir))
    StateStore(spark, state_dir)
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select("n"), [(1,), (1,), (2,)]
    )


# These corruption scenarios are synthetic.
@pytest.mark.parametrize(
    "damage",
    [
        lambda root: max(root.glob("commits/*.json")).write_text("{not json"),
        lambda root: max(root.glob("commits/*.json")).unlink(),
        lambda root: shutil.rmtree(root / "commits"),
        lambda root: max(root.glob("versions/*/latest/part-*")).unlink(),
        lambda root: min(root.glob("versions/*/all/part-*")).write_bytes(b"cut"),
    ],
    ids=["garbled commit", "lost commit", "lost commits", "lost file", "cut file"],
)
def test_corrupt_state_raises_on_open(spark, tmp_path, damage):
    store = StateStore(spark, tmp_path)
    commit_numbers(store, 1)
    commit_numbers(store, 2)
    damage(tmp_path)
    with pytest.raises(CorruptStateError):
        StateStore(spark, tmp_path)


def test_new_state_store_rejects_existing_output(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    commit_numbers(StateStore(spark, tmp_path / "old"), 1, output=output_dir)
    with pytest.raises(CorruptStateError):
        commit_numbers(StateStore(spark, tmp_path / "new"), 1, output=output_dir)


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with temporary_folder(spark, "test") as folder:
        assert folder.startswith(spark.sparkContext.getCheckpointDir())
        assert save_table(numbers(spark, 1), folder).count() == 1
    assert not state.FileSystem(spark, folder).exists(folder)
