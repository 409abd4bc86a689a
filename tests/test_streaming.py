import shutil
from time import monotonic

import pytest

from taktwerk.jobs.cycle_extraction import CycleJob, read_stored_pairs
from taktwerk.jobs.file_intake import REJECTED_FILES
from taktwerk.jobs.prediction import load_model
from taktwerk.operators.condfreq import FrequencyModel, ModelSpec
from taktwerk.operators.cycles import CycleRules
from taktwerk.operators.pair_map import PairMap
from taktwerk.operators.pairing import LIFO
from taktwerk.operators.timeline import BY_DELIVERY
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import read_csv
from taktwerk.sources.logger_folder import LoggerFolder
from taktwerk.sources.state import CorruptStateError, StateStore
from taktwerk.streaming.batches import read_table_stream
from taktwerk.streaming.durations import (
    DAILY_STATS_TABLE,
    stream_alerts,
    stream_daily_stats,
)
from taktwerk.streaming.logger_files import stream_cycle_job, stream_samples
from taktwerk.streaming.models import stream_scoring, stream_training
from taktwerk.streaming.signals import (
    OPEN_STARTS_TABLE,
    stream_cycles,
    stream_edges,
    stream_open_starts,
)
from tests import brute_force
from tests.builders import (
    MACHINE_FOLDER_PATTERN,
    PAIR_MAP,
    SAMPLE_SCHEMA,
    SIGNALS,
    at,
    format_log_line,
    make_logger_text,
    make_random_samples,
    make_samples_df,
    write_file,
)
from tests.compare import assert_same_rows, table_to_rows

SERIES_SCHEMA = "machine_id long, name string, time timestamp_ntz, value long"
PRESS_PAIR_MAP = PairMap((("press", "a", "b"),))


class StreamHarness:
    """Writes batches to an input directory and restarts the streaming query after each one."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")

    def store(self):
        return StateStore(self.spark, self.folder / "state")

    def run(self, start_query, schema, *batches):
        input_dir = str(self.folder / "inbox")
        for rows in batches:
            rows = [
                tuple(row.values()) if isinstance(row, dict) else row for row in rows
            ]
            if rows:
                create_local_dataframe(self.spark, rows, schema).coalesce(
                    2
                ).write.parquet(input_dir, "append")
            start_query(
                read_table_stream(self.spark, input_dir, schema)
            ).awaitTermination()

    def result(self):
        return self.spark.read.parquet(self.output)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def sort_by_event_time(samples):
    return sorted(
        (s for s in samples if s["ts"]), key=lambda s: (s["ts"], s["sample_id"])
    )


@pytest.mark.parametrize("debounce", [1, 3])
def test_edges_are_independent_of_batch_boundaries(feed, debounce):
    samples = sort_by_event_time(make_random_samples(seed=21) * 2)
    expected = brute_force.find_rising_edges(samples, SIGNALS, debounce=debounce)
    # Split the batches between duplicates of a rising-edge sample, and again right after them.
    split = samples.index(expected[1][0]) + 1

    def start_query(stream_df):
        return stream_edges(stream_df, SIGNALS, feed.store(), feed.output, debounce)

    feed.run(
        start_query,
        SAMPLE_SCHEMA,
        samples[:split],
        samples[split : split + 1],
        samples[split + 1 :],
        [],
    )
    assert_same_rows(
        feed.result().select("sample_id", "signal"),
        [(sample["sample_id"], signal) for sample, signal in expected],
    )


def test_running_query_processes_successive_batches(spark, feed):
    samples = sort_by_event_time(make_random_samples(seed=23))
    input_dir = feed.folder / "inbox"
    input_dir.mkdir()
    stream_df = read_table_stream(
        spark, input_dir, SAMPLE_SCHEMA, max_files_per_batch=1
    )
    query = stream_cycles(
        stream_df, PAIR_MAP, feed.store(), feed.output, interval="100 milliseconds"
    )
    try:
        for batch in brute_force.group_by(
            samples, lambda s: s["ts"].minute // 2
        ).values():
            make_samples_df(spark, batch).coalesce(1).write.parquet(
                str(input_dir), "append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert feed.store().version == 3
    assert_same_rows(
        feed.result().drop("run_no"), brute_force.compute_cycles(samples, PAIR_MAP)[0]
    )


def test_duplicate_in_next_batch_does_not_confirm_rising_edge(feed):
    high_sample = (1, 1, at(0), at(0), 1, 0, 0)

    def start_query(stream_df):
        return stream_edges(stream_df, SIGNALS, feed.store(), feed.output, debounce=2)

    feed.run(start_query, SAMPLE_SCHEMA, [high_sample], [high_sample])
    assert feed.result().isEmpty()


@pytest.mark.parametrize("debounce", [1, 3])
def test_fifo_cycles_handle_tied_timestamps_across_batches(feed, debounce):
    levels = [(0, 1), (0, 1), (1, 1), (1, 0), (1, 0), (0, 0)]
    samples = [(1, n, at(0), at(n // 3), a, b, 0) for n, (a, b) in enumerate(levels)]

    def start_query(stream_df):
        rules = CycleRules(debounce=debounce)
        return stream_cycles(
            stream_df, PRESS_PAIR_MAP, feed.store(), feed.output, rules
        )

    feed.run(
        start_query, SAMPLE_SCHEMA, samples[:1], samples[1:3], samples[2:4], samples[4:]
    )
    assert_same_rows(feed.result().drop("run_no"), [(1, "press", at(0), at(0), 0)])


def test_late_data_is_paired_in_arrival_order(feed):
    samples = make_random_samples(seed=22)
    batches = brute_force.group_by(
        samples, lambda sample: sample["arrived_at"] >= at(304)
    )

    def start_query(stream_df):
        rules = CycleRules(LIFO, min_ms=1)
        return stream_cycles(
            stream_df, PAIR_MAP, feed.store(), feed.output, rules, BY_DELIVERY
        )

    feed.run(start_query, SAMPLE_SCHEMA, batches[False], batches[True])
    edges = brute_force.find_rising_edges(samples, SIGNALS, BY_DELIVERY.order)
    pairs, _ = brute_force.match_events(
        brute_force.events(edges, PAIR_MAP, ["arrived_at"]), LIFO
    )
    assert_same_rows(
        feed.result().drop("run_no"), [pair for pair in pairs if pair[-1] >= 1]
    )


def test_retains_motions_with_no_open_starts(feed):
    def make_sample(machine_id, second, a, b):
        return (machine_id, second, at(0), at(second), a, b, 0)

    first_batch = [
        make_sample(1, 1, 1, 0),
        make_sample(2, 1, 0, 1),
        make_sample(3, 1, 1, 0),
    ]
    second_batch = [
        make_sample(1, 2, 0, 1),
        make_sample(3, 2, 0, 0),
        make_sample(3, 3, 1, 0),
    ]
    feed.run(
        lambda df: stream_open_starts(df, PRESS_PAIR_MAP, feed.store()),
        SAMPLE_SCHEMA,
        first_batch,
        second_batch,
    )
    assert_same_rows(
        feed.store().read(OPEN_STARTS_TABLE).drop("name"),
        [(1, 0, None, None), (2, 0, None, None), (3, 2, at(1), at(3))],
    )


def test_batch_replay_after_crash_is_idempotent(feed):
    def start_query(stream_df):
        return stream_daily_stats(stream_df, feed.store())

    feed.run(
        start_query,
        SERIES_SCHEMA,
        [(1, "a", at(0), 5), (1, "a", at(86_400), 7), (1, "a", None, 1)],
    )
    for path in (feed.folder / "state/checkpoint/commits").iterdir():
        path.unlink()
    feed.run(start_query, SERIES_SCHEMA, [(1, "a", at(1), -2)], [])
    assert_same_rows(
        feed.store()
        .read(DAILY_STATS_TABLE)
        .select("n_cycles", "min_ms", "mean_ms", "max_ms"),
        [(2, -2, 1.5, 5), (1, 7, 7.0, 7)],
    )

    shutil.rmtree(feed.folder / "state/checkpoint")
    with pytest.raises(CorruptStateError):
        feed.run(start_query, SERIES_SCHEMA, [])


def test_alerts_only_on_values_strictly_outside_known_band(spark, feed):
    schema = "machine_id long, name string, lower double, upper double"
    bands_df = create_local_dataframe(spark, [(1, "a", 2.0, 8.5)], schema)
    first_batch = [(1, "a", at(0), value) for value in (1, 1, 2)]
    second_batch = [(1, "a", at(0), 9), (1, "a", None, 9), (1, "new", at(0), 99)]

    def start_query(stream_df):
        return stream_alerts(stream_df, bands_df, feed.output, feed.checkpoint)

    feed.run(start_query, SERIES_SCHEMA, first_batch, second_batch)
    assert_same_rows(
        feed.result().select("value", "side"), [(1, "low"), (1, "low"), (9, "high")]
    )


def test_streaming_training_and_scoring_match_batch_model(spark, feed):
    schema = "row_no long, x double, dose double"
    spec = ModelSpec(["x"], ["dose"])
    first_batch = [(1, 1, 10), (2, None, 10)]
    second_batch = [(3, 1, 20), (4, 1, 20), (5, 2, 10)]
    feed.run(
        lambda df: stream_training(df, spec, feed.store()),
        schema,
        first_batch,
        second_batch,
    )
    full_df = create_local_dataframe(spark, first_batch + second_batch, schema)
    stream_model = load_model(feed.store())
    batch_model = FrequencyModel.fit(full_df, spec)
    assert_same_rows(
        stream_model.probabilities().drop("n_added"),
        table_to_rows(batch_model.probabilities()),
    )

    def start_query(stream_df):
        return stream_scoring(
            stream_df, stream_model, ["row_no"], feed.output, feed.checkpoint
        )

    feed.run(start_query, schema, [], [])
    assert_same_rows(
        feed.result(),
        table_to_rows(batch_model.predict_class(full_df).drop("x", "dose")),
    )


def test_ingests_logger_files_once_regardless_of_name_or_mtime(spark, tmp_path):
    input_dir = tmp_path / "in box"
    samples_dir = str(tmp_path / "samples")
    folder = LoggerFolder(str(input_dir), MACHINE_FOLDER_PATTERN)
    job = CycleJob(
        folder, str(tmp_path / "pairs"), str(tmp_path / "cycle-state"), CycleRules()
    )

    def run_both_streams():
        state_dir = str(tmp_path / "sample-state")
        stream_samples(
            spark, folder, PRESS_PAIR_MAP, state_dir, samples_dir
        ).awaitTermination()
        stream_cycle_job(spark, job, PRESS_PAIR_MAP).awaitTermination()

    write_file(
        input_dir,
        "mc1/_by hand/5%.csv",
        make_logger_text("TIME,a,b", format_log_line(5, 1, 0)),
    )
    write_file(
        input_dir, "mc1/_a.csv", make_logger_text("TIME,b", format_log_line(6, 1))
    )
    run_both_streams()
    write_file(
        input_dir,
        "mc1/.b.csv",
        make_logger_text("TIME,a,b", format_log_line(3, 1, 1)),
        modified=-1e8,
    )
    run_both_streams()
    run_both_streams()

    assert_same_rows(
        spark.read.parquet(samples_dir),
        [("mc1/_by hand/5%.csv", 1, 1, at(5), 1, 0), ("mc1/.b.csv", 1, 1, at(3), 1, 1)],
    )
    assert_same_rows(
        read_stored_pairs(spark, job), [(1, "press", at(5), at(3), -2000, 2)]
    )
    rejected_df = read_csv(spark, f"{job.state_dir}/{REJECTED_FILES}")
    assert_same_rows(rejected_df.select("rel_path", "missing"), [("mc1/_a.csv", "a")])


def test_running_file_stream_ingests_new_files(spark, tmp_path):
    input_dir, state_dir, samples_dir = (
        tmp_path / name for name in ("inbox", "state", "samples")
    )
    input_dir.mkdir()
    stream_args = (
        LoggerFolder(str(input_dir)),
        PRESS_PAIR_MAP,
        str(state_dir),
        str(samples_dir),
    )
    query = stream_samples(spark, *stream_args, interval="100 milliseconds")

    def wait_for_run(run_no):
        deadline = monotonic() + 120
        while len(list(state_dir.glob("versions/*/_FINISHED"))) < run_no:
            assert not query.awaitTermination(0.1) and monotonic() < deadline

    try:
        wait_for_run(1)
        write_file(
            input_dir,
            "_dir/c.tmp",
            make_logger_text("TIME,a,b", format_log_line(5, 1, 0)),
        )
        (input_dir / "_dir/c.tmp").rename(input_dir / "_dir/c.csv")
        wait_for_run(2)
    finally:
        query.stop()
    assert_same_rows(
        spark.read.parquet(str(samples_dir)), [("_dir/c.csv", 1, 0, at(5), 1, 0)]
    )


@pytest.mark.parametrize(
    "stream_job, wanted", [(stream_edges, SIGNALS), (stream_cycles, PAIR_MAP)]
)
def test_micro_batch_is_read_from_source_once(feed, stream_job, wanted):
    samples = sort_by_event_time(make_random_samples(seed=27))
    queries = []

    def start_query(stream_df):
        queries.append(stream_job(stream_df, wanted, feed.store(), feed.output))
        return queries[-1]

    feed.run(start_query, SAMPLE_SCHEMA, samples[:300], samples[300:])
    input_counts = [
        sum(batch.numInputRows for batch in query.recentProgress) for query in queries
    ]
    assert input_counts == [300, len(samples) - 300]
