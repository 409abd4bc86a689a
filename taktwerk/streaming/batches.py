"""Streaming sources and sinks, and exactly-once processing of micro-batches against state tables.

Spark's keyed streaming state sends all rows for a key to one task and stores its state as a single
value. Here one machine may produce a third of all samples, and its open starts may grow without
bound. Stateful streams therefore keep their state in tables and process each micro-batch with the
batch operators, which split skewed machines across tasks.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from taktwerk.runtime.scratch import new_scratch_path
from taktwerk.runtime.session import cached
from taktwerk.sources.state import CorruptStateError, StateStore, Update

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory tree, reading each file once, oldest first.

    By default, Spark lists each file of a batch in a separate task. Listing parallelism is set to
    one task per core instead, unless the session already configures it.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    reader = spark.readStream.format("parquet").schema(schema)
    reader = reader.options(recursiveFileLookup="true", maxFileAge="36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(str(folder))


def start_append_stream(
    df: DataFrame, output_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stateless stream to a Parquet table, whose commit log prevents duplicates.

    The query processes the available data and stops, unless a trigger ``interval`` such as
    ``1 minute`` is given.
    """
    writer = df.writeStream.format("parquet").option("path", str(output_dir))
    return _start(writer, checkpoint_dir, interval)


def start_update_stream(
    df: DataFrame,
    store: StateStore,
    apply_batch: Callable[[DataFrame, Update], None],
    interval: str | None = None,
    cache_batches: bool = False,
) -> StreamingQuery:
    """Apply each micro-batch to the state store exactly once, using ``apply_batch``.

    The batch id is committed with the update, so a committed batch that Spark replays after a crash
    is skipped. The checkpoint is in the store's directory, so the two are kept or lost together.

    Every action on a batch rereads the source, unless ``cache_batches`` caches the batch on the
    executors until it is committed. In that case only a lost executor's partitions are reread.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise CorruptStateError(
                f"{store.root} is at batch {last_batch_id}, its stream at {batch_id}"
            )
        with cached(batch) if cache_batches else nullcontext():
            update = store.begin()
            apply_batch(batch, update)
            update.note(batch_id=batch_id)
            update.commit()

    checkpoint_dir = store.path("checkpoint")
    if store.version and not store.files.exists(checkpoint_dir):
        raise CorruptStateError(
            f"{store.root} holds state, but no checkpoint of a stream"
        )
    writer = df.writeStream.foreachBatch(process_batch)
    return _start(writer, checkpoint_dir, interval)


def start_polling_stream(
    spark: SparkSession, poll: Callable[[], object], interval: str | None = None
) -> StreamingQuery:
    """Start a stream that calls ``poll`` on every trigger. ``poll`` must track its own progress.

    The rate source only drives the triggers, so its checkpoint is disposable and each start uses a
    new one.
    """
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    writer = rate_reader.load().writeStream.foreachBatch(lambda *_: poll())
    return _start(writer, new_scratch_path(spark, "ticks"), interval)


def _start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", str(checkpoint_dir))
        .start()
    )
