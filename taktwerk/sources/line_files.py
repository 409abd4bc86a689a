"""Write pre-encoded lines to thousands of partition folders on a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every local folder, file and
checksum file. For small files, this takes several times as long as writing the rows. To avoid that
overhead, tasks write the files directly, following Spark's naming convention.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyarrow import compute
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taktwerk.runtime.filesystem import FileSystem
from taktwerk.runtime.task_files import atomic_output

_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_line_files(df: DataFrame, folder: str, header: bytes, max_lines: int) -> None:
    """Write the binary ``line`` column to a new ``folder``, partitioned by all other columns.

    Each task starts a new file with ``header`` whenever the partition values change or the file
    reaches ``max_lines``, so its rows should be sorted by the partition columns. A retried task
    overwrites the files of its previous attempt.
    """
    write = partial(
        _write_batches,
        folder=folder,
        header=header,
        max_lines=max_lines,
        job=uuid.uuid4(),
    )
    df.mapInArrow(write, "path string").write.format("noop").mode("append").save()
    FileSystem(df.sparkSession, folder).write_bytes(f"{folder}/_SUCCESS", b"")


def _write_batches(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    header: bytes,
    max_lines: int,
    job: uuid.UUID,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    chunks_by_file = groupby(_iter_file_chunks(batches, max_lines), itemgetter(0, 1))
    for file_index, ((partition_path, _), chunks) in enumerate(chunks_by_file):
        path = f"{folder}/{partition_path}/part-{partition_id:05}-{job}.c{file_index:07}.csv"
        with atomic_output(path) as stream:
            stream.write(header)
            for *_, lines in chunks:
                line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
                stream.write(
                    compute.binary_join(line_list, pa.scalar(b"", lines.type))[
                        0
                    ].as_buffer()
                )
        yield pa.record_batch({"path": [path]})


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch], max_lines: int
) -> Iterator[tuple[str, int, pa.Array]]:
    """Yield consecutive lines as (partition path, file index within the partition, lines)."""
    current_partition, n_lines = None, 0
    for batch in filter(len, batches):
        keys = batch.drop_columns("line")
        change_indices = (
            compute.indices_nonzero(_differs_from_next(key)) for key in keys.columns
        )
        boundaries = {
            index + 1 for indices in change_indices for index in indices.to_pylist()
        }
        for start, end in pairwise([0, *sorted(boundaries), len(batch)]):
            partition_path = _build_partition_path(keys.slice(start, 1).to_pylist()[0])
            if partition_path != current_partition:
                current_partition, n_lines = partition_path, 0
            while start < end:
                chunk_size = min(end - start, max_lines - n_lines % max_lines)
                yield partition_path, n_lines // max_lines, batch["line"].slice(
                    start, chunk_size
                )
                start = start + chunk_size
                n_lines = n_lines + chunk_size


def _differs_from_next(values: pa.Array) -> pa.Array:
    strings = values.cast(pa.string()).fill_null("")
    return compute.not_equal(strings[:-1], strings[1:])


def _build_partition_path(partition_values: dict) -> str:
    def escape(value: object) -> str:
        text = _HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
        return _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    return "/".join(
        f"{escape(name)}={escape(value)}" for name, value in partition_values.items()
    )
