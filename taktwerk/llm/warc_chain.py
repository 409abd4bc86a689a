"""Read WARC files in parallel byte ranges by verifying the chain of record boundaries.

A payload can contain arbitrary bytes, including complete records, so a task that starts mid-file
cannot tell which magic bytes mark a real record. Each task therefore emits every candidate with the
offset of its successor, and the real records are those reachable from the start of the file.
Pointer jumping finds them in a logarithmic number of steps: first within each task, then across the
ranges of a file, using only the few candidates at which a chain enters a range.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taktwerk.llm.warc_records import ArchiveRange
from taktwerk.runtime.scratch import materialize
from taktwerk.runtime.task_files import open_input

_CANDIDATE_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_RECORD_SCHEMA = "path string, offset bigint, fields map<string, string>, block binary"
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20


class DamagedArchiveError(ValueError):
    """Raised when a corrupt or truncated record breaks the chain before the end of a file."""


def read_records(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Recursively read the records of all ``.warc`` and ``.warc.gz`` files in a folder.

    The columns are ``path``, ``offset``, the header ``fields`` keyed by lowercase name, and the
    content ``block``. Empty files and folders produce no rows. A broken record chain raises
    :class:`DamagedArchiveError` if ``strict``; otherwise the records before the break are returned.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = materialize(
        reader.load(folder).select("path", "length").where("length > 0")
    )
    total_size, max_size = (
        size or 0 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / _TASK_BYTES)
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def scan_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, _, end, archive in _open_ranges(batches, range_bytes):
            offsets, successors = (
                np.array([*archive.candidates()], np.int64).reshape(-1, 2).T
            )
            exits = find_exit_offsets(offsets, successors)
            # A chain that ends inside the range is broken, so its exit offset is null.
            exits = pa.array(exits, mask=exits < end)
            columns = [pa.repeat(path, len(offsets)), offsets, successors, exits]
            yield pa.record_batch(columns, ["path", "offset", "successor", "exit"])

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for opened_range in _open_ranges(batches, range_bytes):
            for records in _iter_record_batches(*opened_range, strict):
                yield pa.RecordBatch.from_pylist(records, schema)

    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.select("path", F.explode(starts).alias("offset")).repartition(
        n_tasks
    )
    candidates = materialize(ranges.mapInArrow(scan_candidates, _CANDIDATE_SCHEMA))
    entries = _find_entry_offsets(files, candidates, math.ceil(max_size / range_bytes))
    return entries.repartition(n_tasks).mapInArrow(read_ranges, _RECORD_SCHEMA)


def find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each candidate's chain and return the first offset not in the sorted ``offsets``."""
    next_index = np.searchsorted(offsets, successors).clip(max=max(0, len(offsets) - 1))
    pointers = np.where(
        offsets[next_index] == successors, next_index, np.arange(len(offsets))
    )
    while not np.array_equal(pointers, next_pointers := pointers[pointers]):
        pointers = next_pointers
    return successors[pointers]


def _find_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Return each ``path, offset`` at which the chain from a file's start enters a range."""
    join_keys = ["path", "offset"]
    starts = files.select("path", F.lit(0).cast("bigint").alias("offset"))
    entries = starts.union(candidates.select("path", "exit").dropna()).distinct()
    nodes = entries.join(candidates.hint("merge"), join_keys, "left").select(
        *join_keys,
        F.col("exit").alias("target"),
        (F.col("offset") == 0).alias("reached"),
    )
    # After k iterations the first 2^k entries are reached, and every target is 2^k entries ahead.
    for _ in range(max(0, max_ranges - 1).bit_length()):
        nodes = materialize(nodes)
        reachable = nodes.where("reached").selectExpr(
            "path", "target AS offset", "true AS arrived"
        )
        next_hops = nodes.selectExpr("path", "offset AS target", "target AS beyond")
        nodes = (
            nodes.join(reachable.hint("merge"), join_keys, "left")
            .join(next_hops.hint("merge"), ["path", "target"], "left")
            .selectExpr(
                *join_keys,
                "beyond AS target",
                "reached OR arrived IS NOT NULL AS reached",
            )
        )
    return nodes.where("reached").select(join_keys)


def _open_ranges(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[tuple[str, int, int, ArchiveRange]]:
    """Yield each row's path, offset and range end, with a reader for that byte range."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        path, offset = row["path"], row["offset"]
        with open_input(path) as file:
            end = min(file.size(), (offset // range_bytes + 1) * range_bytes)
            if offset < end:
                yield path, offset, end, ArchiveRange(
                    file, offset, end, path.endswith(".gz")
                )


def _iter_record_batches(
    path: str, offset: int, end: int, archive: ArchiveRange, strict: bool
) -> Iterator[list[dict]]:
    """Yield the records from a verified offset to the range end, in batches of a few megabytes."""
    records, batch_bytes = [], 0
    while offset < end and (record := archive.record_at(offset)):
        fields = list(record.fields.items())
        records.append(
            {"path": path, "offset": offset, "fields": fields, "block": record.block}
        )
        offset = record.successor
        batch_bytes = batch_bytes + len(record.block)
        if batch_bytes >= _BATCH_BYTES:
            yield records
            records, batch_bytes = [], 0
    if strict and offset < end:
        raise DamagedArchiveError(f"{path} has no whole record at byte {offset}")
    if records:
        yield records
