"""On-disk token storage: one concatenated array with Elias-Fano encoded document boundaries.

A folder contains ``tokens-NNNNNN-NNNNN.bin`` files, which form the array in filename order, and a
Parquet ``manifest`` table with one row per file. The manifest is written last, so a folder without
one is incomplete. All numbers are little-endian. Each file consists of:

1. The token ids, as 16-bit integers if the vocabulary fits and 32-bit otherwise. They start at
   byte 0, so a trainer can memory-map them directly.
2. The n + 1 boundaries of its n documents, encoded with :mod:`taktwerk.llm.elias_fano`.
3. The document ids as offsets from the first id, encoded the same way.
4. A footer: the section sizes, the first document id, the token id width and a magic string.
"""

import posixpath
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.llm.batches import (
    binary_array,
    bounded_slices,
    lengths_to_offsets,
    text_slices,
)
from taktwerk.llm.columns import text_or_empty
from taktwerk.llm.elias_fano import EliasFano, encode
from taktwerk.llm.tokenization import ID_TYPE, TaskEncoder, TextEncoder
from taktwerk.runtime.filesystem import FileSystem, require_empty_folder
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.runtime.task_files import atomic_output, open_input

MANIFEST = "manifest"

_MAGIC = b"TOKEF01"
_FOOTER_FORMAT = "<QQQqB7s"
_FILE_FIELDS = (
    "file string, n_docs bigint, n_tokens bigint, first_id bigint, last_id bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_BATCH_DOCS = 1 << 14
_BATCH_TOKENS = 1 << 20
_FILE_DOCS = 1 << 22


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    id_column: str = "doc_id",
    text: str = "text",
    n_ranges: int | None = None,
    file_tokens: int = 1 << 28,
) -> None:
    """Tokenize each text in full and write the token ids in ascending order of integer document id.

    Documents are range-partitioned into ``n_ranges`` partitions (by default, the shuffle partition
    count), each written by one task. A task writes batches of a few megabytes and rolls over to a
    new file once the current one reaches ``file_tokens`` tokens or four million documents, so
    neither writer memory nor read task size grows with the corpus. The folder must be missing or
    empty. A retried task overwrites its own files.

    A null or empty text produces only the end id. Rows with a null id sort last. Rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored. An empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    token_dtype = np.dtype("<u2") if encoder.largest_id() < 1 << 16 else ID_TYPE
    input_df = docs.select(
        F.col(quoted(id_column)).cast("bigint").alias("doc_id"),
        text_or_empty(text).alias("text"),
        # Tiebreaker that lets range partitioning split a large run of identical rows.
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
    partitioned_df = input_df.repartitionByRange(
        *([n_ranges] if n_ranges else []), *sort_keys
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = _encode_batches(batches, encoder)
        for file_index, first_batch in enumerate(token_batches):
            name = f"tokens-{TaskContext.get().partitionId():06}-{file_index:05}.bin"
            with atomic_output(posixpath.join(folder, name)) as stream:
                stats = _write_file(
                    stream,
                    chain([first_batch], token_batches),
                    token_dtype,
                    file_tokens,
                )
            columns = [
                pa.array([name]),
                *(pa.array([value], pa.int64()) for value in stats),
            ]
            yield pa.record_batch(
                columns, ["file", "n_docs", "n_tokens", "first_id", "last_id"]
            )

    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    files = sorted_df.mapInArrow(write_partition, _FILE_FIELDS).collect()
    starts = accumulate((file.n_tokens for file in files), initial=0)
    entries = [(*file, start) for file, start in zip(files, starts)]
    manifest = create_local_dataframe(spark, entries, f"{_FILE_FIELDS}, start bigint")
    manifest.coalesce(1).write.parquet(posixpath.join(folder, MANIFEST))


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the documents in a folder as ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's global token offset, and ``ids`` is packed as described in
    :mod:`taktwerk.llm.tokenization`. If ``id_range`` gives inclusive document id bounds, only the
    files and byte ranges of the matching documents are read.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    manifest = spark.read.parquet(posixpath.join(folder, MANIFEST))
    if id_range:
        manifest = manifest.filter(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_input(posixpath.join(folder, entry["file"])) as source:
                file = TokenFile(source)
                doc_indices = (
                    file.numbers_of(*id_range) if id_range else range(len(file))
                )
                yield from file.batches(doc_indices, entry["start"])

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenFile:
    """A token file reader, with documents indexed from 0. Opening reads only the metadata."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer = source.read_at(footer_size, max(0, source.size() - footer_size)).rjust(
            footer_size
        )
        *sizes, self._first_id, width, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _MAGIC or sum(sizes) + footer_size != source.size():
            raise ValueError("this is not a whole token file")
        self._source = source
        self._width = np.dtype(f"<u{width}")
        self._boundaries = EliasFano(source.read_at(sizes[1], sizes[0]))
        self._id_steps = EliasFano(source.read_at(sizes[2], sizes[0] + sizes[1]))

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self._tokens(*self._boundaries.values(index, index + 2).tolist())

    def numbers_of(self, min_id: int, max_id: int) -> range:
        """Return the indices of the documents with ids in ``[min_id, max_id]``."""
        start = bisect_left(self._id_steps, min_id - self._first_id)
        return range(start, bisect_right(self._id_steps, max_id - self._first_id))

    def batches(
        self, doc_indices: range, token_offset: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield consecutive documents in record batches of bounded size."""
        for start in doc_indices[::_BATCH_DOCS]:
            stop = min(start + _BATCH_DOCS, doc_indices.stop)
            boundaries = self._boundaries.values(start, stop + 1).astype(np.int64)
            doc_ids = self._doc_ids(start, stop)
            lengths = np.diff(boundaries)
            for rows in bounded_slices(lengths, _BATCH_TOKENS):
                tokens = self._tokens(
                    boundaries[rows.start], boundaries[rows.stop]
                ).astype(ID_TYPE)
                ids = binary_array(tokens, lengths_to_offsets(lengths[rows]))
                columns = [
                    doc_ids[rows],
                    token_offset + boundaries[rows],
                    lengths[rows],
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def _tokens(self, start: int, stop: int) -> np.ndarray:
        size = self._width.itemsize
        return np.frombuffer(
            self._source.read_at((stop - start) * size, start * size), self._width
        )

    def _doc_ids(self, start: int, stop: int) -> pa.Array:
        id_offsets = self._id_steps.values(
            *(min(n, len(self._id_steps)) for n in (start, stop))
        )
        non_null_ids = pa.array(id_offsets.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(stop - start - len(non_null_ids), pa.int64())]
        )


class _TokenBatch(NamedTuple):
    """The non-null document ids, tokens and token counts of a batch of consecutive documents."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[_TokenBatch]:
    task_encoder = None
    for batch in batches:
        task_encoder = task_encoder or TaskEncoder(encoder)
        for rows in text_slices(batch["text"], TaskEncoder.SLICE_BYTES):
            tokens, boundaries = task_encoder.encode(batch["text"][rows])
            doc_ids = batch["doc_id"][rows].drop_null().to_numpy().copy()
            yield _TokenBatch(doc_ids, tokens, np.diff(boundaries))


def _write_file(
    stream: pa.NativeFile,
    batches: Iterator[_TokenBatch],
    token_dtype: np.dtype,
    file_tokens: int,
) -> tuple[int, int, int | None, int | None]:
    """Write batches until the file is full and return ``(n_docs, n_tokens, first_id, last_id)``."""
    doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
    for batch in batches:
        stream.write(batch.tokens.astype(token_dtype))
        doc_ids.append(batch.doc_ids)
        lengths.append(batch.lengths)
        n_docs = n_docs + len(batch.lengths)
        n_tokens = n_tokens + len(batch.tokens)
        if n_tokens >= file_tokens or n_docs >= _FILE_DOCS:
            break
    doc_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
    # Subtracting two signed ids may overflow, but the result is correct when read as unsigned.
    sections = [encode(boundaries), encode((doc_ids - doc_ids[:1]).view(np.uint64))]
    sizes = [n_tokens * token_dtype.itemsize, *map(len, sections)]
    stream.write(b"".join(sections))
    stream.write(
        struct.pack(_FOOTER_FORMAT, *sizes, first_id or 0, token_dtype.itemsize, _MAGIC)
    )
    return n_docs, n_tokens, first_id, last_id
