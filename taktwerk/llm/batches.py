"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column
from pyspark.sql import functions as F

TextFunction = Callable[[pa.Array], pa.Array]


def bounded_slices(sizes: np.ndarray, max_total: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_total``. An oversized row gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_total, side="right")) - 1
        )
        stop = max(start + 1, max_stop)
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Return row slices within the byte and row limits. An oversized text gets its own slice."""
    sizes = compute.binary_length(texts).fill_null(0).to_numpy()
    return bounded_slices(np.maximum(sizes, -(-max_bytes // max_rows)), max_bytes)


def map_texts(
    text: Column,
    func_factory: Callable[[], TextFunction],
    return_type: str,
    max_bytes: int,
    max_rows: int = 1 << 16,
) -> Column:
    """Apply a function, created once per task, to size-limited batches of a text column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for row_slice in text_slices(texts, max_bytes, max_rows):
                yield func(texts[row_slice])
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n lengths to n + 1 cumulative offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array. ``offsets`` are in elements, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by an integer key so that no key spans two tables."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
