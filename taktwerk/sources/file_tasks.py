"""Executor-side reading of logger file headers and byte ranges.

Spark's built-in file sources cannot take their input paths from a DataFrame, so the files are read
in a ``mapInArrow`` function. Spark splits the text into lines and cells downstream.
"""

from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa

from taktwerk.runtime.task_files import resolve_filesystem

_PROBE_BYTES = 4096
_BATCH_BYTES = 4 * 1024 * 1024


def fetch_blocks(
    batches: Iterable[pa.RecordBatch],
    root: str,
    encoding: str,
    header_row: int,
    needed_headers: Collection[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Enrich each block with its file's title and header and the lines that start in the block.

    The file body is skipped if the header is missing any of ``needed_headers``.
    """
    filesystem, base_path = resolve_filesystem(root)
    rows, n_bytes = [], 0
    for block in (row for batch in batches for row in batch.to_pylist()):
        try:
            with filesystem.open_input_file(f"{base_path}/{block['rel_path']}") as file:
                rows.append(
                    block
                    | _read_block_text(
                        file, block, encoding, header_row, needed_headers
                    )
                )
        except (FileNotFoundError, PermissionError):
            if block["start"] > 0 or block["end"] < block["size_bytes"]:
                raise
            rows.append(block | {"readable": False, "text": ""})
        n_bytes += len(rows[-1]["text"]) + _PROBE_BYTES
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_block_text(
    file: pa.NativeFile,
    block: dict,
    encoding: str,
    header_row: int,
    needed_headers: Collection[str],
) -> dict:
    file_size = block["size_bytes"]
    header_lines = []
    body_start = 0
    while len(header_lines) <= header_row and body_start < file_size:
        line_end = _find_line_start(file, body_start + 1, file_size)
        if line := _read_text_range(file, body_start, line_end, encoding).removesuffix(
            "\n"
        ):
            header_lines.append(line)
        body_start = line_end

    header = header_lines[header_row] if len(header_lines) > header_row else None
    text = ""
    if header is not None and set(needed_headers) <= set(header.split(",")):
        start = max(body_start, _find_line_start(file, block["start"], file_size))
        text = _read_text_range(
            file, start, _find_line_start(file, block["end"], file_size), encoding
        )
    return {
        "readable": True,
        "title": header_lines[0] if header_lines else None,
        "header": header,
        "text": text,
    }


def _read_text_range(file: pa.NativeFile, start: int, end: int, encoding: str) -> str:
    if start >= end:
        return ""
    return (
        file.read_at(end - start, start)
        .decode(encoding, "replace")
        .replace("\r\n", "\n")
    )


def _find_line_start(file: pa.NativeFile, offset: int, file_size: int) -> int:
    """Return the first line start at or after ``offset``, or ``file_size`` if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file_size, _PROBE_BYTES):
        newline_index = file.read_at(_PROBE_BYTES, position).find(b"\n")
        if newline_index >= 0:
            return min(position + newline_index + 1, file_size)
    return file_size
