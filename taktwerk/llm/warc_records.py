"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_VERSION = b"WARC/1.1\r\n"
_ANY_VERSION = rb"WARC/1\.[01]\r\n"
_GZIP_MAGIC = rb"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = rb"([!-9;-~]+):([^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+)\r\n"
_CHUNK_BYTES = 1 << 12
_MAX_CHUNK_BYTES = 1 << 16


class Record(NamedTuple):
    """Header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding control characters."""

    def format_field(name: str, value: object) -> str:
        text = re.sub(
            r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value)
        )
        return f"{name}: {text}\r\n"

    lines = [
        format_field(name, value) for name, value in fields.items() if value is not None
    ]
    header = "".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([_VERSION, header, _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


class ArchiveRange:
    """Reader for the records that start in one byte range of an archive. They may end past it."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, is_gzip: bool
    ) -> None:
        self._file = file
        self._size = file.size()
        self._is_gzip = is_gzip
        self._start, self._end = start, end
        self._held = file.read_at(end - start + _MAX_CHUNK_BYTES, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor of every parsable record, even one inside a payload."""
        for match in re.finditer(
            _GZIP_MAGIC if self._is_gzip else _ANY_VERSION, self._held
        ):
            offset = self._start + match.start()
            if offset >= self._end:
                return
            if record := self.record_at(offset, with_block=False):
                yield offset, record.successor

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Return the record at an offset, or None if no complete, well-formed one starts there."""
        stream = (
            _GzipMember(self._chunks(offset)) if self._is_gzip else self._chunks(offset)
        )
        chunks = iter(stream)
        try:
            fields, header_size, remainder = _read_header(chunks)
            length = int(fields["content-length"])
            if self._is_gzip:
                block = _read_block(remainder, chunks, length, with_block)
                return Record(fields, block, offset + stream.size)
        except (ValueError, zlib.error):
            return None
        end = offset + header_size + length
        if self._read(end, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        block = self._read(end - length, length) if with_block else None
        return Record(fields, block, end + len(_BLANK_LINE))

    def _chunks(self, offset: int) -> Iterator[bytes]:
        chunk_size = _CHUNK_BYTES
        while chunk := self._read(offset, chunk_size):
            yield chunk
            offset = offset + len(chunk)
            chunk_size = min(2 * chunk_size, _MAX_CHUNK_BYTES)

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self._start
        if size <= 0 or buffer_offset + size <= len(self._held):
            return self._held[buffer_offset : buffer_offset + max(0, size)]
        return self._file.read_at(size, offset)


class _GzipMember:
    """The decompressed chunks of a gzip member. Once exhausted, ``size`` is its compressed size."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self.size = chunks, 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        for chunk in self._chunks:
            decompressed = decompressor.decompress(chunk)
            self.size += len(chunk) - len(decompressor.unused_data)
            yield decompressed
            if decompressor.eof:
                return
        raise ValueError("the member is cut off")


def _read_header(chunks: Iterator[bytes]) -> tuple[dict[str, str], int, bytes]:
    """Parse a record header and return its fields, its size, and any bytes read past it."""
    data = b""
    for chunk in chunks:
        data += chunk
        header = re.match(rb"%s(?:%s)*+" % (_ANY_VERSION, _HEADER_FIELD_PATTERN), data)
        remainder = data[header.end() :] if header else data
        if header and remainder.startswith(b"\r\n"):
            fields = {
                name.decode()
                .lower(): value.replace(b"\r\n", b"")
                .strip()
                .decode(errors="replace")
                for name, value in re.findall(
                    _HEADER_FIELD_PATTERN, header[0][len(_VERSION) :]
                )
            }
            if fields.get("content-length", "").isdecimal():
                return fields, header.end() + 2, remainder[2:]
        if b"\n" in remainder or not header and len(data) >= len(_VERSION):
            break
    raise ValueError("this is no record header")


def _read_block(
    data: bytes, chunks: Iterator[bytes], length: int, with_block: bool
) -> bytes | None:
    """Validate the exact block length and trailing blank line; return the block if requested."""
    size, buffered = len(data), [data]
    for chunk in chunks:
        size += len(chunk)
        if size > length + len(_BLANK_LINE):
            break
        buffered.append(chunk)
        if not with_block:
            buffered = [b"".join(buffered)[-len(_BLANK_LINE) :]]
    content = b"".join(buffered)
    if size != length + len(_BLANK_LINE) or not content.endswith(_BLANK_LINE):
        raise ValueError("the block does not have the stated length")
    return content[:length] if with_block else None
