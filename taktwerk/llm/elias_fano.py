"""Elias-Fano coding of a non-decreasing sequence of unsigned 64-bit integers.

The low bits of each value are stored as they are. The rest of value number i sets bit
``(value >> low_bits) + i`` of a bit vector, so n values below u take about n (2 + log2(u / n))
bits. The place of every 256th set bit is kept, in 32 bits, to find any of them in a short scan
(Vigna, "Quasi-succinct indices", 2013).

The bytes are a header (count, low bits), those places, the low bits and the bit vector.
"""

import struct

import numpy as np

_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_STEP = 256
_SAMPLE_TYPE = np.dtype("<u4")
_MAX_VALUES = 1 << 30


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence in the binary format read by :class:`EliasFano`."""
    values = np.asarray(values, "<u8")
    if len(values) > _MAX_VALUES or np.any(values[1:] < values[:-1]):
        raise ValueError(f"expected at most {_MAX_VALUES} values that never decrease")
    if not len(values):
        return struct.pack(_HEADER, 0, 0)
    low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    value_bytes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(value_bytes[:, : -(-low_bits // 8)], axis=1, bitorder="little")
    positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    highs = np.zeros(positions[-1] + 1, bool)
    highs[positions] = True
    sections = (
        positions[::_SAMPLE_STEP].astype(_SAMPLE_TYPE),
        np.packbits(lows[:, :low_bits], bitorder="little"),
        np.packbits(highs, bitorder="little"),
    )
    header = struct.pack(_HEADER, len(values), low_bits)
    return header + b"".join(section.tobytes() for section in sections)


class EliasFano:
    """Random access to values or ranges of an encoded sequence, without decoding the rest."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._low_bits = struct.unpack_from(_HEADER, encoded)
        n_samples = -(-self._count // _SAMPLE_STEP)
        self._samples = np.frombuffer(encoded, _SAMPLE_TYPE, n_samples, _HEADER_BYTES)
        payload = np.frombuffer(encoded, np.uint8)[
            _HEADER_BYTES + self._samples.nbytes :
        ]
        self._lows, self._highs = np.split(
            payload, [-(-self._count * self._low_bits // 8)]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start} to {stop} is not within {self._count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        width = self._low_bits
        bits = _unpack_bits(self._lows, start * width, stop * width).reshape(
            stop - start, width
        )
        lows = bits @ (np.uint64(1) << np.arange(width, dtype=np.uint64))
        return highs << np.uint64(width) | lows

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits of rank ``[start, stop)``, scanning between the enclosing samples."""
        start_block = start // _SAMPLE_STEP
        stop_block = -(-stop // _SAMPLE_STEP)
        start_bit = int(self._samples[start_block])
        stop_bit = (
            int(self._samples[stop_block])
            if stop_block < len(self._samples)
            else 8 * len(self._highs)
        )
        positions = start_bit + np.flatnonzero(
            _unpack_bits(self._highs, start_bit, stop_bit)
        )
        return positions[
            start - start_block * _SAMPLE_STEP : stop - start_block * _SAMPLE_STEP
        ]


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
