"""Blended-spectrum presence kernel for text.

A text's spectrum is the set of its character n-grams of every length up to a maximum. The kernel of
two texts is the number of n-grams they share, divided by the geometric mean of their n-gram counts
(Ionescu et al., "Can characters reveal your native language?", 2014). Texts are lowercased, and
each run of non-letters is collapsed to one space. N-grams are identified by a 22-bit hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from taktwerk.llm.batches import lengths_to_offsets

GRAM_BITS = 22
MAX_TEXTS = 1 << (32 - GRAM_BITS)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_PRODUCT_CELLS = 1 << 22
_WINDOW_CHARS = 1 << 18


@dataclass(frozen=True)
class Spectra:
    """The distinct n-grams of up to ``MAX_TEXTS`` texts: ``grams[i]`` occurs in text ``rows[i]``."""

    rows: np.ndarray
    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], max_length: int) -> "Spectra":
        """Compute the spectra of a batch of texts. A text with no letters has an empty spectrum."""
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"at most {MAX_TEXTS} texts fit in one batch")
        code_points, rows = _normalize_code_points(texts)
        starts = range(0, len(code_points), _WINDOW_CHARS)
        windows = [
            slice(start, start + _WINDOW_CHARS + max_length - 1) for start in starts
        ]
        window_keys = (
            _build_ngram_keys(code_points[window], rows[window], max_length)
            for window in windows
        )
        keys = reduce(_union, window_keys) if windows else np.empty(0, np.uint32)
        rows = keys >> np.uint32(GRAM_BITS)
        grams = keys & np.uint32((1 << GRAM_BITS) - 1)
        return cls(rows, grams, np.bincount(rows, minlength=len(texts)))


class GramMatrix:
    """A sparse matrix with one row of ``values`` per n-gram in ``grams``; other rows are zero."""

    def __init__(self, grams: np.ndarray, values: np.ndarray) -> None:
        self.grams, self.values = grams, values
        self._row_of = np.zeros(1 << GRAM_BITS, np.int32)
        self._row_of[grams] = np.arange(1, len(grams) + 1)

    @classmethod
    def presence_in(cls, spectra: Spectra) -> "GramMatrix":
        """Build a boolean presence matrix with one row per n-gram and one column per text."""
        grams, rows = np.unique(spectra.grams, return_inverse=True)
        presence = np.zeros((len(grams), len(spectra.sizes)), bool)
        presence[rows, spectra.rows] = True
        return cls(grams, presence)

    def applied_to(self, spectra: Spectra) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by this matrix.

        Only the n-grams that occur in the batch are processed, in chunks of bounded size.
        """
        gram_rows = self._row_of[spectra.grams]
        in_batch = np.zeros(len(self.grams) + 1, bool)
        in_batch[gram_rows] = True
        in_batch[0] = False
        active_rows = np.flatnonzero(in_batch) - 1
        columns = (np.cumsum(in_batch) - 1)[gram_rows]

        n_texts = len(spectra.sizes)
        n_values = self.values.shape[1]
        product = np.zeros((n_texts, n_values))
        chunk_size = _PRODUCT_CELLS // max(1, n_texts, n_values)
        for start in range(0, len(active_rows), chunk_size):
            values = self.values[active_rows[start : start + chunk_size]].astype(
                np.float32
            )
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            presence = np.zeros((n_texts, len(values)), np.float32)
            presence[spectra.rows[in_chunk], columns[in_chunk] - start] = 1
            product += presence @ values
        return product / norms(spectra)[:, None]


class Landmarks:
    """Landmark texts for the Nystroem kernel approximation."""

    def __init__(self, texts: Sequence[str], max_length: int) -> None:
        self._max_length = max_length
        spectra = Spectra.of(texts, max_length)
        self._presence = GramMatrix.presence_in(spectra)
        self._norms = norms(spectra)

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        return (
            self._presence.applied_to(Spectra.of(texts, self._max_length)) / self._norms
        )

    def folded_with(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams and values of the matrix that computes ``kernel(texts) @ coefficients``."""
        scaled = (coefficients / self._norms[:, None]).astype(np.float32)
        presence = self._presence.values
        blocks = np.array_split(presence, 1 + presence.size // _PRODUCT_CELLS)
        values = np.vstack([block.astype(np.float32) @ scaled for block in blocks])
        return self._presence.grams, values


def norms(spectra: Spectra) -> np.ndarray:
    """Return the L2 norm of each presence vector, or 1 for an empty spectrum."""
    return np.sqrt(np.maximum(spectra.sizes, 1))


def _normalize_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of the space-padded texts and their row indices."""
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded], np.int64)
    code_points = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    return (
        np.where(is_letter, code_points, np.uint32(_SPACE))[keep_mask],
        rows[keep_mask],
    )


def _build_ngram_keys(
    code_points: np.ndarray, rows: np.ndarray, max_length: int
) -> np.ndarray:
    """Return sorted, distinct n-gram keys: row index in the high bits, hash in the low bits."""
    row_bits = rows << np.uint32(GRAM_BITS)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(min(max_length, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        start_row_bits = row_bits[: len(hashes)]
        is_valid = (
            start_row_bits == row_bits[offset:] if offset else code_points != _SPACE
        )
        keys.append((start_row_bits | hashes >> np.uint32(32 - GRAM_BITS))[is_valid])
    return _union(*keys)


def _union(*parts: np.ndarray) -> np.ndarray:
    keys = np.concatenate(parts)
    keys.sort()
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]
