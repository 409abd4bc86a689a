"""Tokenize text using a ``tokenizers`` definition file.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, so Spark can
slice, concatenate and checksum them without unpacking. :func:`unpack_ids` converts one to an array.
"""

import json
import os
import posixpath
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from taktwerk.llm.batches import (
    binary_array,
    concat_ranges,
    map_texts,
    lengths_to_offsets,
    utf8_bytes,
)
from taktwerk.runtime.filesystem import FileSystem

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
DEFAULT_END_ID = 2

_MAX_KNOWN_WORDS = 500_000
_MAX_KNOWN_BYTES = 8 << 20
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_BEFORE_END_OF_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer definition and the end-of-text token id appended to every text."""

    definition: str
    end_id: int = DEFAULT_END_ID

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | None = None, end_id: int = DEFAULT_END_ID
    ) -> "TextEncoder":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``.

        The definition is serialized with the tasks, so executors do not need a copy of the file.
        """
        if path is None:
            folder = os.environ["TOKENIZER_DIR"]
            folder = folder if "://" in folder else f"file:{os.path.abspath(folder)}"
            path = posixpath.join(folder, DEFAULT_TOKENIZER_FILE)
        return cls(FileSystem(spark, path).read_bytes(path).decode(), end_id)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as packed token ids, followed by the end id.

        No other special tokens are added. Null is treated as an empty string.
        """
        return map_texts(
            text, lambda: TaskEncoder(self).pack, "binary", TaskEncoder.SLICE_BYTES
        )


def unpack_ids(ids: bytes) -> np.ndarray:
    """Unpack a binary value into an array of token ids."""
    return np.frombuffer(ids, ID_TYPE)


class TaskEncoder:
    """Encodes batches of texts, caching token ids per word when that does not change the result."""

    SLICE_BYTES = 2 << 20

    def __init__(self, encoder: TextEncoder) -> None:
        self._end_id = encoder.end_id
        self._tokenizer = Tokenizer.from_str(encoder.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(encoder.definition)
        self._memo = (
            _WordCache(self._tokenizer) if _supports_word_caching(settings) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and per-text offsets."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._memo.encode(texts) if self._memo else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def pack(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed token ids."""
        return binary_array(*self.encode(texts))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(_encode_text(self._tokenizer, text), ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(tokens) for tokens in ids])
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _supports_word_caching(settings: dict) -> bool:
    """Check for a plain byte-level BPE, whose tokens never cross :func:`_find_word_boundaries`."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(model.get(name) for name in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            re.search(r"[\s!-/]|\A\w+\Z", added_token["content"])
            or any(added_token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            for added_token in settings["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a byte-level tokenizer always splits, plus the end of the data.

    Boundaries occur at the start of each text, at spaces and line feeds not preceded by whitespace,
    and at punctuation from ``!`` to ``/`` preceded by an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    after_space = prev <= ord(" ")
    for byte in _BEFORE_END_OF_SPACE:
        after_space |= prev2 == byte
    is_boundary[2:-1] = ((current == ord(" ")) | (current == ord("\n"))) & ~after_space
    prev_lower = prev | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary[2:-1] |= (current >= ord("!")) & (current <= ord("/")) & after_letter
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """A per-task cache of token ids by word, cleared when it exceeds its size limits."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Byte-level BPE maps visible bytes to themselves and the rest to code points from U+0100.
        is_remapped = np.array(
            [not chr(byte).isprintable() or byte == 32 for byte in range(256)]
        )
        code_points = np.where(
            is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)
        )
        self._byte_letters = code_points.astype("<u2")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if len(self._words) > _MAX_KNOWN_WORDS or self._words.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        data, text_offsets = utf8_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        n_cached = len(self._words)
        # Dictionary indices are assigned in order of first appearance, so cached words keep theirs.
        dict_array = pa.concat_arrays(
            [self._words, binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        self._learn(self._words[n_cached:])
        word_indices = dict_array.indices.to_numpy()[n_cached:]
        id_offsets = self._first_id[word_indices]
        n_ids = self._first_id[word_indices + 1] - id_offsets
        boundaries = lengths_to_offsets(n_ids)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return self._ids[concat_ranges(id_offsets, n_ids)], boundaries

    def _learn(self, words: pa.Array) -> None:
        """Cache token ids for new words. Plain words are one pre-token, so skip pre-tokenization."""
        texts = words.cast(pa.string())
        tokenize = self._tokenizer.model.tokenize
        is_plain = compute.match_substring_regex(texts, _PLAIN_WORD).to_pylist()
        data, offsets = utf8_bytes(words)
        byte_level_text = self._byte_letters[data].tobytes().decode("utf-16-le")
        ids, ends = [], []
        for i, (start, end) in enumerate(pairwise(offsets.tolist())):
            if is_plain[i]:
                ids += [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                ids += _encode_text(self._tokenizer, texts[i].as_py())
            ends.append(len(ids))
        self._first_id = np.append(
            self._first_id, len(self._ids) + np.array(ends, np.int64)
        )
        self._ids = np.append(self._ids, np.array(ids, ID_TYPE))

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._first_id = np.empty(0, ID_TYPE), np.zeros(1, np.int64)
