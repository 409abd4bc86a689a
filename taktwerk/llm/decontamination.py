"""Detect and remove benchmark contamination in training documents.

Benchmark items are normalised and compiled into a generalised suffix automaton. Each document's
words are streamed through it to track the longest item substring ending at each word. A match
counts once it reaches a minimum length or covers enough of its item. Documents are never shuffled.

Words are the runs of ASCII digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from taktwerk.functions.names import quoted
from taktwerk.llm.batches import binary_array, map_texts, lengths_to_offsets, utf8_bytes
from taktwerk.llm.columns import bind, gaps_between, replace_spans, text_or_empty
from taktwerk.llm.frames import unique_column_name
from taktwerk.llm.suffix_automaton import SuffixAutomaton
from taktwerk.operators.ranking import with_running_total
from taktwerk.runtime.scratch import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
)
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.runtime.task_files import atomic_output, open_input

# Lower-cases A-Z and maps every word separator byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)
_SCAN_TYPE = (
    "struct<n_words: int, longest_match: int, item_ids: array<string>, "
    "spans: array<struct<start: int, end: int, start_word: int, end_word: int>>>"
)
_SLICE_BYTES = 2 << 20
_SHARD_BYTES = 4 << 20
_SHARDS_PER_PASS = 4


@dataclass(frozen=True)
class OverlapThresholds:
    """A match must span at least ``min_words`` words or cover ``min_coverage`` of its item."""

    min_words: int = 10
    min_coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive and min_coverage within (0, 1]"
            )

    def for_item(self, n_words: int) -> int:
        """Return the minimum match length, in consecutive words, for an item of this length."""
        return min(
            self.min_words, max(1, math.ceil(round(self.min_coverage * n_words, 9)))
        )


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    text_col: str = "text",
    output_col: str = "overlap",
    shard_bytes: int = _SHARD_BYTES,
) -> DataFrame:
    """Add the struct ``output_col`` describing each text's overlap with ``items (item_id, text)``.

    Its fields are ``n_words``; ``n_hit``, the number of matched words; ``longest_match`` in words;
    ``item_ids``, the matched items as sorted strings; and ``spans``, sorted by start, with
    ``start`` and ``end`` in code points and ``start_word`` and ``end_word``, ends exclusive.

    Each automaton holds ``shard_bytes`` of items, plus at most one more item, and a task loads up
    to four automata. Larger benchmarks take several passes. Spans from different shards may
    overlap. The automata are built in parallel and passed to the scan tasks via shared storage.

    Null and empty texts have no words, and long texts are not truncated. Items without words match
    nothing, items with a null id match but are not listed, and duplicate ids are listed once. All
    rows and columns are preserved, including duplicate rows; an existing ``output_col`` is replaced.
    """
    overlap = F.col(quoted(output_col))
    shard_col = unique_column_name(docs, f"latest_{output_col}")
    for shard_index, location in enumerate(
        _build_automata(items, thresholds, shard_bytes)
    ):
        shard_overlap = _scan(text_or_empty(text_col), location)
        if shard_index == 0:
            docs = docs.withColumn(output_col, shard_overlap)
            continue
        if shard_index % _SHARDS_PER_PASS == 0:
            docs = materialize_as_parquet(docs, "overlaps")
        merged = _merge_overlaps(overlap, F.col(quoted(shard_col)))
        docs = (
            docs.withColumn(shard_col, shard_overlap)
            .withColumn(output_col, merged)
            .drop(shard_col)
        )
    return docs.withColumn(output_col, bind(overlap, _with_hit_count))


def remove_overlaps(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    max_hit_ratio: float = 0.5,
    text_col: str = "text",
    marker: str = "[…]",
) -> DataFrame:
    """Remove matched spans from the texts and drop heavily contaminated documents.

    A document is dropped if more than ``max_hit_ratio`` of its words match. In the rest, ``marker``
    replaces each removed span. The default marker is itself a word, so the text on either side
    cannot join into a new match. Rows without a match, including null texts, are returned
    unchanged; see :func:`find_overlaps` for other edge cases.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap = F.col(overlap_col)
    return (
        find_overlaps(docs, items, thresholds, text_col, overlap_col)
        .where(overlap["n_hit"] <= max_hit_ratio * overlap["n_words"])
        .withColumn(
            text_col, replace_spans(F.col(quoted(text_col)), overlap["spans"], marker)
        )
        .drop(overlap_col)
    )


def _shard_items(items: DataFrame, shard_bytes: int) -> DataFrame:
    """Deduplicate the items and assign each to a size-bounded ``shard``, one shard per partition.

    If there are no items, an empty placeholder item ensures there is always at least one shard.
    """
    items = items.select(
        F.col("item_id").cast("string"),
        text_or_empty("text").cast("binary").alias("text"),
    )
    items = materialize(
        items.distinct().withColumn("size", F.octet_length("text") + 16)
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if not total_bytes:
        items = create_local_dataframe(
            items.sparkSession, [(None, b"")], "item_id string, text binary"
        )
    if total_bytes <= shard_bytes:
        return items.select("item_id", "text", F.lit(0).alias("shard"))
    items = items.withColumn("draw", F.xxhash64("item_id", "text"))
    with_totals = with_running_total(
        items, [], F.shiftright("draw", 56), ["draw"], "size"
    )
    shard = F.expr(f"(so_far - size) div {shard_bytes}").cast("int").alias("shard")
    n_shards = -(-total_bytes // shard_bytes)
    return with_totals.select("item_id", "text", shard).repartitionById(
        n_shards, "shard"
    )


def _build_automata(
    items: DataFrame, thresholds: OverlapThresholds, shard_bytes: int
) -> list[str]:
    """Compile each shard to an automaton file on the executors and return the file paths."""
    output_dir = new_scratch_path(items.sparkSession, "automata")

    def write_automaton(shard: pa.Table) -> pa.Table:
        location = f"{output_dir}/{shard['shard'][0].as_py():010}.arrow"
        compiled = _compile_shard(shard, thresholds)
        with atomic_output(location) as stream, pa.ipc.new_file(
            stream, compiled.schema
        ) as writer:
            writer.write_batch(compiled)
        return pa.table({"location": [location]})

    locations = (
        _shard_items(items, shard_bytes)
        .groupBy("shard")
        .applyInArrow(write_automaton, "location string")
    )
    return sorted(row.location for row in locations.collect())


def _compile_shard(items: pa.Table, thresholds: OverlapThresholds) -> pa.RecordBatch:
    """Compile a shard to one row of lists: item ids, thresholds, vocabulary and automaton arrays."""
    vocabulary: dict[bytes, int] = {}
    item_ids, sequences = [], []
    for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
        if words := text.translate(_NORMALIZATION_TABLE).split():
            item_ids.append(item_id)
            sequences.append(
                [vocabulary.setdefault(word, len(vocabulary)) for word in words]
            )
    min_match_lengths = [thresholds.for_item(len(words)) for words in sequences]
    arrays = SuffixAutomaton(sequences, min_match_lengths).arrays()
    columns = {
        "item_ids": pa.array(item_ids, pa.string()),
        "item_limits": pa.array(min_match_lengths, pa.int32()),
        "vocabulary": pa.array(list(vocabulary), pa.binary()),
        **{
            name: pa.array(np.frombuffer(values, np.int32))
            for name, values in arrays.items()
        },
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _scan(text: Column, location: str) -> Column:
    scanner_factory = partial(
        _ShardScanner, location, to_arrow_type(DataType.fromDDL(_SCAN_TYPE))
    )
    # The trailing space separates the last word of a text from the first word of the next.
    return map_texts(
        F.concat(text, F.lit(" ")), scanner_factory, _SCAN_TYPE, _SLICE_BYTES
    )


def _merge_overlaps(left: Column, right: Column) -> Column:
    return F.struct(
        left["n_words"].alias("n_words"),
        F.greatest(left["longest_match"], right["longest_match"]).alias(
            "longest_match"
        ),
        F.sort_array(F.array_union(left["item_ids"], right["item_ids"])).alias(
            "item_ids"
        ),
        F.sort_array(F.concat(left["spans"], right["spans"])).alias("spans"),
    )


def _with_hit_count(overlap: Column) -> Column:
    spans = overlap["spans"]
    n_words = overlap["n_words"]
    gaps = gaps_between(spans["start_word"], spans["end_word"], n_words)
    n_hit = F.aggregate(
        gaps, n_words, lambda acc, gap: acc - (gap["end"] - gap["start"])
    )
    return overlap.withField("n_hit", n_hit)


class _ShardScanner:
    """Matches batches of texts against one compiled benchmark shard loaded from a file."""

    def __init__(self, location: str, result_type: pa.DataType) -> None:
        with open_input(location) as stream:
            compiled = pa.ipc.open_file(stream).get_batch(0)
        columns = {name: compiled[name].flatten() for name in compiled.schema.names}
        self._item_ids = columns.pop("item_ids").to_pylist()
        self._shortest_match = compute.min(columns.pop("item_limits")).as_py() or 1
        # Copy the vocabulary, because a view would keep the whole file in memory.
        self._vocabulary = pa.concat_arrays([columns.pop("vocabulary")])
        arrays = {name: values.to_numpy() for name, values in columns.items()}
        self._automaton = SuffixAutomaton.from_arrays(arrays)
        self._result_type = result_type

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = utf8_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        in_word = data != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        words = binary_array(data[in_word], lengths_to_offsets(ends - starts))
        word_ids = compute.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        word_offsets = np.searchsorted(starts, text_offsets)

        results = [(n_words, 0, [], []) for n_words in np.diff(word_offsets).tolist()]
        for row, runs in groupby(
            self._known_runs(word_ids, word_offsets), lambda run: run[0]
        ):
            hits, longest_match, item_ids = self._stream(
                word_ids, [run[1:] for run in runs]
            )
            if len(hits):
                text = data[text_offsets[row] : text_offsets[row + 1]]
                code_point_offsets = lengths_to_offsets(text & 0xC0 != 0x80)
                byte_spans = np.column_stack([starts[hits[:, 0]], ends[hits[:, 1] - 1]])
                code_point_spans = code_point_offsets[byte_spans - text_offsets[row]]
                spans = np.hstack([code_point_spans, hits - word_offsets[row]])
                results[row] = (
                    results[row][0],
                    longest_match,
                    item_ids,
                    [*map(tuple, spans.tolist())],
                )
        return pa.array(results, self._result_type)

    def _known_runs(
        self, word_ids: np.ndarray, word_offsets: np.ndarray
    ) -> list[list[int]]:
        """Return the row, start and end of each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton, so only these runs need to be scanned.
        """
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(
            np.concatenate([word_offsets[:-1], oov_positions + 1]), kind="stable"
        )
        ends = np.sort(np.concatenate([word_offsets[1:], oov_positions]), kind="stable")
        long_enough = ends - starts >= self._shortest_match
        starts = starts[long_enough]
        ends = ends[long_enough]
        rows = np.searchsorted(word_offsets, starts, side="right") - 1
        return np.column_stack([rows, starts, ends]).tolist()

    def _stream(
        self, word_ids: np.ndarray, runs: list
    ) -> tuple[np.ndarray, int, list[str]]:
        """Scan the runs and return the merged word spans, longest match and matched item ids."""
        automaton = self._automaton
        hits = []
        windows = set()
        longest_match = 0
        for run_start, run_end in runs:
            matches = automaton.matches(word_ids[run_start:run_end].tolist())
            for end, (state, length) in enumerate(matches, run_start + 1):
                if length < self._shortest_match:
                    continue
                for window, n_words in automaton.windows(state, length):
                    start = end - n_words
                    while hits and hits[-1][1] >= start:
                        start = min(start, hits.pop()[0])
                    hits.append((start, end))
                    windows.add(window)
                    longest_match = max(longest_match, length)
        matched_ids = {
            self._item_ids[item]
            for key in windows
            for item in automaton.items_with(key)
        }
        return np.array(hits, np.int64), longest_match, sorted(matched_ids - {None})
