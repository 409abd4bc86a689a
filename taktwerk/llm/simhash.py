"""Near-duplicate detection using SimHash fingerprints.

Texts are scanned once and hashed to 64 bits each. Fingerprints are deduplicated first, so any
number of exact copies adds only one row to the search. :mod:`taktwerk.llm.pivot_table` finds pairs
of similar fingerprints, and each connected component of those pairs is a near-duplicate group.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taktwerk.functions.names import quoted
from taktwerk.llm.batches import map_texts
from taktwerk.llm.columns import text_or_empty
from taktwerk.llm.components import connected_components
from taktwerk.llm.frames import unique_column_name
from taktwerk.llm.pivot_table import find_pairs_within_radius
from taktwerk.operators.lookup import LookupTable, lookup
from taktwerk.runtime.scratch import materialize

_SEED = 42
_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1024
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """The shingle size in words and the maximum Hamming distance between matching fingerprints."""

    shingle_words: int = 3
    max_distance: int = 2


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles as a ``bigint``.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle, including duplicates, is
    hashed with XXH64 (seed 42), and a bit is set if it is set in more than half of the hashes. A
    text with fewer than ``shingle_words`` words is one shingle. Nulls and texts without words hash
    to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            _bitwise_majority(
                [_hash_shingles(doc or b"", shingle_words) for doc in encoded]
            )
        )

    return map_texts(
        text, lambda: fingerprint_batch, "bigint", _SLICE_BYTES, _SLICE_ROWS
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Null and empty texts have fingerprint zero and are matched like any other. Long texts are not
    truncated, and duplicate rows are preserved. Rows with a null id can connect other rows but
    never supply the ``component_id``, so it is null for a group of only such rows. Other columns
    are ignored.
    """
    return _groups(docs, config, id_column, text).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Ties are broken by text in ascending order. Unrelated texts that share an id are deduplicated
    within their own groups. Rows with a null id cannot be identified and are all kept.
    See :func:`find_near_duplicate_groups` for other edge cases.
    """
    keep_col, hash_col, root_col = (
        unique_column_name(docs, stem) for stem in ("stays", "fingerprint", "root")
    )
    groups = _groups(docs, config, id_column, text).filter(F.col("doc_id").isNotNull())
    keep_flags = LookupTable(
        groups.groupBy("doc_id")
        .agg(F.expr("bool_or(doc_id = component_id) AS leads"), F.count("*").alias("n"))
        .filter("NOT leads OR n > 1")
        .select(F.col("doc_id").alias(id_column), F.col("leads").alias(keep_col)),
        [id_column],
    )
    flagged_docs = keep_flags.join_to(docs)
    columns = [*map(quoted, docs.columns)]
    retained_docs = flagged_docs.filter(F.col(keep_col).isNull()).select(columns)
    if keep_flags.rows.filter(keep_col).count() == 0:
        return retained_docs

    # A duplicate id does not identify a group's canonical row, so fingerprint those rows again.
    canonical_keys = groups.filter("doc_id = component_id").select(
        "doc_id", "fingerprint", "root"
    )
    canonical_keys = (
        keep_flags.join_to(canonical_keys.toDF(id_column, hash_col, root_col), "inner")
        .drop(keep_col)
        .distinct()
    )
    text_expr = text_or_empty(text)
    candidates = flagged_docs.filter(keep_col).withColumn(
        hash_col, fingerprint(text_expr, config.shingle_words)
    )
    first_by_text = F.min_by(F.struct(*columns), text_expr).alias(keep_col)
    canonical_docs = (
        lookup(candidates, canonical_keys, [id_column, hash_col], "inner")
        .groupBy(root_col)
        .agg(first_by_text)
    )
    return retained_docs.union(canonical_docs.select(f"{keep_col}.*"))


def _groups(
    docs: DataFrame, config: SimHashConfig, id_column: str, text: str
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` and ``root`` (the group's minimum fingerprint)."""
    fingerprints = materialize(
        docs.select(
            F.col(quoted(id_column)).alias("doc_id"),
            fingerprint(text_or_empty(text), config.shingle_words).alias("fingerprint"),
        )
    )
    distinct_hashes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_pairs_within_radius(distinct_hashes, config.max_distance)
    )
    roots = components.union(components.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )

    # Most groups are singletons. Only documents with duplicates need a label joined back.
    duplicates = materialize(
        lookup(distinct_hashes, roots, ["fingerprint"]).filter(
            "n > 1 OR root IS NOT NULL"
        )
    )
    min_ids = (
        duplicates.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first").alias("label"))
    )
    labels = lookup(duplicates, min_ids, ["root"]).select(
        "fingerprint", "root", F.coalesce("label", "first").alias("label")
    )
    return lookup(fingerprints, labels, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        F.coalesce("label", "doc_id").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root"),
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def _bitwise_majority(hashes: list[np.ndarray]) -> np.ndarray:
    """Compute the bits set in more than half of each array's hashes, using byte histograms."""
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    hash_bytes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(sizes)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hash_bytes.T
    ]
    is_set = 2 * np.hstack(bit_counts) > sizes[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
