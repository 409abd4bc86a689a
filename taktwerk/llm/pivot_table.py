"""Find all pairs of 64-bit fingerprints within a Hamming distance using pivot distance tables.

Each table row holds a fingerprint's distances to fixed reference fingerprints, the pivots. By the
triangle inequality, a pair cannot match if its rows differ by more than the radius in any
coordinate. The table is used in three stages, none of which introduces false negatives:

1. *Blocking* assigns rows to cells, which determine the rows compared in a task. There are
   ``radius + 1`` pivot families, and the pivots in a family differ only in the bits assigned to it.
   A matching pair agrees on all the bits of at least one family, so its coordinates in that family
   are equal up to a constant offset.
2. *Bisection* splits large cells at the mean of each coordinate in turn, with the halves
   overlapping by the radius. Rows that end up in the same leaf form the candidate pairs.
3. *Filtering* drops candidates whose largest coordinate difference exceeds the radius. The
   remaining pairs are verified by computing their exact Hamming distance.
"""

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktwerk.llm.batches import rebatch_by_key
from taktwerk.operators.lookup import lookup

_FAMILY_PIVOTS = 12
_FREE_PIVOTS = 28
_LEAF_ROWS = 24
_MAX_BUFFERED_ROWS = 1 << 19


@dataclass(frozen=True)
class Pivots:
    """The reference fingerprints for one radius, as unsigned integers."""

    radius: int
    families: tuple[tuple[int, ...], ...]
    free: tuple[int, ...]

    @classmethod
    def for_radius(cls, radius: int, seed: int = 0) -> "Pivots":
        if not 0 <= radius < 64:
            raise ValueError("the distance must lie between 0 and 63 bits")
        rng, families = random.Random(seed), []
        for family_id in range(radius + 1):
            base, mask = rng.getrandbits(64), sum(
                1 << n for n in range(family_id, 64, radius + 1)
            )
            flips = (rng.getrandbits(64) & mask for _ in range(_FAMILY_PIVOTS))
            families.append(tuple(base ^ flip for flip in flips))
        return cls(
            radius,
            tuple(families),
            tuple(rng.getrandbits(64) for _ in range(_FREE_PIVOTS)),
        )

    def cells(self, fingerprint_column: str) -> Column:
        """Return one cell key per family: a hash of the pivot distances relative to the first."""

        def distance_sql(pivot: int) -> str:
            signed = pivot - (pivot >> 63 << 64)
            return f"bit_count({fingerprint_column} ^ {signed}L)"

        def cell_key(family_id: int, family: tuple[int, ...]) -> Column:
            deltas = (
                f"{distance_sql(pivot)} - {distance_sql(family[0])}"
                for pivot in family[1:]
            )
            return F.expr(f"xxhash64({family_id}, {', '.join(deltas)})")

        return F.array(
            *(
                cell_key(family_id, family)
                for family_id, family in enumerate(self.families)
            )
        )

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the fingerprint-by-pivot distance matrix, with the free pivots first."""
        pivots = np.array(
            [*self.free, *(p for family in self.families for p in family)], np.uint64
        )
        return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
            np.int8
        )


def find_pairs_within_radius(
    fingerprints: DataFrame, radius: int, cell_rows: int = 50_000
) -> DataFrame:
    """Return all pairs ``low < high`` of distinct ``fingerprint`` values within ``radius``.

    The result may contain duplicate pairs. Cells with more than ``cell_rows`` rows are salted into
    buckets of about that size, and each pair of buckets is compared in a separate tile, so no
    single task has to process an entire skewed cell.
    """
    pivots = Pivots.for_radius(radius)
    cells = F.explode(pivots.cells("fingerprint")).alias("cell")
    cell_assignments = fingerprints.select("fingerprint", cells)
    n_buckets = F.ceil(F.count("*") / cell_rows).alias("n_parts")
    skewed_cells = cell_assignments.groupBy("cell").agg(n_buckets).filter("n_parts > 1")

    n_buckets = F.coalesce("n_parts", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), n_buckets)
    tiles = F.transform(
        F.sequence(F.lit(0), n_buckets - 1),
        lambda other_salt: F.xxhash64(
            "cell", F.least(salt, other_salt), F.greatest(salt, other_salt)
        ),
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            values = batch["fingerprint"].to_numpy()
            groups = batch["tile"].to_numpy()
            for pairs in find_pairs_within_groups(values, groups, pivots):
                yield pa.record_batch([pairs[:, 0], pairs[:, 1]], ["low", "high"])

    return (
        lookup(cell_assignments, skewed_cells, ["cell"])
        .select("fingerprint", F.explode(tiles).alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_partition, "low bigint, high bigint")
    )


def find_pairs_within_groups(
    fingerprints: np.ndarray, groups: np.ndarray, pivots: Pivots
) -> Iterator[np.ndarray]:
    """Yield arrays of matching pairs within each group. The input must be sorted by group."""
    table = pivots.table(fingerprints)
    bits = fingerprints.view(np.uint64)
    for row_indices, leaf_ids in _bisect_groups(
        table, np.arange(len(groups)), groups, pivots.radius
    ):
        for left, right in _generate_candidate_pairs(row_indices, leaf_ids):
            passes_filter = (
                np.abs(table[left] - table[right]).max(axis=1) <= pivots.radius
            )
            left = left[passes_filter]
            right = right[passes_filter]
            distance = np.bitwise_count(bits[left] ^ bits[right])
            is_match = (distance > 0) & (distance <= pivots.radius)
            if is_match.any():
                pairs = fingerprints[np.column_stack([left[is_match], right[is_match]])]
                yield np.unique(np.sort(pairs, axis=1), axis=0)


def _bisect_groups(
    table: np.ndarray,
    row_indices: np.ndarray,
    groups: np.ndarray,
    radius: int,
    first_pivot: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split groups into overlapping halves while doing so reduces the number of candidate pairs."""
    for pivot in range(first_pivot, table.shape[1]):
        groups = np.cumsum(np.diff(groups, prepend=groups[:1]) != 0)
        sizes = np.bincount(groups)
        if sizes.max(initial=0) <= _LEAF_ROWS:
            break
        if len(row_indices) > _MAX_BUFFERED_ROWS and len(sizes) > 1:
            for mask in (groups < len(sizes) // 2, groups >= len(sizes) // 2):
                yield from _bisect_groups(
                    table, row_indices[mask], groups[mask], radius, pivot
                )
            return
        distances = table[row_indices, pivot]
        split_points = np.rint(
            np.bincount(groups, distances) / sizes - (radius - 1) / 2
        )[groups]
        lower = distances < split_points + radius
        upper = distances >= split_points
        pairs_after_split = (
            np.bincount(groups, lower) ** 2 + np.bincount(groups, upper) ** 2
        )
        should_split = ((sizes > _LEAF_ROWS) & (pairs_after_split < 0.9 * sizes**2))[
            groups
        ]
        lower = lower | ~should_split
        upper = upper & should_split
        groups = np.concatenate([groups[lower], groups[upper] + len(sizes)])
        row_indices = np.concatenate([row_indices[lower], row_indices[upper]])
    yield row_indices, groups


def _generate_candidate_pairs(
    row_indices: np.ndarray, leaf_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of rows in the same leaf, in batches of increasing offset."""
    positions = np.arange(len(row_indices))
    for offset in range(1, len(row_indices)):
        positions = positions[positions + offset < len(row_indices)]
        positions = positions[leaf_ids[positions] == leaf_ids[positions + offset]]
        if not len(positions):
            return
        yield row_indices[positions], row_indices[positions + offset]
