"""Pack documents into training sequences without splitting any that fit in a single sequence.

Chunks that fill a whole sequence skip the search. The rest are ranked by length and distributed
round-robin into pools of bounded size, so each pool reflects the corpus's length distribution. Each
pool is packed by several islands of the genetic algorithm in :mod:`taktwerk.llm.grouping_ga`, in
separate tasks. After each epoch, a shuffle migrates every island's best packing to the next island.
The search uses only chunk lengths, never the tokens.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.llm.batches import lengths_to_offsets
from taktwerk.llm.columns import text_or_empty
from taktwerk.llm.frames import unique_column_name
from taktwerk.llm.grouping_ga import Island
from taktwerk.llm.tokenization import ID_TYPE, TextEncoder
from taktwerk.operators.ranking import with_row_number
from taktwerk.runtime.scratch import materialize, materialize_as_parquet

_POPULATION_SCHEMA = "pool bigint, island int, sizes array<int>, packing binary"
_PLACEMENT_SCHEMA = "key bigint, sequence_id bigint, offset bigint"
_ISLANDS_PER_TASK = 16


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island generates ``children`` packings per epoch."""

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "pool_pieces, islands, epochs and population must be positive"
            )


def chunk_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Every chunk after a document's first has exactly
    ``capacity`` tokens. ``start`` is the chunk's token offset in the document. A null or empty text
    produces one chunk containing the end-of-text token. Duplicate rows and rows with a null id each
    produce their own chunks. Other columns are ignored.
    """
    encoded = docs.select(
        F.col(quoted(id_column)).alias("doc_id"),
        encoder.encode(text_or_empty(text)).alias("ids"),
    ).withColumn("n_ids", (F.length("ids") / ID_TYPE.itemsize).cast("bigint"))
    end_offsets = F.sequence(
        (F.col("n_ids") - 1) % capacity + 1, F.col("n_ids"), F.lit(capacity)
    )
    length = F.least(F.col("end"), F.lit(capacity))
    start = F.col("end") - length
    ids = F.substring(
        F.col("ids"), start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
    )
    return encoded.select(
        "doc_id", "ids", F.posexplode(end_offsets).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack(
    chunks: DataFrame,
    capacity: int = 1024,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack rows by their ``length`` column, adding ``sequence_id`` and ``offset``.

    Each sequence is filled contiguously from offset 0 and holds at most ``capacity`` tokens. No
    pool uses more sequences than best-fit decreasing would. All rows, including duplicates, and all
    other columns are preserved. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    """
    key_column = unique_column_name(chunks, "piece_key")
    placement_column = unique_column_name(chunks, "place")
    # Materialize immediately, because a task retry could assign different ids.
    keyed = materialize_as_parquet(
        chunks.withColumn(key_column, F.monotonically_increasing_id()), "pieces"
    )
    is_short = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    short_chunks = keyed.filter(is_short)

    items = short_chunks.select(
        F.col(key_column).alias("key"), F.col("length").cast("int").alias("size")
    )
    placements = _compute_placements(items, capacity, evolution).select(
        F.col("key").alias(key_column),
        F.struct("sequence_id", "offset").alias(placement_column),
    )
    full_placement = F.struct(
        F.col(key_column).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    remaining = keyed.filter(~is_short).withColumn(
        placement_column, F.when(F.col("length") == capacity, full_placement)
    )
    packed = short_chunks.join(placements.hint("shuffle_hash"), key_column).unionByName(
        remaining
    )
    fields = {name: F.col(placement_column)[name] for name in ("sequence_id", "offset")}
    return packed.withColumns(fields).drop(key_column, placement_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's chunks by offset into ``sequence_id, doc_ids, lengths, ids``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


def evolve_island(
    rows: pa.Table, epoch: int, capacity: int, evolution: EvolutionConfig
) -> pa.Table:
    """Run one epoch for one island, whose item sizes and packings are given in ``rows``.

    Returns the updated rows, with a copy of the best packing assigned to the next island.
    """
    pool_id = rows["pool"][0].as_py()
    island_id = rows["island"][0].as_py()
    sizes = _first_non_null_array(rows["sizes"])
    rng = np.random.default_rng([evolution.seed, pool_id, island_id, epoch])
    island = Island(
        sizes, capacity, evolution.population, rng, _get_sorted_packings(rows)
    )
    island.evolve(evolution.children)

    next_population = island.packings if epoch + 1 < evolution.epochs else []
    target_islands = [
        island_id,
        (island_id + 1) % evolution.islands,
        *[island_id] * len(next_population),
    ]
    packings = [
        packing.astype("<i4").tobytes()
        for packing in (island.packings[0], *next_population)
    ]
    return pa.table(
        {
            "pool": pa.array([pool_id] * len(target_islands), pa.int64()),
            "island": pa.array(target_islands, pa.int32()),
            "sizes": pa.array([sizes, *[None] * len(packings)], pa.list_(pa.int32())),
            "packing": pa.array([None, *packings], pa.binary()),
        }
    )


def _compute_placements(
    items: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Assign a sequence id and offset to each ``(key, size)`` item."""
    ranked = with_row_number(items, ["size", "key"], "rank")
    n_pools = max(1, math.ceil(ranked.count() / evolution.pool_pieces))
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    n_islands = n_pools * evolution.islands
    n_tasks = max(min(2 * parallelism, 2 * n_islands), n_islands // _ISLANDS_PER_TASK)
    pools = materialize(
        ranked.groupBy((F.col("rank") % n_pools).alias("pool"))
        .agg(F.sort_array(F.collect_list(F.struct("size", "key"))).alias("items"))
        .select(
            "pool", F.col("items.size").alias("sizes"), F.col("items.key").alias("keys")
        )
    )

    island_ids = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias(
        "island"
    )
    population = pools.select(
        "pool", island_ids, "sizes", F.lit(None).cast("binary").alias("packing")
    )
    for epoch in range(evolution.epochs):
        migrated = population.repartition(n_tasks, "pool", "island")
        population = _run_epoch(migrated, epoch, capacity, evolution)

    elites = population.filter(F.col("packing").isNotNull()).select("pool", "packing")
    pools_with_elites = pools.unionByName(elites, allowMissingColumns=True)
    return pools_with_elites.groupBy("pool").applyInArrow(
        _apply_best_packing, _PLACEMENT_SCHEMA
    )


def _run_epoch(
    population: DataFrame, epoch: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    def evolve(rows: pa.Table) -> pa.Table:
        return evolve_island(rows, epoch, capacity, evolution)

    return population.groupBy("pool", "island").applyInArrow(evolve, _POPULATION_SCHEMA)


def _apply_best_packing(rows: pa.Table) -> pa.Table:
    """Convert a pool's best packing to placements. A sequence's id is the key of its first item."""
    packing = min(_get_sorted_packings(rows), key=np.max)
    sizes = _first_non_null_array(rows["sizes"])
    keys = _first_non_null_array(rows["keys"])
    order = np.lexsort((-sizes, packing))
    bins = packing[order]
    keys = keys[order]
    offsets = lengths_to_offsets(sizes[order])[:-1]
    bin_starts = np.searchsorted(bins, bins)
    return pa.table(
        {
            "key": keys,
            "sequence_id": keys[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def _get_sorted_packings(rows: pa.Table) -> list[np.ndarray]:
    """Deserialize the packings, sorted so that the result does not depend on shuffle order."""
    return [
        np.frombuffer(packing, "<i4")
        for packing in sorted(rows["packing"].drop_null().to_pylist())
    ]


def _first_non_null_array(column: pa.ChunkedArray) -> np.ndarray:
    return column.drop_null()[0].values.to_numpy()
