"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

Rows are hash-partitioned into shards by id, so a vector with millions of duplicates does not cause
skew. Queries are partitioned into blocks in the same way. Each task searches one shard for one
query block, and neither side is broadcast or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.llm.vp_tree import TreeSearch, build_vp_tree
from taktwerk.runtime.scratch import materialize

_VALUES_PER_PARTITION = 1 << 21
_VALUES_PER_TRAVERSAL = 1 << 15
_MIN_SHARD_ROWS = 1000
_TREE_SCHEMA = (
    "shard int, dims int, id bigint, vector array<double>, place int, radius double"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VantageIndex:
    """An index that stores each valid vector with its shard, tree position and radius.

    ``rows`` is a regular DataFrame, so the index can be saved and restored along with ``n_shards``.

    Rows are excluded if their id is null or their vector is null, empty, all zeros, or contains a
    null, NaN or infinite component. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    An empty index or query set returns no rows.
    """

    rows: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        shard_values: int = _VALUES_PER_PARTITION,
        leaf_size: int = 128,
    ) -> "VantageIndex":
        """Build an index with about ``shard_values`` vector components per shard."""
        valid_vectors = _filter_valid_vectors(vectors, id_column, vector)
        n_rows, n_values = _get_shape(valid_vectors)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            1,
            math.ceil(n_values / shard_values),
            min(parallelism, n_rows // _MIN_SHARD_ROWS),
        )

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = shard.select(["shard", "dims", "id", "vector"]).sort_by("id")
            order, radii = build_vp_tree(_to_matrix(shard), leaf_size)
            tree = shard.take(order).append_column(
                "place", [np.arange(len(order), dtype=np.int32)]
            )
            return tree.append_column("radius", [radii])

        shards = _assign_partitions(valid_vectors, "shard", n_shards).repartition(
            2 * n_shards, "shard", "dims"
        )
        trees = shards.groupBy("shard", "dims").applyInArrow(
            build_shard_tree, _TREE_SCHEMA
        )
        return cls(materialize(trees), n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relaxation: float = 2.0,
        id_column: str = "vec_id",
        vector: str = "embedding",
        exclude_own: bool = True,
        block_values: int = _VALUES_PER_PARTITION,
    ) -> DataFrame:
        """Return the top ``k`` neighbours of each query as ``query_id, rank, vec_id, score``.

        ``relaxation=1`` is an exact search. Larger values prune more aggressively, and the distance
        at each rank is then at most ``relaxation`` times that of the true neighbour. Scores are
        always exact double-precision distances, and ties are broken by the smaller id.
        ``exclude_own`` excludes the row with the same id as the query.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and relaxation must be at least 1")
        valid_queries = _filter_valid_vectors(queries, id_column, vector)
        n_blocks = max(1, math.ceil(_get_shape(valid_queries)[1] / block_values))

        def search_block(tree: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(tree, block, k, relaxation, exclude_own)

        def replicate_and_group(
            df: DataFrame, partition_column: str, n_partitions: int
        ):
            tile_keys = ["shard", "block", "dims"]
            replicated = df.withColumn(
                partition_column,
                F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))),
            )
            return replicated.repartition(
                2 * self.n_shards * n_blocks, *tile_keys
            ).groupBy(*tile_keys)

        trees = replicate_and_group(self.rows, "block", n_blocks)
        blocks = replicate_and_group(
            _assign_partitions(valid_queries, "block", n_blocks), "shard", self.n_shards
        )
        candidates = trees.cogroup(blocks).applyInArrow(search_block, _RESULT_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    n_hits, n_exact = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_exact if n_exact else 1.0


def _filter_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    vectors = df.select(
        F.col(quoted(id_column)).cast("bigint").alias("id"),
        F.col(quoted(vector)).cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return vectors.filter(F.col("id").isNotNull() & is_valid)


def _get_shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total number of vector components."""
    n_rows, n_values = df.agg(F.count("*"), F.sum(F.size("vector"))).first()
    return n_rows, n_values or 0


def _assign_partitions(
    df: DataFrame, partition_column: str, n_partitions: int
) -> DataFrame:
    deduplicated = df.groupBy("id").agg(F.min("vector").alias("vector"))
    partition_id = F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
    return deduplicated.withColumns(
        {partition_column: partition_id, "dims": F.size("vector")}
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_tile(
    tree: pa.Table, block: pa.Table, k: int, relaxation: float, exclude_own: bool
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(tree) and len(block):
        tree = tree.sort_by("place")
        block = block.sort_by("id")
        ids = tree["id"].to_numpy()
        radii = tree["radius"].to_numpy()
        search = TreeSearch(ids, _to_matrix(tree), radii, k, relaxation)
        query_ids = block["id"].to_numpy()
        queries = _to_matrix(block)
        batch_size = max(1, _VALUES_PER_TRAVERSAL // queries.shape[1])
        for start in range(0, len(block), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            positions, vec_ids, scores = search.nearest(
                queries[start : start + batch_size], batch_ids if exclude_own else None
            )
            results.append((batch_ids[positions], vec_ids, scores))
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )
