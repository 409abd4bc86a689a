"""Distributed connected components for graphs whose edges need not fit on one machine.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected components in MapReduce and beyond", 2014). Between rounds, each task
contracts the edges in its partition, which preserves connectivity and saves most of the iterations.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.operators.lookup import lookup
from taktwerk.runtime.scratch import materialize

_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` has two integer columns. Duplicates, self-loops and edges with a null are ignored.
    """
    edges = materialize(_canonicalize_edges(edges.toDF("node", "root")))
    while True:
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        # Co-locate edges with the same root, unless there are too many for one task.
        partitioned = edges.repartitionByRange(n_partitions, "root", "node")
        edges = materialize(partitioned.mapInArrow(_contract_edges, _EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.col(name).cast("bigint") for name in ("node", "root")]
    valid_edges = edges.filter(endpoints[0] != endpoints[1])
    return valid_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _canonicalize_edges(
        joined.select(source.alias("node"), F.col("lowest").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").count() == 0


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its smallest reachable node."""
    if not (batches := list(batches)):
        return
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], ["node", "root"])
