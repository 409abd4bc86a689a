import math

import numpy as np
import pytest

from taktwerk.llm.neighbours import VantageIndex, recall
from taktwerk.llm.queries import nearest_neighbours
from taktwerk.llm.vp_tree import TreeSearch, build_vp_tree
from taktwerk.runtime.session import create_local_dataframe
from tests.compare import assert_same_rows, table_to_rows, run_sql
from tests.llm.corpora import with_clashing_columns


def create_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_knn(rows, queries, k):
    for query_id, query in queries:
        candidates = [
            (i, vector)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        ]
        distances = sorted(
            (np.sqrt(np.square(np.subtract(vector, query)).sum()), i)
            for i, vector in candidates
        )
        for rank, (distance, vec_id) in enumerate(distances[:k], 1):
            yield query_id, rank, vec_id, float(distance)


def generate_clustered_vectors(n_rows, dims=8):
    rng = np.random.default_rng(0)
    return 5 * rng.normal(size=(20, dims))[rng.integers(20, size=n_rows)] + rng.normal(
        size=(n_rows, dims)
    )


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_ties_and_skew(spark):
    grid_points = np.random.default_rng(1).integers(1, 6, size=(600, 3)).astype(float)
    grid_points[::3] = 2
    rows = list(enumerate(grid_points.tolist()))
    index = VantageIndex.build(
        create_embeddings_df(spark, rows), shard_values=500, leaf_size=4
    )
    neighbours_df = index.search(
        create_embeddings_df(spark, rows[::20]), k=7, relaxation=1, block_values=40
    )
    assert index.n_shards == 4
    assert_same_rows(neighbours_df, brute_force_knn(rows, rows[::20], 7))


def test_higher_relaxation_reduces_comparisons_within_approximation_bound():
    points = generate_clustered_vectors(5000)
    order, radii = build_vp_tree(points, leaf_size=16)
    results = {}
    for relaxation in (1, 2, 8):
        search = TreeSearch(order, points[order], radii, 10, relaxation)
        positions, neighbour_ids, distances = search.nearest(
            points[:100], np.arange(100)
        )
        results[relaxation] = (
            search.n_compared,
            set(zip(positions, neighbour_ids)),
            distances,
        )
    assert results[8][0] < results[2][0] < results[1][0] < 0.5 * 100 * len(points)
    assert len(results[2][1] & results[1][1]) >= 0.9 * len(results[1][1])
    assert np.all(results[8][2] <= 8 * results[1][2])


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [2.0, 2.0]),
        (4, [1.0] * 3),
        (5, [2.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_clashing_columns(create_embeddings_df(spark, rows))
    assert_same_rows(
        VantageIndex.build(embeddings_df).search(embeddings_df),
        brute_force_knn(valid_rows, valid_rows, 10),
    )


def test_handles_empty_inputs_self_matches_and_invalid_relaxation(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert VantageIndex.build(empty_df).search(single_row_df).count() == 0
    index = VantageIndex.build(single_row_df)
    assert index.search(empty_df).count() == 0
    assert table_to_rows(index.search(single_row_df, exclude_own=False)) == [
        (1, 1, 1, 0.0)
    ]
    with pytest.raises(ValueError):
        index.search(single_row_df, relaxation=0.5)


def test_nearest_neighbours_query_meets_recall_target(spark, data_dir):
    rows = table_to_rows(run_sql(data_dir, "SELECT vec_id, embedding FROM embeddings"))
    exact_neighbours = list(
        brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0], 10)
    )
    neighbours_df = nearest_neighbours(spark, data_dir)
    assert (
        recall(
            neighbours_df,
            create_local_dataframe(spark, exact_neighbours, neighbours_df.schema),
        )
        >= 0.9
    )
