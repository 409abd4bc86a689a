import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa

from taktwerk.llm.grouping_ga import Island, lower_bound
from taktwerk.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    evolve_island,
    pack,
)
from taktwerk.llm.queries import packed_pieces
from taktwerk.runtime.session import create_local_dataframe
from tests.compare import assert_same_rows, table_to_rows, run_sql
from tests.llm.corpora import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)

FAST_EVOLUTION = EvolutionConfig(islands=2, epochs=1, children=5)


def best_fit_decreasing(sizes, capacity):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - size)
    return len(remaining_capacities)


def validate_and_count_sequences(rows, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity, and return their count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == [sum(lengths[:n]) for n in range(len(chunks))]
        assert sum(lengths) <= capacity
    return len(sequences)


def generate_triplet_sizes(n_bins):
    """Generate triplets of sizes that sum to 100, which best-fit decreasing packs suboptimally."""
    rng = np.random.default_rng(9)
    first_sizes = rng.integers(36, 45, n_bins)
    second_sizes = rng.integers(26, 30, n_bins)
    return np.concatenate([first_sizes, second_sizes, 100 - first_sizes - second_sizes])


def create_lengths_df(spark, lengths):
    return create_local_dataframe(
        spark, [(length,) for length in lengths], "length bigint"
    )


def test_crossover_injects_whole_bins_and_assigns_each_item_once():
    sizes = np.array([6, 4, 7, 3, 5, 5])
    island = Island(sizes, 10, 1, np.random.default_rng(0))
    child = island.crossover(receiver=np.arange(6), donor=np.array([0, 0, 1, 1, 2, 2]))
    bin_loads = np.bincount(child, sizes)
    assert (
        bin_loads.max() == 10 and bin_loads.min() > 0 and bin_loads.sum() == sizes.sum()
    )


def test_lower_bound_never_exceeds_optimum():
    rng = np.random.default_rng(10)
    for sizes in rng.integers(1, 11, size=(25, 5)):
        packings = product(range(5), repeat=5)
        optimum = min(
            len(set(bins)) for bins in packings if np.bincount(bins, sizes).max() <= 10
        )
        assert -(-sizes.sum() // 10) <= lower_bound(sizes, 10) <= optimum


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    sizes = generate_triplet_sizes(40).tolist()
    config = EvolutionConfig(children=150)
    rows = pack(create_lengths_df(spark, sizes), 100, config).collect()
    assert (
        40
        <= validate_and_count_sequences(rows, 100)
        <= 42
        < best_fit_decreasing(sizes, 100)
    )
    assert sorted(rows) == sorted(
        pack(create_lengths_df(spark, sizes), 100, config).collect()
    )


def test_best_packing_migrates_to_next_island():
    sizes = pa.array([generate_triplet_sizes(10)], pa.list_(pa.int32()))
    island_table = pa.table(
        {"pool": [4], "island": [2], "sizes": sizes, "packing": [None]}
    )
    evolved_rows = evolve_island(
        island_table, 0, 100, EvolutionConfig(islands=3, population=4)
    ).to_pylist()
    assert [row["island"] for row in evolved_rows] == [2, 0, 2, 2, 2, 2]
    assert evolved_rows[1]["packing"] == evolved_rows[2]["packing"]


def test_packing_stays_efficient_with_multiple_pools_and_skewed_lengths(spark):
    sizes = [*np.random.default_rng(11).integers(1, 101, 2000).tolist(), *[30] * 1000]
    rows = pack(
        create_lengths_df(spark, sizes), 100, EvolutionConfig(pool_pieces=500, epochs=2)
    ).collect()
    assert sorted(row.length for row in rows) == sorted(sizes)
    assert validate_and_count_sequences(rows, 100) <= 1.01 * best_fit_decreasing(
        sizes, 100
    )


def test_invalid_lengths_get_null_sequence_id_and_columns_are_preserved(spark):
    lengths_df = with_clashing_columns(
        create_lengths_df(spark, [None, 0, 11, 10, 5, 5])
    )
    rows = pack(lengths_df, 10, FAST_EVOLUTION).collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 11}
    assert (
        validate_and_count_sequences(
            [row for row in rows if row.sequence_id is not None], 10
        )
        == 2
    )
    assert len(rows) == 6 and all(map(keeps_clashing_columns, rows))


def test_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, encoder, plain_ids
):
    texts = [
        None,
        "",
        "a" + " a" * 14,
        "a" + " a" * 15,
        "twin",
        "twin",
        "no id",
        generate_text(1, 20_000),
    ]
    doc_ids = [0, 1, 2, 3, 4, 4, None, 5]
    chunks_df = chunk_documents(
        with_clashing_columns(create_documents_df(spark, texts, doc_ids)), encoder, 16
    )
    packed_df = pack(chunks_df, 16, FAST_EVOLUTION)
    rows = packed_df.collect()
    assert sorted(row.length for row in rows if row.doc_id in (2, 3)) == [1, 16, 16]
    for doc_id, text in zip(doc_ids, texts):
        chunks_by_start = dict(
            sorted((row.start, row.ids) for row in rows if row.doc_id == doc_id)
        )
        assert b"".join(chunks_by_start.values()) == plain_ids(text).tobytes()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 16)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_handles_empty_input(spark, encoder):
    assert (
        pack(
            chunk_documents(create_documents_df(spark, []), encoder),
            evolution=FAST_EVOLUTION,
        ).count()
        == 0
    )


def test_packed_pieces_query_chunks_correctly_and_packs_no_worse_than_best_fit(
    spark, data_dir, plain_ids
):
    expected = []
    for doc_id, text in table_to_rows(
        run_sql(data_dir, "SELECT doc_id, text FROM documents")
    ):
        token_ids = plain_ids(text)
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(0, end - 1024)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    rows = packed_pieces(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert validate_and_count_sequences(rows, 1024) <= best_fit_decreasing(
        [row[3] for row in expected], 1024
    )
