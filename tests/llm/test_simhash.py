import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from taktwerk.llm.components import connected_components
from taktwerk.llm.pivot_table import (
    Pivots,
    find_pairs_within_radius,
    find_pairs_within_groups,
)
from taktwerk.llm.queries import near_duplicates
from taktwerk.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from taktwerk.operators.lookup import BROADCAST_LIMIT_SETTING
from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from tests.compare import assert_same_rows, table_to_rows, run_sql
from tests.llm.corpora import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def brute_force_hamming_pairs(fingerprints, radius):
    bits = fingerprints.view(np.uint64)
    left_idx, right_idx = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    return {
        (a, b)
        for a, b in zip(
            fingerprints[left_idx].tolist(), fingerprints[right_idx].tolist()
        )
        if a < b
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(rows, config=SimHashConfig()):
    fingerprints = {
        doc_id: reference_fingerprint(text, config.shingle_words)
        for doc_id, text in rows
    }
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= config.max_distance
    ]
    labels = reference_connected_components(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], labels[doc_id]) for doc_id in fingerprints]


def generate_clustered_fingerprints(n_rows):
    """Generate fingerprints by random walks to produce both dense clusters and long chains."""
    rng = random.Random(4)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < n_rows:
        flip_mask = sum(
            {1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 3, 40]))}
        )
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice([3, n_rows])]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_splitting_large_group_finds_all_pairs(radius):
    fingerprints = generate_clustered_fingerprints(2500)
    pair_batches = find_pairs_within_groups(
        fingerprints, np.zeros(len(fingerprints), np.int64), Pivots.for_radius(radius)
    )
    assert {
        (a, b) for pairs in pair_batches for a, b in pairs.tolist()
    } == brute_force_hamming_pairs(fingerprints, radius)


@pytest.mark.parametrize("radius, cell_rows", [(2, 50_000), (2, 20), (4, 50)])
def test_partitioned_radius_search_finds_all_pairs(spark, radius, cell_rows):
    fingerprints = generate_clustered_fingerprints(1500)
    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint bigint"
    )
    assert set(
        table_to_rows(find_pairs_within_radius(df, radius, cell_rows))
    ) == brute_force_hamming_pairs(fingerprints, radius)


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(spark):
    nodes = random.Random(5).sample(range(-500, 500), 160)
    edges = [
        *zip(nodes[:24], nodes[1:25]),
        *((nodes[30], leaf) for leaf in nodes[31:150]),
    ]
    edges_df = create_local_dataframe(
        spark, [*edges, edges[0], (7, 7), (None, 3)], "a bigint, b bigint"
    )
    expected = [
        item
        for item in reference_connected_components(nodes, edges).items()
        if item[0] != item[1]
    ]
    assert_same_rows(connected_components(edges_df, links_per_task=30), expected)


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_near_duplicate_groups_match_brute_force(spark, broadcast_limit):
    config = SimHashConfig(shingle_words=2, max_distance=5)
    base_text = generate_text(1, 300)
    texts = (
        [base_text] * 40
        + [f"{base_text} {generate_text(n, n)}" for n in range(1, 40)]
        + [generate_text(9, 30_000)]
    )
    texts += [None, "", " \t\n", "One", "one", "É\xa0b", "é\xa0b"]
    texts += [generate_text(n, 20) for n in range(30)]
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        groups = table_to_rows(
            find_near_duplicate_groups(create_documents_df(spark, texts), config)
        )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, label) for doc_id, fingerprint, label in groups
    ]
    assert_same_rows(unsigned_rows, brute_force_clusters(enumerate(texts), config))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (8, short_text),
        (None, short_text),
    ]
    ids, texts = zip(*rows, (9, None), (10, ""))
    docs_df = with_clashing_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert_same_rows([(row.doc_id,) for row in rows], [(3,), (8,), (9,), (None,)])
    assert deduplicated_df.columns == docs_df.columns and all(
        map(keeps_clashing_columns, rows)
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_distinct_texts_with_same_id_are_deduplicated_independently(
    spark, broadcast_limit
):
    text_a, text_b, text_c, text_d = sorted(
        generate_text(seed, 200) for seed in range(4)
    )
    expected = [(1, text_a), (5, text_b), (5, text_c), (7, text_d)]
    ids, texts = zip(
        *expected, (5, text_a), (5, text_c), (7, text_b), (9, text_d), (9, text_a)
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert_same_rows(
            drop_near_duplicates(create_documents_df(spark, texts, ids)), expected
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = table_to_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, fingerprint, label in brute_force_clusters(rows)
    ]
    assert_same_rows(near_duplicates(spark, data_dir), expected)
