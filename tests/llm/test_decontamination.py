import hashlib
import random
import re

import pytest
from pyspark import TaskContext

from taktwerk.llm.decontamination import (
    OverlapThresholds,
    find_overlaps,
    remove_overlaps,
)
from taktwerk.llm.queries import benchmark_overlaps
from taktwerk.llm.suffix_automaton import SuffixAutomaton
from taktwerk.runtime.session import create_local_dataframe
from tests.compare import assert_same_rows, physical_plan, table_to_rows, run_sql
from tests.llm.corpora import (
    create_documents_df,
    keeps_clashing_columns,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def words_of(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(texts, items, thresholds=OverlapThresholds()):
    """Yield each text's word count, matched word count and matched item IDs using a full n-gram index."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        ngram_size = thresholds.for_item(len(words))
        for start in range(len(words) - ngram_size + 1):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(str(item_id))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(words_of, texts):
        matched_positions, matched_item_ids = set(), set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        yield len(words), len(matched_positions), sorted(matched_item_ids)


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def test_automaton_finds_longest_match_at_each_position():
    rng = random.Random(1)
    for _ in range(200):
        items = [
            rng.choices(range(3), k=rng.randint(1, 12))
            for _ in range(rng.randint(1, 5))
        ]
        substrings = {
            tuple(item[start:stop])
            for item in items
            for stop in range(len(item) + 1)
            for start in range(stop + 1)
        }
        words = rng.choices(range(4), k=30)
        matches = SuffixAutomaton(items, [1] * len(items)).matches(words)
        for end, (_, length) in enumerate(matches, 1):
            assert length == max(
                n for n in range(end + 1) if (*words[end - n : end],) in substrings
            )


@pytest.mark.parametrize(
    "limits, shard_bytes",
    [
        (OverlapThresholds(7), 1 << 20),
        (OverlapThresholds(8, 0.6), 1 << 20),
        (OverlapThresholds(7), 150),
    ],
)
def test_overlaps_match_brute_force(spark, limits, shard_bytes):
    rng = random.Random(2)

    def generate_random_text(n_words):
        words = rng.choices(
            ["a", "A", "b", "É", "7", "new"], [9, 9, 18, 4, 4, 1], k=n_words
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (i % 17, generate_random_text(rng.choice([0, 4, 6, 7, 12, 20])))
        for i in range(20)
    ]
    texts = [generate_random_text(rng.randrange(80)) for _ in range(150)] + [
        None,
        "",
        "...",
        generate_random_text(30_000),
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        limits,
        shard_bytes=shard_bytes,
    )
    counts_df = overlaps_df.orderBy("doc_id").select(
        "overlap.n_words", "overlap.n_hit", "overlap.item_ids"
    )
    assert table_to_rows(counts_df) == list(
        brute_force_contamination(texts, items, limits)
    )


def test_reports_code_point_spans_and_longest_match(spark):
    text = f"😀 é {BENCHMARK_ITEM.upper()}, and more"
    (row,) = find_overlaps(
        create_documents_df(spark, [text]),
        create_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
    ).collect()
    (span,) = row.overlap.spans
    assert text[span.start : span.end] == BENCHMARK_ITEM.upper()
    assert (span.start_word, span.end_word, row.overlap.longest_match) == (2, 14, 12)


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = create_documents_df(spark, ["x one two", "three y"]).coalesce(1)
    rows = find_overlaps(
        docs_df, create_benchmark_df(spark, [(1, "one two three")])
    ).collect()
    assert [row.overlap.n_hit for row in rows] == [0, 0]


def test_removes_all_overlaps_and_drops_heavily_contaminated_documents(spark):
    clean_text = generate_text(1, 40)
    halves = ("one two three four five", "six seven eight nine ten")
    texts = [
        clean_text,
        f"{clean_text} {halves[0]} {BENCHMARK_ITEM} {halves[1]}",
        f"see {BENCHMARK_ITEM}",
        None,
        "",
        clean_text,
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts, [0, 1, 2, 3, None, 0])
    )
    benchmark_df = create_benchmark_df(
        spark, [(None, BENCHMARK_ITEM), (1, None), (2, "")]
    )
    decontaminated_df = remove_overlaps(docs_df, benchmark_df)
    rows = decontaminated_df.collect()
    redacted_text = f"{clean_text} {halves[0]} […] {halves[1]}"
    assert [row.text for row in rows] == [
        clean_text,
        redacted_text,
        None,
        "",
        clean_text,
    ]
    assert decontaminated_df.columns == docs_df.columns and all(
        map(keeps_clashing_columns, rows)
    )
    assert (
        find_overlaps(decontaminated_df, benchmark_df)
        .filter("overlap.n_hit > 0")
        .isEmpty()
    )
    assert "Exchange" not in physical_plan(decontaminated_df)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_automata_are_built_on_executors(spark, monkeypatch, shard_bytes):
    original_init = SuffixAutomaton.__init__

    def init_with_task_check(*args):
        if TaskContext.get() is None:
            raise AssertionError("an automaton was built outside a task")
        original_init(*args)

    monkeypatch.setattr(SuffixAutomaton, "__init__", init_with_task_check)
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(6)]
    texts = [f"{generate_text(99, 30)} {text}" for _, text in items]
    overlaps_df = find_overlaps(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
    )
    counts_df = overlaps_df.orderBy("doc_id").select(
        "overlap.n_words", "overlap.n_hit", "overlap.item_ids"
    )
    assert table_to_rows(counts_df) == list(brute_force_contamination(texts, items))


def test_handles_empty_inputs(spark):
    assert (
        find_overlaps(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).count()
        == 0
    )
    (row,) = find_overlaps(
        create_documents_df(spark, [BENCHMARK_ITEM]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.overlap.n_words, row.overlap.n_hit) == (12, 0)


def test_benchmark_overlaps_query_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(
        *table_to_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    )
    items = table_to_rows(run_sql(data_dir, "SELECT item_id, text FROM benchmark"))
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, (n_words, n_matched, item_ids) in zip(
            doc_ids, brute_force_contamination(texts, items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        benchmark_overlaps(spark, data_dir).drop("longest_match"), expected
    )
