from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from taktwerk.llm.batches import bounded_slices, rebatch_by_key
from taktwerk.llm.columns import replace_spans, prefix_scan
from taktwerk.llm.frames import sample_training_rows
from taktwerk.runtime.session import create_local_dataframe


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(1, n + 1)) for n in (0, 1, 2, 3, 7, 8, 9, 100)]
    df = create_local_dataframe(spark, [(values,) for values in arrays], "v array<int>")
    sums = [row[0] for row in df.select(prefix_scan(F.col("v"))).collect()]
    assert sums == [list(accumulate(values)) for values in arrays]


def test_replace_spans_uses_code_point_offsets_and_merges_overlaps(spark):
    cases = [
        ("a😀bcdé", [(1, 2), (4, 6)], "a#bc#"),
        ("abcdefgh", [(0, 5), (1, 2), (5, 6)], "#gh"),
        ("x\ufeffy", [(0, 1)], "#\ufeffy"),
        ("same", [], "same"),
        (None, [], None),
    ]
    df = create_local_dataframe(
        spark, cases, "t string, s array<struct<start:int,end:int>>, want string"
    )
    for actual, expected in df.select(
        replace_spans(F.col("t"), F.col("s"), "#"), "want"
    ).collect():
        assert actual == expected


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(3000).selectExpr(
        "string(id) AS text", "if(id < 5, 'rare', 'usual') AS lang"
    )
    sample = sample_training_rows(df.union(df.limit(5)), 100, "lang").collect()
    assert sum(row.lang == "usual" for row in sample) == 50
    assert sum(row.lang == "rare" for row in sample) == 5
    assert set(sample) == set(
        sample_training_rows(df.repartition(5), 100, "lang").collect()
    )


def test_training_sample_deduplicates_without_dropping_classes(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "string(id % 7) AS text", "'copied' AS lang"
    )
    distinct_df = spark.range(1000).selectExpr("string(id) AS text", "'varied' AS lang")
    sample_df = sample_training_rows(duplicates_df.union(distinct_df), 40, "lang")
    assert dict(sample_df.groupBy("lang").count().collect()) == {
        "copied": 7,
        "varied": 20,
    }
    assert sample_training_rows(duplicates_df, 40).count() == 7


def test_training_sample_covers_all_classes_with_one_row_per_class(spark):
    df = spark.range(60_000).selectExpr("string(id) AS text", "string(id % 60) AS lang")
    assert sample_training_rows(df, 60, "lang").select("lang").distinct().count() == 60


def test_slices_respect_size_limit_and_isolate_oversized_rows():
    slices = bounded_slices(np.array([4, 4, 30, 1, 9, 1]), 10)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch([keys], ["k"]) for keys in ([1, 2], [2, 2], [2, 3, 3], [4])
    ]
    tables = rebatch_by_key(batches, "k")
    assert [table["k"].to_pylist() for table in tables] == [
        [1],
        [2, 2, 2, 2],
        [3, 3, 4],
    ]
