import random

import pytest
from pyspark.sql import functions as F

from taktwerk.operators import ranking
from taktwerk.operators.lookup import BROADCAST_LIMIT_SETTING, lookup
from taktwerk.operators.sampling import head_sample, train_test_split
from taktwerk.runtime.session import create_local_dataframe, temporary_settings
from tests.compare import assert_same_rows, table_to_rows


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_number_handles_skew_and_sorts_nulls_last(spark, many_partitions):
    values = (
        ["hot"] * 3000
        + [f"v{n}" for n in range(1000)]
        + ["\uff5e", "\U0001f527", None, None]
    )
    shuffled = random.Random(1).sample(values, len(values))
    df = create_local_dataframe(
        spark, [(value,) for value in shuffled], "v string"
    ).repartition(8)
    numbered_df = ranking.with_row_number(df, ["v"])
    sorted_values = sorted(values[:-2]) + [None, None]
    assert_same_rows(numbered_df, zip(sorted_values, range(1, len(values) + 1)))
    assert largest_partition_share(numbered_df) < 0.3


def test_running_total_accumulates_across_slices(spark):
    rows = [(key, value, value % 3 + 1) for key in "ab" for value in range(-20, 20)]
    df = create_local_dataframe(spark, rows, "key string, value int, n int")
    totals_df = ranking.with_running_total(
        df, ["key"], F.expr("value div 7"), ["value"], "n"
    )
    weights = [n for key, _, n in rows if key == "a"]
    assert_same_rows(
        totals_df, [(*row, sum(weights[: row[1] + 21]), sum(weights)) for row in rows]
    )


def test_nth_smallest_handles_full_bigint_range(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_SORTABLE_ROWS", 5)
    values = [-(2**63), *range(-50, 50), 2**40, 2**63 - 1]
    df = create_local_dataframe(
        spark, [(value,) for value in reversed(values)], "v bigint"
    )
    for n in (1, 60, len(values)):
        assert ranking.nth_smallest(df, ["v"], n).v == values[n - 1]
    assert ranking.nth_smallest(df, ["v"], len(values) + 1) is None


def test_head_sample_returns_lowest_positions(spark):
    df = spark.range(100, 0, -7)
    assert_same_rows(head_sample(df, "id", 2), [(2,), (9,)])
    assert head_sample(df, "id", 1000).count() == df.count()


def test_split_is_exact_uniform_and_deterministic(spark):
    def get_test_ids(df, seed):
        split_df = train_test_split(df, ["id"], 0.9, seed)
        return {n for n, split in table_to_rows(split_df) if split == "test"}

    df = spark.range(60_005)
    test_ids = get_test_ids(df, seed=1)
    assert len(test_ids) == 60_005 - 54_004
    assert get_test_ids(df.repartition(3), seed=1) == test_ids
    assert len(get_test_ids(df, seed=2) & test_ids) < len(test_ids) / 5
    for get_bucket in (lambda n: n // 6001, lambda n: n % 10):
        assert all(
            500 < sum(get_bucket(n) == bucket for n in test_ids) < 700
            for bucket in range(10)
        )


@pytest.mark.parametrize(
    ("n", "share", "n_train"), [(1, 0.9, 0), (100, 0.29, 29), (5, 1, 5)]
)
def test_train_size_rounds_down_without_float_error(spark, n, share, n_train):
    split_df = train_test_split(spark.range(n), ["id"], share)
    assert split_df.filter("split = 'train'").count() == n_train


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_salts_skewed_keys_above_broadcast_limit(spark, many_partitions, how):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 != 0 THEN id % 5000 END AS key"
    facts_df = spark.range(30_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(3000).selectExpr("id AS key", "string(id) AS label")
    expected = table_to_rows(facts_df.join(lookup_df, "key", how))
    assert_same_rows(lookup(facts_df, lookup_df, ["key"], how), expected)
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        joined_df = lookup(facts_df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, expected)
        assert largest_partition_share(joined_df) < 0.25


def test_salted_join_preserves_columns_of_any_name_and_type(spark):
    facts_df = spark.range(3).selectExpr(
        "id", "id AS _salt", "id AS salt_", "map(id, 1) AS tags"
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        joined_df = lookup(facts_df, spark.range(2), ["id"], "inner")
    assert sorted(map(tuple, joined_df.collect())) == [
        (n, n, n, {n: 1}) for n in range(2)
    ]
