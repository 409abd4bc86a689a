"""Exact-size sampling. Each function finds a cutoff and applies it per row, without a shuffle."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.names import quoted
from taktwerk.operators.ranking import nth_smallest

TRAIN, TEST = "train", "test"


def head_sample(df: DataFrame, order_by: str, n: int | None) -> DataFrame:
    """Return the first ``n`` rows by a unique integer column, or all if fewer or ``n`` is None.

    That column is scanned several times, so ``df`` should be a stored table.
    """
    if n is None:
        return df
    if n < 1:
        raise ValueError("the sample must have at least one row")
    cutoff_row = nth_smallest(df, [order_by], n)
    return (
        df
        if cutoff_row is None
        else df.filter(F.col(quoted(order_by)) <= cutoff_row[0])
    )


def train_test_split(
    df: DataFrame, id_columns: Sequence[str], train_share: float = 0.9, seed: int = 0
) -> DataFrame:
    """Add ``split``: ``train`` for exactly floor(train_share * n) random rows, otherwise ``test``.

    Rows are selected by a hash of the seed and their unique, non-null IDs, so the split is
    deterministic regardless of input order, partitioning and task retries.
    """
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must be from 0 to 1")
    order_by = ["_lot", *id_columns]
    hashed_df = df.withColumn(
        "_lot", F.xxhash64(F.lit(seed).cast("bigint"), *map(quoted, id_columns))
    )
    cutoff_row = nth_smallest(
        hashed_df, order_by, lambda n_rows: int(Fraction(str(train_share)) * n_rows)
    )
    is_train = F.lit(False)
    if cutoff_row is not None:
        dtypes = dict(hashed_df.dtypes)
        cutoff_literals = [
            F.lit(cutoff_row[name]).cast(dtypes[name]).alias(name) for name in order_by
        ]
        is_train = F.struct(*map(quoted, order_by)) <= F.struct(*cutoff_literals)
    return hashed_df.withColumn("split", F.when(is_train, TRAIN).otherwise(TEST)).drop(
        "_lot"
    )
