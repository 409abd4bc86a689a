"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktwerk.llm.columns import nested_literal

_HASH_RANGE = 1 << 40
_OVERSAMPLING = 2
_EXTRA_SAMPLE_ROWS = 32


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that collides with no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name = f"_{base_name}"
    return base_name


def sample_training_rows(
    df: DataFrame, max_rows: int, balanced_by: str | None = None
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows.

    ``balanced_by`` names a string label column to stratify by; each class gets an equal quota of at
    least one row. Sampling fractions use each class's approximate distinct count, so duplicates do
    not displace other rows. Only about twice the requested number of distinct rows is shuffled.
    """
    label = F.col(balanced_by) if balanced_by else F.lit("")
    row_hash = F.xxhash64(*df.columns)
    class_sizes = dict(
        df.groupBy(label).agg(F.approx_count_distinct(row_hash, 0.1)).collect()
    )
    quota = max(1, max_rows // max(1, len(class_sizes)))
    fractions = {
        name: (_OVERSAMPLING * quota + _EXTRA_SAMPLE_ROWS) / size
        for name, size in class_sizes.items()
    }
    sample_key = F.pmod(row_hash, F.lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = df.filter(
        sample_key < nested_literal(fractions, "map<string, double>")[label]
    ).distinct()
    if not balanced_by:
        return sampled.orderBy(sample_key).limit(quota)
    rank_col = unique_column_name(df, "rank")
    ranked = sampled.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(label).orderBy(sample_key))
    )
    return ranked.filter(F.col(rank_col) <= quota).drop(rank_col)
