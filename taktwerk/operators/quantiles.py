"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's values in one task's memory. This module counts equal values
before the shuffle and computes cumulative counts over slices of the value range. For integers such
as milliseconds, a slice has at most about a million rows regardless of group size. Other numeric
types can be arbitrarily dense in any interval, so they are sliced by range partitioning.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from taktwerk.operators.ranking import (
    range_partition_and_sort,
    with_running_total,
    spread,
)

_VALUES_PER_SLICE = 2**20
_MAX_DECIMALS = 9


def value_counts(
    df: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Return the row count ``n`` for each group and non-null ``value``.

    With ``n_tasks``, rows are repartitioned before counting, which suits high-cardinality values.
    """
    non_null_df = spread(df.filter("value IS NOT NULL"), [*keys, "value"], n_tasks)
    return non_null_df.groupBy(*keys, "value").agg(F.expr("count(*) AS n"))


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute exact quantiles per group from :func:`value_counts` output. Keys must be non-null.

    Each row has ``n_rows``, ``smallest``, ``mean`` and ``largest``, plus three columns per named
    quantile q. ``<name>`` is interpolated linearly at position q * (n - 1) of the n sorted values.
    ``<name>_floor`` and ``<name>_ceil`` are the values on either side of that position.

    Integer values use exact decimal arithmetic, and only the result is cast to double.
    """
    bound_exprs, interpolation_exprs = [], []
    for name, quantile in quantiles.items():
        position = f"{_decimal_literal(quantile)} * (total - 1)"
        bound_exprs += [
            f"min(if(so_far > bigint({rounding}({position})), value, NULL)) AS {name}_{rounding}"
            for rounding in ("floor", "ceil")
        ]
        fraction = f"({_decimal_literal(quantile)} * (n_rows - 1)) % 1"
        offset = f"{fraction} * {name}_ceil - {fraction} * {name}_floor"
        interpolation_exprs.append(f"double({name}_floor + ({offset})) AS {name}")

    slice_expr = F.expr(f"floor(value / {_VALUES_PER_SLICE})")
    if not isinstance(counts.schema["value"].dataType, IntegralType):
        counts = range_partition_and_sort(counts, [*keys, "value"], n_tasks)
        slice_expr = F.col("_range")
    return (
        with_running_total(
            counts, keys, slice_expr, ["value"], weight="n", n_tasks=n_tasks
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("min(value) AS smallest"),
            F.expr("sum(double(value) * n) / sum(n) AS mean"),
            F.expr("max(value) AS largest"),
            *map(F.expr, bound_exprs),
        )
        .selectExpr("*", *interpolation_exprs)
    )


def _decimal_literal(quantile: float) -> str:
    """Format a quantile as a SQL decimal literal, so 0.01 is exact and not the nearest double."""
    decimal_value = Decimal(str(quantile))
    if (
        not 0 <= decimal_value <= 1
        or decimal_value.as_tuple().exponent < -_MAX_DECIMALS
    ):
        raise ValueError(
            f"a quantile is from 0 to 1, with at most {_MAX_DECIMALS} decimals"
        )
    return f"{decimal_value:f}BD"
