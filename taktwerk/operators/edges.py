"""Rising edge detection for binary signals.

The levels of up to 64 signals are packed into two bitmasks per sample, ``high`` (exactly 1) and
``low`` (0 or null). Only one narrow row per sample is shuffled, and a bitwise AND of adjacent masks
detects the rising edges of all signals at once.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taktwerk.functions.literals import array_literal, sql_string_literal
from taktwerk.functions.names import quoted
from taktwerk.operators.lookup import lookup
from taktwerk.operators.timeline import BY_TIME, SlicingStrategy, Timeline
from taktwerk.runtime.scratch import materialize

_BANK_SIZE = 64
_ALL_BITS = -1


def normalize_signals(samples: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Cast levels to tinyint and fill nulls with 0. Levels other than 0 and 1 are preserved."""
    level_exprs = {
        name: f"coalesce(tinyint({quoted(name)}), 0Y) AS {quoted(name)}"
        for name in signals
    }
    return samples.selectExpr(
        *[level_exprs.get(name, quoted(name)) for name in samples.columns]
    )


def last_samples(
    samples: DataFrame,
    timeline: Timeline = BY_TIME,
    n: int = 1,
    separately_for: Sequence[str] = (),
) -> DataFrame:
    """Return the last ``n`` distinct timestamped samples per machine and ``separately_for`` group.

    Ranking sorts every row a task reads. Unless the timeline is fitted to a small dataset, an
    eager pass first finds the end of each timeline so that only those samples are ranked.
    """
    samples = samples.filter("ts IS NOT NULL")
    if timeline.slicing is not SlicingStrategy.WHOLE or timeline.n_tasks:
        samples = _get_tail_candidates(
            samples, timeline, n, [*timeline.keys, *separately_for]
        )
    group_window = Window.partitionBy(*timeline.keys, *separately_for)
    newest_first = group_window.orderBy(*map(F.desc, timeline.order))
    rank = F.row_number() if n == 1 else F.dense_rank()
    latest = (
        samples.withColumn("_age", rank.over(newest_first))
        .filter(f"_age <= {n}")
        .drop("_age")
    )
    return latest if n == 1 else latest.distinct()


def deduplicate_samples(samples: DataFrame, slice_window: WindowSpec) -> DataFrame:
    """Drop duplicate samples, reusing the sort that the slice window already requires."""
    is_first = F.row_number().over(slice_window) == F.rank().over(slice_window)
    return samples.withColumn("_first", is_first).filter("_first").drop("_first")


def detect_rising_edges(
    samples: DataFrame,
    signals: Sequence[str],
    timeline: Timeline = BY_TIME,
    debounce: int = 1,
    *,
    is_new: Column | None = None,
    absent: str | None = None,
    eager: bool = False,
) -> DataFrame:
    """Return one row per sample and signal where the level changes from exactly 0 to exactly 1.

    Null levels and the level before a machine's first sample are treated as 0. Samples without a
    timestamp are ignored, and duplicate samples count once.

    Args:
        samples: The timeline's columns and one level column per signal.
        signals: The level columns to check.
        timeline: The sample ordering, ideally fitted to ``samples``.
        debounce: Number of consecutive samples that must be 1 for an edge to count. The edge
            keeps the position and timestamp of the first of them.
        is_new: If given, only edges confirmed by a sample matching this condition are returned.
            The other samples are context from earlier runs.
        absent: A column listing the signals missing from the sample's delivery. These signals
            keep their previous level through that delivery instead of dropping to 0.
        eager: Sort the slices immediately and checkpoint the edge and boundary samples.
            Otherwise slices are sorted twice, for edges within slices and for edges across them.

    Returns:
        The timeline's columns and ``signal``.
    """
    if debounce < 1:
        raise ValueError("debounce must be at least 1")
    packed = timeline.slice_samples(
        _pack_signal_bitmasks(samples, signals, timeline, is_new, absent)
    )
    bank_keys = ["bank", *timeline.delivery, "recorded"] if absent else ["bank"]
    # Bank and run may be constants. Spark drops constant window keys, which would add a shuffle.
    packed = timeline.spread(
        packed, [name for name in timeline.slice_columns if name != "run_no"]
    )
    slice_window = timeline.in_slice(timeline.position, separately_for=bank_keys)
    if debounce > 1 and timeline.has_copies:
        packed = deduplicate_samples(packed, slice_window)

    if timeline.slicing is SlicingStrategy.WHOLE and not absent:
        masks = packed.withColumn(
            "rises", _rise_mask(slice_window, debounce, low_before=_ALL_BITS)
        )
    else:
        ffill_signals = signals if absent else None
        masks = _compute_rise_masks(
            packed, slice_window, timeline, debounce, ffill_signals, eager
        )
    edges = _explode_signals(masks.filter("rises != 0"), signals).filter(
        "getbit(rises, bit) = 1"
    )
    return edges.select(*timeline.columns, "signal")


def _get_tail_candidates(
    samples: DataFrame, timeline: Timeline, n: int, group_cols: Sequence[str]
) -> DataFrame:
    """Return a superset of each group's last ``n`` samples without sorting the samples.

    Slices are never empty, so the last ``n - 1`` slices and the end of the preceding one suffice.
    """
    position = F.col(timeline.position[0])
    slice_id = timeline.fixed_slice(timeline.position[0])
    newest_first = Window.partitionBy(*group_cols).orderBy(
        *map(F.desc, [*timeline.delivery, "_slice"])
    )
    # A hashed join key is null-safe, and a collision only adds extra candidates.
    last_slices = (
        samples.withColumn("_slice", slice_id)
        .groupBy(*dict.fromkeys([*group_cols, *timeline.delivery, "_slice"]))
        .agg(F.max(position).alias("_end"))
        .withColumn("_age", F.row_number().over(newest_first))
        .filter(f"_age <= {n}")
        .select(
            F.xxhash64(*group_cols, *timeline.delivery, "_slice").alias("_key"),
            F.expr(f"if(_age = {n}, _end, NULL) AS _from"),
        )
    )
    keyed = samples.withColumn(
        "_key", F.xxhash64(*group_cols, *timeline.delivery, slice_id)
    )
    candidates = lookup(keyed, last_slices, ["_key"], "inner")
    candidates = candidates.filter(
        F.col("_from").isNull() | (position >= F.col("_from"))
    )
    if timeline.slicing is SlicingStrategy.BALANCED:
        # A fixed slice can be arbitrarily large here, so partition by sample to avoid skew.
        sample_hash = F.xxhash64("_key", *timeline.position, F.spark_partition_id())
        candidates = candidates.withColumn("_key", sample_hash)
    # Repartition: in a time-ordered log, one task would read the last slices of all machines.
    return timeline.spread(candidates, ["_key"]).drop("_key", "_from")


def _compute_rise_masks(
    packed: DataFrame,
    slice_window: WindowSpec,
    timeline: Timeline,
    debounce: int,
    ffill_signals: Sequence[str] | None,
    eager: bool,
) -> DataFrame:
    """Compute the ``rises`` bitmask within each slice, or across slices for boundary samples."""
    # Within a slice the mask is null where a neighbour is in another slice. Only those samples
    # and their neighbours need to be shuffled across slices.
    near_start = F.lag("low", debounce).over(slice_window).isNull()
    near_end = F.lead("low", debounce).over(slice_window).isNull()
    flagged = packed.withColumns(
        {
            "rises": _rise_mask(slice_window, debounce),
            "at_border": near_start | near_end,
        }
    )
    if eager:
        flagged = materialize(flagged.filter("at_border OR rises != 0").drop("slice"))

    boundary_rows = flagged.filter("at_border")
    partition_col = "bank"
    if ffill_signals is not None:
        boundary_rows = _explode_recorded_signals(boundary_rows, ffill_signals)
        partition_col = "signal"
    boundary_window = Window.partitionBy(*timeline.keys, partition_col).orderBy(
        *timeline.order
    )
    boundary_masks = (
        boundary_rows.withColumn(
            "stitched", _rise_mask(boundary_window, debounce, low_before=_ALL_BITS)
        )
        .filter("rises IS NULL")
        .select(*timeline.columns, "bank", F.col("stitched").alias("rises"))
    )
    return flagged.select(boundary_masks.columns).unionByName(boundary_masks)


def _pack_signal_bitmasks(
    samples: DataFrame,
    signals: Sequence[str],
    timeline: Timeline,
    is_new: Column | None,
    absent: str | None,
) -> DataFrame:
    """Pack signal levels into bitmasks, with one row per sample and bank of signals."""
    predicates = {"high": "{level} <=> 1", "low": "coalesce({level}, 0) = 0"}
    if absent:
        predicates["recorded"] = f"array_contains({absent}, {{name}}) IS NOT TRUE"

    def build_mask_sql(predicate: str, bank: Sequence[str]) -> str:
        bits = [
            predicate.format(level=quoted(name), name=sql_string_literal(name))
            for name in bank
        ]
        shifted = [
            f"shiftleft(bigint({bit}), {offset})" for offset, bit in enumerate(bits)
        ]
        return " | ".join(shifted) or "0L"

    banks = [
        [
            f"{bank_no} AS bank",
            *(
                f"{build_mask_sql(predicate, bank)} AS {name}"
                for name, predicate in predicates.items()
            ),
        ]
        for bank_no, bank in enumerate(list(batched(signals, _BANK_SIZE)) or [()])
    ]
    structs = ", ".join(f"struct({', '.join(fields)})" for fields in banks)
    return samples.select(
        *timeline.columns,
        (F.lit(True) if is_new is None else is_new).alias("is_new"),
        *map(F.expr, banks[0] if len(banks) == 1 else [f"inline(array({structs}))"]),
    )


def _rise_mask(
    window: WindowSpec, debounce: int, low_before: int | None = None
) -> Column:
    """Return a bitmask of signals that go from low to high for ``debounce`` consecutive samples."""
    new_high = F.expr("if(is_new, high, 0L)")
    high_masks = [F.col("high")] * (debounce - 1) + [new_high]
    lead_masks = [
        F.lead(high, offset).over(window)
        for offset, high in enumerate(high_masks)
        if offset
    ]
    return reduce(
        Column.bitwiseAND,
        [F.lag("low", 1, low_before).over(window), high_masks[0], *lead_masks],
    )


def _explode_signals(packed: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Explode each bank into one row per signal, adding ``signal`` and its ``bit`` position."""
    banks = array_literal(batched(signals, _BANK_SIZE), "array<string>")
    return packed.select(
        "*", F.posexplode(F.get(banks, F.col("bank"))).alias("bit", "signal")
    )


def _explode_recorded_signals(packed: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Explode to one row per recorded signal, so windows skip deliveries that lack the signal."""
    return (
        _explode_signals(packed, signals)
        .filter("getbit(recorded, bit) = 1")
        .withColumn("high", F.expr("high & shiftleft(1L, bit)"))
    )
