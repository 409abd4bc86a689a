"""Daily statistics and alerts from a stream of series rows ``(*keys, time, value)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taktwerk.operators.trim import SERIES_KEYS, filter_outside_bands, with_day
from taktwerk.runtime.scratch import materialize
from taktwerk.sources.state import StateStore, Update, collect_distinct_days
from taktwerk.streaming.batches import start_append_stream, start_update_stream

DAILY_STATS_TABLE = "daily_figures"

_SINGLE_ROW_STATS_EXPRS = (
    "1L AS n_cycles",
    "value AS min_ms",
    "value AS max_ms",
    "double(value) AS total_ms",
)


def stream_daily_stats(
    series: DataFrame,
    store: StateStore,
    keys: Sequence[str] = SERIES_KEYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``daily_figures`` table: count, min, max, sum and mean per series and day.

    Rows are aggregated by event date, however late they arrive. Each batch is merged into only the
    affected day partitions, so no watermark is needed and no state is held in memory.
    """
    group_keys = [*keys, "day"]

    def merge_stats(stats: DataFrame) -> DataFrame:
        return stats.groupBy(group_keys).agg(
            F.expr("sum(n_cycles) AS n_cycles"),
            F.expr("min(min_ms) AS min_ms"),
            F.expr("sum(total_ms) / sum(n_cycles) AS mean_ms"),
            F.expr("max(max_ms) AS max_ms"),
            F.expr("sum(total_ms) AS total_ms"),
        )

    def apply_batch(batch: DataFrame, update: Update) -> None:
        batch_stats = materialize(
            merge_stats(
                with_day(batch).selectExpr(*group_keys, *_SINGLE_ROW_STATS_EXPRS)
            )
        )
        days = collect_distinct_days(batch_stats)
        update.replace_days(
            DAILY_STATS_TABLE,
            merge_stats(store.including(DAILY_STATS_TABLE, batch_stats, days)),
            days,
        )

    return start_update_stream(series, store, apply_batch, interval)


def stream_alerts(
    series: DataFrame,
    bands: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    keys: Sequence[str] = SERIES_KEYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rows outside their series' band to a Parquet table. Series without one never alert."""
    return start_append_stream(
        filter_outside_bands(series, bands, keys), output_dir, checkpoint_dir, interval
    )
