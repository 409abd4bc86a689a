"""Trim outliers from stored cycle times, for a whole directory or incrementally by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktwerk.operators.lookup import LookupTable
from taktwerk.operators.trim import (
    SERIES_KEYS,
    QuantileBand,
    cycles_to_series,
    trim_daily,
    with_day,
)
from taktwerk.runtime.filesystem import require_disjoint_paths
from taktwerk.runtime.scratch import save_table, temporary_folder
from taktwerk.sources.series_files import (
    PLANT_ENCODING,
    TRIMMED_LAYOUT,
    TRIMMED_PREFIX,
    read_series,
    write_series,
)
from taktwerk.sources.state import StateStore, collect_distinct_days

ALL_ROWS, KEPT_ROWS = "durations", "trimmed"


def trim_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    band: QuantileBand = QuantileBand(),
    encoding: str = PLANT_ENCODING,
) -> None:
    """Trim the cycle-time series in ``input_dir`` and overwrite ``output_dir`` with the result.

    Non-CSV files are ignored. Each series' output name is prefixed with ``pre``.
    """
    require_disjoint_paths(spark, input_dir, output_dir)
    cycles = read_series(spark, input_dir, encoding=encoding)
    with temporary_folder(spark, "series") as scratch_dir:
        series = save_table(cycles_to_series(cycles), scratch_dir)
        write_series(
            trim_daily(series, band),
            output_dir,
            TRIMMED_LAYOUT,
            encoding,
            TRIMMED_PREFIX,
        )


def refresh_trim(
    store: StateStore,
    load_id: str,
    series: DataFrame,
    band: QuantileBand = QuantileBand(),
) -> None:
    """Append a batch of series rows and re-trim only the affected (series, day) groups.

    A late-arriving row shifts its day's quantile bounds, which can exclude a retained row or
    restore an excluded one, so untrimmed rows are stored too. In the ``trimmed`` table, ``load_no``
    is the last load that affected the row's series and day. Idempotent per ``load_id``.
    """
    if store.has_load(load_id):
        return
    new_df = with_day(series)
    group_keys = [*SERIES_KEYS, "day"]
    affected_groups = LookupTable(
        new_df.groupBy(group_keys).agg(F.lit(True).alias("touched")), group_keys
    )
    days = collect_distinct_days(affected_groups.rows)

    combined_df = store.including(ALL_ROWS, new_df, days)
    affected_df = (
        affected_groups.join_to(combined_df, "inner").select(new_df.columns).drop("day")
    )
    trimmed_df = with_day(trim_daily(affected_df, band)).withColumn(
        "load_no", F.lit(store.next_run_no)
    )
    stored_df = store.read(KEPT_ROWS, days)
    if stored_df is not None:
        trimmed_df = trimmed_df.unionByName(
            affected_groups.join_to(stored_df).filter("touched IS NULL").drop("touched")
        )

    update = store.begin()
    update.append_by_day(ALL_ROWS, new_df)
    update.replace_days(KEPT_ROWS, trimmed_df, days)
    update.commit(load_id)
