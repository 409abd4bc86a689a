"""Split a table into consecutive loads for an incremental job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_loads_by_time(
    df: DataFrame, column: str, cuts: Sequence[str]
) -> dict[str, DataFrame]:
    """Split ``df`` at each cutoff, keyed by load ID. Null timestamps go into the first load.

    Cutoffs are cast to the column's type, so include a UTC offset for timezone-aware columns.
    """
    time_col = F.col(column)
    time_type = df.schema[column].dataType
    loads = {}
    for start, end in zip([None, *cuts], [*cuts, None]):
        load_df = df
        if start:
            load_df = load_df.filter(time_col >= F.lit(start).cast(time_type))
        if end:
            load_df = load_df.filter(
                (time_col < F.lit(end).cast(time_type)) | time_col.isNull()
            )
        loads[f"{column} {start or ''}..{end or ''}"] = load_df
    return loads
