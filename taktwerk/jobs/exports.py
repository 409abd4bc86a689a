"""Export warehouse master lists, purchasing views and column lists as UTF-8 CSV."""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.operators.masters import PAGE_SIZE, with_page_labels
from taktwerk.operators.transforms import extract, format_zoned_times, greatest_per_key
from taktwerk.runtime.filesystem import FileSystem
from taktwerk.runtime.session import create_local_dataframe
from taktwerk.sources.csv_files import write_csv
from taktwerk.sources.state import StateStore

AUDIT_TIME_COLUMNS = ("registered_at", "updated_at", "fixed_at")
SITE_VIEWS = ("unordered", "unreceived", "ordered", "purchased", "recent_receipts")

CURRENT_ITEMS = "items"
ITEMS_WITHOUT_CODE = "without_code"
_ITEM_DEDUP_ORDER = ("updated_at", "unit_price", "supplier_site_code", "product_name")


def export_master(
    df: DataFrame, output_dir: str, page_size: int = PAGE_SIZE, style: str = "doubled"
) -> DataFrame:
    """Overwrite ``output_dir`` with a sorted, page-labelled master list and return it."""
    paginated_df = with_page_labels(df, page_size, style)
    write_csv(paginated_df, output_dir)
    return paginated_df


def export_view(
    view: DataFrame,
    output_dir: str,
    equality_filters: Mapping[str, object] | None = None,
    time_columns: Sequence[str] = AUDIT_TIME_COLUMNS,
    zone: str = "UTC",
) -> DataFrame:
    """Filter a view, format its audit timestamps, overwrite ``output_dir`` and return the rows."""
    export_df = format_zoned_times(
        extract(view, equality_filters or {}), time_columns, zone
    )
    write_csv(export_df, output_dir)
    return export_df


def export_site(
    records: DataFrame,
    site: str,
    output_dir: str,
    views: Sequence[str] = SITE_VIEWS,
    zone: str = "UTC",
) -> DataFrame:
    """Overwrite ``output_dir`` with one delivery site's rows in a single pass and return them.

    Output is partitioned as ``view=<name>``. Views with no rows for the site get a header-only CSV.
    """
    site_df = extract(records, {"delivery_site": site}).filter(
        F.col("source_view").isin(*views)
    )
    export_df = format_zoned_times(site_df, AUDIT_TIME_COLUMNS, zone)
    write_csv(
        export_df.withColumn("view", F.col("source_view")),
        output_dir,
        partition_by=["view"],
    )
    written_dirs = FileSystem(records.sparkSession, output_dir).names(output_dir)
    for partition_dir in {f"view={view}" for view in views}.difference(written_dirs):
        write_csv(export_df.limit(0), posixpath.join(output_dir, partition_dir))
    return export_df


def export_column_list(table: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the ordered column names; return them with their positions."""
    columns_df = create_local_dataframe(
        table.sparkSession,
        [(name, position) for position, name in enumerate(table.columns, start=1)],
        "column_name string, ordinal_position int",
    )
    write_csv(
        columns_df.coalesce(1).selectExpr("column_name AS COLUMN_NAME"), output_dir
    )
    return columns_df


def upsert_items(store: StateStore, load_id: str, priced_goods: DataFrame) -> None:
    """Upsert changed warehouse rows into the ``items`` table, keyed by item code.

    Keeps the row with the latest ``updated_at``, breaking ties by greatest price, supplier site and
    name. Rows with a null code are quarantined in ``without_code``. Idempotent per ``load_id``.
    """
    if store.has_load(load_id):
        return
    valid_df = priced_goods.filter("item_code IS NOT NULL").select(
        "item_code", *_ITEM_DEDUP_ORDER
    )
    item_versions = store.including(CURRENT_ITEMS, valid_df)
    update = store.begin()
    update.replace(
        CURRENT_ITEMS, greatest_per_key(item_versions, ["item_code"], _ITEM_DEDUP_ORDER)
    )
    update.append(ITEMS_WITHOUT_CODE, priced_goods.filter("item_code IS NULL"))
    update.commit(load_id)
