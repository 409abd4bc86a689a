"""Queries on the purchasing views. Each export writes its CSV and returns the rows written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from taktwerk.jobs.exports import (
    CURRENT_ITEMS,
    export_column_list,
    export_master,
    export_site,
    export_view,
    upsert_items,
)
from taktwerk.operators.masters import (
    MASTER_LISTS,
    enrich_items,
    build_page_index,
    spend_by_category,
)
from taktwerk.operators.prices import check_prices
from taktwerk.operators.transforms import extract
from taktwerk.plans.loads import split_loads_by_time
from taktwerk.runtime.scratch import new_scratch_path
from taktwerk.sources.state import StateStore
from taktwerk.sources.tables import read_table


def item_master_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the item master sorted by item code, with a label for each 2,000-row page."""
    return _run_master_export(spark, data_dir, "item", output_dir)


def category_master_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the paginated category master, splitting each code into its three hierarchy IDs."""
    return _run_master_export(spark, data_dir, "category", output_dir)


def supplier_master_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the paginated supplier master."""
    return _run_master_export(spark, data_dir, "supplier", output_dir)


def maker_master_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the paginated maker master."""
    return _run_master_export(spark, data_dir, "maker", output_dir)


def site_purchasing_export(
    spark: SparkSession,
    data_dir: str,
    site: str = "Plant 01 Dock A",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a delivery site's requests, orders, purchases and receipts, one output per view."""
    records_df = read_table(spark, data_dir, "purchase_records")
    return export_site(records_df, site, output_dir or new_scratch_path(spark, "site"))


def unapproved_requests_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all requests pending approval, with audit timestamps formatted as strings."""
    records_df = read_table(spark, data_dir, "purchase_records")
    output_dir = output_dir or new_scratch_path(spark, "unapproved")
    return export_view(records_df, output_dir, {"source_view": "unapproved"})


def source_column_list(
    spark: SparkSession,
    data_dir: str,
    table: str = "priced_goods",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a table's column names in order, to check its schema before writing an extract."""
    source_df = read_table(spark, data_dir, table)
    return export_column_list(
        source_df, output_dir or new_scratch_path(spark, "columns")
    )


def item_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of item codes on each page of the item master."""
    return build_page_index(read_table(spark, data_dir, "priced_goods"), "item_code")


def item_master_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each item with its category, supplier site and maker names, where available."""
    join_keys = ("category_code", "supplier_site_code", "maker_code")
    goods_df = read_table(spark, data_dir, "priced_goods")
    items_df = goods_df.select("item_code", "product_name", "unit_price", *join_keys)
    master_tables = ("goods_categories", "supplier_sites", "makers")
    return enrich_items(
        items_df, *[read_table(spark, data_dir, name) for name in master_tables]
    )


def item_master_upsert(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[str] = ("2024-08-01T00:00:00Z",),
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert loads split on ``updated_at`` and return each item's current price and supplier."""
    store = StateStore(spark, state_dir or new_scratch_path(spark, "items"))
    goods_df = read_table(spark, data_dir, "priced_goods")
    for load_id, load_df in split_loads_by_time(goods_df, "updated_at", cuts).items():
        upsert_items(store, load_id, load_df)
    return store.read(CURRENT_ITEMS)


def site_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by delivery site, top-level category and currency."""
    records_df = read_table(spark, data_dir, "purchase_records")
    purchases_df = extract(records_df, {"source_view": "purchased"})
    return spend_by_category(purchases_df, read_table(spark, data_dir, "priced_goods"))


def purchase_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's price with the agreed price in effect on its request date."""
    orders_df = extract(
        read_table(spark, data_dir, "purchase_records"), {"source_view": "ordered"}
    )
    order_cols = (
        "request_id",
        "delivery_site",
        "item_code",
        "currency_code",
        "day",
        "quantity",
    )
    checked_df = check_prices(orders_df, read_table(spark, data_dir, "priced_goods"))
    return checked_df.select(
        *order_cols, "unit_price", "agreed_price", "status", "excess"
    )


def _run_master_export(
    spark: SparkSession, data_dir: str, master_name: str, output_dir: str | None
) -> DataFrame:
    source_table, transform = MASTER_LISTS[master_name]
    master_df = transform(read_table(spark, data_dir, source_table))
    return export_master(
        master_df, output_dir or new_scratch_path(spark, f"{master_name}-master")
    )
