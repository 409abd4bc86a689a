"""Master data and purchasing: paginated lists, enrichment and spend aggregation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktwerk.functions.codes import PAGE_LABELS, parse_code_levels, spreadsheet_label
from taktwerk.functions.times import to_utc_ntz
from taktwerk.operators.lookup import lookup
from taktwerk.operators.ranking import with_row_number
from taktwerk.operators.transforms import project

PAGE_SIZE = 2000


def item_list(priced_goods: DataFrame) -> DataFrame:
    """Select the item master columns."""
    columns = {
        "agreed_code": "item_code",
        "category": "category_code",
        "supplier_code": "supplier_site_code",
        "supplier_name": "supplier_name",
        "maker_code": "maker_code",
        "unit_code": "unit_code",
        "type_name": "maker_model",
        "product_name": "product_name",
        "unit_price": "unit_price",
    }
    return project(priced_goods, columns)


def category_list(goods_categories: DataFrame) -> DataFrame:
    """Select the category master columns: the code, plus the id and name of its three levels."""
    parsed = goods_categories.withColumns(parse_code_levels(F.col("category_code")))
    level_cols = [
        f"{level}_{suffix}"
        for level in ("large", "medium", "small")
        for suffix in ("id", "name")
    ]
    return parsed.selectExpr("category_code AS category_id", *level_cols)


def supplier_list(supplier_sites: DataFrame) -> DataFrame:
    """Select the supplier master columns."""
    columns = ("supplier_no", "supplier_name", "short_name", "site_name")
    return supplier_sites.selectExpr("supplier_site_code AS supplier_code", *columns)


def maker_list(makers: DataFrame) -> DataFrame:
    """Select the maker master columns."""
    return makers.select("maker_code", "maker_name")


# Maps each master list name to its source view and transform.
MASTER_LISTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "item": ("priced_goods", item_list),
    "category": ("goods_categories", category_list),
    "supplier": ("supplier_sites", supplier_list),
    "maker": ("makers", maker_list),
}


def paginate(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Sort by all columns, left to right with nulls last, and add a 1-based ``page_no``.

    Tied rows are identical, so pagination does not depend on the input order.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one row")
    numbered = with_row_number(df, df.columns, "_row_no")
    page_no = F.expr(f"(_row_no - 1) div {page_size} + 1")
    return numbered.withColumn("page_no", page_no).drop("_row_no")


def with_page_labels(
    df: DataFrame, page_size: int = PAGE_SIZE, style: str = "doubled"
) -> DataFrame:
    """Paginate and add ``pages``, the page label in ``doubled`` or ``spreadsheet`` style."""
    if style not in PAGE_LABELS:
        raise ValueError(
            f"the label style must be one of {sorted(PAGE_LABELS)}, not {style!r}"
        )
    label = PAGE_LABELS[style]("page_no")
    return paginate(df, page_size).withColumn("pages", label).drop("page_no")


def build_page_index(
    df: DataFrame, code_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate by ``code_col`` and return each page's unique label, row count and code range."""
    return (
        paginate(project(df, {"code": code_col}), page_size)
        .groupBy("page_no")
        .agg(
            spreadsheet_label("page_no").alias("label"),
            F.expr("count(*) AS n_rows"),
            F.expr("min(code) AS first_code"),
            F.expr("max(code) AS last_code"),
        )
    )


def enrich_items(
    items: DataFrame,
    categories: DataFrame,
    supplier_sites: DataFrame,
    makers: DataFrame,
) -> DataFrame:
    """Enrich items with category, site and maker names, and flag which codes matched.

    A master table may contain duplicate codes. Each is first deduplicated by code, keeping the
    minimum name, to prevent join fan-out.
    """
    lookup_specs = (
        (categories, "category_code", "small_name", "category_name", "category_known"),
        (
            supplier_sites,
            "supplier_site_code",
            "site_name",
            "site_name",
            "supplier_known",
        ),
        (makers, "maker_code", "maker_name", "maker_name", "maker_known"),
    )
    enriched, name_cols, flag_exprs = items, [], []
    for master, join_key, source_col, name_col, flag_col in lookup_specs:
        deduplicated = master.groupBy(join_key).agg(
            F.min(source_col).alias(name_col), F.lit(True).alias(flag_col)
        )
        enriched = lookup(enriched, deduplicated, [join_key])
        name_cols.append(name_col)
        flag_exprs.append(f"{flag_col} IS NOT NULL AS {flag_col}")
    return enriched.selectExpr(*items.columns, *name_cols, *flag_exprs)


def spend_by_category(purchases: DataFrame, priced_goods: DataFrame) -> DataFrame:
    """Total the lines and amount per delivery site, UTC month, top-level category and currency.

    Purchases are deduplicated. An item listed under several categories uses the minimum category id.
    Purchases are pre-aggregated per item, so a catch-all item code cannot skew the join.
    """
    group_cols = ["delivery_site", "month", "currency_code"]
    item_totals = (
        purchases.distinct()
        .withColumn(
            "month", F.trunc(F.to_date(to_utc_ntz(F.col("registered_at"))), "month")
        )
        .groupBy("item_code", *group_cols)
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(quantity * unit_price) AS amount"),
        )
    )
    large_id = parse_code_levels(F.col("category_code"))["large_id"]
    categories = priced_goods.groupBy("item_code").agg(
        F.min(large_id).alias("large_id")
    )
    return (
        item_totals.join(categories, "item_code", "left")
        .groupBy("delivery_site", "month", "large_id", "currency_code")
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("cast(sum(amount) AS decimal(38, 2)) AS amount"),
        )
    )
