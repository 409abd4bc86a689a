"""DuckDB SQL equivalents of the queries in :mod:`taktwerk.plans.purchasing`."""


def _pagination_sql(table: str, **columns: str) -> str:
    order_by = ", ".join(f"{name} NULLS LAST" for name in columns)
    return f"""
SELECT * EXCLUDE (p), if(p <= 26, chr(64 + p), repeat(chr(64 + (p - 1) // 26), 2)) AS pages
FROM (
    SELECT *, ((row_number() OVER (ORDER BY {order_by}) - 1) // 2000 + 1)::INT AS p
    FROM (SELECT {", ".join(f"{expr} AS {name}" for name, expr in columns.items())} FROM {table})
)"""


ITEM_MASTER = _pagination_sql(
    "priced_goods",
    agreed_code="item_code",
    category="category_code",
    supplier_code="supplier_site_code",
    supplier_name="supplier_name",
    maker_code="maker_code",
    unit_code="unit_code",
    type_name="maker_model",
    product_name="product_name",
    unit_price="unit_price",
)

CATEGORY_MASTER = _pagination_sql(
    "goods_categories",
    category_id="category_code",
    large_id="left(category_code, 2)",
    large_name="large_name",
    medium_id="substr(category_code, 3, 2)",
    medium_name="medium_name",
    small_id="right(category_code, 2)",
    small_name="small_name",
)

SUPPLIER_MASTER = _pagination_sql(
    "supplier_sites",
    supplier_code="supplier_site_code",
    supplier_no="supplier_no",
    supplier_name="supplier_name",
    short_name="short_name",
    site_name="site_name",
)

MAKER_MASTER = _pagination_sql(
    "makers", maker_code="maker_code", maker_name="maker_name"
)

_AUDIT_TIMES = ", ".join(
    f"strftime(make_timestamp(epoch_us({name})), '%Y-%m-%d %H:%M:%S.%g +0000') AS {name}"
    for name in ("registered_at", "updated_at", "fixed_at")
)

SITE_RECORDS = f"""
SELECT * REPLACE ({_AUDIT_TIMES}) FROM purchase_records
WHERE delivery_site = 'Plant 01 Dock A'
    AND source_view IN ('unordered', 'unreceived', 'ordered', 'purchased', 'recent_receipts')
"""

UNAPPROVED_REQUESTS = f"""
SELECT * REPLACE ({_AUDIT_TIMES}) FROM purchase_records WHERE source_view = 'unapproved'
"""

COLUMN_LIST = """
SELECT column_name, ordinal_position::INT AS ordinal_position
FROM information_schema.columns WHERE table_name = 'priced_goods'
"""

PAGE_INDEX = """
WITH RECURSIVE index_rows AS (
    SELECT page_no, count(*) AS n_rows, min(item_code) AS first_code, max(item_code) AS last_code
    FROM (
        SELECT item_code,
            (row_number() OVER (ORDER BY item_code NULLS LAST) - 1) // 2000 + 1 AS page_no
        FROM priced_goods
    )
    GROUP BY page_no
),
letters AS (
    SELECT page_no, page_no AS rest, '' AS label FROM index_rows
    UNION ALL
    SELECT page_no, (rest - 1) // 26, chr(65 + ((rest - 1) % 26)::INT) || label
    FROM letters WHERE rest > 0
)
SELECT page_no, label, n_rows, first_code, last_code
FROM index_rows JOIN letters USING (page_no) WHERE rest = 0
"""

ENRICHED_ITEMS = """
SELECT item_code, product_name, unit_price, category_code, supplier_site_code, maker_code,
    (SELECT min(small_name) FROM goods_categories WHERE category_code = g.category_code)
        AS category_name,
    (SELECT min(site_name) FROM supplier_sites WHERE supplier_site_code = g.supplier_site_code)
        AS site_name,
    (SELECT min(m.maker_name) FROM makers m WHERE maker_code = g.maker_code) AS maker_name,
    EXISTS (FROM goods_categories WHERE category_code = g.category_code) AS category_known,
    EXISTS (FROM supplier_sites WHERE supplier_site_code = g.supplier_site_code) AS supplier_known,
    EXISTS (FROM makers WHERE maker_code = g.maker_code) AS maker_known
FROM priced_goods g
"""

CURRENT_ITEMS = """
SELECT item_code, updated_at, unit_price, supplier_site_code, product_name
FROM priced_goods
WHERE item_code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY item_code
    ORDER BY updated_at DESC NULLS LAST, unit_price DESC NULLS LAST,
        supplier_site_code DESC NULLS LAST, product_name DESC NULLS LAST
)
"""

SPEND_BY_CATEGORY = """
SELECT delivery_site,
    date_trunc('month', make_timestamp(epoch_us(registered_at)))::DATE AS month,
    left(category_code, 2) AS large_id, currency_code, count(*) AS n_lines,
    sum(quantity * unit_price::DECIMAL(28, 2))::DECIMAL(38, 2) AS amount
FROM (SELECT DISTINCT * FROM purchase_records WHERE source_view = 'purchased')
LEFT JOIN (
    SELECT item_code, min(category_code) AS category_code FROM priced_goods GROUP BY item_code
) USING (item_code)
GROUP BY ALL
"""

PRICE_CHECK = """
WITH lines AS (
    SELECT request_id, delivery_site, item_code, currency_code, registered_at::DATE AS day,
        quantity, unit_price
    FROM (SELECT DISTINCT * FROM purchase_records WHERE source_view = 'ordered')
),
priced AS (
    SELECT *, (
        SELECT g.unit_price FROM priced_goods g
        WHERE g.item_code = l.item_code AND g.currency_code = l.currency_code
            AND g.unit_price IS NOT NULL
            AND l.day BETWEEN agreement_start AND coalesce(agreement_end, l.day)
        ORDER BY agreement_start DESC, g.unit_price LIMIT 1
    ) AS agreed_price
    FROM lines l
)
SELECT *,
    CASE WHEN agreed_price IS NULL THEN 'no_agreement' WHEN unit_price IS NULL THEN 'no_price'
        WHEN unit_price > agreed_price THEN 'above' WHEN unit_price < agreed_price THEN 'below'
        ELSE 'equal' END AS status,
    (quantity::DECIMAL(20, 0) * (unit_price - agreed_price))::DECIMAL(38, 2) AS excess
FROM priced
"""
