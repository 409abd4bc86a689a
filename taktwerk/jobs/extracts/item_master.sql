-- All items under price agreements, by item code.
-- pages: 2000
SELECT
    item_code AS agreed_code,
    category_code AS category,
    supplier_site_code AS supplier_code,
    supplier_name,
    maker_code,
    unit_code,
    maker_model AS type_name,
    product_name,
    unit_price
FROM priced_goods;
