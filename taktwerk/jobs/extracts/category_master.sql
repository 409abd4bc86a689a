-- All goods categories with their three levels, by category code.
-- pages: 2000
SELECT
    category_code AS category_id,
    left(category_code, 2) AS large_id,
    large_name,
    substring(category_code, 3, 2) AS medium_id,
    medium_name,
    right(category_code, 2) AS small_id,
    small_name
FROM goods_categories;
