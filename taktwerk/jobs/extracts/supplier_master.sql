-- All supplier sites, by site code.
-- pages: 2000
SELECT
    supplier_site_code AS supplier_code,
    supplier_no,
    supplier_name,
    short_name,
    site_name
FROM supplier_sites;
