-- Purchase requests that await approval, from all delivery sites.
SELECT *
FROM purchase_records
WHERE source_view = 'unapproved';
