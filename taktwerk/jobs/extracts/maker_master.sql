-- All makers, by maker code.
-- pages: 2000
SELECT
    maker_code,
    maker_name
FROM makers;
