-- How varied each supplier column is as a blind index would see it.
WITH suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
), cells AS (
    SELECT column_name,
           lower(regexp_replace(cell, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS plain
    FROM suppliers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        vendor_number, vendor_name, tax_id, iban, email, address, country, vendor_type, status))
), held AS (
    SELECT *, count(plain) OVER (PARTITION BY column_name, plain) AS holders FROM cells
)
SELECT column_name, count(plain) AS filled, count(DISTINCT plain) AS distinct_values,
       count(*) FILTER (holders > 1) AS shared_rows, max(holders) AS top_count,
       filled > 0 AND 2 * distinct_values >= filled AS eligible
FROM held GROUP BY column_name
