-- The texts that are no integer or number. Each run of digits is first reduced to a single 0.
WITH cells AS (
    SELECT 'erp_suppliers' AS dataset, *
    FROM (SELECT row_id, COLUMNS(['employees', 'credit_limit'])::VARCHAR
          FROM erp_suppliers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'erp_invoices', row_id, 'exchange_rate', exchange_rate FROM erp_invoices WHERE exchange_rate IS NOT NULL
), shaped AS (
    SELECT *, regexp_replace(regexp_replace(cell, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'),
                             '\p{Nd}+(_\p{Nd}+)*', '0', 'g') AS shape
    FROM cells
)
SELECT dataset, column_name, cell AS bad_value, count(*) AS row_count, min(row_id) AS first_row_id
FROM shaped
WHERE NOT CASE WHEN column_name = 'employees' THEN regexp_full_match(shape, '[+-]?0')
               ELSE regexp_full_match(shape, '(?i)[+-]?((0|0\.|\.0|0\.0)(e[+-]?0)?|nan|inf|infinity)') END
GROUP BY ALL
