-- The masked formats of the identifier and date columns.
WITH cells AS (
    SELECT 'erp_suppliers' AS dataset, *
    FROM (SELECT COLUMNS(['tax_id', 'iban', 'vendor_number', 'start_date'])::VARCHAR
          FROM erp_suppliers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_invoices' AS dataset, *
    FROM (SELECT COLUMNS(['remit_iban', 'due_date'])::VARCHAR
          FROM erp_invoices)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), masked AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(
               cell, '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\pM]', 'x', 'g'), '\p{Lu}', 'X', 'g'), '\p{Nd}', 'n', 'g')
               AS value_pattern
    FROM cells
)
SELECT dataset, column_name, value_pattern, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, column_name) AS share
FROM masked GROUP BY dataset, column_name, value_pattern
