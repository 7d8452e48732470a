-- Counts and ranges of every column of the extracted tables.
WITH cells AS (
    SELECT 'erp_suppliers' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM erp_suppliers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_invoices' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM erp_invoices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, CASE WHEN column_name IN ('row_id', 'extract_no', 'vendor_id', 'parent_vendor_id', 'invoice_id',
                                        'amount', 'discount_pct') THEN 'number'
                   WHEN column_name IN ('invoice_date', 'last_update_date') THEN 'time' ELSE 'text' END AS kind,
           CASE WHEN kind = 'number' THEN try_cast(cell AS DOUBLE) END AS number,
           CASE kind WHEN 'text' THEN cell WHEN 'time' THEN split_part(cell, '.', 1) END AS shown
    FROM cells
)
SELECT dataset, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE cell END) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number,
       min(shown) FILTER (cell IS NOT NULL) AS min_text, max(shown) FILTER (cell IS NOT NULL) AS max_text,
       (min(length(cell)) FILTER (kind = 'text'))::INT AS min_length,
       (max(length(cell)) FILTER (kind = 'text'))::INT AS max_length
FROM typed GROUP BY dataset, column_name
