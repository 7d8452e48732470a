-- The ten most frequent values of each key and code column.
WITH cells AS (
    SELECT 'erp_suppliers' AS dataset, *
    FROM (SELECT COLUMNS(['country', 'vendor_type', 'status', 'parent_vendor_id'])::VARCHAR
          FROM erp_suppliers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_invoices' AS dataset, *
    FROM (SELECT COLUMNS(['vendor_id', 'invoice_num', 'org_code', 'invoice_type',
                          'currency', 'amount', 'terms'])::VARCHAR
          FROM erp_invoices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT dataset, column_name, cell, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset, column_name) AS share
    FROM cells GROUP BY dataset, column_name, cell
)
SELECT dataset, column_name,
       row_number() OVER (PARTITION BY dataset, column_name ORDER BY row_count DESC, cell)::INT AS value_rank,
       cell AS value_text, row_count, share
FROM counted WHERE cell IS NOT NULL QUALIFY value_rank <= 10
