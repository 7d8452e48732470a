-- Source against target keys within each operating unit.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), held AS (
    SELECT DISTINCT org_code, invoice_id FROM target_invoices WHERE invoice_id IS NOT NULL
)
SELECT coalesce(s.org_code, t.org_code) AS org_code, count(s.invoice_id) AS source_count,
       count(t.invoice_id) AS actual_count, count(*) FILTER (s.invoice_id = t.invoice_id) AS loaded_count,
       source_count - loaded_count AS missing_count, actual_count - loaded_count AS unexpected_count,
       CASE WHEN loaded_count = count(*) THEN 'reconciled' WHEN loaded_count > 0 THEN 'partial'
            ELSE 'failed' END AS status
FROM invoices s FULL JOIN held t ON s.invoice_id = t.invoice_id AND s.org_code IS NOT DISTINCT FROM t.org_code
GROUP BY 1
