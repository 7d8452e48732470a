-- Key counts per operating unit before and after the missing and differing invoices are submitted again.
WITH source AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), held AS (
    SELECT * FROM target_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY target_id DESC) = 1
), pairs AS (
    SELECT CASE WHEN s.row_id IS NULL THEN t.org_code ELSE s.org_code END AS org_code,
           s.row_id IS NOT NULL AS sent, t.target_id IS NOT NULL AS held,
           (s.vendor_id, s.invoice_num, s.org_code, s.currency, s.amount, s.invoice_date) IS DISTINCT FROM
           (t.vendor_id, t.invoice_num, t.org_code, t.currency, t.amount, t.invoice_date) AS differs,
           coalesce(s.invoice_id != 0 AND s.amount != 0 AND s.currency != '', false) AS acceptable
    FROM source s FULL JOIN held t ON s.invoice_id = t.invoice_id
), phases AS (
    SELECT 'before' AS phase, org_code, sent, held, differs, false AS failed FROM pairs
    UNION ALL
    SELECT 'after', org_code, sent, held OR acceptable, differs AND NOT acceptable,
           sent AND NOT acceptable AND (differs OR NOT held)
    FROM pairs
)
SELECT phase, org_code, count(*) FILTER (sent) AS source_count, count(*) FILTER (held) AS actual_count,
       count(*) FILTER (sent AND held) AS loaded_count, count(*) FILTER (NOT held) AS missing_count,
       count(*) FILTER (sent AND held AND differs) AS differing_count, count(*) FILTER (NOT sent) AS unexpected_count,
       count(*) FILTER (failed) AS failed_count,
       CASE WHEN missing_count + unexpected_count + failed_count = 0 THEN 'reconciled'
            WHEN loaded_count > 0 THEN 'partial' ELSE 'failed' END AS status
FROM phases GROUP BY phase, org_code
