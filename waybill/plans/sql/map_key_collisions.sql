-- Trimmed supplier names that several suppliers share.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
), keyed AS (
    SELECT vendor_id, row_id,
           regexp_replace(vendor_name, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g') AS target_key,
           lower(regexp_replace(tax_id, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS tax,
           (SELECT count(*) FROM invoices i WHERE i.vendor_id = s.vendor_id) AS billed
    FROM suppliers s
), ranked AS (
    SELECT *, row_id = max(row_id) OVER (PARTITION BY target_key) AS wins FROM keyed WHERE target_key <> ''
)
SELECT target_key, count(*) AS suppliers, max(vendor_id) FILTER (wins) AS winner_vendor_id,
       count(DISTINCT tax) FILTER (tax <> '') AS tax_ids, (sum(billed) FILTER (NOT wins))::BIGINT AS stranded_invoices
FROM ranked GROUP BY target_key HAVING count(*) > 1
